"""arenalytics: Spark jobs over competitive-programming community data.

The package turns saved leaderboard pages, landed API responses, CSV exports
and submission events into clean tables and reports, for every user at once.

Layout:
    functions/  column expressions shared by the jobs (text, numbers, time, JSON)
    sources/    readers and writers: Parquet tables, CSV, landed responses, HTML pages
    operators/  DataFrame -> DataFrame building blocks, one module per subject
    plans/      whole jobs of the form job(spark, data_dir, ...) that read tables
                by name from a folder and return a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
