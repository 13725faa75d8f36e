"""Structured Streaming versions of the incremental jobs.

Each ``run_*`` job reads a landing folder of Parquet files as a stream,
processes everything available (``trigger(availableNow=True)``), keeps its
progress in a checkpoint folder so a restart neither repeats nor loses input,
and returns the current result table as a DataFrame.
"""
