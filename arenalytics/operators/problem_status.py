"""Where every user stands on every problem they tried, as a stored table that
new submissions merge into.

Two Parquet tables lie in the folder, both partitioned by ``version``, the number
of the merge that wrote them. ``events`` holds each submission once, ``changes``
what a merge adds to a user's standing on a problem. Counts add up and times are
least or greatest ones, so a merge neither reads nor rewrites earlier standings;
readers put the changes together. A merge counts once its changes are written;
events of one that was cut short before are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.operators.submissions import unique_submissions, with_time
from arenalytics.sources.tables import read_if_written

EVENTS = "submission_id bigint, username string, title_slug string, sec bigint, accepted boolean, version int"
CHANGES = ("username string, title_slug string, submissions bigint, accepted_submissions bigint, "
           "first bigint, first_accepted bigint, last bigint, version int")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if written is None else written


def merge_submissions(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    """Merge newly landed submissions. Those merged before change nothing, so a batch may come again.

    Batches come in the order of landing: of copies of a submission, the first
    counts. Of earlier events only ids between the least and greatest of the
    batch are read.
    """
    events, changes = (_table(spark, f"{state_dir}/{name}", schema) for name, schema in (("events", EVENTS), ("changes", CHANGES)))
    merged = changes.select("version").distinct()
    version = max(table.agg(F.max("version")).first()[0] or 0 for table in (events, changes)) + 1
    low, high = batch.agg(F.min("submission_id"), F.max("submission_id")).first()
    known = events.where(F.col("submission_id").between(low, high)).join(merged, "version", "left_semi").select("submission_id")
    new = with_time(unique_submissions(batch)).join(known, "submission_id", "left_anti").select(
        "submission_id", "username", "title_slug", "sec", "accepted", F.lit(version).alias("version"))
    new.repartitionByRange("submission_id").sortWithinPartitions("submission_id").write.mode("append").partitionBy("version").parquet(f"{state_dir}/events")

    added = _table(spark, f"{state_dir}/events", EVENTS).where(F.col("version") == version).groupBy("username", "title_slug").agg(
        F.count("*").alias("submissions"), F.count_if("accepted").alias("accepted_submissions"), F.min("sec").alias("first"),
        F.min(F.when(F.col("accepted"), F.col("sec"))).alias("first_accepted"), F.max("sec").alias("last"))
    added.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{state_dir}/changes")


def user_problem_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per user and problem with a submission: how many there were, how many were accepted, and when."""
    at = lambda name, how, alias: F.timestamp_seconds(how(name)).alias(alias)
    return _table(spark, f"{state_dir}/changes", CHANGES).groupBy("username", "title_slug").agg(
        (F.sum("accepted_submissions") > 0).alias("solved"), F.sum("submissions").alias("submissions"),
        F.sum("accepted_submissions").alias("accepted_submissions"), at("first", F.min, "first_submitted_at"),
        at("first_accepted", F.min, "first_accepted_at"), at("last", F.max, "last_submitted_at"))


# Expected-result SQL (DuckDB).
USER_PROBLEM_STATUS_SQL = """
WITH s AS (
  SELECT *, status_display = 'Accepted' AS accepted,
         CASE WHEN regexp_full_match(submitted_epoch, '[+-]?[0-9]+')
               AND TRY_CAST(submitted_epoch AS BIGINT) BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(TRY_CAST(submitted_epoch AS BIGINT) * 1000000) END AS ts
  FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at) = 1
)
SELECT username, title_slug, bool_or(accepted) AS solved, count(*) AS submissions,
       count(*) FILTER (accepted) AS accepted_submissions, min(ts) AS first_submitted_at,
       min(ts) FILTER (accepted) AS first_accepted_at, max(ts) AS last_submitted_at
FROM s GROUP BY username, title_slug"""
