"""Submission streams: daily counts, problem acceptance, first-landed copy
per submission and the newest submissions per user.

Repeated landings of a submission are removed with streaming
``dropDuplicates`` on ``submission_id``. Its state keeps every id (partitioned
across the state store), which is exact however far apart the copies land and
drops no late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.functions.time import epoch_day, epoch_seconds
from arenalytics.streaming.recent import GROUPS, MISSING, NewestSubmissions, newest_in_batches
from arenalytics.streaming.schemas import SUBMISSIONS
from arenalytics.streaming.sinks import UpsertLog, rocksdb_state, run_available


def read_submissions(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def dedupe_stream(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["submission_id"])


def _upsert(log: UpsertLog):
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
    return write


def run_daily_submission_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Submissions per user and UTC day, kept current as submissions land."""
    s = dedupe_stream(read_submissions(spark, landing_dir, files_per_batch))
    day = epoch_day(epoch_seconds("submitted_epoch"))
    counts = (s.where(day.isNotNull()).groupBy("username", day.alias("day"))
              .agg(F.count(F.lit(1)).alias("submissions")))
    log = UpsertLog(out_dir, ["username", "day"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert(log)), checkpoint_dir,
                  "daily_submission_counts")
    return log.table(spark, counts.schema).select("username", "day", "submissions")


def run_problem_acceptance(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Submissions, accepts and acceptance rate per problem, kept current."""
    s = dedupe_stream(read_submissions(spark, landing_dir, files_per_batch))
    acc = F.coalesce(F.col("status_display") == "Accepted", F.lit(False))
    counts = s.groupBy("title_slug").agg(F.count(F.lit(1)).alias("submitted"), F.count_if(acc).alias("accepted"))
    log = UpsertLog(out_dir, ["title_slug"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert(log)), checkpoint_dir,
                  "problem_acceptance")
    cur = log.table(spark, counts.schema)
    return cur.select("title_slug", "submitted", "accepted",
                      (F.col("accepted") * F.lit(100.0) / F.col("submitted")).alias("acRate"))


def run_submission_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """One row per submission id: its earliest-landed copy.

    A streaming aggregate keyed by id keeps the earliest copy seen so far, so
    the result does not depend on which copies share a micro-batch or on
    arrival order. A batch writes the ids that it touched, as the state holds
    them, and never reads what earlier batches wrote.
    """
    s = read_submissions(spark, landing_dir, files_per_batch)
    cols = [c for c in s.columns if c != "submission_id"]
    first = s.groupBy("submission_id").agg(
        F.min_by(F.struct(*cols), "landed_at").alias("r"))
    log = UpsertLog(out_dir, ["submission_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.select("submission_id", "r.*"), batch_id)
    run_available(first.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, "submission_dedupe")
    return log.table(spark, s.schema).select("submission_id", *cols)


def run_recent_submissions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           limit: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """The newest ``limit`` submissions of every user, kept current.

    The state store holds at most ``limit`` rows per user. A batch writes the
    lists of the users it touched, as the state holds them, and never reads
    what earlier batches wrote. Each task passes on only rows that can still be
    among a user's newest, so that an account with very many submissions
    doesn't gather in one task.
    """
    number = lambda column, name: F.coalesce(column, F.lit(MISSING)).alias(name)
    s = read_submissions(spark, landing_dir, files_per_batch).select(
        "username", number(F.col("submission_id"), "submission_id"), "title_slug", "status_display", "lang",
        number(F.unix_micros("landed_at"), "landed"), number(epoch_seconds("submitted_epoch"), "sec"))
    likely = s.mapInArrow(newest_in_batches(limit), s.schema)
    groups = likely.withColumn("user_group", F.pmod(F.xxhash64("username"), F.lit(GROUPS))).groupBy("user_group")
    newest = groups.transformWithStateInPandas(
        NewestSubmissions(limit), T.StructType([*s.schema, T.StructField("recent_rank", T.IntegerType())]), "Update", "None")
    log = UpsertLog(out_dir, ["username"])
    with rocksdb_state(spark):
        run_available(newest.writeStream.outputMode("update").foreachBatch(_upsert(log)), checkpoint_dir, "recent_submissions")
    return log.table(spark, newest.schema).select(
        "username", "recent_rank", F.nullif("submission_id", F.lit(MISSING)).alias("submission_id"), "title_slug", "status_display", "lang",
        F.timestamp_seconds(F.nullif("sec", F.lit(MISSING))).alias("submitted_at"))
