"""Leaderboard ingest from pages arriving as a stream, in any order.

Rows are extracted per page (Python workers, as in the batch job) and a
streaming aggregate keeps, per username, the row first in (page, position)
order seen so far; a batch writes the names that it touched, as the state holds
them, so an earlier page arriving late replaces the row kept from a later page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.sources.leaderboard import row_elements
from arenalytics.streaming.schemas import LEADERBOARD_PAGES
from arenalytics.streaming.sinks import UpsertLog, run_available

FIELDS = ("page_no", "position", "global_rank", "display_name", "score", "country", "contests_attended")


def run_leaderboard_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEADERBOARD_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = row_elements(reader.parquet(landing_dir)).where("parsed")
    first = rows.groupBy("username").agg(
        F.min_by(F.struct(*FIELDS), F.struct("page_no", "position")).alias("r"))
    log = UpsertLog(out_dir, ["username"])

    def write(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("username", *[F.col("r." + c).alias(c) for c in FIELDS])
        log.write_batch(flat, batch_id)
    run_available(first.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, "leaderboard_ingest")
    cur = log.table(spark, rows.schema)
    return cur.select("page_no", "position", "global_rank", "username", "display_name", "score", "country",
                      "contests_attended")
