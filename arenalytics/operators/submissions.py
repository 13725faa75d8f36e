"""Shared preparation of submission events and the problem catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.time import epoch_day, epoch_seconds, epoch_ts

LEVELS = ("Easy", "Medium", "Hard")


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id: its first-landed copy (later copies may have
    lost a field such as ``lang``; rows equal in id and landing time are
    copies). A ranking window on the id with a limit of one row, so Spark
    keeps one row per id before and after the shuffle, the shuffle spreads
    evenly whatever the skew of users or problems, and columns unused
    downstream are pruned below it. String values stay out of aggregate
    buffers, which would force sort-based aggregation."""
    w = Window.partitionBy("submission_id").orderBy("landed_at")
    return submissions.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def is_accepted(status: str = "status_display") -> Column:
    return F.coalesce(F.col(status) == "Accepted", F.lit(False))


def with_time(df: DataFrame) -> DataFrame:
    """Add ``sec`` (integer epoch seconds, NULL for other text), ``day`` (UTC)
    and ``accepted``."""
    sec = epoch_seconds("submitted_epoch")
    return (df.withColumn("sec", sec)
              .withColumn("day", epoch_day(F.col("sec")))
              .withColumn("accepted", is_accepted()))


def level_label(c: Column | str) -> Column:
    """Difficulty compared without regard to case, reported Easy, Medium, Hard."""
    c = F.col(c) if isinstance(c, str) else c
    u = F.upper(c)
    return (F.when(u == "EASY", "Easy").when(u == "MEDIUM", "Medium")
             .when(u == "HARD", "Hard").otherwise(F.initcap(F.lower(c))))


def catalog(problems: DataFrame) -> DataFrame:
    """question_id, title_slug and level of every catalog problem. The catalog
    is small next to the events; the planner broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise."""
    return problems.select("question_id", "title_slug", level_label("difficulty").alias("level"))


def joined_submissions(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Unique submissions with their problem's level; unknown slugs drop."""
    return with_time(unique_submissions(submissions)).join(
        catalog(problems).select("title_slug", "level"), "title_slug", "inner")


def submitted_at() -> Column:
    return epoch_ts(F.col("sec")).alias("submitted_at")


# Expected-result SQL building blocks (DuckDB).
UNIQUE_SUBMISSIONS_CTE = """
s AS (
  SELECT *,
         CASE WHEN regexp_full_match(submitted_epoch, '[+-]?[0-9]+')
               AND TRY_CAST(submitted_epoch AS BIGINT) BETWEEN -62135596800 AND 253402300799
              THEN TRY_CAST(submitted_epoch AS BIGINT) END AS sec,
         coalesce(status_display = 'Accepted', false) AS accepted
  FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at) = 1
),
sd AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(sec / 86400) AS INTEGER) AS day,
         make_timestamp(sec * 1000000) AS ts
  FROM s
)"""

LEVEL_SQL = ("CASE upper(difficulty) WHEN 'EASY' THEN 'Easy' WHEN 'MEDIUM' THEN 'Medium' "
             "WHEN 'HARD' THEN 'Hard' END")

JOINED_CTE = UNIQUE_SUBMISSIONS_CTE + f""",
cat AS (SELECT question_id, title_slug, {LEVEL_SQL} AS level FROM problems),
j AS (SELECT sd.*, cat.level, cat.question_id FROM sd JOIN cat USING (title_slug))"""

FIRST_LANDED_COPY_SQL = """
SELECT * FROM submissions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at) = 1"""
