"""Approximate distinct counts and ranks for very large inputs.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``), which
merges map-side into a compact binary sketch and never shuffles the (group,
user) pairs. The sketch keeps small sets as they are, so small counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.text import usable_name
from arenalytics.operators.activity import question_progress
from arenalytics.operators.reports import drop_header_users

# Sketch size: 2^14 buckets, about 0.8% relative standard error, so a 5%
# bound holds at six standard errors.
DEFAULT_LG_K = 14


def sketched_distinct(df: DataFrame, group: str, value: str, out: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``group``. NULL values are not counted;
    every group present in ``df`` gets a row."""
    return df.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).cast("long").alias(out))


def approx_popular_languages(language_stats: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per language (groups as the exact report)."""
    rows = drop_header_users(language_stats).select(
        "languagename", F.when(usable_name("username"), F.col("username")).alias("username"))
    return sketched_distinct(rows, "languagename", "username", "user_count", lg_k)


def approx_distinct_solvers(submissions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users with an accepted submission per problem. The
    count is of users, so repeated rows of a submission need no dedupe."""
    acc = submissions.where(F.col("status_display") == "Accepted").select("title_slug", "username")
    return sketched_distinct(acc, "title_slug", "username", "solvers", lg_k)


def approx_percent_beaten(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per user and level: exact accepted count and the share of users with
    fewer. The share comes from the histogram of accepted counts per level,
    which is bounded by the catalog size, so it is exact at any scale and no
    per-user sort or sketch is needed."""
    return question_progress(submissions, problems).select("username", "difficulty", "accepted",
                                                           "beats_percentage")
