"""Figures over groups of submissions: how long users stay, and how fast
accepted programs run in each language."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.submissions import UNIQUE_SUBMISSIONS_CTE, is_accepted, unique_submissions, with_time

PERCENTILES = (50, 90, 99)


def retention_cohorts(submissions: DataFrame) -> DataFrame:
    """Per month of first submission, the users still active in each month up to
    the latest, idle months included.

    Events shrink to (user, month) first. What follows holds one row per pair
    of months.
    """
    months = (with_time(submissions).where(F.col("day").isNotNull())
              .select("username", F.trunc("day", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("username"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("users"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "users"))).alias("active"), F.max("month").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    grid = cohorts.select("cohort_month", "active", F.posexplode(F.sequence(
        "cohort_month", "last", F.expr("interval 1 month"))).alias("months_since", "month"))
    return (grid.select("cohort_month", "months_since", F.col("active")[F.col("cohort_month")].alias("cohort_users"),
                        F.coalesce(F.col("active")[F.col("month")], F.lit(0)).alias("active_users"))
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def language_performance(submissions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Runtime and memory percentiles of accepted submissions per language.

    A percentile is the smallest value that at least so many percent of the
    values do not exceed. It is read from a histogram of distinct values, in
    whole numbers, so no group of submissions is ever sorted or held whole.
    """
    accepted = unique_submissions(submissions).where(is_accepted()).select("submission_id", "lang")
    measured = accepted.join(metrics.dropDuplicates(["submission_id"]), "submission_id")
    figures = measured.select("lang", F.inline(F.array(
        F.struct(F.lit("runtime").alias("figure"), F.col("runtime_ms").alias("value")),
        F.struct(F.lit("memory").alias("figure"), F.col("memory_kb").alias("value")))))
    counts = figures.groupBy("lang", "figure", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    group = Window.partitionBy("lang", "figure")
    counts = counts.select("*", F.sum(known).over(group.orderBy("value")).alias("up_to"),
                           F.sum(known).over(group).alias("all"))
    return counts.groupBy("lang").agg(
        F.sum(F.when(F.col("figure") == "runtime", F.col("n"))).alias("measured"),
        *[F.min(F.when((F.col("figure") == figure) & (F.col("up_to") * 100 >= F.col("all") * p), F.col("value")))
          .alias(f"{figure}_p{p}") for figure in ("runtime", "memory") for p in PERCENTILES])


# Expected-result SQL (DuckDB).
RETENTION_COHORTS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
m AS (SELECT DISTINCT username, CAST(date_trunc('month', day) AS DATE) AS month FROM sd WHERE day IS NOT NULL),
f AS (SELECT username, min(month) AS cohort_month FROM m GROUP BY 1),
c AS (SELECT cohort_month, count(*) AS cohort_users FROM f GROUP BY 1),
g AS (SELECT c.*, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM c),
a AS (SELECT cohort_month, month, count(*) AS n FROM m JOIN f USING (username) GROUP BY 1, 2)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM g LEFT JOIN a USING (cohort_month, month)"""

LANGUAGE_PERFORMANCE_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
m AS (SELECT submission_id, any_value(runtime_ms) AS r, any_value(memory_kb) AS k FROM submission_metrics GROUP BY 1)
SELECT lang, count(*) AS measured,
       quantile_disc(r, 0.5), quantile_disc(r, 0.9), quantile_disc(r, 0.99),
       quantile_disc(k, 0.5), quantile_disc(k, 0.9), quantile_disc(k, 0.99)
FROM s JOIN m USING (submission_id) WHERE accepted GROUP BY lang"""
