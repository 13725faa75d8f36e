"""Contest standings and rating statistics from contest history entries.

Ranking by rating is computed on the histogram of distinct ratings (ratings
carry three decimals, so the histogram is bounded by the rating range, not by
the number of participants) and joined back; no window ever spans all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.text import usable_name
from arenalytics.functions.time import epoch_seconds
from arenalytics.operators.ordering import running_total


def latest_ratings(entries: DataFrame) -> DataFrame:
    """Per participant (a user with an attended entry): attended contests and
    the rating of the attended entry with the latest integer start (the higher
    rating on equal starts); NULL when no entry has an integer start."""
    start = epoch_seconds("contest_start")
    attended = F.coalesce(F.col("attended"), F.lit(False))
    cand = attended & start.isNotNull()
    per_user = entries.groupBy("username").agg(
        F.count_if(attended).alias("attended_contests"),
        F.max(F.when(cand, F.struct(start.alias("start"), F.col("rating").alias("rating"))))
         .alias("latest"))
    return (per_user.where(F.col("attended_contests") > 0)
            .select("username", "attended_contests", F.col("latest.rating").alias("rating")))


def contest_ranking(entries: DataFrame) -> DataFrame:
    """Contests attended, latest rating, global rank (1 + participants rated
    strictly higher), rated participants and top percentage."""
    users = latest_ratings(entries)
    hist = users.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    ranks = running_total(entries.sparkSession, hist, F.col("rating").desc(), "n", "higher").select(
        "rating", (F.col("higher") + 1).alias("global_ranking"))
    total = hist.agg(F.sum("n")).scalar()
    out = users.join(ranks, "rating", "left")
    out = out.select("username", F.col("attended_contests").cast("long"), "rating",
                     F.col("global_ranking").cast("long"),
                     F.coalesce(total, F.lit(0)).cast("long").alias("total_participants"))
    return out.withColumn("top_percentage",
                          F.col("global_ranking") * F.lit(100.0) / F.col("total_participants"))


def contest_rating_trend(entries: DataFrame, initial_rating: float = 1500.0) -> DataFrame:
    """Each attended contest with an integer start against the user's previous
    one: previous rating (``initial_rating`` first) and UP, DOWN or NONE.
    A user's window holds only their own contests."""
    start = epoch_seconds("contest_start")
    e = (entries.where(F.coalesce(F.col("attended"), F.lit(False)) & start.isNotNull())
         .withColumn("start", start))
    w = Window.partitionBy("username").orderBy("start", "contest_title", "rating")
    prev = F.lag("rating", 1).over(w)
    e = e.withColumn("previous_rating",
                     F.when(F.row_number().over(w) == 1, F.lit(initial_rating)).otherwise(prev))
    trend = (F.when(F.col("rating") > F.col("previous_rating"), "UP")
              .when(F.col("rating") < F.col("previous_rating"), "DOWN").otherwise("NONE"))
    return e.select("username", F.timestamp_seconds("start").alias("contest_start"), "contest_title",
                    "rating", "previous_rating", trend.alias("trend"))


def participant_countries(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (country, username, rating) of rated participants."""
    rated = latest_ratings(entries).where(F.col("rating").isNotNull()).select("username", "rating")
    countries = users.where(usable_name("username")).select("country", "username").distinct()
    return rated.join(countries, "username")


def country_contest_ratings(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Per country: rated participants, mean and highest latest rating."""
    return (participant_countries(entries, users).groupBy("country")
            .agg(F.count(F.lit(1)).alias("participants"), F.avg("rating").alias("avg_rating"),
                 F.max("rating").alias("max_rating")))


def approx_rating_percentiles(entries: DataFrame, users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: participants (exact) and the 50th, 90th and 99th rating
    percentiles from Spark's mergeable quantile sketch; each returned value is
    a rating whose rank is within n / ``accuracy`` of the exact rank."""
    p = F.percentile_approx("rating", [0.5, 0.9, 0.99], accuracy)
    out = (participant_countries(entries, users).groupBy("country")
           .agg(F.count(F.lit(1)).alias("participants"), p.alias("q")))
    return out.select("country", "participants", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def contest_participation_summary(entries: DataFrame) -> DataFrame:
    """Per contest: attendees, mean problems solved, full solves and mean
    finish time of attendees who solved something."""
    att = F.coalesce(F.col("attended"), F.lit(False))
    e = entries.where(F.col("contest_title").isNotNull() & F.col("contest_start").isNotNull())
    return e.groupBy("contest_title", "contest_start").agg(
        F.count_if(att).alias("attendees"),
        F.avg(F.when(att, F.col("problems_solved"))).alias("avg_problems_solved"),
        F.count_if(att & (F.col("problems_solved") == F.col("total_problems"))).alias("full_solves"),
        F.avg(F.when(att & (F.col("problems_solved") > 0), F.col("finish_time_seconds")))
         .alias("avg_finish_seconds"))


_LATEST_CTE = """lr AS (
  SELECT username, count(*) FILTER (WHERE attended) AS attended_contests,
         arg_max(rating, (TRY_CAST(contest_start AS BIGINT), rating))
           FILTER (WHERE attended AND regexp_full_match(contest_start, '[+-]?[0-9]+')) AS rating
  FROM contest_entries GROUP BY 1 HAVING count(*) FILTER (WHERE attended) > 0)"""

_PC_CTE = _LATEST_CTE + """,
pc AS (SELECT DISTINCT u.country, lr.username, lr.rating FROM lr
       JOIN ranked_users u ON u.username = lr.username
       WHERE lr.rating IS NOT NULL
         AND u.username IS NOT NULL AND u.username NOT IN ('', 'N/A', 'NA', 'None', 'null'))"""

CONTEST_RANKING_SQL = f"""WITH {_LATEST_CTE},
tot AS (SELECT count(*) AS t FROM lr WHERE rating IS NOT NULL)
SELECT username, attended_contests, rating,
       CASE WHEN rating IS NOT NULL THEN
         1 + (SELECT count(*) FROM lr l2 WHERE l2.rating > lr.rating) END AS global_ranking,
       (SELECT t FROM tot) AS total_participants,
       100.0 * (1 + (SELECT count(*) FROM lr l2 WHERE l2.rating > lr.rating))
             / (SELECT t FROM tot) * CASE WHEN rating IS NOT NULL THEN 1 END AS top_percentage
FROM lr"""

CONTEST_RATING_TREND_SQL = """WITH e AS (
  SELECT username, TRY_CAST(contest_start AS BIGINT) AS st, contest_title, rating
  FROM contest_entries WHERE attended AND regexp_full_match(contest_start, '[+-]?[0-9]+'))
SELECT username, make_timestamp(st * 1000000) AS contest_start, contest_title, rating,
       coalesce(lag(rating) OVER (PARTITION BY username ORDER BY st, contest_title, rating), 1500.0)
         AS previous_rating,
       CASE WHEN rating > coalesce(lag(rating) OVER (PARTITION BY username ORDER BY st, contest_title, rating), 1500.0) THEN 'UP'
            WHEN rating < coalesce(lag(rating) OVER (PARTITION BY username ORDER BY st, contest_title, rating), 1500.0) THEN 'DOWN'
            ELSE 'NONE' END AS trend
FROM e"""

COUNTRY_CONTEST_RATINGS_SQL = f"""WITH {_PC_CTE}
SELECT country, count(*) AS participants, avg(rating) AS avg_rating, max(rating) AS max_rating
FROM pc GROUP BY 1"""

CONTEST_PARTICIPATION_SUMMARY_SQL = """
SELECT contest_title, contest_start, count(*) FILTER (WHERE attended) AS attendees,
       avg(problems_solved) FILTER (WHERE attended) AS avg_problems_solved,
       count(*) FILTER (WHERE attended AND problems_solved = total_problems) AS full_solves,
       avg(finish_time_seconds) FILTER (WHERE attended AND problems_solved > 0) AS avg_finish_seconds
FROM contest_entries WHERE contest_title IS NOT NULL AND contest_start IS NOT NULL
GROUP BY 1, 2"""
