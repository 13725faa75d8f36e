"""The whole run at once: from saved pages and landed responses to tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.operators import landed, leaderboard
from arenalytics.operators.reports import languages_by_country
from arenalytics.plans import reports
from arenalytics.session import checkpoint_root, work_path
from arenalytics.sources.csv import LANGUAGE_STATS_COLUMNS, SOLVED_STATS_COLUMNS, write_csv
from arenalytics.sources.responses import latest_per_key
from arenalytics.sources.tables import read_table, table_path

#: Usernames on a ranking page that mean no name.
NO_NAMES = ("N/A", "NA", "None", "null")


def country_summary(users: DataFrame, solved_stats: DataFrame, language_stats: DataFrame) -> DataFrame:
    """Per country: users, mean attempted and accepted totals, and the language
    of most users (ties: the first by name) with their number.

    ``users`` and ``solved_stats`` have one row per username."""
    attempted, accepted = (sum(map(F.col, names)) for names in (SOLVED_STATS_COLUMNS[1:4], SOLVED_STATS_COLUMNS[4:]))
    totals = users.join(solved_stats, "username").groupBy("country").agg(
        F.count(F.lit(1)).alias("users"), F.avg(attempted).alias("avg_solved"), F.avg(accepted).alias("avg_ac"))
    top = languages_by_country(language_stats, users).groupBy("country").agg(
        F.min(F.struct((-F.col("user_count")).alias("less"), "languagename")).alias("top"))
    return totals.join(top, "country", "left").select(
        "country", "users", "avg_solved", "avg_ac", F.col("top.languagename").alias("top_language"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_language_users"))


def raw_to_country_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn saved ranking pages and landed responses into the user list, both
    stats tables and the three reports, and return a summary per country.

    Under ``out_dir`` the tables ``ranked_users``, ``solved_stats`` and
    ``language_stats`` replace those of an earlier run, so every job that reads
    such tables runs on that folder; the reports are
    CSV beside them, and so is the sorted user list, in part files whose names
    follow its order. Stats come from each user's latest response; one that is
    missing or unusable gives zeros and no languages."""
    checkpoint_root(spark)
    store = out_dir or work_path(spark, "project")
    listed = leaderboard.dedupe_leaderboard(leaderboard.extract_leaderboard(read_table(spark, data_dir, "leaderboard_pages")))
    ranked = leaderboard.sort_leaderboard(spark, listed.where(~F.col("username").isin(*NO_NAMES)))
    ranked.write.mode("overwrite").parquet(table_path(store, "ranked_users"))
    users = read_table(spark, store, "ranked_users")
    write_csv(users.orderBy("sort_order"), f"{store}/user_list", single_file=False)

    names = users.select("username")
    responses = latest_per_key(read_table(spark, data_dir, "api_responses").where(F.col("family").isin("solved", "languages")))
    solved = names.join(landed.flatten_solved_stats(responses), "username", "left").fillna(0, SOLVED_STATS_COLUMNS[1:])
    solved.select(*SOLVED_STATS_COLUMNS).write.mode("overwrite").parquet(table_path(store, "solved_stats"))
    languages = landed.flatten_language_stats(responses).join(names, "username", "left_semi")
    languages.select(*LANGUAGE_STATS_COLUMNS).write.mode("overwrite").parquet(table_path(store, "language_stats"))

    for report in (reports.popular_languages_report, reports.languages_by_country_report, reports.avg_solved_by_country_report):
        report(spark, store, f"{store}/{report.__name__}")
    return country_summary(users, read_table(spark, store, "solved_stats"), read_table(spark, store, "language_stats"))
