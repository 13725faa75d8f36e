"""Jobs over landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.operators import activity as A
from arenalytics.operators import fields
from arenalytics.operators import histories as H
from arenalytics.operators import landed as L
from arenalytics.operators.submissions import unique_submissions, with_time
from arenalytics.plans.community import DEFAULT_SITE_URL
from arenalytics.session import checkpoint_root, work_path
from arenalytics.sources.csv import write_report
from arenalytics.sources.tables import read_table


def _r(spark, data_dir):
    return read_table(spark, data_dir, "api_responses")


def flatten_solved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flatten_solved_stats(_r(spark, data_dir))


def flatten_language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flatten_language_stats(_r(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.user_profiles(_r(spark, data_dir))


def user_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.user_badges(_r(spark, data_dir))


def solved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.solved_summary(_r(spark, data_dir))


def contest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.contest_summary(_r(spark, data_dir))


def contest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.contest_history(_r(spark, data_dir))


def submission_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.submission_lists(_r(spark, data_dir))


def submission_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.submission_calendar(_r(spark, data_dir))


def full_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.full_profiles(_r(spark, data_dir))


def daily_problems(spark: SparkSession, data_dir: str, date: str | None = None,
                   base_url: str = DEFAULT_SITE_URL) -> DataFrame:
    return L.daily_problems(_r(spark, data_dir), date, base_url)


def official_solutions(spark: SparkSession, data_dir: str, title_slug: str | None = None) -> DataFrame:
    return L.official_solutions(_r(spark, data_dir), title_slug)


def landed_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landed_skill_counts(_r(spark, data_dir))


def landed_question_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landed_question_progress(_r(spark, data_dir))


def landed_year_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landed_year_calendar(_r(spark, data_dir))


def response_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed tables and a quarantine below ``out_dir`` (a fresh folder by
    default) and return the status of every landed row."""
    return L.response_landing(_r(spark, data_dir), out_dir or work_path(spark, "landing"))


def response_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.response_health_summary(_r(spark, data_dir))


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = A.daily_submission_counts(read_table(spark, data_dir, "submissions"))
    return L.calendar_consistency(_r(spark, data_dir), daily)


def daily_question_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = with_time(unique_submissions(read_table(spark, data_dir, "submissions")))
    accepted = subs.where(F.col("accepted") & F.col("day").isNotNull()).select("username", "title_slug", "day")
    return L.daily_question_solvers(_r(spark, data_dir), accepted)


def accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.accepted_history(read_table(spark, data_dir, "accepted_lists"))


def contest_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.contest_careers(_r(spark, data_dir))


def daily_challenge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_challenge_archive(_r(spark, data_dir))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.refetch_worklist(read_table(spark, data_dir, "ranked_users"), _r(spark, data_dir))


def streak_calendar_badges(spark: SparkSession, data_dir: str, year) -> DataFrame:
    return H.streak_calendar_badges(read_table(spark, data_dir, "submissions"), _r(spark, data_dir), year)


def solved_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.solved_stats_history(_r(spark, data_dir))


def response_field_inventory(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """List every field of the landed responses, and write a report of those that the typed tables leave out."""
    checkpoint_root(spark)
    inventory = fields.response_field_inventory(_r(spark, data_dir)).checkpoint()
    left_out = fields.untyped_fields(spark, inventory).withColumn("types", F.array_join("types", " ")).orderBy("family", "path")
    write_report(left_out, out_path or work_path(spark, "reports", "untyped_fields"))
    return inventory
