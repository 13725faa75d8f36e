"""Submission activity jobs over the ``submissions`` and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import activity as A
from arenalytics.operators import cohorts as C
from arenalytics.operators import suggestions
from arenalytics.session import checkpoint_root
from arenalytics.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def daily_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_submission_counts(_t(spark, data_dir, "submissions"))


def submit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.submit_stats(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"))


def language_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.language_problem_counts(_t(spark, data_dir, "submissions"))


def skill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.skill_stats(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"),
                         _t(spark, data_dir, "tag_tiers"))


def question_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.question_progress(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"))


def recent_submissions(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return A.recent_submissions(_t(spark, data_dir, "submissions"), limit)


def recent_accepted(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return A.recent_accepted(_t(spark, data_dir, "submissions"), limit)


def year_calendar(spark: SparkSession, data_dir: str, year) -> DataFrame:
    return A.year_calendar(_t(spark, data_dir, "submissions"), year)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity_streaks(_t(spark, data_dir, "submissions"))


def first_accept_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_accept_effort(_t(spark, data_dir, "submissions"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_activity_summary(_t(spark, data_dir, "submissions"))


def language_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.language_monthly_trend(_t(spark, data_dir, "submissions"))


def problem_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.problem_acceptance(_t(spark, data_dir, "submissions"))


def difficulty_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.difficulty_funnel(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"))


def tag_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tag_acceptance(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"))


def problem_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.problem_popularity_rank(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "problems"))


def top_solvers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_solvers_by_country(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "ranked_users"))


def stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stats_drift(_t(spark, data_dir, "solved_stats"), _t(spark, data_dir, "submissions"),
                         _t(spark, data_dir, "problems"))


def country_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_activity_summary(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "ranked_users"))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_activity_profile(_t(spark, data_dir, "submissions"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.retention_cohorts(_t(spark, data_dir, "submissions"))


def language_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.language_performance(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "submission_metrics"))


def next_problem_suggestions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Unsolved problems that are often solved together with the ones a user has
    solved. What users solved and the counts per problem pair are stored in the
    shared folder, since several joins read them."""
    checkpoint_root(spark)
    solved = suggestions.solved_problems(_t(spark, data_dir, "submissions")).checkpoint()
    return suggestions.next_problems(solved, suggestions.solved_together(solved).checkpoint(), limit)
