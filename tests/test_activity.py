import pytest

from arenalytics.operators import activity as A
from arenalytics.operators import cohorts as C
from arenalytics.operators.suggestions import NEXT_PROBLEMS_SQL
from arenalytics.plans import activity as P
from tests.oracle import assert_same

CASES = [
    ("daily_submission_counts", A.DAILY_SUBMISSION_COUNTS_SQL),
    ("submit_stats", A.SUBMIT_STATS_SQL),
    ("language_problem_counts", A.LANGUAGE_PROBLEM_COUNTS_SQL),
    ("skill_stats", A.SKILL_STATS_SQL),
    ("question_progress", A.QUESTION_PROGRESS_SQL),
    ("recent_submissions", A.RECENT_SUBMISSIONS_SQL),
    ("recent_accepted", A.RECENT_ACCEPTED_SQL),
    ("year_calendar", A.YEAR_CALENDAR_2025_SQL),
    ("activity_streaks", A.ACTIVITY_STREAKS_SQL),
    ("first_accept_effort", A.FIRST_ACCEPT_EFFORT_SQL),
    ("user_activity_summary", A.USER_ACTIVITY_SUMMARY_SQL),
    ("language_monthly_trend", A.LANGUAGE_MONTHLY_TREND_SQL),
    ("problem_acceptance", A.PROBLEM_ACCEPTANCE_SQL),
    ("difficulty_funnel", A.DIFFICULTY_FUNNEL_SQL),
    ("tag_acceptance", A.TAG_ACCEPTANCE_SQL),
    ("problem_popularity_rank", A.PROBLEM_POPULARITY_RANK_SQL),
    ("top_solvers_by_country", A.TOP_SOLVERS_BY_COUNTRY_SQL),
    ("stats_drift", A.STATS_DRIFT_SQL),
    ("country_activity_summary", A.COUNTRY_ACTIVITY_SUMMARY_SQL),
    ("hourly_activity_profile", A.HOURLY_ACTIVITY_PROFILE_SQL),
    ("retention_cohorts", C.RETENTION_COHORTS_SQL),
    ("language_performance", C.LANGUAGE_PERFORMANCE_SQL),
    ("next_problem_suggestions", NEXT_PROBLEMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_activity_matches_sql(spark, data_root, name, sql, which):
    data_dir = f"{data_root}/{which}"
    options = {"year": 2025} if name == "year_calendar" else {}
    assert_same(getattr(P, name)(spark, data_dir, **options), sql, data_dir)


def test_runs_of_accepts_keep_their_newest(spark):
    # Made-up accepts: (id, problem, day, second of the day); runs go on over midnight, and id 5 landed twice.
    accepts = [(1, "a", 0, 10), (2, "a", 0, 20), (3, "b", 0, 30), (4, "b", 1, 5), (5, "b", 3, 5), (5, "b", 3, 5),
               (6, "a", 3, 9), (7, "c", 3, 9), (8, "c", 4, 1)]
    rows = [(i, "ann", slug, "Accepted", "python", str(day * 86400 + sec), n)
            for n, (i, slug, day, sec) in enumerate(accepts)]
    submissions = spark.createDataFrame(rows, "submission_id long, username string, title_slug string, status_display string, "
                                              "lang string, submitted_epoch string, landed_at long")
    found = A.recent_accepted(submissions).orderBy("recent_rank").collect()
    assert [(r.recent_rank, r.submission_id) for r in found] == [(1, 8), (2, 6), (3, 5), (4, 2)]
    assert [r.submission_id for r in A.recent_accepted(submissions, 2).orderBy("recent_rank").collect()] == [8, 6]
