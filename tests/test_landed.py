import pytest

from arenalytics.plans import landed as P
from tests import landed_expected as ref
from tests.oracle import duck, norm, rows_of_spark, _key


def _rows(data_dir):
    return duck(data_dir).execute(
        "SELECT response_id, family, req_key, fetched_at, body FROM api_responses").fetchall()


def _same(df, expected):
    got = rows_of_spark(df)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, str(bad[:2])[:1500]


CASES = [
    ("response_landing", ref.landing),
    ("flatten_solved_stats", ref.solved),
    ("flatten_language_stats", ref.languages),
    ("submission_calendar", ref.calendar),
    ("contest_history", ref.contest_history),
    ("landed_skill_counts", ref.skills),
    ("landed_question_progress", ref.progress),
    ("user_profiles", ref.profiles),
    ("user_badges", ref.badges),
    ("solved_summary", ref.solved_summaries),
    ("contest_summary", ref.contest_summaries),
    ("submission_lists", ref.submission_lists),
    ("full_profiles", ref.full_profiles),
    ("daily_problems", ref.daily_problems),
    ("official_solutions", ref.solutions),
]


@pytest.mark.parametrize("name,fn", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landed_brute_force(spark, data_root, name, fn, which):
    data_dir = f"{data_root}/{which}"
    _same(getattr(P, name)(spark, data_dir), fn(_rows(data_dir)))


def _subs(data_dir):
    return duck(data_dir).execute("SELECT submission_id, username, title_slug, status_display, submitted_epoch, "
                                  "landed_at FROM submissions").fetchall()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_health_and_calendars_brute_force(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    rows = _rows(data_dir)
    _same(P.response_health_summary(spark, data_dir), ref.health(rows))
    _same(P.landed_year_calendar(spark, data_dir), ref.year_calendars(rows))
    _same(P.calendar_consistency(spark, data_dir), ref.calendar_consistency(rows, _subs(data_dir)))
    _same(P.daily_question_solvers(spark, data_dir), ref.daily_solvers(rows, _subs(data_dir)))
