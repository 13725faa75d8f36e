"""Properties of the physical plans that the jobs rely on for scale."""

import pytest

from arenalytics.plans import activity, landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_submissions_limits_before_the_shuffle(spark, sf001):
    plan = _plan(activity.recent_submissions(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [activity.submit_stats, activity.question_progress, landed.flatten_solved_stats,
                                 activity.recent_accepted])
def test_no_python_outside_page_parsing(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "MapInPandas" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_family_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(landed.flatten_solved_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "family" in scan and "PushedFilters: [IsNotNull(family), EqualTo(family,solved)]" in scan
    assert "http_status" not in scan.split("ReadSchema")[1]
