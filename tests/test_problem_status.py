"""The stored standing of users on problems, merged from batches in several ways."""

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import activity as A
from arenalytics.operators import problem_status as S
from arenalytics.sources.tables import read_table
from tests.oracle import assert_same, rows_of_spark


def merge_in_parts(spark, submissions, state, parts, again=()):
    """Merge the submissions in the order of landing, cut into so many parts; those in ``again`` come twice."""
    times = [r[0] for r in submissions.select("landed_at").distinct().orderBy("landed_at").collect()]
    cuts = [times[len(times) * i // parts] for i in range(parts)] + [None]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = submissions.where((F.col("landed_at") >= F.lit(start)) & (F.lit(end is None) | (F.col("landed_at") < F.lit(end))))
        for _ in range(2 if i in again else 1):
            S.merge_submissions(spark, batch, state)


@pytest.mark.parametrize("parts,again", [(1, ()), (3, (0, 2))])
def test_status_does_not_depend_on_the_batches(spark, data_root, scratch, parts, again):
    submissions = read_table(spark, f"{data_root}/odd", "submissions")
    merge_in_parts(spark, submissions, scratch, parts, again)
    assert_same(S.user_problem_status(spark, scratch), S.USER_PROBLEM_STATUS_SQL, f"{data_root}/odd")


def test_statistics_from_the_stored_status_equal_a_full_run(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    submissions, problems = (read_table(spark, data_dir, name) for name in ("submissions", "problems"))
    merge_in_parts(spark, submissions, scratch, 2)
    status = S.user_problem_status(spark, scratch)
    assert rows_of_spark(A.submit_stats_from_status(status, problems)) == rows_of_spark(A.submit_stats(submissions, problems))
    assert rows_of_spark(A.question_progress_from_status(status, problems)) == rows_of_spark(A.question_progress(submissions, problems))


def test_a_merge_cut_short_is_done_again(spark, data_root, scratch):
    submissions = read_table(spark, f"{data_root}/odd", "submissions")
    S.merge_submissions(spark, submissions.where("submission_id % 2 = 0"), scratch)
    before = rows_of_spark(S.user_problem_status(spark, scratch))
    # Made-up leftovers of a merge that stored its events but not its changes.
    A.with_time(submissions.where("submission_id % 2 = 1")).selectExpr(
        "submission_id", "username", "title_slug", "sec", "accepted", "2 AS version").write.mode("append").partitionBy("version").parquet(f"{scratch}/events")
    assert rows_of_spark(S.user_problem_status(spark, scratch)) == before
    S.merge_submissions(spark, submissions.where("submission_id % 2 = 1"), scratch)
    assert_same(S.user_problem_status(spark, scratch), S.USER_PROBLEM_STATUS_SQL, f"{data_root}/odd")


def test_nothing_merged_and_an_empty_batch(spark, data_root, scratch):
    assert S.user_problem_status(spark, f"{scratch}/none").count() == 0
    S.merge_submissions(spark, read_table(spark, f"{data_root}/odd", "submissions").limit(0), scratch)
    assert S.user_problem_status(spark, scratch).count() == 0
