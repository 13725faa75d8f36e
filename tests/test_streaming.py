import os

import pytest

from arenalytics.operators import activity as A
from arenalytics.sources.tables import read_table
from arenalytics.streaming import submissions as SS
from tests.landing import arrive, land
from tests.oracle import rows_of_spark


def _two_runs(spark, table, data_dir, scratch, order_by, run, reverse=False, parts=4):
    landing = os.path.join(scratch, "landing")
    paths = land(os.path.join(data_dir, f"{table}.parquet"), landing, order_by, parts, reverse)
    arrive(paths[: parts // 2], landing)
    run(landing)                       # first run, then a stop
    arrive(paths[parts // 2:], landing)
    return run(landing)                # restart from the checkpoint


@pytest.mark.parametrize("which", ["odd"])
def test_stream_daily_counts(spark, data_root, scratch, which):
    data_dir = f"{data_root}/{which}"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    got = _two_runs(spark, "submissions", data_dir, scratch, "landed_at",
                    lambda d: SS.run_daily_submission_counts(spark, d, out, ck, files_per_batch=1))
    want = A.daily_submission_counts(read_table(spark, data_dir, "submissions"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_problem_acceptance(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    got = _two_runs(spark, "submissions", data_dir, scratch, "landed_at",
                    lambda d: SS.run_problem_acceptance(spark, d, out, ck, files_per_batch=1))
    want = A.problem_acceptance(read_table(spark, data_dir, "submissions"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_submission_dedupe(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    got = _two_runs(spark, "submissions", data_dir, scratch, "landed_at",
                    lambda d: SS.run_submission_dedupe(spark, d, out, ck, files_per_batch=2))
    from arenalytics.operators.submissions import unique_submissions
    want = unique_submissions(read_table(spark, data_dir, "submissions"))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_stream_recent_submissions(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    got = _two_runs(spark, "submissions", data_dir, scratch, "landed_at",
                    lambda d: SS.run_recent_submissions(spark, d, out, ck, files_per_batch=1))
    want = A.recent_submissions(read_table(spark, data_dir, "submissions"), 20)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_daily_counts_keep_late_rows(spark, data_root, scratch):
    # With one file a batch, copies and late rows land in a later batch than what they belong to.
    data_dir = f"{data_root}/odd"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    got = _two_runs(spark, "submissions", data_dir, scratch, "landed_at",
                    lambda d: SS.run_daily_submission_counts(spark, d, out, ck, files_per_batch=1))
    want = A.daily_submission_counts(read_table(spark, data_dir, "submissions"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_recent_submissions_equal_the_batch_job_in_any_order(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    want = rows_of_spark(A.recent_submissions(read_table(spark, data_dir, "submissions"), limit=5))
    for reverse in (False, True):
        got = _two_runs(spark, "submissions", data_dir, f"{scratch}/{reverse}", "landed_at",
                        lambda d: SS.run_recent_submissions(spark, d, f"{d}-out", f"{d}-ck", limit=5, files_per_batch=1), reverse)
        assert rows_of_spark(got) == want


def test_an_epoch_in_microseconds_counts_as_no_time(spark, scratch):
    # Made-up events; the second one's time is far outside the calendar.
    rows = [(1, "ann", "Two Sum", "two-sum", "Accepted", "cpp", epoch, "True", None) for epoch in ("1700000000", "1700000000000000", "9" * 18)]
    rows = [(i, *row[1:-1]) for i, row in enumerate(rows)]
    events = spark.createDataFrame(rows, "submission_id long, username string, title string, title_slug string, status_display string, "
                                         "lang string, submitted_epoch string, is_accepted string").selectExpr("*", "timestamp'2026-01-01' AS landed_at")
    landing = f"{scratch}/landing"
    events.write.parquet(landing)
    assert [r.submissions for r in A.daily_submission_counts(events).collect()] == [1]
    assert [r.submissions for r in SS.run_daily_submission_counts(spark, landing, f"{scratch}/a", f"{scratch}/b").collect()] == [1]
    for recent in (A.recent_submissions(events), SS.run_recent_submissions(spark, landing, f"{scratch}/c", f"{scratch}/d")):
        assert [(r.submission_id, r.submitted_at is None) for r in recent.orderBy("recent_rank").collect()] == [(0, False), (2, True), (1, True)]
    assert A.year_calendar(events, 2023).count() == 1


def test_one_call_updates_all_users_of_a_group():
    import pandas as pd
    from arenalytics.streaming.recent import MISSING, NewestSubmissions

    class Lists:
        value = None

        def getValueState(self, *_):
            return self

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    job = NewestSubmissions(2)
    job.init(Lists())
    # Made-up submissions: id, user, landed, time.
    rows = lambda *found: pd.DataFrame([(user, i, "two-sum", "Accepted", None, landed, sec) for i, user, landed, sec in found], columns=job.SCHEMA.names)
    update = lambda *parts: sorted((r.username, r.recent_rank, r.submission_id, r.sec) for part in job.handleInputRows((7,), iter(parts), None)
                                   for r in part.itertuples())
    assert update(rows((1, "ann", 5, 10), (2, "bob", 5, MISSING)), rows((3, "ann", 6, 10), (1, "ann", 4, 11))) == [
        ("ann", 1, 1, 11), ("ann", 2, 3, 10), ("bob", 1, 2, MISSING)]
    assert update(rows((4, "bob", 7, 1), (2, "bob", 8, 9))) == [("bob", 1, 4, 1), ("bob", 2, 2, MISSING)]
    assert update(rows((5, "ann", 9, 12))) == [("ann", 1, 5, 12), ("ann", 2, 1, 11)]
