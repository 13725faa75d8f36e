"""Histories and worklists over small, made-up responses."""

import datetime as dt
import json

import pytest

from arenalytics.operators import discussion as D
from arenalytics.operators import landed as L
from arenalytics.plans import community, landed
from tests import landed_expected as ref
from tests.oracle import assert_same, duck

RESPONSES = "response_id long, family string, req_key string, fetched_at timestamp, http_status int, body string"


def _at(hour):
    return dt.datetime(2025, 5, 1, hour)


def _landed(spark, *rows):
    """Rows of (family, key, payload); later rows are fetched later. Text is landed as it is."""
    return spark.createDataFrame(
        [(i, family, key, _at(i), 200, payload if payload is None or isinstance(payload, str) else json.dumps(payload))
         for i, (family, key, payload) in enumerate(rows)], RESPONSES)


def test_landing_writes_typed_tables_and_quarantine(spark, scratch):
    rows = _landed(spark, ("solved", "ann", '{"solvedProblem": 1, "solvedProblem": 2, "acSubmissionNum": []}'),
                   ("solved", "bob", None), ("languages", "ann", "{"), ("profile", "ann", {"errors": [{"message": "busy"}]}),
                   ("other", "x", {}))
    got = {r.response_id: r.status for r in L.response_landing(rows, f"{scratch}/out").collect()}
    assert got == {0: "ok", 1: "failed", 2: "malformed", 3: "error", 4: "ok"}
    solved = spark.read.parquet(f"{scratch}/out/typed/solved").collect()
    assert [(r.req_key, r.doc.solvedProblem) for r in solved] == [("ann", 2)]
    assert spark.read.parquet(f"{scratch}/out/typed/profile").count() == 0
    held = spark.read.parquet(f"{scratch}/out/quarantine").orderBy("response_id")
    assert [(r.req_key, r.status, r.error_message, r.body) for r in held.collect()] == [
        ("bob", "failed", None, None), ("ann", "malformed", None, "{"), ("ann", "error", "busy", '{"errors": [{"message": "busy"}]}')]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_comment_threads_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_same(community.comment_thread_depth(spark, data_dir), D.COMMENT_THREAD_DEPTH_SQL, data_dir)


def test_comment_threads_leave_out_circles_and_orphans(spark):
    comments = spark.createDataFrame([(1, 10), (2, 20)], "comment_id long, topic_id long")
    chain = [(100, 1)] + [(100 + i, 99 + i) for i in range(1, 9)]
    replies = spark.createDataFrame(chain + [(200, 1), (300, 301), (301, 300), (302, 300), (400, 999), (401, 400)],
                                    "reply_id long, parent_id long")
    got = sorted(tuple(r) for r in D.comment_thread_depth(spark, comments, replies).collect())
    assert got == [(10, 1, 10, 9, 2, 10 / 9), (20, 1, 0, 0, 0, None)]


def test_solved_count_versions_of_all_users(spark, data_root):
    rows = duck(f"{data_root}/odd").execute("SELECT response_id, family, req_key, fetched_at, body FROM api_responses ORDER BY fetched_at, response_id").fetchall()
    counts, want = {r[0]: r[2:] for r in ref.solved(rows)}, {}
    for rid, family, user, at, body in rows:
        if family == "solved" and ref.parse(body)[0] == "ok":
            versions = want.setdefault(user, [])
            if not versions or versions[-1][0] != counts[rid]:
                versions.append([counts[rid], 0])
            versions[-1][1] += 1
    got = landed.solved_stats_history(spark, f"{data_root}/odd").collect()
    assert sorted((r.username, r.version, tuple(r)[2:8], r.responses) for r in got) == sorted(
        (user, i, own, n) for user, versions in want.items() for i, (own, n) in enumerate(versions, 1))


def test_inventory_job_writes_what_the_typed_tables_leave_out(spark, data_root, scratch):
    found = landed.response_field_inventory(spark, f"{data_root}/odd", f"{scratch}/report")
    left_out = spark.read.option("header", True).csv(f"{scratch}/report")
    assert left_out.columns == found.columns
    assert 0 < left_out.count() < found.count()
