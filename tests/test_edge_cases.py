"""Edge cases on small rows made up for the tests (usernames, bodies and
pages are invented)."""

import datetime as dt
import json

import pytest

from arenalytics.operators import activity as A
from arenalytics.operators import catalog as C
from arenalytics.operators import contests as K
from arenalytics.operators import discussion as D
from arenalytics.operators import landed as L
from arenalytics.operators import users as U

RESP = "response_id long, family string, req_key string, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2025, 1, 1)


def _resp(spark, rows):
    return spark.createDataFrame([(i, f, k, T0, 200, b) for i, (f, k, b) in enumerate(rows)], RESP)


def _dc(d, c):
    return {"difficulty": d, "count": c, "submissions": c + 1}


def test_attempted_versus_accepted_and_failed_lookups(spark):
    solved = {"totalSubmissionNum": [_dc("All", 10), _dc("Easy", 10), _dc("Medium", 0), _dc("Hard", 0)],
              "acSubmissionNum": [_dc("All", 7), _dc("Easy", 7), _dc("Medium", 0), _dc("Hard", 0)]}
    err = {"data": {"matchedUser": None}, "errors": [{"message": "user not found"}]}
    df = _resp(spark, [("solved", "u1", json.dumps(solved)), ("solved", "u2", None),
                       ("solved", "u3", json.dumps(err)), ("solved", "u4", '{"totalSubmissionNum": [')])
    got = {r.username: tuple(r)[2:] for r in L.flatten_solved_stats(df).collect()}
    assert got["u1"] == (10, 0, 0, 7, 0, 0)
    assert got["u2"] == got["u3"] == got["u4"] == (0, 0, 0, 0, 0, 0)
    prof = {"data": {"matchedUser": {"submitStats": solved}}}
    s = L.solved_summary(_resp(spark, [("profile", "u1", json.dumps(prof))])).first()
    assert (s.solvedProblem, s.easySolved) == (7, 7)


def test_shuffled_short_and_repeated_labels(spark):
    body = {"totalSubmissionNum": [_dc("Hard", 3), _dc("Easy", 5), _dc("Easy", 9)], "acSubmissionNum": []}
    r = L.flatten_solved_stats(_resp(spark, [("solved", "u", json.dumps(body))])).first()
    assert (r.easy, r.medium, r.hard) == (5, 0, 3)
    prof = {"data": {"matchedUser": {"submitStats": {"acSubmissionNum": [_dc("All", 4)]}}}}
    s = L.solved_summary(_resp(spark, [("profile", "u", json.dumps(prof))])).first()
    assert s.solvedProblem == 4 and s.easySolved is None and s.hardSolved is None


def test_language_rows_null_user_and_unknown_name(spark):
    bodies = [("languages", "a", json.dumps({"matchedUser": None})),
              ("languages", "b", json.dumps({"matchedUser": {"languageProblemCount": [
                  {"problemsSolved": 3}, {"languageName": "Rust", "problemsSolved": None}]}})),
              ("languages", "c", None)]
    got = [(r.username, r.languagename, r.problemssolved)
           for r in L.flatten_language_stats(_resp(spark, bodies)).orderBy("item_index").collect()]
    assert got == [("b", "Unknown", 3), ("b", "Rust", 0)]


def test_header_rows_dropped_and_counts_cast(spark):
    df = spark.createDataFrame([("x", "C++", "3"), ("username", "languageName", "problemsSolved"),
                                ("x", "C++", "3"), ("y", "Go", " 12 "), ("z", "Go", "1.5")],
                               "username string, languagename string, problemssolved string")
    got = sorted(tuple(r) for r in U.merge_batches(df).collect())
    assert got == [("x", "C++", 3), ("x", "C++", 3), ("y", "Go", 12), ("z", "Go", None)]


def test_similar_questions_that_are_no_list_link_nothing(spark):
    # Made-up problems: the first links by a list, the third has a bare object.
    item = '{"title": "B", "titleSlug": "b", "difficulty": "Easy"}'
    problems = spark.createDataFrame([(1, "a", f" [{item}]"), (2, "b", None), (3, "c", item)],
                                     "question_id long, title_slug string, similar_questions string")
    got = {r.question_id: (r.group_id, r.group_size) for r in C.similar_problem_groups(spark, problems).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1)}


SUBS = ("submission_id long, username string, title string, title_slug string, status_display string, "
        "lang string, submitted_epoch string, is_accepted string, landed_at timestamp")


def _subs(spark, rows):
    return spark.createDataFrame([(i, u, s, s, st, "py", str(e), None, T0) for i, (u, s, st, e) in enumerate(rows)],
                                 SUBS)


def test_utc_day_edges_and_streaks(spark):
    day = 86400
    base = 1735689600  # 2025-01-01 00:00:00 UTC
    rows = [("u", "p", "Wrong Answer", base - 1), ("u", "p", "Accepted", base),
            ("u", "p", "Accepted", base + day), ("u", "p", "Accepted", base + 2 * day),
            ("u", "p", "Accepted", base + 4 * day), ("u", "p", "Accepted", "x1")]
    s = _subs(spark, rows)
    days = sorted((r.day, r.submissions) for r in A.daily_submission_counts(s).collect())
    assert days[0] == (dt.date(2024, 12, 31), 1) and days[1] == (dt.date(2025, 1, 1), 1)
    y = A.year_calendar(s, 2025).first()
    assert (y.active_years, y.total_active_days, y.streak) == ([2024, 2025], 4, 3)
    st = A.activity_streaks(s).first()
    assert (st.longest_streak, st.streak_start) == (4, dt.date(2024, 12, 31))
    with pytest.raises(ValueError):
        A.year_calendar(s, "x")


def test_consecutive_accepts_collapse_across_midnight(spark):
    base = 1735689600
    rows = [("u", "A", "Accepted", base - 60), ("u", "A", "Accepted", base + 60),  # A, A around midnight
            ("u", "B", "Accepted", base + 120), ("u", "A", "Accepted", base + 180),
            ("u", "A", "Wrong Answer", base + 240)]
    got = [r.title_slug for r in A.recent_accepted(_subs(spark, rows)).orderBy("recent_rank").collect()]
    assert got == ["A", "B", "A"]


def test_page_and_trending_defaults(spark, data_root):
    problems = spark.read.parquet(f"{data_root}/sf0.01/problems.parquet")
    assert C.page_problems(problems, skip=5).count() == 1
    page = C.page_problems(problems).collect()
    assert len(page) == 20 and page[0].row_num == 1 and page[0].totalQuestions == problems.count()
    assert C.page_problems(problems, skip=10_000).count() == 0
    topics = spark.read.parquet(f"{data_root}/sf0.01/topics.parquet")
    n_trending = topics.where("trend_position IS NOT NULL").count()
    assert D.trending_topics(topics, 0).count() == min(20, n_trending)
    with pytest.raises(ValueError):
        D.trending_topics(topics, None)


def test_equal_ratings_share_rank(spark):
    e = spark.createDataFrame([("a", "1", True, 1600.0), ("b", "1", True, 1600.0), ("c", "1", True, 1500.0),
                               ("d", None, True, 1700.0), ("e", "2", False, 1800.0)],
                              "username string, contest_start string, attended boolean, rating double")
    got = {r.username: (r.rating, r.global_ranking, r.total_participants) for r in K.contest_ranking(e).collect()}
    assert got == {"a": (1600.0, 1, 3), "b": (1600.0, 1, 3), "c": (1500.0, 3, 3), "d": (None, None, 3)}


def test_unranked_contest_user(spark):
    body = {"data": {"userContestRanking": None, "userContestRankingHistory": [
        {"attended": False, "rating": 1500, "ranking": 0}]}}
    df = _resp(spark, [("contest", "u", json.dumps(body))])
    s = L.contest_summary(df).first()
    assert s.contestRating is None and s.contestParticipation == [] and s.participation_count == 0
    assert L.contest_history(df).count() == 1


def test_result_does_not_depend_on_partitions(spark, data_root):
    d = f"{data_root}/odd"
    subs = spark.read.parquet(f"{d}/submissions.parquet")
    probs = spark.read.parquet(f"{d}/problems.parquet")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(tuple(r) for r in A.question_progress(subs, probs).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = sorted(tuple(r) for r in A.question_progress(subs.repartition(7), probs).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


def test_read_payloads_splits_errors(spark, scratch):
    from arenalytics.sources.responses import read_payloads
    df = _resp(spark, [("languages", "a", json.dumps({"matchedUser": {"languageProblemCount": []}})),
                       ("languages", "b", json.dumps({"errors": [{"message": "rate limited"}]})),
                       ("languages", "c", None), ("solved", "d", "{}")])
    df.write.parquet(f"{scratch}/landed")
    data, errors = read_payloads(spark, f"{scratch}/landed", "languages")
    assert [r.req_key for r in data.collect()] == ["a"]
    got = sorted((r.req_key, r.status, r.error_message) for r in errors.collect())
    assert got == [("b", "error", "rate limited"), ("c", "failed", None)]


def test_year_calendar_with_badges(spark):
    base = 1735689600
    s = _subs(spark, [("u", "p", "Accepted", base), ("v", "p", "Accepted", base)])
    badges = spark.createDataFrame([("u", "Daily Badge 2", dt.date(2025, 3, 1)), ("u", "Daily Badge 1", dt.date(2025, 2, 1)),
                                    ("u", "Old", dt.date(2024, 1, 1))], "username string, badge string, awarded_on date")
    got = {r.username: r.badges for r in A.year_calendar(s, 2025, badges).collect()}
    assert got == {"u": ["Daily Badge 1", "Daily Badge 2"], "v": []}


def test_full_profiles_with_separate_totals(spark, data_root):
    d = f"{data_root}/sf0.01"
    resp = spark.read.parquet(f"{d}/api_responses.parquet")
    totals = C.catalog_counts(spark.read.parquet(f"{d}/problems.parquet"))
    want = {r.difficulty: r["count"] for r in totals.collect()}
    rows = L.full_profiles(resp, totals).collect()
    assert rows and all(r.totalQuestions == want["All"] and r.totalEasy == want["Easy"] for r in rows)
