import json
import math

import pytest

from arenalytics.operators import catalog as C
from arenalytics.operators import contests as K
from arenalytics.operators import discussion as D
from arenalytics.plans import community as P
from tests.oracle import assert_same, duck

CASES = [
    ("contest_ranking", K.CONTEST_RANKING_SQL),
    ("contest_rating_trend", K.CONTEST_RATING_TREND_SQL),
    ("country_contest_ratings", K.COUNTRY_CONTEST_RATINGS_SQL),
    ("contest_participation_summary", K.CONTEST_PARTICIPATION_SUMMARY_SQL),
    ("catalog_counts", C.CATALOG_COUNTS_SQL),
    ("filter_problems", C.FILTER_PROBLEMS_ARRAY_HASH_TABLE_MEDIUM_SQL),
    ("page_problems", C.PAGE_PROBLEMS_SKIP20_LIMIT20_SQL),
    ("problem_details", C.PROBLEM_DETAILS_SQL),
    ("discussion_topics", D.DISCUSSION_TOPICS_SQL),
    ("trending_topics", D.TRENDING_TOPICS_FIRST20_SQL),
    ("topic_comments", D.TOPIC_COMMENTS_FIRST_PAGE_SQL),
    ("topic_engagement", D.TOPIC_ENGAGEMENT_SQL),
    ("author_engagement", D.AUTHOR_ENGAGEMENT_SQL),
]
OPTIONS = {"filter_problems": {"tags": "array hash-table", "difficulty": "MEDIUM"},
           "page_problems": {"limit": 20, "skip": 20}, "trending_topics": {"first": 0}}


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_community_matches_sql(spark, data_root, name, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(getattr(P, name)(spark, data_dir, **OPTIONS.get(name, {})), sql, data_dir)


def _families(rows):
    """Union-find over the catalog, as a brute-force check."""
    ids = {slug: qid for qid, slug, _ in rows}
    parent = {qid: qid for qid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for qid, _, text in rows:
        try:
            items = json.loads(text) if text else []
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for it in items:
            other = ids.get(it.get("titleSlug")) if isinstance(it, dict) else None
            if other is not None and other != qid:
                a, b = find(qid), find(other)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for qid in parent:
        groups.setdefault(find(qid), []).append(qid)
    out = {}
    for members in groups.values():
        for q in members:
            out[q] = (min(members), len(members))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_similar_problem_groups_brute_force(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    rows = duck(data_dir).execute(
        "SELECT question_id, title_slug, similar_questions FROM problems").fetchall()
    want = _families(rows)
    got = {r.question_id: (r.group_id, r.group_size)
           for r in P.similar_problem_groups(spark, data_dir).collect()}
    assert got == want


def test_similar_groups_chain(spark):
    # Made-up catalog: a chain 3-2-1 through one-way links, a self link, an unknown slug.
    rows = [(3, "c", '[{"titleSlug": "b"}]'), (2, "b", '[{"titleSlug": "a"}]'),
            (1, "a", '[{"titleSlug": "a"}, {"titleSlug": "zz"}]'), (9, "i", "not json"), (8, "h", None)]
    df = spark.createDataFrame(rows, "question_id long, title_slug string, similar_questions string")
    got = {r.question_id: (r.group_id, r.group_size) for r in C.similar_problem_groups(spark, df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 9: (9, 1), 8: (8, 1)}


def test_rating_percentiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {}
    for r in P.country_contest_ratings(spark, data_dir).collect():
        exact[r.country] = r.participants
    con = duck(data_dir)
    ratings = {}
    for country, rating in con.execute(f"""WITH {K._PC_CTE} SELECT country, rating FROM pc""").fetchall():
        ratings.setdefault(country, []).append(rating)
    for r in P.approx_rating_percentiles(spark, data_dir).collect():
        vals = sorted(ratings[r.country])
        n = len(vals)
        assert r.participants == n == exact[r.country]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.country, q, v)
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol


def test_trending_first_validation(spark, data_root):
    with pytest.raises(ValueError):
        P.trending_topics(spark, f"{data_root}/sf0.01", first=-1)
    with pytest.raises(ValueError):
        P.trending_topics(spark, f"{data_root}/sf0.01", first="3")
