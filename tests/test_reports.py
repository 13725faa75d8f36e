import pytest
from arenalytics.operators import user_sets as S
from arenalytics.sources.tables import read_table
from tests.oracle import assert_same


def test_user_sets_of_two_runs_unite(spark, data_root):
    data_dir = f"{data_root}/odd"
    stats, users = (read_table(spark, data_dir, name) for name in ("language_stats", "ranked_users"))
    first, second = (stats.where(f"length(username) % 3 {sign} 0") for sign in ("=", "<>"))
    numbers = S.number_users(spark, first)
    more = S.number_users(spark, stats, numbers)
    assert more.select("number").distinct().count() == more.count() == more.agg({"number": "max"}).first()[0]
    early = S.language_user_sets(first, users, numbers)
    merged = S.merge_user_sets(early, S.language_user_sets(second, users, more), early)
    assert_same(S.language_reach(merged), S.LANGUAGE_REACH_SQL, data_dir)
