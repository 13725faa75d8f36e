"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("leaderboard_pages", "ranked_users", "language_stats", "solved_stats", "submissions",
          "problems", "tag_tiers", "contest_entries", "topics", "comments", "api_responses",
          "accepted_lists", "comment_replies", "submission_metrics")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x, digits)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits=9):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, digits=9):
    return sorted((tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, sql, data_dir, digits=9):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(duck(data_dir), sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {str(bad[:2])[:1500]}"
