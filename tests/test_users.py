import glob
import math

import pyarrow.parquet as pq
import pytest
from arenalytics.sources import slices
from arenalytics.sources.tables import read_table
from tests.oracle import duck


def _strip(s):
    return None if s is None else s.strip()


def _users(data_dir):
    return duck(data_dir).execute(
        "SELECT global_rank, username, display_name, score, country, contests_attended, page, position "
        "FROM ranked_users").fetchall()


def _list(data_dir):
    def key(r):
        return tuple((v is None, v if v is not None else "") for v in (r[6], r[7], r[0], r[1]))
    return sorted(_users(data_dir), key=key)


@pytest.mark.parametrize("ranges,want", [([], [(3, 9)]), ([(0, 4), (6, 7)], [(4, 6), (7, 9)]), ([(0, 20)], []), ([(1, 3), (2, 5), (9, 12)], [(5, 9)])])
def test_slots_still_missing(ranges, want):
    assert slices.missing(ranges, 3, 9) == want
