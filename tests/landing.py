"""Land a table as several Parquet files, in a given row order, to drive a
file stream in the tests."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def land(table_path: str, landing_dir: str, order_by: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the table sorted by ``order_by`` as ``parts`` files; return the
    file paths without touching modification times (callers land them)."""
    table = pq.read_table(table_path)
    idx = pc.sort_indices(table, sort_keys=[(order_by, "descending" if reverse else "ascending")])
    table = table.take(idx)
    os.makedirs(landing_dir, exist_ok=True)
    staged = os.path.join(landing_dir, "..", os.path.basename(landing_dir) + "-staged")
    os.makedirs(staged, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def arrive(paths: list[str], landing_dir: str) -> None:
    """Move staged files into the landing folder one by one, oldest first."""
    for p in paths:
        target = os.path.join(landing_dir, os.path.basename(p))
        os.replace(p, target)
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.05)
