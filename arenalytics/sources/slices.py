"""Tables that grow slice by slice and know which slots they have.

A slice is a range of slots in a numbered list. What a table holds is recorded
beside its files, in a folder that readers of the table pass over; replacing
the table also clears the record.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.sources.tables import read_if_written

RECORD = "_slices"


def appended(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """The ranges of slots that the table at ``path`` has: first slot, and the one after the last. One row per run."""
    record = read_if_written(spark, f"{path}/{RECORD}")
    return [] if record is None else sorted((row.first, row.end) for row in record.select("first", "end").collect())


def missing(ranges: Iterable[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """What lies between ``start`` and ``end`` and in none of the sorted ranges."""
    found = []
    for first, last in [*ranges, (end, end)]:
        if start < min(first, end):
            found.append((start, min(first, end)))
        start = max(start, last)
    return found


def append_slots(rows: DataFrame, columns: Iterable[str], path: str, start: int, end: int) -> None:
    """Append the rows of slots ``start`` .. ``end - 1`` that the table at ``path`` doesn't have yet, with ``columns`` only.

    Slots are recorded once their rows are stored. A run that is cut short
    before that writes nothing that readers see, unless it is stopped between
    the two steps.
    """
    spark = rows.sparkSession
    new = missing(appended(spark, path), start, end)
    if not new:
        return
    wanted = reduce(lambda a, b: a | b, [F.col("slot").between(first, last - 1) for first, last in new])
    rows.where(wanted).select(*columns).write.mode("append").parquet(path)
    spark.createDataFrame(new, "first long, end long").coalesce(1).write.mode("append").parquet(f"{path}/{RECORD}")
