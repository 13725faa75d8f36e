"""Spare rows a shuffle when only few of them can find a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots into which hashes fall; the broadcast table never has more rows.
SLOTS = 1 << 21


def split_by_slot(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose hash ``key`` may be among ``wanted_key``, and those where it can't be.

    What is broadcast is the set of slots that the wanted hashes fall into, whose
    size is bounded. The more slots are taken, the more rows count as likely.
    """
    slots = F.broadcast(wanted.select(F.pmod(wanted_key, F.lit(SLOTS)).alias("_slot")).distinct())
    with_slot = rows.withColumn("_slot", F.coalesce(F.pmod(key, F.lit(SLOTS)), F.lit(-1)))
    return with_slot.join(slots, "_slot", "left_semi").drop("_slot"), with_slot.join(slots, "_slot", "left_anti").drop("_slot")
