"""Global row numbers and running totals without a single-partition window.

A window with no partition key moves every row to one task. Instead the
frame is range-partitioned and sorted, each row gets Spark's
``monotonically_increasing_id`` (partition index in the upper bits, position
within the partition in the lower 33 bits), the sorted frame is checkpointed
so the partitioning is fixed, and a tiny per-partition count table turns the
id into a 1-based global number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.session import checkpoint_root

_LOW_BITS = 33


def number_rows(spark: SparkSession, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must
    be a total order for the numbers to be deterministic)."""
    checkpoint_root(spark)
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", _LOW_BITS)
    counts = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this ordered pass is tiny.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    numbered = sorted_.join(F.broadcast(offsets), part == F.col("_part"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return numbered.withColumn(name, (F.col("_off") + low + 1).cast("long")).drop("_mid", "_part", "_off")


def running_total(spark: SparkSession, df: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each one in ``order``, which has no ties.

    Rows are sorted into ranges. Each range sums its own, and the totals of the
    ranges before it, one row per range, are added.
    """
    checkpoint_root(spark)
    ranged = df.orderBy(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_before"))
    own = F.sum(value).over(Window.partitionBy("_range").orderBy(order)) - F.col(value)
    return ranged.withColumn("_own", own).join(F.broadcast(before), "_range").withColumn(
        name, F.col("_own") + F.col("_before")).drop("_own", "_before", "_range")
