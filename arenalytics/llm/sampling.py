"""Bounded samples of labelled rows, for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of ``key`` and so the same ones in every run.

    Only the keys are ordered; what the rows carry stays where it is.
    """
    place = F.xxhash64(F.col(key))
    last = rows.select(place.alias("place")).orderBy("place").limit(size).agg(F.max("place")).first()[0]
    return rows.where(place <= F.lit(last)) if last is not None else rows.where(F.lit(False))
