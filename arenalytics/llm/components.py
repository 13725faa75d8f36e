"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.documents import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, the smallest id that it reaches, for every id in the links ``x``, ``y``.

    Each id takes the smallest label around it and then that label's own, so
    chains shorten by half in each pass; labels only fall, so the passes end.
    """
    both = links.select(F.col("x").alias("id"), F.col("y").alias("next")).union(links.select("y", "x")).where("id <> next").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy("id").agg(F.least(F.col("id"), F.min("next")).alias("component")), "labels")
    while True:
        around = both.join(labels.select(F.col("id").alias("next"), F.col("component").alias("least")), "next").groupBy("id").agg(F.min("least").alias("least"))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "least").alias("now"))
        jumped = stored(nearer.join(labels.select(F.col("id").alias("now"), F.col("component").alias("beyond")), "now").select(
            "id", "old", F.least("now", "beyond").alias("component")), "labels")
        labels = jumped.select("id", "component")
        if jumped.where("component < old").isEmpty():
            return labels
