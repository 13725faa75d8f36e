"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree splits its vectors by their distance from a vantage point. By the
triangle inequality a branch can be passed over if its range of distances lies
further from the query's than the nearest vectors found so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.llm import documents

#: Vectors of a tree, queries that pass it together, and vectors of a leaf.
SHARD, BLOCK, LEAF = 8_192, 2_048, 128


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances between every query and every point."""
    return np.stack([np.sqrt(((points - query) ** 2).sum(1)) for query in queries]) if len(queries) else np.zeros((0, len(points)))


class Tree:
    """A vantage-point tree over the rows of ``points``; a node is a leaf's row numbers, or a vantage point and its two
    branches with their nearest and furthest distance from it."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.ids, self.points, self.leaf = ids, points, leaf
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rows[len(rows) // 2]]
        away = distances(vantage[None], self.points[rows])[0]
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, [(away[half[0]], away[half[-1]], self._grow(rows[half])) for half in halves]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest points of each query but its own id; infinite where there are fewer.

        ``relax`` multiplies the bound that lets a branch be passed over: one is
        exact, more passes over more branches and may miss a neighbour.
        """
        best = np.full((len(queries), k), np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                found = distances(queries[active], self.points[node])
                found[self.ids[node][None] == query_ids[active][:, None]] = np.inf
                ids = np.where(np.isinf(found), np.iinfo(np.int64).max, self.ids[node][None])
                far, near = np.hstack([best[0][active], found]), np.hstack([best[1][active], ids])
                order = np.lexsort((near, far), axis=1)[:, :k]
                best[0][active], best[1][active] = np.take_along_axis(far, order, 1), np.take_along_axis(near, order, 1)
                return
            vantage, branches = node
            away = distances(vantage[None], queries[active])[0]
            gaps = [np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in branches]
            inner = gaps[0] <= gaps[1]
            for first, chosen in ((0, inner), (1, ~inner)):
                for branch in (first, 1 - first):
                    bound = gaps[branch] * relax * (1 - 1e-9)
                    visit(branches[branch][2], active[chosen & (bound <= best[0][active, -1])])

        visit(self.root, np.arange(len(queries)))
        return best


def usable(vector: str) -> Column:
    """Whether a vector is there, of finite numbers only, and not zero."""
    number = F.col(vector)
    return (number.isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(number, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "vec_id", vector: str = "embedding",
            relax: float = 1.0, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """Return ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance, of each query's ``k`` nearest vectors.

    Every query meets the tree of every shard, in blocks; ties go to the smaller
    id. A row is no neighbour of a query with its id. Vectors that are null or
    zero or hold anything but finite numbers take no part, and vectors of
    different lengths are no neighbours. Fewer vectors give fewer rows, empty
    tables none. Repeated rows count once; of queries with one id, the vector
    that comes first in order is searched. ``relax`` above one trades recall for time.
    """
    points, asked = (rows.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("length"))
        for rows in (vectors, queries))
    asked = asked.groupBy("id", "length").agg(F.min("vector").alias("vector"))
    shards, blocks = (max(1, math.ceil(rows.count() / most)) for rows, most in ((points, shard), (asked, block)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.withColumn("shard", place(shards)).withColumn("block", spread(blocks))
    asked = asked.withColumn("block", place(blocks)).withColumn("shard", spread(shards))

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        if not own.num_rows or not queries.num_rows:
            return pa.table({name: pa.array([], t) for name, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        rows = lambda table: (table["id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1))
        query_ids, query_vectors = rows(queries)
        ids, points = rows(own)
        if len(np.unique(ids)) < len(ids):
            once = np.unique(np.column_stack([ids.view(np.float64), points]).view(np.int64), axis=0, return_index=True)[1]
            ids, points = ids[once], points[once]
        found, ids = Tree(ids, points).search(query_ids, query_vectors, k, relax)
        real = np.isfinite(found)
        return pa.table({"query_id": np.repeat(query_ids, k).reshape(-1, k)[real], "vec_id": ids[real], "score": found[real]})

    keys = ("length", "shard", "block")
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    vectors = documents.read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
