"""Problems to try next: those most often solved together with the ones a user has solved."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.operators.submissions import is_accepted

#: Users whose solved problems are multiplied out at once.
BLOCK = 1000


def solved_problems(submissions: DataFrame) -> DataFrame:
    """One row per user and problem they solved; rows without a name or slug say nothing."""
    named = F.col("username").isNotNull() & F.col("title_slug").isNotNull()
    return submissions.where(is_accepted() & named).select("username", "title_slug").distinct()


def solved_together(solved: DataFrame) -> DataFrame:
    """``both``, the number of users who solved ``title_slug`` and ``other``; a problem with itself gives its solvers.

    Users grow with the data, problems only with the catalog. So each task adds
    its users up in a matrix of problem by problem, and no pair is ever written
    for a single user.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        sums = np.zeros((0, 0), np.int64)
        for batch in rows:
            for start in range(0, batch.num_rows, BLOCK):
                lists = batch.column("solved").slice(start, BLOCK)
                slugs = lists.flatten().dictionary_encode()
                columns = np.array([places.setdefault(s, len(places)) for s in slugs.dictionary.to_pylist()])
                users = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                has = np.zeros((len(lists), len(places)), np.float32)
                has[users, columns[slugs.indices.to_numpy()]] = 1
                sums = np.pad(sums, (0, len(places) - len(sums)))
                sums += (has.T @ has).astype(np.int64)
        names = pa.array(list(places), pa.string())
        for i, row in enumerate(sums):
            others = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(np.full(len(others), i))), names.take(pa.array(others)),
                                              pa.array(row[others])], ["title_slug", "other", "both"])

    per_user = solved.groupBy("username").agg(F.collect_list("title_slug").alias("solved")).select("solved")
    return (per_user.mapInArrow(count, "title_slug string, other string, both long")
            .groupBy("title_slug", "other").agg(F.sum("both").alias("both")))


def companions(together: DataFrame, solvers: DataFrame, count: int = 10) -> DataFrame:
    """Per problem the ``count`` others with the highest overlap: users who solved both, of those who solved either.

    Twenty decimals tell any two such fractions apart up to billions of users.
    """
    pairs = (together.where("title_slug <> other").join(solvers, "title_slug")
             .join(solvers.select(F.col("title_slug").alias("other"), F.col("solvers").alias("other_solvers")), "other"))
    either = F.col("solvers") + F.col("other_solvers") - F.col("both")
    pairs = pairs.withColumn("overlap", F.col("both").cast("decimal(10,0)") / either.cast("decimal(19,0)"))
    w = Window.partitionBy("title_slug").orderBy(F.col("overlap").desc(), "other")
    return pairs.withColumn("place", F.row_number().over(w)).where(F.col("place") <= count).select("title_slug", "other")


def next_problems(solved: DataFrame, together: DataFrame, limit: int = 10) -> DataFrame:
    """Per user up to ``limit`` unsolved problems that are companions of the most problems they solved.

    Ties go to the problem with more solvers, then to the smaller slug.
    """
    solvers = together.where("title_slug = other").select("title_slug", F.col("both").alias("solvers"))
    support = (solved.join(companions(together, solvers), "title_slug")
               .groupBy("username", F.col("other").alias("title_slug")).agg(F.count(F.lit(1)).alias("support")))
    unsolved = support.join(solved, ["username", "title_slug"], "left_anti").join(solvers, "title_slug")
    w = Window.partitionBy("username").orderBy(F.col("support").desc(), F.col("solvers").desc(), "title_slug")
    return (unsolved.withColumn("suggestion_rank", F.row_number().over(w)).where(F.col("suggestion_rank") <= limit)
            .select("username", "suggestion_rank", "title_slug", "support", "solvers"))


NEXT_PROBLEMS_SQL = """WITH
solved AS (SELECT DISTINCT username, title_slug FROM submissions
           WHERE status_display = 'Accepted' AND username IS NOT NULL AND title_slug IS NOT NULL),
n AS (SELECT title_slug, count(*) AS solvers FROM solved GROUP BY 1),
pairs AS (SELECT a.title_slug, b.title_slug AS other, count(*) AS n_both
          FROM solved a JOIN solved b ON a.username = b.username AND a.title_slug <> b.title_slug GROUP BY 1, 2),
companions AS (
  SELECT title_slug, other FROM pairs JOIN n USING (title_slug) JOIN n AS m ON m.title_slug = other
  QUALIFY row_number() OVER (PARTITION BY pairs.title_slug ORDER BY
    (n_both::HUGEINT * 1000000000000000000) // (n.solvers + m.solvers - n_both) DESC, other) <= 10),
support AS (SELECT username, other AS title_slug, count(*) AS support
            FROM solved JOIN companions USING (title_slug) GROUP BY 1, 2)
SELECT username, row_number() OVER (PARTITION BY username ORDER BY support DESC, solvers DESC, title_slug) AS suggestion_rank,
       title_slug, support, solvers
FROM support ANTI JOIN solved USING (username, title_slug) JOIN n USING (title_slug)
QUALIFY suggestion_rank <= 10"""
