"""Quality of documents from their own text and from the company they keep.

A classifier gives each document the chance that it is good. Sites and their
sections then get the mean chance of their documents, shrunk towards the level
above by as much as the spread between them says: small ones far, large ones
hardly. A document's score joins its own evidence with that of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents, sampling
from arenalytics.session import work_path

#: Labelled documents that the classifier is fitted on.
SAMPLE = 20_000

#: From this score on a document is kept.
KEEP = 0.5

_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
_CAPITALS, _DIGITS, _SPACES = bytes(range(65, 91)), bytes(range(48, 58)), b" \t\n\v\f\r"


def features(text: bytes) -> list[float]:
    """What tells prose from junk: shares of letters, capitals, digits and signs, length and variety of words and lines."""
    n = len(text) or 1
    words = text.split()
    n_words = len(words) or 1
    without = lambda drop: (len(text) - len(text.translate(None, drop))) / n
    letters, digits, spaces = without(_LETTERS), without(_DIGITS), without(_SPACES)
    lines = text.split(b"\n")
    return [letters, without(_CAPITALS), digits, 1 - letters - digits - spaces, spaces, np.log1p(len(words)), len(text) / n_words / 10,
            len(set(words)) / n_words, len(set(lines)) / len(lines), float(not words)]


def _terms(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, rows**2, np.ones((len(rows), 1))])


def fit_logistic(rows: np.ndarray, good: np.ndarray, penalty: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on the features and their squares, by Newton's method."""
    terms, weights = _terms(rows), np.zeros(2 * rows.shape[1] + 1)
    for _ in range(steps):
        chances = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        curve = (terms * (chances * (1 - chances))[:, None]).T @ terms + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, terms.T @ (good - chances) - penalty * weights)
    return weights


def fit(docs: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "quality", key: str = "doc_id",
        sample: int = SAMPLE) -> np.ndarray:
    """Learn from at most ``sample`` labelled documents; without labels of both kinds every chance is one half."""
    chosen = sampling.bounded(labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), (F.col(label) == 1).cast("double").alias("good")), "key", sample)

    def describe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, "text"):
            found = [features(t) for t in batches.raw_texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(found, pa.list_(pa.float64()))], ["good", "features"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("good", "text").mapInArrow(
        describe, "good double, features array<double>").toPandas()
    if rows["good"].nunique() < 2:
        return np.zeros(2 * len(features(b"")) + 1)
    return fit_logistic(np.stack(rows["features"].to_numpy()), rows["good"].to_numpy())


def text_chances(docs: DataFrame, weights: np.ndarray, text: str) -> DataFrame:
    """Replace ``text`` by ``chance``, that of being good, away from zero and one."""

    def judge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.pieces(rows, text):
            terms = _terms(np.array([features(t) for t in batches.raw_texts(part.column(text))]))
            chances = np.clip(1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30))), 1e-4, 1 - 1e-4)
            kept = [name for name in part.schema.names if name != text]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), pa.array(chances)], [*kept, "chance"])

    return docs.mapInArrow(judge, docs.drop(text).schema.add("chance", "double"))


def shrinkage(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior of a group is worth: the variance within groups over that between them.

    ``groups`` has ``n``, ``total`` and ``squares`` of the chances in each group.
    """
    mean = F.col("total") / F.col("n")
    within, between, n, held, most = groups.agg(
        F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - prior) ** 2), F.sum("n"), F.count("*"), F.sum(F.col("n") * F.col("n"))).first()
    if not n or n <= held or not within:
        return 1.0
    noise = within / (n - held)
    spread = (between - held * noise) / n
    return float(min(1e6, noise / spread)) if spread > noise / 1e6 else 1e6


def score(docs: DataFrame, weights: np.ndarray, *, doc_id: str = "doc_id", text: str = "text", site: str = "source", section: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``site_score``, ``section_score`` and ``score`` for every row.

    ``section`` is a part of a site, such as the start of a path. Null sites and
    sections are a group like any other. A null text counts as empty. Repeated
    rows are scored alike. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_path(spark, "text-chances")
    text_chances(docs.select(F.col(doc_id).alias("doc_id"), F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"),
                             F.col(text).alias("text")), weights, "text").write.parquet(path)
    rows = spark.read.parquet(path)
    sums = (F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("chance").alias("total"), F.sum(F.col("chance") ** 2).alias("squares"))
    sites = sections.groupBy("site").agg(*sums)
    n, total = sites.agg(F.sum("n"), F.sum("total")).first()
    overall = F.lit(total / n if n else 0.5)
    worth = shrinkage(sites, overall)
    known = sites.select(F.col("site").alias("of"), ((F.col("total") + worth * overall) / (F.col("n") + worth)).alias("site_score"))
    within = sections.join(known, F.col("site").eqNullSafe(F.col("of")))
    worth = shrinkage(within, F.col("site_score"))
    levels = within.select(F.col("site").alias("of"), F.col("section").alias("part"), "site_score",
                           ((F.col("total") + worth * F.col("site_score")) / (F.col("n") + worth)).alias("section_score"))
    odds = lambda chance: F.log(chance / (1 - chance))
    joint = odds(F.col("chance")) + odds(F.col("section_score")) - odds(overall)
    return rows.join(levels, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part"))).select(
        "doc_id", F.col("chance").alias("text_score"), "site_score", "section_score", (1 / (1 + F.exp(-joint))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and say whether to keep it; labels of fold 2 of 4 are held out of learning."""
    docs = documents.read(spark, data_dir)
    held_out = documents.fold("doc_id", 4) == 2
    weights = fit(docs, documents.read(spark, data_dir, "labels").where(~held_out))
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), "text_score", "site_score", "section_score", "score",
                                       (F.col("score") >= KEEP).alias("keep"))
