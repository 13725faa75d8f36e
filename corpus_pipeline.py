"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage works on all that the one before it kept. Its result is written as
Parquet and read again, so that a lost executor never sets back an earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.llm import contamination, documents, languages, passages, similarity, tokens
from arenalytics.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told: those with a letter. Without any labelled document all of these stay."""
    model = languages.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return languages.identify(docs, model).where(F.col("lang_pred") != languages.UNDETERMINED).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; a document that has no word left after that goes.

    A column ``n_chars`` follows the text.
    """
    found = passages.drop_repeats(docs)
    touched = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(touched, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found.where(~touched | (passages.words_in(F.col("text")) > 0)).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and every row without an id.

    Of several rows with one id, the first in order of their values stays.
    """
    others = similarity.near_copies(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = documents.stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(*docs.columns))
    one_of_each = kept.join(repeated, "doc_id", "left_semi").withColumn("_place", place).where("_place = 1").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one_of_each)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that benchmark items don't contaminate."""
    found = contamination.find(docs, documents.read(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document's token ids."""
    return tokens.encode(docs, tokens.default_ranks())


STAGES = [
    ("language", known_language),
    ("passages", without_repeats),
    ("copies", without_copies),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; return the token ids of each document that is kept."""
    docs = documents.read(spark, data_dir)
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
