"""The document tables that the jobs of this subpackage read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.session import work_path


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the work folder and read them again. That cuts their lineage, and joins see their true size."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
