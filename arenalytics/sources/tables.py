"""Stored Parquet tables, one file or folder per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Catalyst prunes the columns and pushes filters of the calling job into the
    Parquet scan, so the reader never selects columns itself.
    """
    return spark.read.parquet(table_path(data_dir, name))


def store_by_user(df: DataFrame, path: str, user: str = "username", row_group_bytes: int = 32 << 20) -> None:
    """Store a table so that looking up one user passes over most of it.

    Rows lie in the order of ``user``, so the bounds of a row group tell whether
    a name can be in it, and a Bloom filter rules out most groups that the
    bounds don't. A user with very many rows gets several files.
    """
    (df.repartitionByRange(F.col(user), F.xxhash64(*df.columns)).sortWithinPartitions(user).write.mode("overwrite")
     .option(f"parquet.bloom.filter.enabled#{user}", True).option("parquet.block.size", row_group_bytes).parquet(path))


def store_in_buckets(df: DataFrame, table: str, buckets: int, key: str = "username") -> None:
    """Store a catalog table in so many buckets of ``key``. Tables with equal buckets join on it without a shuffle."""
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no rows were ever written.
    Any other trouble, such as a damaged file, is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
