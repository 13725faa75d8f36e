"""Whole jobs: ``job(spark, data_dir, ...)`` reads the tables it needs by name
from ``data_dir`` and returns its result as a DataFrame."""
