"""Parquet tables laid out as ``<tables_dir>/<name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Projection and filters reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
