"""CSV exports: all-text, positional and inferred scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.text import MISSING_TEXTS, null_tokens_to_null

_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false", "mode": "PERMISSIVE"}


def csv_string_scan(spark: SparkSession, paths, tokens=MISSING_TEXTS) -> DataFrame:
    """Read headered CSV files with every column as text.

    Each path is read on its own so that files with different headers never
    misalign; the results are appended by column name (missing columns are
    null). Missing-value markers become null. ``src_file`` records the file.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for p in paths:
        df = spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(p)
        df = df.select(
            *[null_tokens_to_null(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns],
            F.col("_metadata.file_name").alias("src_file"),
        )
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def csv_positional_scan(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read CSV files, ignore the header and name columns by position."""
    return spark.read.options(**_READ_OPTIONS).option("enforceSchema", "true").schema(schema).csv(paths)


def csv_inferred_scan(spark: SparkSession, paths, required=("station", "valid")) -> DataFrame:
    """Read CSV files with inferred types; fail when a required column is absent."""
    df = spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(paths)
    lower = {c.lower() for c in df.columns}
    missing = [r for r in required if r.lower() not in lower]
    if missing:
        raise ValueError(f"missing required column(s) {missing} in {paths}")
    return df
