"""JSON record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read JSON Lines (or, with ``multiline``, one JSON array per file).

    A schema is required: inference would sort the columns by name and guess
    types per file.
    """
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)
