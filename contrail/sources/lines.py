"""Text files as numbered lines, read in splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import work_path


def numbered_lines(spark: SparkSession, paths, line: Column | None = None) -> DataFrame:
    """``path, file_name, line_no, line`` of all lines that aren't empty, counted from 1 in each file.

    Large files are read by several tasks. A line's number needs the number of
    lines in the splits before its own, so the lines are stored once, and then
    counted by split. ``line`` may change the text (column ``value``) before that;
    lines that it makes empty or null are left out.
    """
    texts = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), (F.col("value") if line is None else line).alias("line")).where("line <> ''")
    stored = work_path(spark, "lines")
    texts.withColumn("place", F.monotonically_increasing_id()).write.parquet(stored)
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("path", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "start"]).select("path", "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
