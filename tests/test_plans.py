"""Physical plans: no Python evaluation or pair-producing joins, and pruned scans."""

import os
import re

import pytest

from contrail.plans.catalog import JOBS
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def explain(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_two_column_filter_reads_three_columns_of_a_split_table(spark, data_root, tmp_path):
    # A table stored as many files, as at scale: read as it is, with pruning at the scan.
    legs = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    legs.repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(str(tmp_path / "flight_legs.parquet"))
    plan = explain(spark, JOBS["flight_hub_filter"](spark, str(tmp_path)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["leg_id:bigint,ORIGIN:string,DEST:string"]
    assert "InMemoryRelation" not in plan


def test_a_replaced_table_is_read_anew(spark, data_root, tmp_path):
    legs = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    for rows in (50, 20):
        legs.limit(rows).write.mode("overwrite").parquet(str(tmp_path / "flight_legs.parquet"))
        assert JOBS["clock_padding"](spark, str(tmp_path)).count() == rows
