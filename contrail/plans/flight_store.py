"""A stored flight table, kept by flight month, that newly delivered on-time files are loaded into.

Each load stores only flights that the table lacks, under their own month
whatever file they came in, in a folder of its own; nothing that is stored is
written again. The load counts from the moment in which the log names its
files. A load that stops before leaves the table as it was, and its folder is
never read. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import add_flight_date
from contrail.plans.flights import dedupe_legs
from contrail.session import path_exists
from contrail.sources.repair import FLIGHT_COLUMNS

STORED = ("leg_id", "flight_month", "src_file", "line_no", *FLIGHT_COLUMNS)
SCHEMA = ("leg_id long, src_file string, line_no int, " + ", ".join(f"{c} {'double' if c in ('CANCELLED', 'DIVERTED') else 'string'}" for c in FLIGHT_COLUMNS)
          + ", load string, flight_month date")
LOG_SCHEMA = "src_file string, load string"


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """``src_file, load``: the files loaded so far."""
    path = f"{store.rstrip('/')}/loads"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def read_flights(spark: SparkSession, store: str) -> DataFrame:
    """The stored flights; a filter on ``flight_month`` reads the folders of those months only."""
    loads = [r.load for r in loaded_files(spark, store).select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], SCHEMA).select(*STORED)
    return spark.read.schema(SCHEMA).parquet(f"{store.rstrip('/')}/flights").where(F.col("load").isin(loads)).select(*STORED)


def load_flights(spark: SparkSession, store: str, legs: DataFrame) -> None:
    """Load the files of ``legs`` that aren't loaded yet.

    Rows equal in all 13 source columns, nulls included, are one flight. A
    stored one keeps its row; of a new one, the first in ``(src_file, line_no,
    leg_id)`` order is stored. Only months with new rows are compared.
    """
    new = legs.join(loaded_files(spark, store).select("src_file").distinct(), "src_file", "left_anti")
    files = new.select("src_file").distinct()
    if files.isEmpty():
        return
    month = F.trunc("FL_DATE_TS", "month").alias("flight_month")
    # Copies are of the same month, so the months are known without comparing flights.
    months = [r.flight_month for r in add_flight_date(new).select(month).distinct().collect()]
    rows = add_flight_date(dedupe_legs(new)).select("*", month).select(*STORED)
    same_months = F.col("flight_month").isin([m for m in months if m]) | (F.col("flight_month").isNull() & F.lit(None in months))
    stored = read_flights(spark, store).where(same_months).select(*[F.col(c).alias(f"_{c}") for c in FLIGHT_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FLIGHT_COLUMNS]
    load = uuid.uuid4().hex
    # Rebalancing gives each month few files, and a large one several.
    rows.join(stored, same, "left_anti").hint("rebalance", "flight_month").write.partitionBy("flight_month").parquet(
        f"{store.rstrip('/')}/flights/load={load}")
    files.select("src_file", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/loads")
