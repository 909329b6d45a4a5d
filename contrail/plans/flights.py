"""On-time flight records: cleaning, parsing, dedupe, validation and reports.

Input is ``flight_legs``: one row per line of a monthly on-time export with
the 13 source columns kept as text (``CANCELLED``/``DIVERTED`` as double),
plus ``leg_id``, ``src_file`` and ``line_no``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import DEFAULT_HUBS
from contrail.functions import (
    add_clock_minutes,
    add_flight_date,
    clean_code,
    compose_event_time,
    pad_clocks,
)
from contrail.operators.ordering import keep_first
from contrail.sources import read_table
from contrail.sources.repair import FLIGHT_COLUMNS, repair_flight_files
from contrail.sources.sinks import write_table

CLOCK_COLUMNS = ("CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF", "CRS_ARR_TIME", "ARR_TIME", "WHEELS_ON")
CLOCK_MINUTES = {
    "CRS_DEP_TIME": "crs_dep_min",
    "DEP_TIME": "dep_min",
    "WHEELS_OFF": "wheels_off_min",
    "CRS_ARR_TIME": "crs_arr_min",
    "ARR_TIME": "arr_min",
    "WHEELS_ON": "wheels_on_min",
}


def load_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_legs")


# ---------------------------------------------------------------- derivations

def with_flight_date(df: DataFrame) -> DataFrame:
    """Add ``FL_DATE_TS``, ``YEAR`` and ``MONTH`` from the raw ``FL_DATE``."""
    return (
        add_flight_date(df)
        .withColumn("YEAR", F.year("FL_DATE_TS").cast("int"))
        .withColumn("MONTH", F.month("FL_DATE_TS").cast("int"))
    )


def with_delays(df: DataFrame) -> DataFrame:
    """Add ``dep_delay`` and ``arr_delay`` in minutes, wrapped into -720..719.

    A 23:50 schedule left at 00:10 is +20. Null when either clock is null,
    so cancelled legs have no delay.
    """
    def wrap(actual, sched):
        return (F.pmod(F.col(actual) - F.col(sched) + 720, 1440) - 720).cast("int")

    tmp = {"DEP_TIME": "_dep_m", "CRS_DEP_TIME": "_crs_dep_m", "ARR_TIME": "_arr_m", "CRS_ARR_TIME": "_crs_arr_m"}
    return (
        add_clock_minutes(df, tmp)
        .withColumn("dep_delay", wrap("_dep_m", "_crs_dep_m"))
        .withColumn("arr_delay", wrap("_arr_m", "_crs_arr_m"))
        .drop(*tmp.values())
    )


def with_event_times(df: DataFrame) -> DataFrame:
    """Add ``DEP_ROUND`` and ``ARR_ROUND``: flight day plus clock time, to the quarter hour.

    The base day is ``FL_DATE_TS``, else day 1 of ``YEAR``/``MONTH``. Both
    times use the departure day, so a flight landing after midnight gets an
    arrival time early on its departure day; ``2400`` is the start of the day.
    """
    base = F.coalesce(F.col("FL_DATE_TS"), F.try_make_timestamp_ntz(F.col("YEAR"), F.col("MONTH"), F.lit(1),
                                                                     F.lit(0), F.lit(0), F.lit(0)))
    return (
        add_clock_minutes(df, {"DEP_TIME": "_dep_m", "ARR_TIME": "_arr_m"})
        .withColumn("DEP_ROUND", compose_event_time(base, "_dep_m"))
        .withColumn("ARR_ROUND", compose_event_time(base, "_arr_m"))
        .drop("_dep_m", "_arr_m")
    )


def with_scheduled_departure(df: DataFrame) -> DataFrame:
    """Add ``CRS_DEP_ROUND``: flight day plus scheduled departure, to the quarter hour; cancelled flights have it too."""
    return add_clock_minutes(df, {"CRS_DEP_TIME": "_crs_m"}).withColumn(
        "CRS_DEP_ROUND", compose_event_time(F.col("FL_DATE_TS"), "_crs_m")).drop("_crs_m")


def dedupe_legs(legs: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in all 13 source columns (nulls equal).

    The copy first in ``(src_file, line_no)`` order is kept, whole. Rows are
    dealt by their texts before they are sorted: a task then sorts one shuffle
    partition, not a whole split of a compressed file, which takes many times
    the split's size in memory.
    """
    texts = [c for c in FLIGHT_COLUMNS if c not in ("CANCELLED", "DIVERTED")]
    return keep_first(legs.repartition(*texts), list(FLIGHT_COLUMNS), ["src_file", "line_no", "leg_id"])


def distinct_records(legs: DataFrame) -> DataFrame:
    """Each distinct record once (all 13 source columns), for reports that count records.

    Same rows as :func:`dedupe_legs` minus the delivery columns, computed as
    a hash aggregate that combines copies before the shuffle.
    """
    return legs.select(*FLIGHT_COLUMNS).distinct()


def hub_origin(df: DataFrame, hubs=DEFAULT_HUBS) -> DataFrame:
    """Add ``airport``: the cleaned origin when it is a hub, else null."""
    o = clean_code("ORIGIN")
    return df.withColumn("airport", F.when(o.isin(list(hubs)), o))


# -------------------------------------------------------------------- queries

def airport_code_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport and carrier codes stripped of surrounding white space and upper-cased."""
    return load_legs(spark, tables_dir).select(
        "leg_id", clean_code("ORIGIN").alias("ORIGIN"), clean_code("DEST").alias("DEST"),
        clean_code("MKT_UNIQUE_CARRIER").alias("MKT_UNIQUE_CARRIER"),
    )


def clock_padding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six clock columns as zero-padded HHMM text (first digit run only)."""
    return pad_clocks(load_legs(spark, tables_dir).select("leg_id", *CLOCK_COLUMNS), CLOCK_COLUMNS)


def clock_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six clock columns as minutes after midnight."""
    return add_clock_minutes(load_legs(spark, tables_dir), CLOCK_MINUTES).select("leg_id", *CLOCK_MINUTES.values())


def flight_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``FL_DATE`` in any known layout (or epoch digits) as a naive timestamp."""
    return add_flight_date(load_legs(spark, tables_dir)).select("leg_id", "FL_DATE_TS")


def flight_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year and month of the parsed flight date."""
    return with_flight_date(load_legs(spark, tables_dir)).select("leg_id", "YEAR", "MONTH")


def event_time_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival moments rounded to the nearest quarter hour."""
    return with_event_times(with_flight_date(load_legs(spark, tables_dir))).select("leg_id", "DEP_ROUND", "ARR_ROUND")


def departure_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival delay in minutes per leg."""
    return with_delays(load_legs(spark, tables_dir)).select("leg_id", "dep_delay", "arr_delay")


def flight_legs_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight records with repeated deliveries removed (earliest copy kept)."""
    return dedupe_legs(load_legs(spark, tables_dir)).select(
        "leg_id", "src_file", "line_no", "FL_DATE", "ORIGIN", "DEST", "DEP_TIME"
    )


def flight_legs_dedupe_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the deduplicated flight table (all columns)."""
    write_table(dedupe_legs(load_legs(spark, tables_dir)), out_path)


def duplicate_flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical flight records with their size and the files holding them."""
    return (
        load_legs(spark, tables_dir)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(
            F.min("leg_id").alias("first_leg_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("src_file")).alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select("first_leg_id", "copies", "files")
    )


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight records delivered in a monthly file later than their flight month."""
    legs = with_flight_date(load_legs(spark, tables_dir))
    fy = F.regexp_extract("src_file", r"(\d{4})_(\d{2})", 1).try_cast("int")
    fm = F.regexp_extract("src_file", r"(\d{4})_(\d{2})", 2).try_cast("int")
    late = (fy * 12 + fm) - (F.col("YEAR") * 12 + F.col("MONTH"))
    return (
        legs.withColumn("months_late", late.cast("int"))
        .where(F.col("months_late") > 0)
        .select("leg_id", "src_file", F.make_date("YEAR", "MONTH", F.lit(1)).alias("flight_month"), "months_late")
    )


def flight_hub_filter(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Legs between two hubs, comparing upper-cased codes without stripping blanks."""
    from contrail.operators.filters import hub_pair_filter

    return hub_pair_filter(load_legs(spark, tables_dir), hubs=hubs, trim=False).select("leg_id", "ORIGIN", "DEST")


_CODE = r"^[A-Z]{3}$"


def validate_legs(legs: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted names of failed rules) and ``is_valid``."""
    legs = add_clock_minutes(add_flight_date(legs, dst="_date"),
                             {"CRS_DEP_TIME": "_crs_dep_m", "CRS_ARR_TIME": "_crs_arr_m", "DEP_TIME": "_dep_m"})
    legs = legs.withColumn("_o", clean_code("ORIGIN")).withColumn("_d", clean_code("DEST"))
    o, d = F.col("_o"), F.col("_d")
    status_ok = F.col("CANCELLED").isin(0.0, 1.0) & F.col("DIVERTED").isin(0.0, 1.0)
    rules = [
        ("bad_date", F.col("_date").isNull()),
        ("bad_origin", ~F.coalesce(o.rlike(_CODE), F.lit(False))),
        ("bad_dest", ~F.coalesce(d.rlike(_CODE), F.lit(False))),
        ("same_airport", F.coalesce(o == d, F.lit(False))),
        ("bad_crs_dep", F.col("_crs_dep_m").isNull()),
        ("bad_crs_arr", F.col("_crs_arr_m").isNull()),
        ("bad_status", ~F.coalesce(status_ok, F.lit(False))),
        ("missing_actuals", F.coalesce((F.col("CANCELLED") == 0) & F.col("_dep_m").isNull(), F.lit(False))),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                                    lambda x: x.isNotNull()))
    return (
        legs.withColumn("reasons", reasons)
        .withColumn("is_valid", F.size("reasons") == 0)
        .drop("_date", "_crs_dep_m", "_crs_arr_m", "_dep_m", "_o", "_d")
    )


def flight_legs_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check of every flight row: failed rule names and a validity flag."""
    return validate_legs(load_legs(spark, tables_dir)).select("leg_id", "reasons", "is_valid")


def flight_legs_validation_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write clean rows and quarantined rows (with reasons) in one pass.

    The output is partitioned by ``is_valid``: ``is_valid=true`` is the clean
    table, ``is_valid=false`` the quarantine with its ``reasons``.
    """
    write_table(validate_legs(load_legs(spark, tables_dir)), out_path, partition_by=["is_valid"])


def hub_daily_operations(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Departures, cancellations, diversions and mean delay per hub and day."""
    legs = hub_origin(with_delays(with_flight_date(distinct_records(load_legs(spark, tables_dir)))), hubs)
    return (
        legs.where(F.col("airport").isNotNull() & F.col("FL_DATE_TS").isNotNull())
        .groupBy("airport", F.to_date("FL_DATE_TS").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
            F.count_if(F.col("DIVERTED") == 1).alias("diverted"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
    )


def hub_hourly_departure_profile(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Scheduled departures, cancellations and mean delay per hub and scheduled hour."""
    legs = hub_origin(with_delays(distinct_records(load_legs(spark, tables_dir))), hubs)
    legs = add_clock_minutes(legs, {"CRS_DEP_TIME": "_crs_dep_m"})
    return (
        legs.withColumn("hour", F.floor(F.col("_crs_dep_m") / 60).cast("int"))
        .where(F.col("airport").isNotNull() & F.col("hour").isNotNull())
        .groupBy("airport", "hour")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
    )


def route_on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time arrival share (arrival delay at most 14 minutes) per route and month."""
    legs = with_delays(with_flight_date(distinct_records(load_legs(spark, tables_dir))))
    legs = legs.withColumn("origin", clean_code("ORIGIN")).withColumn("dest", clean_code("DEST"))
    operated = (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
    agg = (
        # Cleaning keeps nullness and YEAR/MONTH are null exactly when the date
        # is, so the cheapest equivalent tests are used: filters on derived
        # columns are pushed down to the scan with their expressions inlined.
        legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull() & F.col("FL_DATE_TS").isNotNull())
        .groupBy("origin", "dest", "YEAR", "MONTH")
        .agg(
            F.count_if(operated).alias("operated"),
            F.count_if(operated & (F.col("arr_delay") <= 14)).alias("on_time"),
            F.count_if(operated & F.col("arr_delay").isNull()).alias("unknown"),
        )
    )
    known = F.col("operated") - F.col("unknown")
    return agg.withColumn("on_time_share", F.when(known != 0, F.col("on_time") / known))


def delay_percentiles_approx(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile departure delay per hub and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the rank error is about ``1/accuracy`` of the group size with one
    partial aggregate per task; ``n`` is exact.
    """
    legs = hub_origin(with_delays(with_flight_date(load_legs(spark, tables_dir))), hubs)
    return (
        legs.where(F.col("airport").isNotNull() & F.col("dep_delay").isNotNull() & F.col("FL_DATE_TS").isNotNull())
        .groupBy("airport", "YEAR", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("dep_delay", [0.5, 0.9], accuracy).alias("_p"),
        )
        .select("airport", "YEAR", "MONTH", "n", F.col("_p")[0].cast("int").alias("p50"),
                F.col("_p")[1].cast("int").alias("p90"))
    )


def flight_file_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files repaired and read as one row per data line."""
    files = read_table(spark, tables_dir, "flight_files")
    return repair_flight_files(files).drop("n_fields")


def flight_file_repair_job(spark: SparkSession, tables_dir: str, out_path: str, report_path: str) -> None:
    """Write the repaired flights and a report of lines with a wrong field count."""
    rows = repair_flight_files(read_table(spark, tables_dir, "flight_files")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rows.drop("n_fields"), out_path)
        bad = rows.where(F.col("n_fields") != len(FLIGHT_COLUMNS)).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line")
        )
        write_table(bad, report_path)
    finally:
        rows.unpersist()
