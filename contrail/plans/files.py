"""The pipelines over export files: CSV segment exports, on-time and weather CSVs.

These read the files the exporting systems produce and run the same steps
as the table jobs:

* ``segment_summary_from_files``: yearly segment exports (headers drifting
  between years) and the aircraft type file to the route-month summary;
* ``flight_aircraft_from_files``: an on-time export (repaired if its header
  is broken) plus the stored summary to flights with aircraft types;
* ``flight_weather_from_files``: flights plus station observations to
  flights with departure and arrival weather;
* ``full_enrichment_from_files``: all of the above in one lazy plan.

Each writes its result with :func:`contrail.sources.sinks.write_csv` when an
output path is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import DEFAULT_CARRIER, DEFAULT_HUBS
from contrail.functions.text import MISSING_TEXTS, null_tokens_to_null
from contrail.operators.filters import hub_pair_filter
from contrail.operators.segments import PASS_THROUGH, REQUIRED, SEGMENT_ALIASES, canonical_scan, union_by_name
from contrail.operators.weather import attach_weather, weather_buckets as bucketize, observation_scan
from contrail.plans import enrichment as en
from contrail.plans.segments import SUMMARY_KEYS, summarize
from contrail.session import work_path
from contrail.sources.csv import csv_inferred_scan, csv_string_scan
from contrail.sources.lines import numbered_lines
from contrail.sources.repair import FLIGHT_COLUMNS, scan_flight_exports
from contrail.sources.sinks import write_csv


# Exports count in the order in which they are given, whatever their names.
EXPORT_ORDER = ("seg_id",)


def plain_path(path: Column) -> Column:
    """A path without scheme and host, and with its escapes resolved."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^[A-Za-z0-9]+:(//[^/]*)?|/+$", "")


def read_segment_exports(spark: SparkSession, paths) -> DataFrame:
    """Segment exports with canonical columns, read in one scan although their headers differ.

    Each file's header says at which place of a line a column stands, and a
    join with the headers, one row a file, picks the fields. A file supplies a
    logical column from its first alias only, so a blank aircraft type isn't
    filled from another column. Rows carry ``src_file``, their place over all
    files in the order given as ``seg_id``, and their line in the file as
    ``line_no`` (the header is line 1).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = numbered_lines(spark, paths)
    names = F.split(F.upper(F.regexp_replace(F.min_by("line", "line_no"), "[\"\\ufeff]", "")), " *, *")
    heads = lines.groupBy("path", "file_name").agg(names.alias("names"), F.max("line_no").alias("n"))
    given = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "input int, given string").select("input", plain_path(F.col("given")).alias("given"))
    # A path may name a file or the folder that holds it.
    own = F.array(plain_path(F.col("path")), F.regexp_replace(plain_path(F.col("path")), "/[^/]*$", ""))
    heads = heads.withColumn("given", F.explode(own)).join(given, "given", "left").groupBy("path").agg(
        F.min("input").alias("input"), F.first("file_name").alias("file_name"), F.first("names").alias("names"), F.first("n").alias("n"))
    columns = SEGMENT_ALIASES | {c: (c,) for c in PASS_THROUGH}
    place = lambda c: F.coalesce(*[F.nullif(F.array_position("names", a), F.lit(0)) for a in columns[c]])
    before = Window.orderBy("input", "path").rowsBetween(Window.unboundedPreceding, -1)
    stored = work_path(spark, "headers")
    heads.select("path", F.size("names").alias("width"), (F.coalesce(F.sum(F.col("n") - 1).over(before), F.lit(0)) - 2).alias("shift"),
                 "file_name", *[place(c).alias(f"at_{c}") for c in columns]).write.parquet(stored)
    heads = spark.read.parquet(stored)
    for c in REQUIRED:
        if lacking := heads.where(F.col(f"at_{c}").isNull()).first():
            raise ValueError(f"{lacking.file_name} has no column for {c}")
    width = heads.agg(F.max("width")).first()[0] or 1
    fields = F.from_csv("line", ", ".join(f"f{k} STRING" for k in range(width)), {"mode": "PERMISSIVE", "escape": '"'})
    rows = lines.where("line_no > 1").join(heads.drop("file_name", "width"), "path")
    rows = rows.withColumn("fields", fields).withColumn("fields", F.array(*[f"fields.f{k}" for k in range(width)]))
    return rows.select((F.col("line_no") + F.col("shift")).alias("seg_id"), F.col("file_name").alias("src_file"), F.col("line_no").cast("int").alias("line_no"),
                       *[null_tokens_to_null(F.get("fields", F.col(f"at_{c}").cast("int") - 1), MISSING_TEXTS).alias(c) for c in columns])


def read_aircraft_types(spark: SparkSession, path: str) -> DataFrame:
    """The aircraft type file with its line numbers (header is line 1)."""
    df = csv_string_scan(spark, path)
    code, desc = df.columns[0], df.columns[1]
    from contrail.operators.ordering import ordinal

    ranked = ordinal(df.withColumn("_mid", F.monotonically_increasing_id()), ["_mid"], "_ord")
    return ranked.select((F.col("_ord") + 1).cast("int").alias("line_no"), F.col(f"`{code}`").alias("Code"),
                         F.col(f"`{desc}`").alias("Description"))


def segment_summary_from_files(spark: SparkSession, segment_paths, types_path: str, out_path: str | None = None,
                               carrier=DEFAULT_CARRIER, hubs=DEFAULT_HUBS, keys=SUMMARY_KEYS) -> DataFrame:
    """Route-month summary from segment export files: the first row per ``keys``; ``None`` takes all carriers or airports."""
    rows = read_segment_exports(spark, segment_paths)
    summary = summarize(canonical_scan(rows), read_aircraft_types(spark, types_path), carrier, hubs, keys, EXPORT_ORDER)
    if out_path:
        write_csv(summary.select("UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "DESCRIPTION"), out_path)
    return summary


def read_flight_export(spark: SparkSession, paths) -> DataFrame:
    """On-time export files, repaired, as flight rows with ``leg_id``, ``src_file`` and ``line_no``."""
    rows = en.without_missing_texts(scan_flight_exports(spark, paths))
    return rows.select(F.xxhash64("file_name", "line_no").alias("leg_id"), F.col("file_name").alias("src_file"),
                       (F.col("line_no") + 1).cast("int").alias("line_no"), *FLIGHT_COLUMNS)


def flight_aircraft_from_files(spark: SparkSession, flight_paths, summary: DataFrame, types_path: str,
                               out_path: str | None = None, hubs=None) -> DataFrame:
    """Flights from export files with route-month aircraft types; with ``hubs``, only those between them."""
    legs = read_flight_export(spark, flight_paths)
    known = en.route_month_types(summary, read_aircraft_types(spark, types_path), order=EXPORT_ORDER)
    out = en.with_aircraft(legs, known).drop("FL_DATE_TS")
    if hubs is not None:
        out = hub_pair_filter(out, hubs=hubs)
    if out_path:
        write_csv(out.select(*FLIGHT_COLUMNS, "YEAR", "MONTH", "AIRCRAFT_TYPE", "DESCRIPTION"), out_path)
    return out


def flight_weather_from_files(spark: SparkSession, flights: DataFrame, weather_paths,
                              out_path: str | None = None) -> DataFrame:
    """Flights with departure and arrival weather from observation CSV files, earlier files first."""
    paths = [weather_paths] if isinstance(weather_paths, str) else weather_paths
    obs = union_by_name([csv_inferred_scan(spark, p) for p in paths]).withColumn(
        "obs_id", F.struct("input_index", F.monotonically_increasing_id().alias("row"))).drop("input_index")
    measures = [c for c in obs.columns if c not in ("station", "valid", "obs_id")]
    buckets = bucketize(observation_scan(obs), measures)
    out = attach_weather(en.prepare_for_weather(flights), buckets)
    if out_path:
        write_csv(out, out_path)
    return out


def full_enrichment_from_files(spark: SparkSession, segment_paths, types_path: str, flight_paths, weather_paths,
                               out_path: str | None = None) -> DataFrame:
    """Segment summary, aircraft enrichment and weather enrichment as one plan, no files in between."""
    summary = segment_summary_from_files(spark, segment_paths, types_path)
    flights = flight_aircraft_from_files(spark, flight_paths, summary, types_path)
    return flight_weather_from_files(spark, flights, weather_paths, out_path)
