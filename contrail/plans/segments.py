"""Route-month segment statistics and the aircraft type lookup.

``segment_rows`` holds the lines of yearly segment exports, all text, with
column names that changed between years; ``aircraft_codes`` is the aircraft
type lookup file (one row per line, in file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import DEFAULT_CARRIER, DEFAULT_HUBS
from contrail.functions import aircraft_segment_key, clean_code, description_key, to_number
from contrail.operators.filters import carrier_hub_filter
from contrail.operators.graph import shortest_hops
from contrail.operators.lookups import code_lookup, lookup_conflicts
from contrail.operators.ordering import keep_first
from contrail.operators.segments import canonical_scan, check_layout, layout_report
from contrail.sources import read_table
from contrail.sources.sinks import write_table

SUMMARY_KEYS = ("YEAR", "MONTH", "ORIGIN", "DEST", "UNIQUE_CARRIER")
SUMMARY_COLUMNS = ("UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "DESCRIPTION")
INPUT_ORDER = ("src_file", "line_no", "seg_id")


def load_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_rows")


def load_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aircraft_codes")


def canonical_segments(spark: SparkSession, tables_dir: str, validate: bool = True) -> DataFrame:
    """Segment rows with canonical columns; optionally fail on files lacking one."""
    rows = load_segments(spark, tables_dir)
    if validate:
        check_layout(rows)
    return canonical_scan(rows, source="segment_rows")


def with_description(seg: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``DESCRIPTION`` by normalised aircraft code; a miss or null gives ``''``.

    The lookup holds one row per distinct aircraft code, so it is small;
    adaptive execution broadcasts it after measuring it.
    """
    lookup = code_lookup(types).select(F.col("code_key").alias("_ck"), F.col("Description").alias("_desc"))
    return (
        seg.withColumn("_ck", aircraft_segment_key("AIRCRAFT_TYPE"))
        .join(lookup, "_ck", "left")
        .withColumn("DESCRIPTION", F.coalesce(F.col("_desc"), F.lit("")))
        .drop("_ck", "_desc")
    )


def summarize(seg: DataFrame, types: DataFrame, carrier=DEFAULT_CARRIER, hubs=DEFAULT_HUBS,
              keys=SUMMARY_KEYS, order=INPUT_ORDER) -> DataFrame:
    """Carrier route-month summary from canonical rows.

    Rows of ``carrier`` between hubs (compared cleaned; ``None`` takes all),
    first row per ``keys`` as raw text with null equal to the empty text, in
    ``order``, with its aircraft description. The ordering columns are kept for later first-row lookups.
    """
    return merge_segments(seg, types, carrier, hubs, keys, order=order)


# -------------------------------------------------------------------- queries

def segment_canonical_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment exports read into canonical columns aligned by name across files."""
    return canonical_segments(spark, tables_dir).select(
        "seg_id", "src_file", "line_no", "UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE",
        "PASSENGERS", "DEPARTURES_PERFORMED", "SEATS", "DISTANCE",
    )


NETWORK_KEYS = (*SUMMARY_KEYS, "AIRCRAFT_TYPE")


def merge_segments(seg: DataFrame, types: DataFrame | None, carrier=None, hubs=None, keys=NETWORK_KEYS, minimal: bool = False,
                   order=INPUT_ORDER) -> DataFrame:
    """Canonical segment rows merged into one table; each step but the merge can be left out.

    ``carrier`` and ``hubs`` filter rows, ``keys`` keeps the first row of each
    key in ``order`` (an unknown column is an error), ``types`` adds
    descriptions, and ``minimal`` reduces the columns to those of the
    route-month summary that are there. ``None`` leaves a step out.
    """
    rows = carrier_hub_filter(seg, carrier=carrier, hubs=hubs)
    if keys is not None:
        rows = keep_first(rows, list(keys), list(order), null_as_empty=True)
    if types is not None:
        rows = with_description(rows, types)
    return rows.select(*[c for c in SUMMARY_COLUMNS if c in rows.columns]) if minimal else rows


def segment_network_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All segment rows of every carrier and airport, one per route, month, carrier and aircraft type, with descriptions."""
    rows = merge_segments(canonical_segments(spark, tables_dir), load_types(spark, tables_dir))
    return rows.select("seg_id", "UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE", "DEPARTURES_PERFORMED", "SEATS",
                       "PASSENGERS", "DISTANCE", "DESCRIPTION")


def segment_network_merge_job(spark: SparkSession, tables_dir: str, out_path: str, **steps) -> None:
    """Write the merged table, replacing earlier output; ``steps`` as in :func:`merge_segments`."""
    write_table(merge_segments(canonical_segments(spark, tables_dir), load_types(spark, tables_dir), **steps), out_path)


def segment_file_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alias column supplies each logical column in each segment file."""
    return layout_report(load_segments(spark, tables_dir))


def carrier_hub_segment_filter(spark: SparkSession, tables_dir: str, carrier=DEFAULT_CARRIER,
                               hubs=DEFAULT_HUBS) -> DataFrame:
    """Canonical segment rows of one carrier between hubs, values left raw."""
    return carrier_hub_filter(canonical_segments(spark, tables_dir), carrier=carrier, hubs=hubs).select(
        "seg_id", "UNIQUE_CARRIER", "ORIGIN", "DEST"
    )


def numeric_key_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month keys as numbers so that ``01``, ``1`` and ``1.0`` agree."""
    return canonical_segments(spark, tables_dir).select(
        "seg_id", to_number("YEAR").alias("YEAR_NUM"), to_number("MONTH").alias("MONTH_NUM")
    )


def segment_dedupe_keep_first(spark: SparkSession, tables_dir: str, keys=SUMMARY_KEYS) -> DataFrame:
    """First canonical row per key (raw text, null equal to empty), in input order."""
    seg = canonical_segments(spark, tables_dir)
    return keep_first(seg, list(keys), list(INPUT_ORDER), null_as_empty=True).select(
        "seg_id", "UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE"
    )


def aircraft_code_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw segment aircraft codes and their zero-padded digit keys."""
    rows = load_segments(spark, tables_dir)
    code = F.coalesce(F.col("AIRCRAFT_TYPE"), F.col("AIRCRAFT_TYPE_CODE"))
    return rows.select("seg_id", code.alias("code"), aircraft_segment_key(code).alias("code_key"))


def description_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft descriptions as matching keys: upper case, single spaces, trimmed."""
    return load_types(spark, tables_dir).select("line_no", description_key("Description").alias("desc_key"))


def aircraft_lookup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One description per normalised aircraft code, the last line winning."""
    return code_lookup(load_types(spark, tables_dir))


def aircraft_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose spellings collide after normalisation, with all descriptions and the winner."""
    return lookup_conflicts(load_types(spark, tables_dir))


def segment_aircraft_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical segment rows with the description of their aircraft code."""
    seg = canonical_segments(spark, tables_dir)
    return with_description(seg, load_types(spark, tables_dir)).select("seg_id", "AIRCRAFT_TYPE", "DESCRIPTION")


def segment_summary(spark: SparkSession, tables_dir: str, carrier=DEFAULT_CARRIER, hubs=DEFAULT_HUBS) -> DataFrame:
    """The route-month summary with its ordering columns (see :func:`summarize`)."""
    return summarize(canonical_segments(spark, tables_dir), load_types(spark, tables_dir), carrier, hubs)


def segment_summary_merge(spark: SparkSession, tables_dir: str, carrier=DEFAULT_CARRIER,
                          hubs=DEFAULT_HUBS) -> DataFrame:
    """Deduplicated carrier route-month summary with aircraft descriptions."""
    return segment_summary(spark, tables_dir, carrier, hubs).select(*SUMMARY_COLUMNS)


def segment_summary_merge_job(spark: SparkSession, tables_dir: str, out_path: str, carrier=DEFAULT_CARRIER,
                              hubs=DEFAULT_HUBS) -> None:
    """Write the summary table, replacing earlier output; keeps the order columns."""
    write_table(segment_summary(spark, tables_dir, carrier, hubs), out_path)


# ------------------------------------------------------------- route reports

def capacity_rows(seg: DataFrame) -> DataFrame:
    """Distinct canonical rows (ids aside) with clean keys and numeric measures."""
    value_cols = [c for c in seg.columns if c not in ("seg_id", "src_file", "line_no")]
    distinct = seg.select(*value_cols).dropDuplicates()

    def num(c):
        return F.coalesce(to_number(c), F.lit(0.0))

    return distinct.select(
        clean_code("ORIGIN").alias("origin"), clean_code("DEST").alias("dest"),
        to_number("YEAR").try_cast("int").alias("year"), to_number("MONTH").try_cast("int").alias("month"),
        num("DEPARTURES_PERFORMED").alias("_dep"), num("SEATS").alias("_seats"), num("PASSENGERS").alias("_pax"),
    ).where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("year").isNotNull()
            & F.col("month").isNotNull())


def route_month_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, seats, passengers and load factor per route and month, all carriers."""
    rows = capacity_rows(canonical_segments(spark, tables_dir))
    return (
        rows.groupBy("origin", "dest", "year", "month")
        .agg(F.sum("_dep").alias("departures"), F.sum("_seats").alias("seats"), F.sum("_pax").alias("passengers"))
        .withColumn("load_factor", F.when(F.col("seats") != 0, F.col("passengers") / F.col("seats")))
    )


def busiest_routes_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest directional routes of each year by passengers.

    The window filter is planned as a group limit, so each task forwards at
    most ``k`` routes per year before the shuffle.
    """
    per_route = route_month_capacity(spark, tables_dir).groupBy("year", "origin", "dest").agg(
        F.sum("passengers").alias("passengers")
    )
    w = Window.partitionBy("year").orderBy(F.col("passengers").desc(), "origin", "dest")
    return (
        per_route.withColumn("route_rank", F.row_number().over(w))
        .where(F.col("route_rank") <= k)
        .select("year", F.col("route_rank").cast("int"), "origin", "dest", "passengers")
    )


def aircraft_mix_by_route_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft types, seats and the busiest type's description per carrier route-month."""
    seg = canonical_segments(spark, tables_dir)
    types = load_types(spark, tables_dir)
    keys = ["carrier", "origin", "dest", "year", "month"]
    rows = seg.select(
        clean_code("UNIQUE_CARRIER").alias("carrier"), clean_code("ORIGIN").alias("origin"),
        clean_code("DEST").alias("dest"), to_number("YEAR").try_cast("int").alias("year"),
        to_number("MONTH").try_cast("int").alias("month"),
        aircraft_segment_key("AIRCRAFT_TYPE").alias("code_key"),
        F.coalesce(to_number("SEATS"), F.lit(0.0)).alias("_seats"),
        F.coalesce(to_number("DEPARTURES_PERFORMED"), F.lit(0.0)).alias("_dep"),
    ).where(F.col("carrier").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
            & F.col("year").isNotNull() & F.col("month").isNotNull())
    per_type = rows.groupBy(*keys, "code_key").agg(F.sum("_seats").alias("_seats"), F.sum("_dep").alias("_dep"))
    per_route = per_type.groupBy(*keys).agg(
        F.count_if(F.col("code_key") != "000").alias("n_types"),
        F.sum("_seats").alias("seats"),
        F.min_by("code_key", F.struct(-F.col("_dep"), F.col("code_key"))).alias("_top"),
    )
    lookup = code_lookup(types).select(F.col("code_key").alias("_top"), F.col("Description").alias("_d"))
    return per_route.join(lookup, "_top", "left").select(
        *keys, "n_types", "seats", F.coalesce("_d", F.lit("")).alias("top_description")
    )


def hub_reachability(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Fewest flight legs from each hub to every reachable airport in the route network."""
    cap = route_month_capacity(spark, tables_dir)
    edges = cap.where(F.col("departures") > 0).select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    sources = spark.createDataFrame([(h,) for h in hubs], "source string")
    hops = shortest_hops(edges, sources)
    return hops.select(F.col("source").alias("hub"), F.col("node").alias("airport"), F.col("hops").cast("int").alias("legs"))
