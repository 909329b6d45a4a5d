"""Flight enrichment: aircraft type by route and month, weather by station and time.

``flight_aircraft_enrichment`` gives each flight the aircraft description of
the first summary row for its route and month -- an approximation: every
flight on a route in a month gets the same aircraft, whatever its carrier
or traffic. ``flight_weather_enrichment`` adds departure and arrival
weather; ``full_flight_enrichment`` chains both in one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import DEFAULT_CARRIER, DEFAULT_HUBS
from contrail.functions import add_flight_date, clean_code, description_key, pad_clocks, round_quarter_hour, to_number, utc_clock
from contrail.functions.text import MISSING_TEXTS, null_tokens_to_null
from contrail.operators.filters import hub_pair_filter
from contrail.operators.lookups import reverse_lookup
from contrail.operators.ordering import keep_first
from contrail.operators.weather import MEASURES, attach_weather
from contrail.plans import flights as fl
from contrail.plans import positions as ps
from contrail.plans import segments as sg
from contrail.plans import weather as wx
from contrail.session import work_path
from contrail.sources.repair import FLIGHT_COLUMNS
from contrail.sources.sinks import write_table

ROUTE_MONTH = ("ORIGIN", "DEST", "_y", "_m")


def first_per_route_month(summary: DataFrame, order=sg.INPUT_ORDER) -> DataFrame:
    """First summary row per raw route and numeric year/month, in summary order."""
    s = summary.withColumn("_y", to_number("YEAR")).withColumn("_m", to_number("MONTH"))
    return keep_first(s, list(ROUTE_MONTH), list(order))


def join_route_month(flights: DataFrame, summary_first: DataFrame, take) -> DataFrame:
    """Left join flights to summary rows on raw route and numeric month; nulls match nulls."""
    right = summary_first.select(
        F.col("ORIGIN").alias("_o"), F.col("DEST").alias("_d"), F.col("_y").alias("_sy"), F.col("_m").alias("_sm"),
        *[F.col(c).alias(f"_s_{c}") for c in take],
    )
    cond = (
        F.col("ORIGIN").eqNullSafe(F.col("_o")) & F.col("DEST").eqNullSafe(F.col("_d"))
        & F.col("YEAR").cast("double").eqNullSafe(F.col("_sy")) & F.col("MONTH").cast("double").eqNullSafe(F.col("_sm"))
    )
    out = flights.join(right, cond, "left").drop("_o", "_d", "_sy", "_sm")
    for c in take:
        out = out.withColumnRenamed(f"_s_{c}", c)
    return out


def backfill_codes(df: DataFrame, types: DataFrame, code_col: str = "AIRCRAFT_TYPE", only_blank: bool = True) -> DataFrame:
    """Recover aircraft codes from the normalised description via the reverse lookup.

    With ``only_blank`` existing codes stay and only null or blank ones are
    looked up; otherwise the code is always the lookup result. An empty
    description or a miss gives null.
    """
    rev = reverse_lookup(types).select(F.col("desc_key").alias("_dk"), F.col("code").alias("_code"))
    out = df.withColumn("_dk", description_key("DESCRIPTION")).join(rev, "_dk", "left")
    looked = F.when(F.col("_dk") != "", F.col("_code"))
    if only_blank:
        blank = F.col(code_col).isNull() | (F.trim(F.regexp_replace(F.col(code_col), r"(?U)\s", " ")) == "")
        new = F.when(blank, looked).otherwise(F.col(code_col))
    else:
        new = looked
    return out.withColumn(code_col, new).drop("_dk", "_code")


def route_month_types(summary: DataFrame, types: DataFrame | None, only_blank: bool = False, order=sg.INPUT_ORDER) -> DataFrame:
    """The first summary row of each route and month; stored. With ``types``, its code is recovered from its description.

    There are far fewer of these rows than flights. As they are stored, Spark
    knows their size, and flights move only if they are too many to broadcast.
    """
    first = first_per_route_month(summary, order).select("ORIGIN", "DEST", "_y", "_m", "AIRCRAFT_TYPE", "DESCRIPTION")
    path = work_path(summary.sparkSession, "route-month-types")
    (first if types is None else backfill_codes(first, types, only_blank=only_blank)).write.parquet(path)
    return summary.sparkSession.read.parquet(path)


def with_aircraft(legs: DataFrame, by_route_month: DataFrame) -> DataFrame:
    """Flights with padded clocks, ``YEAR``, ``MONTH``, and the aircraft of their route and month."""
    return join_route_month(fl.with_flight_date(pad_clocks(legs, fl.CLOCK_COLUMNS)), by_route_month, ["DESCRIPTION", "AIRCRAFT_TYPE"])


def aircraft_enriched(spark: SparkSession, tables_dir: str, with_delays: bool = False,
                      dedupe: bool = False) -> DataFrame:
    """Flight legs with padded clocks, YEAR/MONTH, DESCRIPTION and AIRCRAFT_TYPE (all columns kept).

    With ``dedupe`` repeated deliveries of a raw record are dropped first;
    with ``with_delays`` the delays are computed from the raw clocks.
    """
    legs = fl.load_legs(spark, tables_dir)
    if dedupe:
        legs = fl.dedupe_legs(legs)
    if with_delays:
        legs = fl.with_delays(legs)
    return with_aircraft(legs, route_month_types(sg.segment_summary(spark, tables_dir), sg.load_types(spark, tables_dir)))


AIRCRAFT_OUTPUT = ("leg_id", *FLIGHT_COLUMNS, "YEAR", "MONTH", "AIRCRAFT_TYPE", "DESCRIPTION")


def flight_aircraft_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with its route-month aircraft description and the code recovered from it."""
    return aircraft_enriched(spark, tables_dir).select(*AIRCRAFT_OUTPUT)


def flight_aircraft_enrichment_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the aircraft-enriched flight table."""
    write_table(aircraft_enriched(spark, tables_dir).select(*AIRCRAFT_OUTPUT, "src_file", "line_no"), out_path)


def described_hub_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows of the default carrier between hubs, with aircraft descriptions."""
    return sg.merge_segments(sg.canonical_segments(spark, tables_dir), sg.load_types(spark, tables_dir), DEFAULT_CARRIER, DEFAULT_HUBS, keys=None)


def route_month_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft type and description of the first hub summary row for each flight's route and month."""
    legs = fl.with_flight_date(fl.load_legs(spark, tables_dir))
    joined = join_route_month(legs, route_month_types(described_hub_segments(spark, tables_dir), None), ["AIRCRAFT_TYPE", "DESCRIPTION"])
    return joined.select("leg_id", "AIRCRAFT_TYPE", "DESCRIPTION")


def aircraft_code_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-month aircraft codes, with missing ones recovered from the description."""
    known = route_month_types(described_hub_segments(spark, tables_dir), sg.load_types(spark, tables_dir), only_blank=True)
    legs = fl.with_flight_date(fl.load_legs(spark, tables_dir))
    return join_route_month(legs, known, ["AIRCRAFT_TYPE", "DESCRIPTION"]).select("leg_id", "AIRCRAFT_TYPE", "DESCRIPTION")


def aircraft_coverage_by_month(spark: SparkSession, tables_dir: str, carrier: str = "AA",
                               hubs=DEFAULT_HUBS) -> DataFrame:
    """Per month, how many of the carrier's hub-to-hub flights got a description and a code."""
    df = aircraft_enriched(spark, tables_dir)
    hub_list = list(hubs)
    kept = df.where(
        (clean_code("MKT_UNIQUE_CARRIER") == carrier) & clean_code("ORIGIN").isin(hub_list)
        & clean_code("DEST").isin(hub_list) & F.col("YEAR").isNotNull()
    )
    return kept.groupBy("YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("DESCRIPTION").isNotNull() & (F.col("DESCRIPTION") != "")).alias("described"),
        F.count_if(F.col("AIRCRAFT_TYPE").isNotNull()).alias("coded"),
    )


# -------------------------------------------------------------------- weather

def prepare_for_weather(legs: DataFrame) -> DataFrame:
    """Clean airports, parse the date (unless already parsed; YEAR/MONTH only if absent) and round event times."""
    df = legs.withColumn("ORIGIN", clean_code("ORIGIN")).withColumn("DEST", clean_code("DEST"))
    if "FL_DATE_TS" not in df.columns:
        df = add_flight_date(df)
    if "YEAR" not in df.columns or "MONTH" not in df.columns:
        df = df.withColumn("YEAR", F.year("FL_DATE_TS").cast("int")).withColumn("MONTH", F.month("FL_DATE_TS").cast("int"))
    return fl.with_event_times(df)


def weather_enriched(spark: SparkSession, tables_dir: str, measures=MEASURES, hit_flags: bool = False) -> DataFrame:
    legs = prepare_for_weather(fl.load_legs(spark, tables_dir))
    return attach_weather(legs, wx.buckets(spark, tables_dir, measures), hit_flags=hit_flags)


def scheduled_departure_weather(spark: SparkSession, tables_dir: str, measures=MEASURES) -> DataFrame:
    """Every flight with the weather of its origin at the scheduled departure, as ``DEP_`` columns.

    A cancelled flight has no actual times, so reports and models of
    cancellations look up the time at which it should have left.
    """
    legs = fl.with_scheduled_departure(prepare_for_weather(fl.load_legs(spark, tables_dir)))
    return attach_weather(legs, wx.buckets(spark, tables_dir, measures), roles=(("DEP", "ORIGIN", "CRS_DEP_ROUND"),))


WEATHER_OUTPUT = ("leg_id", "ORIGIN", "DEST", "FL_DATE_TS", "YEAR", "MONTH", "DEP_ROUND", "ARR_ROUND",
                  "DEP_tmpf", "ARR_tmpf", "DEP_sknt", "ARR_sknt", "DEP_vsby", "ARR_vsby", "DEP_skyc1", "ARR_skyc1",
                  "DEP_metar", "ARR_metar")


def flight_weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with departure and arrival weather of its station and quarter hour.

    All flight columns and all 24 weather columns are kept; the leading
    columns are the ones most reports use.
    """
    df = weather_enriched(spark, tables_dir)
    rest = [c for c in df.columns if c not in WEATHER_OUTPUT]
    return df.select(*WEATHER_OUTPUT, *rest)


def flight_weather_enrichment_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the weather-enriched flight table."""
    write_table(flight_weather_enrichment(spark, tables_dir), out_path)


def weather_coverage_by_hub_month(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Per hub and month, how many flights found departure and arrival weather buckets."""
    df = weather_enriched(spark, tables_dir, measures=(), hit_flags=True)
    return (
        df.where(F.col("ORIGIN").isin(list(hubs)) & F.col("YEAR").isNotNull())
        .groupBy(F.col("ORIGIN").alias("airport"), "YEAR", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if("_DEP_hit").alias("with_dep"),
            F.count_if("_ARR_hit").alias("with_arr"),
        )
        .withColumn("dep_share", F.col("with_dep") / F.col("flights"))
    )


def weather_delay_profile(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Mean departure delay and delayed-flight count per hub and departure sky cover."""
    df = fl.with_delays(weather_enriched(spark, tables_dir, measures=("skyc1",)))
    return (
        df.where(F.col("ORIGIN").isin(list(hubs)) & F.col("DEP_skyc1").isNotNull())
        .groupBy(F.col("ORIGIN").alias("airport"), F.col("DEP_skyc1").alias("sky_cover"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("dep_delay") >= 15).alias("delayed"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
    )


FULL_OUTPUT = ("leg_id", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE", "DESCRIPTION", "DEP_ROUND", "ARR_ROUND",
               "DEP_tmpf", "ARR_tmpf", "DEP_skyc1", "ARR_skyc1")


def full_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft enrichment then weather enrichment as one plan, no file in between."""
    df = aircraft_enriched(spark, tables_dir)
    return attach_weather(prepare_for_weather(df), wx.buckets(spark, tables_dir))


def full_flight_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final flight table: aircraft type and description plus departure and arrival weather."""
    df = full_enriched(spark, tables_dir)
    rest = [c for c in df.columns if c not in FULL_OUTPUT]
    return df.select(*FULL_OUTPUT, *rest)


def full_flight_enrichment_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the final flight table once."""
    write_table(full_flight_enrichment(spark, tables_dir), out_path)


EXPORT_OUTPUT = ("file_name", "line_no", "FL_DATE", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE", "DESCRIPTION", "DEP_ROUND", "ARR_ROUND",
                 "DEP_tmpf", "ARR_tmpf", "DEP_skyc1", "ARR_skyc1")


def without_missing_texts(rows: DataFrame) -> DataFrame:
    """Repaired export rows whose texts for a missing value are null."""
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c, kind in rows.dtypes if kind == "double"}
    return rows.withColumns({c: null_tokens_to_null(c, MISSING_TEXTS) for c in FLIGHT_COLUMNS if c not in numbers} | numbers)


def flight_export_enrichment(spark: SparkSession, tables_dir: str, hubs=None) -> DataFrame:
    """Raw export files to the final flight table, one row a data line; with ``hubs``, only flights between them."""
    rows = without_missing_texts(fl.flight_file_repair(spark, tables_dir))
    legs = with_aircraft(rows, route_month_types(sg.segment_summary(spark, tables_dir), sg.load_types(spark, tables_dir)))
    if hubs is not None:
        legs = hub_pair_filter(legs, hubs=hubs)
    keyed = prepare_for_weather(legs).withColumn("_row", F.xxhash64("file_name", "line_no"))
    out = attach_weather(keyed, wx.buckets(spark, tables_dir), spread_col="_row").drop("_row")
    return out.select(*EXPORT_OUTPUT, *[c for c in out.columns if c not in EXPORT_OUTPUT])


def flight_export_enrichment_job(spark: SparkSession, tables_dir: str, out_path: str, hubs=None) -> None:
    """Write the final flight table of the export files."""
    write_table(flight_export_enrichment(spark, tables_dir, hubs), out_path)


def position_weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked position with the weather at its destination at the arrival time that it reported."""
    rows = ps.position_ingest(spark, tables_dir)
    keyed = rows.withColumns({"dest": clean_code("dest_iata"), "eta_15": round_quarter_hour(utc_clock("eta")),
                              "_row": F.xxhash64("fr24_id", "timestamp", "tick")})
    out = attach_weather(keyed, wx.buckets(spark, tables_dir), roles=(("ARR", "dest", "eta_15"),), spread_col="_row").drop("_ARR_hit", "_row")
    lead = ["fr24_id", "timestamp", "dest", "eta_15", *(f"ARR_{m}" for m in MEASURES)]
    return out.select(*lead, *[c for c in rows.columns if c not in lead])


def position_weather_enrichment_job(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the positions with their arrival weather."""
    write_table(position_weather_enrichment(spark, tables_dir), out_path)


# ------------------------------------------------------------ added reports

VISIBILITY_BANDS = ((1.0, "below 1 mi"), (3.0, "1 to 3 mi"), (5.0, "3 to 5 mi"))


def route_month_delay_by_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean departure/arrival delay per aircraft description and month.

    Uses the route-month aircraft description of each flight (repeated
    deliveries count once) and delays from the raw clock times.
    """
    df = aircraft_enriched(spark, tables_dir, with_delays=True, dedupe=True)
    return (
        df.where(F.col("DESCRIPTION").isNotNull() & (F.col("DESCRIPTION") != "") & F.col("YEAR").isNotNull())
        .groupBy("DESCRIPTION", "YEAR", "MONTH")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("avg_dep_delay"),
             F.avg("arr_delay").alias("avg_arr_delay"))
    )


def weather_delay_by_visibility(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Delayed and cancelled share of hub departures per band of visibility at the scheduled time."""
    df = fl.with_delays(scheduled_departure_weather(spark, tables_dir, measures=("vsby",)))
    band = F.when(F.col("DEP_vsby").isNull(), F.lit("unknown"))
    for limit, label in VISIBILITY_BANDS:
        band = band.when(F.col("DEP_vsby") < limit, F.lit(label))
    band = band.otherwise(F.lit("5 mi or more"))
    return (
        df.where(F.col("ORIGIN").isin(list(hubs)))
        .groupBy(F.col("ORIGIN").alias("airport"), band.alias("visibility"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            (F.count_if(F.col("CANCELLED") == 1) / F.count(F.lit(1))).alias("cancelled_share"),
            (F.count_if(F.col("dep_delay") >= 15) / F.count(F.lit(1))).alias("delayed_share"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
    )
