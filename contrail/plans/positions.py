"""Aircraft position snapshots: request planning and landed-response ingestion.

Positions are collected by asking a position API, per snapshot time and
batch of up to fifteen routes, for every tracked flight. The fetch itself
is outside Spark; these jobs plan the requests (``route_batches``,
``request_plan``) and turn the landed responses (``pos_responses``: one row
per HTTP attempt with its status and body) into a deduplicated position
table with per-request accounting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import utc_date
from contrail.operators.filters import attribute_filter, bbox_filter, limit_per_group
from contrail.operators.ordering import ordinal
from contrail.operators.responses import (
    RECORD_FIELDS,
    accepted_responses,
    dedupe_positions,
    ingest_counts as count_records,
    resolve_requests,
    typed_positions,
    unnest_records,
)
from contrail.session import work_path
from contrail.sources import read_table
from contrail.sources.json import read_json_records
from contrail.sources.sinks import write_csv, write_json_lines, write_table

# Continental box of the example collection: north, south, west, east.
CONTINENTAL_BOX = (50.0, 24.5, -125.0, -66.0)

POSITION_COLUMNS = ("run_id", "batch_no", "tick", "fr24_id", "timestamp", "flight", "callsign", "lat", "lon", "alt",
                    "gspeed", "reg", "operating_as", "painted_as", "orig_iata", "dest_iata", "eta")


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_responses")


def unnested(responses: DataFrame) -> DataFrame:
    """Records of accepted bodies, one row per array element, fields as text."""
    return unnest_records(accepted_responses(responses))


def ingest(responses: DataFrame) -> DataFrame:
    """Landed responses to the deduplicated, typed position table."""
    kept = dedupe_positions(unnested(responses))
    typed = typed_positions(kept)
    rest = [f for f in RECORD_FIELDS if f not in POSITION_COLUMNS]
    return typed.select(*POSITION_COLUMNS, *rest)


def ingest_filtered(responses: DataFrame, box=None, limit: int | None = None, dedupe: bool = True,
                    **attribute_lists) -> DataFrame:
    """Landed responses to positions with the collection filters applied.

    ``limit`` keeps the first records of each request in array order,
    ``box`` (north, south, west, east) keeps positions inside it, edges
    included, ``attribute_lists`` restrict routes, operators, liveries,
    flights, callsigns or registrations, and ``dedupe`` keeps the first
    record per flight id and timestamp. Filters apply before the dedupe, as
    they would on the server.
    """
    records = unnested(responses)
    if limit is not None:
        records = limit_per_group(records, limit)
    if box is not None or attribute_lists:
        typed = records.withColumn("_lat", F.col("lat").try_cast("double")).withColumn(
            "_lon", F.col("lon").try_cast("double"))
        if box is not None:
            north, south, west, east = box
            typed = bbox_filter(typed, north, south, west, east, lat="_lat", lon="_lon")
        if attribute_lists:
            typed = attribute_filter(typed, **attribute_lists)
        records = typed.drop("_lat", "_lon")
    if dedupe:
        records = dedupe_positions(records)
    rest = [f for f in RECORD_FIELDS if f not in POSITION_COLUMNS]
    return typed_positions(records).select(*POSITION_COLUMNS, *rest)


# ---------------------------------------------------------------- planning

def batches(route_list: DataFrame, size: int = 15) -> DataFrame:
    """Routes in ``list_pos`` order cut into numbered, comma-joined batches."""
    ranked = ordinal(route_list.select("list_pos", "route"), ["list_pos"], "_ord")
    return (
        ranked.withColumn("batch_no", (F.floor((F.col("_ord") - 1) / size) + 1).cast("int"))
        .groupBy("batch_no")
        .agg(F.array_sort(F.collect_list(F.struct("_ord", "route"))).alias("_items"))
        .select(
            "batch_no",
            F.array_join(F.transform("_items", lambda x: x["route"]), ",").alias("routes"),
            F.size("_items").cast("int").alias("n_routes"),
        )
    )


def route_batches(spark: SparkSession, tables_dir: str, size: int = 15) -> DataFrame:
    """The route list cut into batches of at most ``size`` routes."""
    return batches(read_table(spark, tables_dir, "route_list"), size)


def snapshot_grid(spark: SparkSession, start: str, end: str, step_seconds: int) -> DataFrame:
    """Snapshot times (epoch seconds, UTC) from ``start`` to ``end`` inclusive; none if start is after end."""
    t0, t1 = epoch_seconds(start), epoch_seconds(end)
    if t0 > t1:
        return spark.createDataFrame([], "tick long")
    return spark.range(t0, t1 + 1, step_seconds).select(F.col("id").alias("tick"))


def request_plan(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
                 end: str = "2024-01-01 23:59:59", step_seconds: int = 1800, size: int = 15,
                 box=CONTINENTAL_BOX, row_limit: int = 1000, operating_as: str = "AAL", painted_as: str = "AAL") -> DataFrame:
    """One request per route batch and snapshot time, carrying the constant filters.

    Snapshot times run from ``start`` to ``end`` inclusive (UTC) every
    ``step_seconds``; none when start is after end. Each batch row generates
    its own times, so the plan needs no join.
    """
    t0 = int(epoch_seconds(start))
    t1 = int(epoch_seconds(end))
    n_ticks = (t1 - t0) // step_seconds + 1 if t0 <= t1 else 0
    bounds = ",".join(f"{v:.3f}" for v in box)
    b = route_batches(spark, tables_dir, size)
    ticks = F.sequence(F.lit(t0).cast("long"), F.lit(t1).cast("long"), F.lit(step_seconds).cast("long"))
    plan = b.select("batch_no", "routes", F.explode(F.when(F.lit(n_ticks > 0), ticks)).alias("tick"))
    seq = (F.col("batch_no") - 1) * n_ticks + (F.col("tick") - t0) / step_seconds + 1
    return plan.select(
        seq.cast("long").alias("seq"), "batch_no", "tick", "routes", F.lit(bounds).alias("bounds"),
        F.lit(row_limit).cast("int").alias("row_limit"), F.lit(operating_as).alias("operating_as"), F.lit(painted_as).alias("painted_as"),
    )


def refetch_plan(responses: DataFrame, route_batches: DataFrame, step_seconds: int = 1800) -> DataFrame:
    """Planned requests without data: ``run_id, batch_no, tick, routes, reason``.

    A run covers the UTC day of its first snapshot time, with one request per
    batch of ``route_batches`` and time of day. ``reason`` is ``never_landed``
    where no response came at all, and ``failed`` where none was accepted.
    Responses outside the plan don't count.
    """
    first_second = F.floor(F.min("tick") / 86400) * 86400
    runs = responses.where("run_id is not null").groupBy("run_id").agg(first_second.alias("day"))
    n_batches = route_batches.agg(F.coalesce(F.max("batch_no"), F.lit(0))).first()[0]
    numbers = F.filter(F.sequence(F.lit(0), F.lit(n_batches)), lambda n: n > 0)
    ticks = F.sequence(F.col("day"), F.col("day") + 86399, F.lit(step_seconds).cast("long"))
    plan = runs.select("run_id", "day", F.explode(numbers).alias("batch_no")).select("run_id", "batch_no", F.explode(ticks).alias("tick"))
    landed = resolve_requests(responses).groupBy("run_id", "batch_no", "tick").agg(F.max("ok").alias("_ok"))
    return (
        plan.join(landed, ["run_id", "batch_no", "tick"], "left").where(~F.coalesce("_ok", F.lit(False)))
        .join(route_batches.select("batch_no", "routes"), "batch_no")
        .select("run_id", "batch_no", "tick", "routes", F.when(F.col("_ok").isNull(), "never_landed").otherwise("failed").alias("reason"))
    )


def epoch_seconds(text: str) -> int:
    """Epoch seconds of a UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``."""
    import datetime as dt

    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


# ------------------------------------------------------------------ queries

def response_retry_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attempt's body counts for each request, under the single-retry rule."""
    return resolve_requests(load_responses(spark, tables_dir)).select(
        "request_id", "run_id", "batch_no", "tick", "accepted_attempt", "ok", "final_status"
    )


def position_refetch_plan(spark: SparkSession, tables_dir: str, step_seconds: int = 1800) -> DataFrame:
    """Every planned request that has no data yet, to be sent again, with the reason."""
    return refetch_plan(load_responses(spark, tables_dir), route_batches(spark, tables_dir), step_seconds)


def failed_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose snapshot was lost, with the statuses of their attempts."""
    return (
        resolve_requests(load_responses(spark, tables_dir)).where(~F.col("ok"))
        .join(load_responses(spark, tables_dir).select("request_id", "routes").dropDuplicates(["request_id"]),
              "request_id")
        .select("request_id", "run_id", "batch_no", "tick", "routes", "statuses",
                F.size(F.split("routes", ",")).cast("int").alias("n_routes"))
    )


def response_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per position record of each accepted body, in array order."""
    return unnested(load_responses(spark, tables_dir)).select(
        "request_id", "pos", "fr24_id", "timestamp",
        F.col("lat").try_cast("double").alias("lat"), F.col("lon").try_cast("double").alias("lon"), "callsign",
    )


def position_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First record per flight id and timestamp across batches and ticks."""
    return dedupe_positions(unnested(load_responses(spark, tables_dir))).select(
        "fr24_id", "timestamp", "request_id", "pos"
    )


def typed_unnested(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contrail.operators.responses import typed_field

    rec = unnested(load_responses(spark, tables_dir))
    return rec.select("request_id", "run_id", "batch_no", "tick", "pos",
                      *[typed_field(f) if f not in ("timestamp", "eta") else F.col(f) for f in RECORD_FIELDS])


def position_bbox_filter(spark: SparkSession, tables_dir: str, box=CONTINENTAL_BOX) -> DataFrame:
    """Position records inside the latitude/longitude box, edges included."""
    north, south, west, east = box
    return bbox_filter(typed_unnested(spark, tables_dir), north, south, west, east).select("request_id", "pos", "lat", "lon")


def position_attribute_filter(spark: SparkSession, tables_dir: str, routes="route_list", operating_as=("AAL",),
                              painted_as=None, flight=None, callsign=None, reg=None) -> DataFrame:
    """Position records restricted by route, operator, livery, flight, callsign or registration lists.

    ``routes="route_list"`` takes the routes of the stored route list.
    """
    if isinstance(routes, str) and routes == "route_list":
        routes = read_table(spark, tables_dir, "route_list")
    out = attribute_filter(typed_unnested(spark, tables_dir), routes=routes, operating_as=operating_as,
                           painted_as=painted_as, flight=flight, callsign=callsign, reg=reg)
    return out.select("request_id", "pos", "orig_iata", "dest_iata", "operating_as", *[
        c for c in out.columns if c not in ("request_id", "pos", "orig_iata", "dest_iata", "operating_as")])


def snapshot_limit(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """At most ``n`` records per request, the first in array order."""
    return limit_per_group(unnested(load_responses(spark, tables_dir)), n).select("request_id", "pos", "fr24_id")


def position_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses to one deduplicated table of position snapshots."""
    return ingest(load_responses(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per request, per batch and overall, before and after dedupe, with failures."""
    responses = load_responses(spark, tables_dir)
    return count_records(resolve_requests(responses), unnested(responses))


def position_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write positions (JSON Lines), per-request counts and failed requests under ``out_dir``.

    Bodies are parsed once: the unnested records and the kept records are
    persisted for the three outputs and released afterwards.
    """
    responses = load_responses(spark, tables_dir)
    requests = resolve_requests(responses).persist(StorageLevel.MEMORY_AND_DISK)
    raw = unnested(responses).persist(StorageLevel.MEMORY_AND_DISK)
    kept = dedupe_positions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rest = [f for f in RECORD_FIELDS if f not in POSITION_COLUMNS]
        write_json_lines(typed_positions(kept).select(*POSITION_COLUMNS, *rest), f"{out_dir}/positions")
        write_table(count_records(requests, raw), f"{out_dir}/counts")
        routes = responses.select("request_id", "routes").dropDuplicates(["request_id"])
        failed = requests.where(~F.col("ok")).join(routes, "request_id").select(
            "request_id", "run_id", "batch_no", "tick", "routes", "statuses",
            F.size(F.split("routes", ",")).cast("int").alias("n_routes"))
        write_table(failed, f"{out_dir}/failed_requests")
    finally:
        for df in (kept, raw, requests):
            df.unpersist()


# Column order of exported records: identity, time and place first, then the other API fields.
EXPORT_FIELDS = ("fr24_id", "timestamp", "lat", "lon", "alt", "callsign",
                 *[f for f in RECORD_FIELDS if f not in ("fr24_id", "timestamp", "lat", "lon", "alt", "callsign")])


def position_record_schema() -> T.StructType:
    """Schema of an exported position record: the API fields, typed."""
    types = {"lat": T.DoubleType(), "lon": T.DoubleType(), "track": T.LongType(), "alt": T.LongType(),
             "gspeed": T.LongType(), "vspeed": T.LongType(), "timestamp": T.TimestampType(), "eta": T.TimestampType()}
    return T.StructType([T.StructField(f, types.get(f, T.StringType())) for f in EXPORT_FIELDS])


def export_positions_csv(spark: SparkSession, json_path: str, csv_path: str, array_files: bool = False) -> DataFrame:
    """Read position JSON records with an explicit schema and write them as CSV.

    ``json_path`` holds JSON Lines, or with ``array_files`` files that each
    hold one JSON array of records. Returns the CSV read back with the same
    schema.
    """
    schema = position_record_schema()
    records = read_json_records(spark, json_path, schema, multiline=array_files)
    write_csv(records, csv_path)
    return (
        spark.read.schema(schema).option("header", "true").option("nullValue", "").option("escape", '"')
        .option("multiLine", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").csv(csv_path)
    )


def positions_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested positions exported as JSON records, then converted to a headered CSV folder."""
    base = work_path(spark, "positions-export")
    write_json_lines(ingest(load_responses(spark, tables_dir)).select(*EXPORT_FIELDS), f"{base}/json")
    return export_positions_csv(spark, f"{base}/json", f"{base}/csv")


# ------------------------------------------------------------------ reports

def boxed_positions(spark: SparkSession, tables_dir: str, box=CONTINENTAL_BOX) -> DataFrame:
    north, south, west, east = box
    return bbox_filter(position_ingest(spark, tables_dir), north, south, west, east)


def airspace_load_by_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracked flights (and airborne ones) inside the box at each snapshot time."""
    return boxed_positions(spark, tables_dir).groupBy("run_id", "tick").agg(
        F.count_distinct("fr24_id").alias("flights"),
        F.count_distinct(F.when(F.col("alt") > 0, F.col("fr24_id"))).alias("airborne"),
    )


def flight_track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked flight: first and last seen, snapshot count, route and peak altitude."""
    pos = position_ingest(spark, tables_dir).where(F.col("fr24_id").isNotNull())
    first = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("run_id"), F.col("batch_no"), F.col("tick"))
    return pos.groupBy("fr24_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max("alt").alias("max_alt"),
        F.min_by(F.struct("orig_iata", "dest_iata", "flight"), first).alias("_f"),
    ).select("fr24_id", "first_seen", "last_seen", "n_snapshots", "max_alt",
             F.col("_f.orig_iata").alias("orig_iata"), F.col("_f.dest_iata").alias("dest_iata"),
             F.col("_f.flight").alias("flight"))


def route_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights, mean ground speed and peak altitude per tracked route."""
    pos = position_ingest(spark, tables_dir).where(F.col("orig_iata").isNotNull() & F.col("dest_iata").isNotNull())
    return pos.groupBy(F.concat_ws("-", "orig_iata", "dest_iata").alias("route")).agg(
        F.count_distinct("fr24_id").alias("n_flights"),
        F.avg("gspeed").alias("avg_gspeed"),
        F.max("alt").alias("max_alt"),
    )


def distinct_flights_per_route_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tracked flights per route and UTC day (HyperLogLog++)."""
    pos = position_ingest(spark, tables_dir)
    pos = pos.where(F.col("orig_iata").isNotNull() & F.col("dest_iata").isNotNull() & F.col("timestamp").isNotNull())
    return pos.groupBy(F.concat_ws("-", "orig_iata", "dest_iata").alias("route"), utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("fr24_id", rsd).alias("flights")
    )


def position_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked flight and run: snapshot times inside its seen span at which it was absent.

    The times are those that the run asked for, in any request; each run
    covers one day, so they are few.
    """
    pos = position_ingest(spark, tables_dir).where(F.col("fr24_id").isNotNull())
    runs = read_table(spark, tables_dir, "pos_responses").groupBy("run_id").agg(F.array_sort(F.collect_set("tick")).alias("_ticks"))
    seen = pos.groupBy("run_id", "fr24_id").agg(F.array_sort(F.collect_set("tick")).alias("_seen"))
    expected = F.filter("_ticks", lambda t: t.between(F.array_min("_seen"), F.array_max("_seen")))
    return seen.join(runs, "run_id").select(
        "run_id", "fr24_id", F.size("_seen").alias("n_seen"), F.size(expected).alias("n_expected"),
        F.array_except(expected, F.col("_seen")).alias("missing_ticks"),
    )
