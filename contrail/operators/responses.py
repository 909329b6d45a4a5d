"""Landed position API responses: retry rule, unnesting, dedupe and counts.

A request is one snapshot time for one batch of routes. It may have been
tried twice: the second attempt only follows a rate-limit answer (429) to
the first. A request yields data from attempt 1 when that answered 200, or
from attempt 2 when attempt 1 was 429 and attempt 2 answered 200; every
other request's snapshot is lost. Rows repeated under the same
``response_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one position record in a response body, in the API's order.
RECORD_FIELDS = (
    "fr24_id", "flight", "callsign", "lat", "lon", "track", "alt", "gspeed", "vspeed", "squawk",
    "timestamp", "source", "hex", "type", "reg", "painted_as", "operating_as",
    "orig_iata", "orig_icao", "dest_iata", "dest_icao", "eta",
)
_DOUBLE_FIELDS = ("lat", "lon")
_LONG_FIELDS = ("track", "alt", "gspeed", "vspeed")

# Fields are parsed as text and typed afterwards, so one odd value (an
# integer written as 1.0, a number in quotes) cannot void a whole body.
BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])))
])

REQUEST_COLUMNS = ("request_id", "run_id", "batch_no", "tick")


def typed_field(name: str, src=None):
    c = F.col(src or name)
    if name in _DOUBLE_FIELDS:
        return c.try_cast("double").alias(name)
    if name in _LONG_FIELDS:
        return c.try_cast("double").try_cast("long").alias(name)
    return c.alias(name)


def _attempt_statuses(responses: DataFrame) -> DataFrame:
    """Per response row: its attempt's first copy flag and the request's statuses."""
    by_req = Window.partitionBy("request_id")
    ordered = by_req.orderBy("attempt", "response_id")
    first_of_attempt = F.lag("attempt").over(ordered)
    df = responses.withColumn("_prev_attempt", first_of_attempt).where(
        F.col("_prev_attempt").isNull() | (F.col("_prev_attempt") != F.col("attempt"))
    ).drop("_prev_attempt")
    s1 = F.max(F.when(F.col("attempt") == 1, F.col("status"))).over(by_req)
    s2 = F.max(F.when(F.col("attempt") == 2, F.col("status"))).over(by_req)
    accepted = F.when(s1 == 200, F.lit(1)).when((s1 == 429) & (s2 == 200), F.lit(2))
    return df.withColumn("accepted_attempt", accepted.cast("int"))


def accepted_responses(responses: DataFrame) -> DataFrame:
    """The response row whose body counts, one per accepted request.

    Copies and repeated attempts are resolved in the same window (one
    shuffle on ``request_id``), so bodies cross the network once.
    """
    df = _attempt_statuses(responses.select(*REQUEST_COLUMNS, "response_id", "attempt", "status", "body"))
    return df.where(F.col("attempt") == F.col("accepted_attempt")).select(*REQUEST_COLUMNS, "attempt", "body")


def resolve_requests(responses: DataFrame) -> DataFrame:
    """One row per request: accepted attempt (or null), ``ok`` and the last attempt's status."""
    df = _attempt_statuses(responses.select(*REQUEST_COLUMNS, "response_id", "attempt", "status"))
    return df.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("batch_no").alias("batch_no"),
        F.first("tick").alias("tick"),
        F.first("accepted_attempt").alias("accepted_attempt"),
        F.max_by("status", "attempt").alias("final_status"),
        F.array_sort(F.collect_list(F.struct("attempt", "status"))).alias("_attempts"),
    ).select(
        "request_id", "run_id", "batch_no", "tick", "accepted_attempt",
        F.col("accepted_attempt").isNotNull().alias("ok"), "final_status",
        F.transform("_attempts", lambda a: a["status"]).alias("statuses"),
    )


def unnest_records(accepted: DataFrame) -> DataFrame:
    """One row per element of the accepted body's ``data`` array, with ``pos``.

    Missing or empty arrays and bodies that are not valid JSON give no rows.
    Record fields keep their JSON text; see :func:`typed_field`.
    """
    # Read as the only element of an array, a body with anything after its end is not valid.
    wrapped = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false"})
    parsed = accepted.select(*REQUEST_COLUMNS, wrapped.alias("_all")).where(F.size("_all") == 1).select(
        *REQUEST_COLUMNS, F.get("_all", F.lit(0)).alias("_b"))
    exploded = parsed.select(*REQUEST_COLUMNS, F.posexplode("_b.data").alias("pos", "_r"))
    return exploded.select(*REQUEST_COLUMNS, F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS])


POSITION_ORDER = ("run_id", "batch_no", "tick", "request_id", "pos")


def dedupe_positions(records: DataFrame) -> DataFrame:
    """First record per ``(fr24_id, timestamp)`` text, nulls equal, in request and array order."""
    from contrail.operators.ordering import keep_first

    return keep_first(records, ["fr24_id", "timestamp"], list(POSITION_ORDER))


def typed_positions(records: DataFrame) -> DataFrame:
    """Typed position table: times become instants (``Z`` is UTC), numbers numbers."""
    cols = []
    for f in RECORD_FIELDS:
        if f in ("timestamp", "eta"):
            cols.append(F.try_to_timestamp(F.col(f)).alias(f))
        else:
            cols.append(typed_field(f))
    extra = [c for c in records.columns if c not in RECORD_FIELDS]
    return records.select(*extra, *cols)


def ingest_counts(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Record counts per request, per batch and overall, before and after dedupe.

    ``requests`` holds one row per request with ``ok``; every request appears,
    with zero counts when it yielded nothing. The dedupe only marks the first
    ``records`` of a key, so both counts come from one reading of the bodies.
    """
    first = F.row_number().over(Window.partitionBy("fr24_id", "timestamp").orderBy(*POSITION_ORDER)) == 1
    counts = records.select(*POSITION_ORDER, "fr24_id", "timestamp").withColumn("_first", first).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("raw_records"), F.count_if("_first").alias("kept_records"))
    per_req = (
        requests.select("request_id", "run_id", "batch_no", "tick", "ok")
        .join(counts, "request_id", "left")
        .select(
            "run_id", "batch_no", "tick",
            F.coalesce("raw_records", F.lit(0)).alias("raw_records"),
            F.coalesce("kept_records", F.lit(0)).alias("kept_records"),
            F.when(F.col("ok"), 0).otherwise(1).alias("failed"),
        )
    )
    return per_req.groupingSets(
        [["run_id", "batch_no", "tick"], ["run_id", "batch_no"], []], "run_id", "batch_no", "tick"
    ).agg(
        F.sum("raw_records").cast("long").alias("raw_records"),
        F.sum("kept_records").cast("long").alias("kept_records"),
        F.sum("failed").cast("long").alias("failed_requests"),
    )
