"""Operators on small built tables; rows are invented for the tests."""

import pytest
from pyspark.sql import functions as F
from contrail.operators.ordering import keep_first, ordinal
from contrail.operators.responses import accepted_responses, resolve_requests, unnest_records
from contrail.operators.segments import canonical_scan, check_layout
from contrail.operators.weather import attach_weather, weather_buckets


def test_keep_first_null_equal_empty_and_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "a", None, 3), (2, "a", "", 1), (3, "a", "x", 2), (4, None, "x", 5), (5, None, "x", 4)],
        "id int, k1 string, k2 string, o int")
    out = keep_first(df, ["k1", "k2"], ["o"], null_as_empty=True)
    assert sorted(r.id for r in out.collect()) == [2, 3, 5]
    again = keep_first(out, ["k1", "k2"], ["o"], null_as_empty=True)
    assert sorted(r.id for r in again.collect()) == [2, 3, 5]


def test_keep_first_unknown_key_raises(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        keep_first(df, ["missing"], ["a"])


def test_ordinal_is_dense_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("pos")).repartition(13)
    got = [r.ordinal for r in ordinal(df, ["pos"]).orderBy("pos").collect()]
    assert got == list(range(1, 1001))


def test_bucket_takes_first_non_null_per_measure(spark):
    obs = spark.createDataFrame(
        [(1, "DFW", "2023-01-01 07:53", None, 5.0), (2, "DFW", "2023-01-01 07:58", 41.0, 7.0)],
        "obs_id long, station string, valid string, tmpf double, sknt double",
    ).withColumn("valid", F.col("valid").cast("timestamp_ntz"))
    rows = weather_buckets(obs, ["tmpf", "sknt"]).collect()
    assert len(rows) == 1 and (rows[0].tmpf, rows[0].sknt) == (41.0, 5.0)


def _flights(spark):
    # Made-up flights: one with a matching departure bucket, one with none, one with null keys.
    return spark.createDataFrame(
        [(1, "DFW", "ORD", "2023-01-01 08:00", "2023-01-01 10:00"),
         (2, "DFW", "ORD", "2023-01-01 07:45", "2023-01-01 10:15"),
         (3, None, "ORD", None, "2023-01-01 10:00")],
        "leg_id long, ORIGIN string, DEST string, DEP_ROUND string, ARR_ROUND string",
    ).withColumn("DEP_ROUND", F.col("DEP_ROUND").cast("timestamp_ntz")).withColumn(
        "ARR_ROUND", F.col("ARR_ROUND").cast("timestamp_ntz"))


def test_attach_weather_exact_bucket_and_keeps_rows(spark):
    buckets = spark.createDataFrame(
        [("DFW", "2023-01-01 08:00", 41.0), ("ORD", "2023-01-01 10:00", 20.0)],
        "station string, valid_15 string, tmpf double").withColumn("valid_15", F.col("valid_15").cast("timestamp_ntz"))
    out = {r.leg_id: r for r in attach_weather(_flights(spark), buckets).collect()}
    assert len(out) == 3
    assert (out[1].DEP_tmpf, out[1].ARR_tmpf) == (41.0, 20.0)
    assert (out[2].DEP_tmpf, out[2].ARR_tmpf) == (None, None)
    assert (out[3].DEP_tmpf, out[3].ARR_tmpf) == (None, 20.0)


def test_attach_weather_rejects_name_clash(spark):
    buckets = spark.createDataFrame([("DFW", None, 1.0)], "station string, valid_15 timestamp_ntz, tmpf double")
    flights = _flights(spark).withColumn("dep_TMPF", F.lit(1))
    with pytest.raises(ValueError):
        attach_weather(flights, buckets)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "response_id long, request_id long, run_id long, batch_no int, tick long, attempt int, status int, body string")


def test_retry_rule(spark):
    # Made-up response rows for four requests.
    ok = '{"data":[{"fr24_id":"a","timestamp":"2024-01-01T00:00:00Z","lat":1.5}]}'
    rows = [
        (1, 10, 0, 1, 100, 1, 200, ok), (1, 10, 0, 1, 100, 1, 200, ok),
        (2, 11, 0, 1, 200, 1, 429, "{}"), (3, 11, 0, 1, 200, 2, 200, ok),
        (4, 12, 0, 1, 300, 1, 429, "{}"), (5, 12, 0, 1, 300, 2, 429, "{}"),
        (6, 13, 0, 1, 400, 1, 500, "{}"), (7, 13, 0, 1, 400, 2, 200, ok),
    ]
    res = {r.request_id: r for r in resolve_requests(_responses(spark, rows)).collect()}
    assert (res[10].accepted_attempt, res[10].ok, res[10].statuses) == (1, True, [200])
    assert (res[11].accepted_attempt, res[11].final_status) == (2, 200)
    assert (res[12].ok, res[12].statuses) == (False, [429, 429])
    assert (res[13].ok, res[13].final_status) == (False, 200)


def test_unnest_order_and_bad_bodies(spark):
    # Made-up bodies: two records, empty array, no data member, cut-off JSON.
    rows = [
        (1, 1, 0, 1, 1, 1, 200, '{"data":[{"fr24_id":"x","alt":100},{"fr24_id":"y","alt":200.0}]}'),
        (2, 2, 0, 1, 2, 1, 200, '{"data":[]}'),
        (3, 3, 0, 1, 3, 1, 200, '{"message":"ok"}'),
        (4, 4, 0, 1, 4, 1, 200, '{"data":[{"fr24_id":"z"'),
    ]
    rec = unnest_records(accepted_responses(_responses(spark, rows))).collect()
    assert [(r.request_id, r.pos, r.fr24_id) for r in sorted(rec, key=lambda r: r.pos)] == [(1, 0, "x"), (1, 1, "y")]


def test_canonical_scan_aliases_and_missing_column(spark):
    df = spark.createDataFrame(
        [(1, "f1", "AA", None, "DFW", None, "ORD", None, "2023", None, "1", None, "NA", None),
         (2, "f2", None, "aa", None, "LGA", None, "JFK", None, "2024.0", None, "01", None, "622")],
        "seg_id long, src_file string, UNIQUE_CARRIER string, OP_UNIQUE_CARRIER string, ORIGIN string, "
        "ORIGIN_AIRPORT string, DEST string, DEST_AIRPORT string, YEAR string, FLIGHT_YEAR string, MONTH string, "
        "MONTH_NUM string, AIRCRAFT_TYPE string, AIRCRAFT_TYPE_CODE string")
    rows = {r.seg_id: r for r in canonical_scan(df).collect()}
    assert (rows[1].UNIQUE_CARRIER, rows[1].AIRCRAFT_TYPE) == ("AA", None)
    assert (rows[2].UNIQUE_CARRIER, rows[2].ORIGIN, rows[2].YEAR, rows[2].AIRCRAFT_TYPE) == ("aa", "LGA", "2024.0", "622")
    with pytest.raises(ValueError, match="YEAR"):
        canonical_scan(df.drop("YEAR", "FLIGHT_YEAR"))
    with pytest.raises(ValueError, match="f2"):
        check_layout(df.withColumn("MONTH_NUM", F.lit(None).cast("string")))


def test_union_by_name_tags_inputs_and_fills_gaps(spark):
    from contrail.operators.segments import union_by_name

    a = spark.createDataFrame([(1, "x")], "id int, A string")
    b = spark.createDataFrame([("y", 2)], "B string, id int")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: r.input_index)
    assert [(r.id, r.A, r.B, r.input_index) for r in rows] == [(1, "x", None, 0), (2, None, "y", 1)]


def test_conform_columns_orders_casts_and_adds(spark):
    from pyspark.sql import types as T

    from contrail.operators.segments import conform_columns

    df = spark.createDataFrame([("7", "keep")], "year string, extra string")
    schema = T.StructType([T.StructField("MONTH", T.StringType()), T.StructField("YEAR", T.IntegerType())])
    out = conform_columns(df, schema)
    assert out.columns == ["MONTH", "YEAR"] and tuple(out.first()) == (None, 7)


def test_snapshot_grid_inclusive_and_empty(spark):
    from contrail.plans.positions import snapshot_grid

    ticks = [r.tick for r in snapshot_grid(spark, "2024-01-01 00:00:00", "2024-01-01 23:59:59", 1800).collect()]
    assert len(ticks) == 48 and ticks[0] == 1704067200 and ticks[-1] == 1704067200 + 47 * 1800
    assert snapshot_grid(spark, "2024-01-02 00:00:00", "2024-01-01 00:00:00", 1800).count() == 0


def test_hub_filters_trim_only_when_asked(spark):
    from contrail.operators.filters import carrier_hub_filter, hub_pair_filter

    # Made-up legs with padded, lower-case and missing codes.
    df = spark.createDataFrame(
        [(1, "dfw", "ORD", " aa "), (2, " DFW ", "ORD", "AA"), (3, None, "ORD", "AA"), (4, "DFW", "BOS", "AA")],
        "id int, ORIGIN string, DEST string, UNIQUE_CARRIER string")
    assert sorted(r.id for r in hub_pair_filter(df, trim=False).collect()) == [1]
    assert sorted(r.id for r in hub_pair_filter(df, trim=True).collect()) == [1, 2]
    kept = carrier_hub_filter(df, carrier="aa").collect()
    assert sorted(r.id for r in kept) == [1, 2] and {r.ORIGIN for r in kept} == {"dfw", " DFW "}


def test_bodies_that_are_not_one_json_object_give_no_records(spark):
    # Made-up response bodies: valid, with text after the end, in single quotes, cut off, two objects, null.
    good = '{"data": [{"fr24_id": "a", "alt": "99999999999999999999999"}]}'
    bodies = [good, good + " x", good.replace('"', "'"), good[:-3], good + "," + good, None]
    df = spark.createDataFrame([(i, 1, 1, 1, b) for i, b in enumerate(bodies)],
                               "request_id long, run_id long, batch_no int, tick long, body string")
    from contrail.operators.responses import typed_positions, unnest_records

    rows = typed_positions(unnest_records(df)).collect()
    assert [(r.request_id, r.fr24_id, r.alt) for r in rows] == [(0, "a", None)]


def test_only_plain_decimals_are_numbers(spark):
    from contrail.functions import to_number

    texts = ["12", " 012.50 ", "1e3", ".5", "12D", "5f", "nan", "Infinity", "", None, "1 2"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t")).collect()]
    assert got == [12.0, 12.5, 1000.0, 0.5] + [None] * 7
