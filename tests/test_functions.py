"""Column expressions on hand-built edge cases (values invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import (
    aircraft_lookup_key,
    aircraft_segment_key,
    clean_code,
    clock_minutes,
    description_key,
    pad_clock,
    pad_clocks,
    parse_flight_date,
    parse_observation_time,
    round_quarter_hour,
    to_number,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {typ}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_clean_code_strips_unicode_space_and_upper_cases(spark):
    assert one_col(spark, [" dfw ", "\tlax ", None, "", "JFK"], clean_code) == ["DFW", "LAX", None, "", "JFK"]


def test_clean_code_is_idempotent(spark):
    vals = [" dfw ", " ord\n", None, "x y "]
    once = one_col(spark, vals, clean_code)
    assert one_col(spark, once, clean_code) == once


def test_clock_padding_cases(spark):
    vals = ["726.0", "5", "7:30", None, "2400", "12345", "", "n/a"]
    assert one_col(spark, vals, pad_clock) == ["0726", "0005", "0007", None, "2400", "12345", None, None]


def test_padding_clock_columns_reads_each_text_once(spark):
    vals = ["726.0", "5", "7:30", None, "2400", "12345", "", "n/a"]
    padded = pad_clocks(spark.createDataFrame([(v, v) for v in vals], "a string, b string"), ["a", "b"])
    assert [tuple(r) for r in padded.collect()] == [(v, v) for v in one_col(spark, vals, pad_clock)]
    assert padded._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 2


def test_clock_minutes_cases(spark):
    vals = ["0730", "730", "7:30", "0730.0", "5", "45.0", "7:5", "12345", "0000", "2400",
            "2401", "1260", "75", "", None, "99:99", " 7:30 "]
    expected = [450, 450, 450, 450, 5, 45, 7, 754, 0, 0, None, None, None, None, None, None, 450]
    assert one_col(spark, vals, clock_minutes) == expected


def test_flight_date_layouts_and_epochs(spark):
    vals = ["2023-01-05", "2023/1/5", "1/5/2023 12:00:00 AM", "20230105", "1672876800", "1672876800000",
            "1672876800000000000", "junk", "0000-00-00", "", None, " 2023-01-05 ", "2023-01-05T00:00:00"]
    day = dt.datetime(2023, 1, 5)
    expected = [day, day, day, day, day, day, day, None, None, None, None, day, day]
    assert one_col(spark, vals, parse_flight_date) == expected


def test_observation_time_layouts(spark):
    vals = ["2023-07-28 17:53", "2023-07-28T17:53:00", "M", None]
    t = dt.datetime(2023, 7, 28, 17, 53)
    assert one_col(spark, vals, parse_observation_time) == [t, t, None, None]


def test_quarter_hour_rounding_ties_to_even(spark):
    vals = ["2023-01-01 00:07:29", "2023-01-01 00:07:30", "2023-01-01 00:07:30.9", "2023-01-01 00:07:31",
            "2023-01-01 00:22:30", "2023-12-31 23:52:30", "2023-01-01 00:37:30"]
    df = spark.createDataFrame([(v,) for v in vals], "c string").select(F.col("c").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(round_quarter_hour("t")).collect()]
    mk = dt.datetime
    assert got == [mk(2023, 1, 1, 0, 0), mk(2023, 1, 1, 0, 0), mk(2023, 1, 1, 0, 0), mk(2023, 1, 1, 0, 15),
                   mk(2023, 1, 1, 0, 30), mk(2024, 1, 1, 0, 0), mk(2023, 1, 1, 0, 30)]


def test_quarter_hour_rounding_moves_at_most_450s_and_is_idempotent(spark):
    df = spark.range(0, 86400 * 2, 37).select(
        F.timestamp_add("SECOND", F.col("id"), F.lit("2024-02-28 00:00:00").cast("timestamp_ntz")).alias("t"))
    r = df.select("t", round_quarter_hour("t").alias("r")).select(
        "r", F.abs(F.timestamp_diff("SECOND", "t", "r")).alias("d"), round_quarter_hour("r").alias("rr"))
    assert r.where("d > 450").count() == 0
    assert r.where("r <> rr").count() == 0


def test_aircraft_keys(spark):
    assert one_col(spark, ["26", "A-614", "622.0", None], aircraft_segment_key) == ["026", "614", "6220", "000"]
    assert one_col(spark, ["26", "abc", None, "0026"], aircraft_lookup_key) == ["026", "", "", "0026"]


def test_description_key(spark):
    assert one_col(spark, [" boeing  737 ", "Boeing\t737", None, "a b"], description_key) == \
        ["BOEING 737", "BOEING 737", "", "A B"]


def test_to_number(spark):
    assert one_col(spark, ["01", "1", "1.0", " 2023.0 ", "x", None], to_number) == [1.0, 1.0, 1.0, 2023.0, None, None]


def test_times_keep_their_clock_reading_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2023-03-12 does not exist in New York (clocks jump to 03:00).
        obs = one_col(spark, ["2023-03-12 02:30"], parse_observation_time)
        day = one_col(spark, ["3/12/2023 2:30:00 AM", "2023-03-12"], parse_flight_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert obs == [dt.datetime(2023, 3, 12, 2, 30)]
    assert day == [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12)]
