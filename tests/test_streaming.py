"""Streaming jobs over deliveries that arrive out of order; rows are invented for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F
from contrail.streaming.weather import read_bucket_table, start_bucket_stream

RESP_SCHEMA = ("response_id long, request_id long, run_id long, batch_no int, tick long, routes string, attempt int, "
               "status int, received_at timestamp_ntz, body string")


def body(*recs):
    items = ",".join('{"fr24_id":"%s","timestamp":"%s","lat":%s,"lon":-90.0,"alt":100}' % r for r in recs)
    return '{"data":[%s]}' % items


OBS_SCHEMA = "obs_id long, station string, valid string, tmpf double, sknt double"


def test_bucket_stream_late_smaller_id_changes_bucket(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "obs"), str(tmp_path / "buckets"), str(tmp_path / "ckpt")
    spark.createDataFrame([(5, "dfw", "2023-01-01 07:53", None, 7.0), (9, "DFW", "2023-01-01 07:58", 50.0, 9.0),
                           (12, "ORD", "2023-01-01 08:53", 20.0, None)], OBS_SCHEMA).write.parquet(f"{landing}/a")

    def run():
        stream = spark.readStream.schema(OBS_SCHEMA).parquet(f"{landing}/*")
        start_bucket_stream(spark, stream, table, ckpt, measures=("tmpf", "sknt")).awaitTermination()

    run()
    first = {(r.station, str(r.valid_15)): (r.tmpf, r.sknt) for r in read_bucket_table(spark, table).collect()}
    assert first[("DFW", "2023-01-01 08:00:00")] == (50.0, 7.0)
    spark.createDataFrame([(2, " DFW", "2023-01-01 08:05", 41.0, None)], OBS_SCHEMA).write.parquet(f"{landing}/b")
    run()
    final = {(r.station, str(r.valid_15)): (r.tmpf, r.sknt) for r in read_bucket_table(spark, table).collect()}
    assert final == {("DFW", "2023-01-01 08:00:00"): (41.0, 7.0), ("ORD", "2023-01-01 09:00:00"): (20.0, None)}
    assert read_bucket_table(spark, table).where(F.col("station") == "DFW").count() == 1


def test_replay_lands_every_row_once_in_rising_order(spark, tmp_path):
    from contrail.streaming.replay import replay

    t0 = dt.datetime(2024, 1, 1)
    # Half of all rows share one time, and some have none.
    rows = [(i, None if i % 10 == 9 else t0 + dt.timedelta(hours=i % 7 if i % 2 else 3)) for i in range(200)]
    table, seen = spark.createDataFrame(rows, "n int, at timestamp_ntz").repartition(5), []
    for slices in (1, 12):
        landing, seen = str(tmp_path / f"landing{slices}"), []
        replay(table, "at", landing, lambda stream, seen=seen, landing=landing: seen.append({r.n: r["at"] for r in spark.read.parquet(landing).collect()}), slices)
        assert len(seen[-1]) == 200 == spark.read.parquet(landing).count() and 1 <= len(seen) <= slices
        for before, after in zip(seen, seen[1:], strict=False):
            assert max(t for t in before.values() if t) < min(t for n, t in after.items() if n not in before)
    assert len(seen) > 2
