"""Models: held-out accuracy on tables with a planted signal (rows invented for the tests)."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from contrail.plans import models


def _write_tables(spark, base, n=4000, seed=3):
    rng = random.Random(seed)
    legs, obs = [], []
    hubs = ["DFW", "ORD", "LAX", "JFK"]
    for i in range(n):
        o = rng.choice(hubs)
        d = rng.choice([h for h in hubs if h != o])
        day = 1 + i % 28
        hour = rng.randint(6, 21)
        # Flights out of ORD in low visibility are mostly cancelled; others rarely.
        vsby = rng.choice([0.5, 1.0, 10.0, 10.0]) if o == "ORD" else 10.0
        cancelled = 1.0 if (o == "ORD" and vsby < 2 and rng.random() < 0.9) or rng.random() < 0.02 else 0.0
        legs.append((i, "ontime_2023_03_d000.csv", i + 2, f"2023-03-{day:02d}", "AA", str(100 + i), o, d,
                     f"{hour:02d}00", None if cancelled else f"{hour:02d}05", None, f"{hour + 2:02d}00",
                     None if cancelled else f"{hour + 2:02d}10", None, cancelled, 0.0))
        obs.append((i, o, f"2023-03-{day:02d} {hour:02d}:00", 50.0, 30.0, 60.0, 180.0, 8.0, None, vsby, 30.0,
                    "0.00", "CLR", None, "made-up report"))
    legs_schema = ("leg_id long, src_file string, line_no int, FL_DATE string, MKT_UNIQUE_CARRIER string, "
                   "OP_CARRIER_FL_NUM string, ORIGIN string, DEST string, CRS_DEP_TIME string, DEP_TIME string, "
                   "WHEELS_OFF string, CRS_ARR_TIME string, ARR_TIME string, WHEELS_ON string, CANCELLED double, "
                   "DIVERTED double")
    obs_schema = ("obs_id long, station string, valid string, tmpf double, dwpf double, relh double, drct double, "
                  "sknt double, gust double, vsby double, alti double, p01i string, skyc1 string, wxcodes string, "
                  "metar string")
    spark.createDataFrame(legs, legs_schema).coalesce(1).write.parquet(os.path.join(base, "flight_legs.parquet"))
    spark.createDataFrame(obs, obs_schema).coalesce(1).write.parquet(os.path.join(base, "metar_obs.parquet"))


def test_cancellation_model_learns_planted_signal(spark, tmp_path):
    base = str(tmp_path)
    _write_tables(spark, base)
    scored = models.cancellation_risk_model(spark, base)
    assert scored.count() == 4000
    assert scored.where("cancel_prob < 0 or cancel_prob > 1").count() == 0
    assert models.cancellation_model_auc(scored) > 0.85


def test_cancellation_model_scores_every_stored_flight(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    scored = models.cancellation_risk_model(spark, sf, max_iter=10)
    assert scored.count() == spark.read.parquet(f"{sf}/flight_legs.parquet").count()
    assert scored.where(F.col("cancel_prob").isNull()).count() == 0


def test_arrival_lies_between_the_last_snapshot_and_the_next(spark, tmp_path):
    start = 1704067200
    rows = []
    for k, (minute, flights) in enumerate([(0, ["f1", "f2"]), (30, ["f1", "f2"]), (120, ["f2"]), (130, ["f2", "f3"])]):
        seen = f"2024-01-01T{minute // 60:02d}:{minute % 60:02d}:00Z"
        records = ",".join(f'{{"fr24_id":"{f}","timestamp":"{seen}","lat":30.0,"lon":-90.0}}' for f in flights)
        rows.append((k, k, 0, 1, start + minute * 60, "A-B", 1, 200, dt.datetime(2024, 1, 2), f'{{"data":[{records}]}}'))
    schema = ("response_id long, request_id long, run_id long, batch_no int, tick long, routes string, attempt int, "
              "status int, received_at timestamp_ntz, body string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pos_responses.parquet"))
    got = models.arrival_examples(spark, str(tmp_path)).select("fr24_id", "minutes_left").collect()
    assert sorted(map(tuple, got)) == [("f1", 45.0), ("f1", 75.0)]


def test_arrival_model_reports_errors_on_held_out_tracks(spark, data_root):
    scored = models.arrival_time_model(spark, os.path.join(data_root, "sf0.01"), max_iter=10)
    errs = models.arrival_model_errors(scored)
    assert errs["n"] > 0 and errs["model_mae"] is not None and errs["eta_mae"] is not None


def test_track_matching_keeps_every_track(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    out = models.track_to_leg_matching(spark, sf)
    assert out.count() == out.select("fr24_id").distinct().count() == models.tracks(spark, sf).where(
        "carrier <> ''").count()
