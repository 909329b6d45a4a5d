"""Job-level invariants, approximations against exact answers, round trips and brute force."""

import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from contrail.plans import enrichment, flights, positions, segments
from contrail.sources.repair import repair_flight_files


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job", [enrichment.flight_aircraft_enrichment, enrichment.flight_weather_enrichment,
                                 enrichment.full_flight_enrichment, enrichment.route_month_aircraft])
def test_enrichment_keeps_one_row_per_leg(spark, odd, job):
    legs = flights.load_legs(spark, odd)
    out = job(spark, odd)
    assert out.count() == legs.count()
    assert out.select("leg_id").distinct().count() == legs.count()


def test_dedupe_is_idempotent(spark, odd):
    once = flights.dedupe_legs(flights.load_legs(spark, odd))
    twice = flights.dedupe_legs(once)
    assert once.count() == twice.count()
    assert once.select("leg_id").subtract(twice.select("leg_id")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf):
    a = enrichment.flight_weather_enrichment(spark, sf).select("leg_id", "DEP_tmpf", "ARR_skyc1")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = enrichment.flight_weather_enrichment(spark, sf).select("leg_id", "DEP_tmpf", "ARR_skyc1")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_delay_percentiles_within_rank_error(spark, sf):
    approx = {(r.airport, r.YEAR, r.MONTH): r for r in flights.delay_percentiles_approx(spark, sf).collect()}
    legs = flights.hub_origin(flights.with_delays(flights.with_flight_date(flights.load_legs(spark, sf))))
    vals = legs.where("airport is not null and dep_delay is not null and MONTH is not null").groupBy(
        "airport", "YEAR", "MONTH").agg(F.sort_array(F.collect_list("dep_delay")).alias("v")).collect()
    assert vals
    for r in vals:
        v, a = r.v, approx[(r.airport, r.YEAR, r.MONTH)]
        n = len(v)
        assert a.n == n
        for q, got in ((0.5, a.p50), (0.9, a.p90)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_flights_estimate_within_five_percent(spark, sf):
    est = positions.distinct_flights_per_route_approx(spark, sf)
    pos = positions.position_ingest(spark, sf).where("orig_iata is not null and dest_iata is not null")
    exact = pos.groupBy(F.concat_ws("-", "orig_iata", "dest_iata").alias("route"),
                        F.to_date(F.col("timestamp")).alias("day")).agg(F.count_distinct("fr24_id").alias("n"))
    joined = est.join(exact, ["route", "day"], "full").collect()
    assert joined
    for r in joined:
        assert abs(r.flights - r.n) <= max(1, 0.05 * r.n)


def test_hub_reachability_matches_breadth_first_search(spark, sf):
    got = {(r.hub, r.airport): r.legs for r in segments.hub_reachability(spark, sf).collect()}
    edges = segments.route_month_capacity(spark, sf).where("departures > 0").select("origin", "dest").distinct().collect()
    adj = {}
    for e in edges:
        adj.setdefault(e.origin, set()).add(e.dest)
    expected = {}
    for hub in ("DFW", "LGA", "JFK", "PHL", "DCA", "CLT", "MIA", "ORD", "PHX", "LAX"):
        dist = {hub: 0}
        queue = deque([hub])
        while queue:
            u = queue.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        expected.update({(hub, a): d for a, d in dist.items()})
    assert got == expected


def test_positions_csv_round_trip(spark, sf):
    back = positions.positions_to_csv(spark, sf)
    ingested = positions.position_ingest(spark, sf).select(*back.columns)
    assert back.exceptAll(ingested).count() == 0 and ingested.exceptAll(back).count() == 0


def test_flight_file_repair_on_broken_header(spark):
    # A made-up export with both header defects and a quoted field.
    text = ("FL_DATE,MKT_UNIQUE_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_\n"
            "TIME,WHEELS_OFF,CRS_ARR_TIME,ARR_TIME,WHEELS_ON,CANCELLED,DIVERTED 2023/1/1,AA,100,JFK,LAX,730,726.0,"
            "745,1100,1052,1044,0,0\n2023/1/2,AA,101,DFW,ORD,900,,,1120,,,1,0\n\n2023/1/3,\"A,A\",102,DFW,ORD,900,"
            "905,915,1120,1130,1125,0.0,0.0")
    files = spark.createDataFrame([("f.csv", text)], "file_name string, content string")
    rows = sorted(repair_flight_files(files).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert (rows[0].FL_DATE, rows[0].DEP_TIME, rows[0].CANCELLED) == ("2023/1/1", "726.0", 0.0)
    assert (rows[1].DEP_TIME, rows[1].CANCELLED) == (None, 1.0)
    assert rows[2].MKT_UNIQUE_CARRIER == "A,A" and all(r.n_fields == 13 for r in rows)


def test_validation_job_writes_clean_and_quarantine(spark, sf, tmp_path):
    out = str(tmp_path / "validated")
    flights.flight_legs_validation_job(spark, sf, out)
    clean = spark.read.parquet(f"{out}/is_valid=true")
    bad = spark.read.parquet(f"{out}/is_valid=false")
    assert clean.count() + bad.count() == flights.load_legs(spark, sf).count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_segment_canonical_scan_keeps_every_row(spark, odd):
    assert segments.segment_canonical_scan(spark, odd).count() == segments.load_segments(spark, odd).count()


def test_position_gap_report_matches_python(spark, sf):
    got = {(r.run_id, r.fr24_id): (r.n_seen, r.n_expected, sorted(r.missing_ticks))
           for r in positions.position_gap_report(spark, sf).collect()}
    ticks_by_run, seen, expected = {}, {}, {}
    for r in spark.read.parquet(f"{sf}/pos_responses.parquet").select("run_id", "tick").distinct().collect():
        ticks_by_run.setdefault(r.run_id, set()).add(r.tick)
    for r in positions.position_ingest(spark, sf).where("fr24_id is not null").select("run_id", "fr24_id", "tick").collect():
        seen.setdefault((r.run_id, r.fr24_id), set()).add(r.tick)
    for (run, fid), ticks in seen.items():
        span = {t for t in ticks_by_run[run] if min(ticks) <= t <= max(ticks)}
        expected[(run, fid)] = (len(ticks), len(span), sorted(span - ticks))
    assert got == expected


def test_position_ingest_job_writes_three_outputs(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    positions.position_ingest_job(spark, odd, out)
    written = spark.read.schema(positions.position_ingest(spark, odd).schema).json(f"{out}/positions")
    expected = positions.position_ingest(spark, odd)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    counts = spark.read.parquet(f"{out}/counts")
    assert counts.exceptAll(positions.ingest_counts(spark, odd)).count() == 0
    failed = spark.read.parquet(f"{out}/failed_requests")
    assert failed.exceptAll(positions.failed_request_report(spark, odd)).count() == 0


def test_repair_and_summary_jobs_write_their_tables(spark, odd, tmp_path):
    flights.flight_file_repair_job(spark, odd, str(tmp_path / "repaired"), str(tmp_path / "bad_lines"))
    repaired = spark.read.parquet(str(tmp_path / "repaired"))
    assert repaired.exceptAll(flights.flight_file_repair(spark, odd)).count() == 0
    assert repaired.count() == flights.flight_file_repair(spark, odd).count()
    spark.read.parquet(str(tmp_path / "bad_lines")).collect()
    segments.segment_summary_merge_job(spark, odd, str(tmp_path / "summary"))
    summary = spark.read.parquet(str(tmp_path / "summary")).select(*segments.SUMMARY_COLUMNS)
    assert summary.exceptAll(segments.segment_summary_merge(spark, odd)).count() == 0
    assert summary.count() == segments.segment_summary_merge(spark, odd).count()


def test_filtered_ingest_composes_limit_box_routes_and_dedupe(spark, sf):
    responses = positions.load_responses(spark, sf)
    everything = positions.ingest_filtered(responses)
    assert everything.exceptAll(positions.position_ingest(spark, sf)).count() == 0
    undeduped = positions.ingest_filtered(responses, dedupe=False)
    assert undeduped.count() == positions.response_unnest(spark, sf).count()
    limited = positions.ingest_filtered(responses, limit=5, dedupe=False)
    assert limited.count() == positions.snapshot_limit(spark, sf).count()
    boxed = positions.ingest_filtered(responses, box=positions.CONTINENTAL_BOX, dedupe=False)
    assert boxed.count() == positions.position_bbox_filter(spark, sf).count()
    routes = spark.read.parquet(f"{sf}/route_list.parquet")
    chosen = positions.ingest_filtered(responses, dedupe=False, routes=routes, operating_as=["AAL"])
    assert chosen.count() == positions.position_attribute_filter(spark, sf).count()
    assert positions.ingest_filtered(responses, box=positions.CONTINENTAL_BOX).where(
        "lat < 24.5 or lat > 50 or lon < -125 or lon > -66").count() == 0


def test_export_reads_a_json_array_file(spark, tmp_path):
    import json

    # Made-up records in the array layout a collection run saves.
    records = [
        {"fr24_id": "a1", "timestamp": "2024-01-01T00:00:00Z", "lat": 30.5, "lon": -90.25, "alt": 1000,
         "callsign": 'AAL "1", test', "flight": "AA1"},
        {"fr24_id": "b2", "timestamp": "2024-01-01T00:30:00Z", "lat": None, "lon": -91.0, "alt": None,
         "callsign": None, "eta": "2024-01-01T02:00:00Z"},
    ]
    src = tmp_path / "positions.json"
    src.write_text(json.dumps(records, indent=4))
    back = positions.export_positions_csv(spark, str(src), str(tmp_path / "csv"), array_files=True)
    rows = {r.fr24_id: r for r in back.collect()}
    assert set(rows) == {"a1", "b2"}
    assert (rows["a1"].lat, rows["a1"].alt, rows["a1"].callsign) == (30.5, 1000, 'AAL "1", test')
    assert (rows["b2"].lat, rows["b2"].callsign) == (None, None) and rows["b2"].eta is not None


def test_request_plan_and_counts_add_up(spark, sf):
    plan = positions.request_plan(spark, sf)
    n_batches = positions.route_batches(spark, sf).count()
    assert plan.count() == 48 * n_batches
    assert sorted(r.seq for r in plan.collect()) == list(range(1, 48 * n_batches + 1))
    counts = positions.ingest_counts(spark, sf)
    overall = counts.where("run_id is null and batch_no is null and tick is null").first()
    assert overall.raw_records == positions.response_unnest(spark, sf).count()
    assert overall.kept_records == positions.position_dedupe(spark, sf).count()
    assert overall.failed_requests == positions.failed_request_report(spark, sf).count()


def test_duplicate_report_treats_nulls_as_equal(spark, tmp_path):
    # Made-up deliveries: legs 1 and 3 are the same record (with a null field), 2 differs by case.
    cols = ("leg_id long, src_file string, line_no int, FL_DATE string, MKT_UNIQUE_CARRIER string, "
            "OP_CARRIER_FL_NUM string, ORIGIN string, DEST string, CRS_DEP_TIME string, DEP_TIME string, "
            "WHEELS_OFF string, CRS_ARR_TIME string, ARR_TIME string, WHEELS_ON string, CANCELLED double, "
            "DIVERTED double")
    rec = ["2023-01-01", "AA", "1", "DFW", "ORD", "0730", None, None, "0930", None, None, 1.0, 0.0]
    rows = [(1, "ontime_2023_02_d000.csv", 2, *rec), (2, "ontime_2023_01_d000.csv", 2, *(["2023-01-01", "aa"] + rec[2:])),
            (3, "ontime_2023_01_d000.csv", 3, *rec)]
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "flight_legs.parquet"))
    report = flights.duplicate_flight_report(spark, str(tmp_path)).collect()
    assert [(r.first_leg_id, r.copies, r.files) for r in report] == [
        (1, 2, ["ontime_2023_01_d000.csv", "ontime_2023_02_d000.csv"])]
    kept = flights.flight_legs_dedupe(spark, str(tmp_path)).collect()
    assert sorted(r.leg_id for r in kept) == [2, 3]


def test_summary_fails_naming_a_file_without_months(spark, odd, tmp_path):
    rows = segments.load_segments(spark, odd)
    broken = rows.withColumn("MONTH_NUM", F.lit(None).cast("string"))
    broken.write.parquet(str(tmp_path / "segment_rows.parquet"))
    spark.read.parquet(os.path.join(odd, "aircraft_codes.parquet")).write.parquet(str(tmp_path / "aircraft_codes.parquet"))
    with pytest.raises(ValueError, match="2024.*MONTH"):
        segments.segment_summary_merge(spark, str(tmp_path))
