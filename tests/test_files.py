"""The file pipelines over CSV exports written from the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from contrail import DEFAULT_HUBS
from contrail.plans import enrichment, files, flights
from contrail.sources.repair import FLIGHT_COLUMNS, repair_flight_files, scan_flight_exports
from tests.compare import rows_multiset

LAYOUT_2023 = ["UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE"]
LAYOUT_2024 = ["OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT", "DEST_AIRPORT", "FLIGHT_YEAR", "MONTH_NUM", "AIRCRAFT_TYPE_CODE"]
PASS = ["DEPARTURES_PERFORMED", "SEATS", "PASSENGERS", "DISTANCE"]


def test_exports_count_in_the_order_given(spark, tmp_path):
    def write(name, *lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return str(tmp_path / name)

    header = "UNIQUE_CARRIER,ORIGIN,DEST,YEAR,MONTH,AIRCRAFT_TYPE,AIRCRAFT_CONFIG"
    first = write("b.csv", header, "AA,DFW,ORD,2023,1,614,1", "AA,ORD,DFW,2023,1,,622", "ZZ,XNA,DFW,2023,1,614,1")
    second = write("a.csv", header, "AA,DFW,ORD,2023,1,622,1")
    types = write("types.csv", "Code,Description", "614,Small", "622,Large")
    described = lambda **options: {(r.ORIGIN, r.DEST): r.DESCRIPTION for r in files.segment_summary_from_files(
        spark, [first, second], types, **options).collect()}
    assert described() == {("DFW", "ORD"): "Small", ("ORD", "DFW"): ""}
    assert described(carrier=None, hubs=None) == {("DFW", "ORD"): "Small", ("ORD", "DFW"): "", ("XNA", "DFW"): "Small"}

    early = write("late.csv", "station,valid,tmpf", "DFW,2023-01-01 08:00,50.0")
    late = write("early.csv", "station,valid,tmpf", "DFW,2023-01-01 08:01,60.0", *["ORD,2023-01-01 08:00,20.0"] * 50)
    columns = "leg_id long, FL_DATE string, ORIGIN string, DEST string, CRS_DEP_TIME string, DEP_TIME string, CRS_ARR_TIME string, ARR_TIME string"
    flights = spark.createDataFrame([(1, "2023-01-01", "DFW", "ORD", "0800", "0800", "1000", "1000")], columns)
    assert files.flight_weather_from_files(spark, flights, [early, late]).first().DEP_tmpf == 50.0


def test_large_exports_are_read_in_splits_with_the_same_rows(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "flight_files.parquet"))
    for r in table.collect():
        (tmp_path / f"{r.file_name} %+ü").write_text(r.content)
    small = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2 * table.count()
        got = scan_flight_exports(spark, str(tmp_path)).withColumn("file_name", F.regexp_extract("file_name", "^[^ %]+", 0)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows_multiset(got) == rows_multiset(repair_flight_files(table).collect())


def test_many_exports_with_different_headers_are_one_scan(spark, tmp_path):
    names = [("UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "SEATS"), ("month_num", "flight_year", '"Dest_Airport"', "ORIGIN_AIRPORT", "CARRIER", "X", "AIRCRAFT_GROUP")]
    expected, paths = [], []
    for i in range(60):
        own, values = [("AA", f"o{i}", f"d,{i}", "2023", "1", "5"), ("2", "2024", f"d,{i}", f"o{i}", "NULL", "x", "622")][i % 2], []
        for k in range(3):
            values.append(",".join(f'"{v}"' if "," in v else v for v in own))
            expected.append((len(expected), f"f{i:02d}.csv", k + 2, *(own[:5] if i % 2 == 0 else (None, *own[3:1:-1], own[1], own[0])), own[6] if i % 2 else None, None if i % 2 else own[5]))
        paths.append(str(tmp_path / f"f{i:02d}.csv"))
        (tmp_path / f"f{i:02d}.csv").write_text("\n".join([",".join(names[i % 2]), *values]) + "\n" * (i % 3))
    rows = files.read_segment_exports(spark, paths)
    columns = ["seg_id", "src_file", "line_no", "UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH", "AIRCRAFT_TYPE", "SEATS"]
    assert sorted(map(tuple, rows.select(columns).collect())) == expected
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation") <= 4
    (tmp_path / "bad.csv").write_text("ORIGIN,DEST\na,b\n")
    with pytest.raises(ValueError, match="bad.csv has no column for UNIQUE_CARRIER"):
        files.read_segment_exports(spark, [*paths, str(tmp_path / "bad.csv")])


def test_missing_texts_of_exports_are_null(spark, data_root):
    row = {c: "NA" for c in FLIGHT_COLUMNS} | {"ORIGIN": "#N/A N/A", "DEST": "none", "CANCELLED": float("nan"), "DIVERTED": 1.0}
    got = enrichment.without_missing_texts(spark.createDataFrame([row])).first()
    assert {c: v for c, v in got.asDict().items() if v is not None} == {"DEST": "none", "DIVERTED": 1.0}


def test_export_enrichment_keeps_every_line_and_moves_no_flight_for_its_aircraft(spark, data_root):
    tables = os.path.join(data_root, "odd")
    df = enrichment.flight_export_enrichment(spark, tables)
    assert df.count() == flights.flight_file_repair(spark, tables).count() == df.select("file_name", "line_no").distinct().count()
    hubs = enrichment.flight_export_enrichment(spark, tables, DEFAULT_HUBS)
    assert {r[0] for r in hubs.select("ORIGIN").distinct().collect()} <= set(DEFAULT_HUBS)
    plan = enrichment.flight_aircraft_enrichment(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
