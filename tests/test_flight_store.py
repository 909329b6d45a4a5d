"""The stored flight table: repeated, late and interrupted loads; rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import flight_store
from contrail.plans.flights import dedupe_legs, load_legs


def files_by_month(store):
    found = {}
    for folder, _, names in os.walk(f"{store}/flights"):
        month = folder.rpartition("flight_month=")[2]
        found.setdefault(month, set()).update(os.path.join(folder, n) for n in names if n.endswith(".parquet"))
    return found


def test_deliveries_in_any_order_store_each_flight_once(spark, data_root, tmp_path):
    legs, store = load_legs(spark, os.path.join(data_root, "odd")), str(tmp_path)
    first = F.col("src_file").contains("2023")
    flight_store.load_flights(spark, store, legs.where(first))
    flight_store.load_flights(spark, store, legs.where(~first))
    got = flight_store.read_flights(spark, store)
    rows, files = got.collect(), files_by_month(store)
    assert {r.leg_id for r in rows} == {r.leg_id for r in dedupe_legs(legs.withColumn("src_file", F.concat(F.when(first, "0").otherwise("1"), "src_file"))).collect()}
    assert len(rows) == got.select("leg_id").distinct().count() and any(r.flight_month is None for r in rows)
    assert all(r.flight_month is None or r.flight_month.day == 1 for r in rows)
    flight_store.load_flights(spark, store, legs)
    assert files_by_month(store) == files and flight_store.read_flights(spark, store).count() == len(rows)


def test_untouched_months_keep_their_files_and_a_stopped_load_changes_nothing(spark, data_root, tmp_path, monkeypatch):
    legs, store = load_legs(spark, os.path.join(data_root, "odd")).withColumn("FL_DATE", F.lit("2023-01-05")), str(tmp_path)
    flight_store.load_flights(spark, store, legs.where("leg_id % 2 = 0").withColumn("src_file", F.lit("a")))
    before, n = files_by_month(store), flight_store.read_flights(spark, store).count()
    late = legs.where("leg_id % 2 = 1").withColumns({"src_file": F.lit("b"), "FL_DATE": F.lit("2023-02-01")})
    with monkeypatch.context() as patch:
        # The load stops after its rows are written and before the log names them.
        patch.setattr(flight_store.F, "lit", lambda v, lit=F.lit: 1 / 0 if isinstance(v, str) and len(v) == 32 else lit(v))
        with pytest.raises(ZeroDivisionError):
            flight_store.load_flights(spark, store, late)
    assert files_by_month(store) != before and flight_store.read_flights(spark, store).count() == n
    flight_store.load_flights(spark, store, late)
    assert files_by_month(store)["2023-01-01"] == before["2023-01-01"] and flight_store.read_flights(spark, store).count() > n
    assert {r.src_file for r in flight_store.loaded_files(spark, store).collect()} == {"a", "b"}
    plan = flight_store.read_flights(spark, store).where("flight_month = '2023-02-01'")._jdf.queryExecution().executedPlan().toString()
    assert "flight_month" in plan.partition("PartitionFilters: ")[2].partition("]")[0]


def test_a_load_compares_its_flights_once(spark, data_root, tmp_path, monkeypatch):
    legs, seen = load_legs(spark, os.path.join(data_root, "odd")), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(flight_store, "dedupe_legs", lambda rows: dedupe_legs(rows).mapInArrow(count, rows.schema))
    flight_store.load_flights(spark, str(tmp_path), legs)
    assert seen.value == flight_store.read_flights(spark, str(tmp_path)).count() > 0


def test_flights_are_dealt_before_they_are_sorted(spark, data_root):
    plan = dedupe_legs(load_legs(spark, os.path.join(data_root, "odd")))._jdf.queryExecution().executedPlan().toString()
    before, _, scan = plan.partition("Exchange")
    assert "Sort" in before and not any(step in scan for step in ("Exchange", "Sort", "WindowGroupLimit"))
