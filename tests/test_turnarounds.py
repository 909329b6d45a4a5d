"""Aircraft on the ground, and the gap reports, against plain Python; all rows are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators.weather import fill_buckets
from contrail.plans import positions, segments, turnarounds
from contrail.sources.repair import FLIGHT_COLUMNS
from tests.test_streaming import RESP_SCHEMA

LEGS = ("leg_id long, src_file string, line_no int, " + ", ".join(f"{c} string" for c in FLIGHT_COLUMNS[:-2])
        + ", CANCELLED double, DIVERTED double")
HUBS = ["DFW", "ORD", "MIA"]


def clock(minutes):
    return None if minutes is None else f"{minutes // 60:02d}{minutes % 60:02d}"


def invented_legs(n=700, seed=4):
    """Rows, and per leg what plain Python needs; times are coarse, so that landings and departures often coincide."""
    rng, rows, plain = random.Random(seed), [], []
    for i in range(n):
        day, crs = rng.randrange(6), rng.randrange(0, 1440, 60)
        delay, length = rng.choice([-60, 0, 0, 60, 120, None]), rng.choice([0, 60, 120, 240])
        dep = None if delay is None else (crs + delay) % 1440
        arr = None if dep is None or rng.random() < 0.05 else (dep + length) % 1440
        origin, dest, tail = rng.choice([*HUBS, "XYZ"]), rng.choice([*HUBS, " dfw"]), rng.choice(["N1", "n1 ", "N2", "N3", "N4", "", None])
        cancelled, diverted = rng.choice([0.0] * 12 + [1.0, None]), rng.choice([0.0] * 12 + [1.0, None])
        date = rng.choice([f"2023-01-{28 + day}" if day < 4 else f"2023-02-0{day - 3}"] * 15 + ["TBD"])
        rows.append((i, "f", i, date, "AA", str(i), origin, dest, clock(crs), clock(dep), None, None, clock(arr), None, cancelled, diverted))
        departed = None if delay is None or date == "TBD" else day * 1440 + crs + delay
        landed = None if departed is None or arr is None or diverted == 1 else departed + length
        if cancelled != 1 and (tail or "").strip():
            plain.append((i, tail.strip().upper(), origin, dest.strip().upper(), departed, landed, delay, 1 if day < 4 else 2))
        rows[-1] = (*rows[-1], tail)
    return rows, plain


def plain_turnarounds(plain):
    found = []
    for i, tail, _, dest, _, landed, _, _ in plain:
        if landed is not None and dest in HUBS:
            later = [(p[4], p[0], p) for p in plain if p[1] == tail and p[0] != i and p[4] is not None and p[4] >= landed]
            if later and min(later)[2][2] == dest:
                _, _, p = min(later)
                found.append((tail, dest, landed, p[4], p[6], p[7]))
    return found


@pytest.fixture(scope="module")
def airline(spark, tmp_path_factory):
    """Stored tables, with every tenth flight delivered twice, and their turnarounds by plain Python."""
    rows, plain = invented_legs()
    again = [(len(rows) + r[0], "g", *r[2:]) for r in rows[::10]]
    path = str(tmp_path_factory.mktemp("airline"))
    spark.createDataFrame([r[:-1] for r in rows + again], LEGS).repartition(3).write.parquet(f"{path}/flight_legs.parquet")
    spark.createDataFrame([(r[0], r[-1]) for r in rows + again], "leg_id long, TAIL_NUM string").write.parquet(f"{path}/leg_tails.parquet")
    return path, plain_turnarounds(plain)


FIRST = dt.date(2023, 1, 28)


def test_turnarounds_match_a_full_search(spark, airline):
    path, expected = airline
    groups = defaultdict(list)
    for _, airport, landed, departed, _, _ in expected:
        groups[airport, FIRST + dt.timedelta(days=landed // 1440)].append(departed - landed)
    got = {(r.airport, r.day): r[2:] for r in turnarounds.hub_turnaround_times(spark, path, HUBS).collect()}
    assert len(expected) > 50 and got == {k: (len(v), sum(v) / len(v), min(v), max(v)) for k, v in groups.items()}


def test_inherited_delay_matches_plain_sums(spark, airline):
    path, expected = airline
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for _, airport, landed, departed, delay, month in expected:
        inherited = max(0, landed - (departed - delay))
        groups[airport, 2023, month] = [a + b for a, b in zip(groups[airport, 2023, month], (1, inherited > 0, max(0, delay), inherited), strict=True)]
    got = turnarounds.late_inbound_delay(spark, path, HUBS).collect()
    assert {tuple(r[:3]): list(r[3:7]) for r in got} == groups
    assert all(r.inherited_minutes <= r.delay_minutes for r in got) and any(r.inherited_share for r in got)


def test_ground_peak_matches_a_count_of_every_minute(spark, airline):
    path, expected = airline
    got = {(r.airport, r.day): tuple(r[2:]) for r in turnarounds.hub_ground_peak(spark, path, HUBS).collect()}
    rows = 0
    for hub in HUBS:
        own = [x for x in expected if x[1] == hub]
        for day in range(min(x[2] for x in own) // 1440, max(x[3] for x in own) // 1440 + 1):
            levels = [len({x[0] for x in own if x[2] <= m < x[3]}) for m in range(day * 1440, day * 1440 + 1440)]
            at = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=day, minutes=levels.index(max(levels)))
            assert got[hub, FIRST + dt.timedelta(days=day)] == (levels[0], max(levels), at)
            rows += 1
    assert len(got) == rows


def test_turnarounds_compare_no_pairs(spark, airline):
    plan = turnarounds.hub_turnaround_times(spark, airline[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Cross" not in plan


def test_filled_buckets_match_a_search_backwards(spark):
    rng = random.Random(5)
    start = dt.datetime(2023, 12, 31, 22)
    seen = {(s, start + dt.timedelta(minutes=15 * q)): (rng.choice([None, 1.0, 2.0]), rng.choice([None, "x"])) for s in "AB" for q in range(60) if rng.random() < 0.3}
    table = spark.createDataFrame([(s, t, *v) for (s, t), v in seen.items()], "station string, valid_15 timestamp_ntz, tmpf double, metar string")
    expected = set()
    for s in "AB":
        for q in range(-2, 70):
            t = start + dt.timedelta(minutes=15 * q)
            source = next((u for k in range(5) if (s, u := t - dt.timedelta(minutes=15 * k)) in seen), None)
            if source:
                expected.add((s, t, source != t, source, *seen[s, source]))
    got = fill_buckets(table).select("station", "valid_15", "filled", "source_15", "tmpf", "metar").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_refetch_plan_tells_lost_from_failed_requests(spark):
    t, at = 1_700_006_400, dt.datetime(2023, 11, 15)
    assert t % 86400 == 0
    request = iter(range(100))
    row = lambda run, batch, tick, attempt, status, request=None: (next(ids), request, run, batch, tick, "?", attempt, status, at, "")
    ids = iter(range(100))
    rows = [row(1, 1, t + 1800, 1, 200, next(request)), row(1, 2, t + 1800, 1, 500, next(request)),
            row(1, 1, t + 3600, 1, 429, 50), row(1, 1, t + 3600, 2, 200, 50),
            # A failed request that was sent again later, and answers outside the plan.
            row(1, 2, t + 3600, 1, 503, next(request)), row(1, 2, t + 3600, 1, 200, next(request)),
            row(1, 3, t + 1800, 1, 200, next(request)), row(1, 1, t + 1801, 1, 500, next(request)), row(2, 1, t + 90_000, 1, 200, next(request))]
    batches = spark.createDataFrame([(1, "A-B"), (2, "C-D,E-F")], "batch_no int, routes string")
    got = positions.refetch_plan(spark.createDataFrame(rows + rows[:2], RESP_SCHEMA), batches).collect()
    done = {(1, 1, t + 1800), (1, 1, t + 3600), (1, 2, t + 3600), (2, 1, t + 90_000)}
    plan = {(run, b, t + day + 1800 * k) for run, day in ((1, 0), (2, 86400)) for b in (1, 2) for k in range(48)}
    assert {tuple(r[:3]) for r in got} == plan - done and len(got) == len(plan - done)
    assert {tuple(r[:3]) for r in got if r.reason == "failed"} == {(1, 2, t + 1800)}
    assert {(r.batch_no, r.routes) for r in got} == {(1, "A-B"), (2, "C-D,E-F")}


def test_request_plan_carries_the_constant_filters(spark, data_root):
    rows = positions.request_plan(spark, os.path.join(data_root, "sf0.001"))
    assert {tuple(r) for r in rows.select("bounds", "row_limit", "operating_as", "painted_as").distinct().collect()} == {
        ("50.000,24.500,-125.000,-66.000", 1000, "AAL", "AAL")}


def test_segment_merge_with_steps_switched_off(spark, data_root):
    path = os.path.join(data_root, "odd")
    seg, types = segments.canonical_segments(spark, path), segments.load_types(spark, path)
    merged = segments.merge_segments(seg, types)
    again = segments.merge_segments(merged.drop("DESCRIPTION"), types)
    assert merged.exceptAll(again.select(*merged.columns)).isEmpty() and merged.count() == again.count()
    assert segments.merge_segments(seg, None, keys=None).count() == seg.count() > merged.count()
    assert segments.merge_segments(seg, types, minimal=True).columns == list(segments.SUMMARY_COLUMNS)
    assert "DESCRIPTION" not in segments.merge_segments(seg, None).columns
    one = segments.merge_segments(seg, None, carrier="aa", keys=None)
    assert {r[0].strip().upper() for r in one.select("UNIQUE_CARRIER").distinct().collect()} == {"AA"}
    with pytest.raises(ValueError, match="COLOUR"):
        segments.merge_segments(seg, types, keys=("YEAR", "COLOUR"))
    assert merged.groupBy(*[F.coalesce(c, F.lit("")) for c in segments.NETWORK_KEYS]).count().where("count > 1").isEmpty()
