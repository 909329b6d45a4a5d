"""Weather observations: scan, quarter-hour buckets and the flight join.

Observations are reduced to one row per station and quarter hour holding,
for each measure separately, the first non-null value in observation order;
flights then look up the bucket of their departure and arrival. The lookup
is an exact match on the rounded time: a missing bucket gives nulls even if
a neighbouring bucket has data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.dates import parse_observation_time, round_quarter_hour
from contrail.functions.text import clean_code, strip
from contrail.operators.ordering import first_value_by

# Measures of an observation export, in file order.
MEASURES = ("tmpf", "dwpf", "relh", "drct", "sknt", "gust", "vsby", "alti", "p01i", "skyc1", "wxcodes", "metar")

# (prefix, airport column, rounded time column) of the two lookups per flight.
ROLES = (("DEP", "ORIGIN", "DEP_ROUND"), ("ARR", "DEST", "ARR_ROUND"))


def observation_scan(obs: DataFrame, station: str = "station", valid: str = "valid") -> DataFrame:
    """Clean station codes, parse observation times, drop rows whose time fails."""
    found = {c.lower(): c for c in obs.columns}
    missing = [c for c in (station, valid) if c.lower() not in found]
    if missing:
        raise ValueError(f"weather observations lack column(s) {missing}")
    for c in (station, valid):
        obs = obs.withColumnRenamed(found[c.lower()], c)
    if dict(obs.dtypes)[valid] != "string":
        # Already a time (for instance inferred from a CSV export): kept as a naive time.
        return obs.withColumn(station, clean_code(station)).withColumn(
            valid, F.col(valid).cast("timestamp_ntz")).where(F.col(valid).isNotNull())
    return (
        obs.withColumn(station, clean_code(station))
        .withColumn("_valid_text", strip(valid))
        .withColumn(valid, parse_observation_time("_valid_text", strip_text=False))
        .drop("_valid_text")
        .where(F.col(valid).isNotNull())
    )


def weather_buckets(scan: DataFrame, measures=MEASURES, order: str = "obs_id",
                    station: str = "station", valid: str = "valid") -> DataFrame:
    """One row per ``(station, valid_15)`` with the first non-null value of each measure.

    Partial aggregation runs before the shuffle, so a busy station costs one
    row per bucket per task on the network.
    """
    measures = [m for m in measures if m in scan.columns]
    aggs = [first_value_by(F.col(m), F.col(order)).alias(m) for m in measures]
    grouped = (
        scan.where(F.col(station).isNotNull())
        .withColumn("valid_15", round_quarter_hour(valid))
        .groupBy(F.col(station).alias("station"), "valid_15")
    )
    if not aggs:
        return grouped.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    return grouped.agg(*aggs)


def fill_buckets(buckets: DataFrame, quarters: int = 4) -> DataFrame:
    """Buckets, and rows for quarter hours without one that follow a bucket within ``quarters`` quarter hours.

    ``filled`` marks the added rows, and ``source_15`` is the time of the bucket
    that a row's values come from, copied whole. Each bucket makes its own
    followers up to the next bucket of its station, so no join is needed; a
    station has at most one bucket a quarter hour.
    """
    following = F.lead("valid_15").over(Window.partitionBy("station").orderBy("valid_15"))
    free = F.timestamp_diff("MINUTE", F.col("valid_15"), following) / 15 - 1
    copies = buckets.withColumn("_last", F.least(free, F.lit(quarters)).cast("int")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), "_last"))).drop("_last")
    return copies.withColumns({"source_15": F.col("valid_15"), "filled": F.col("_copy") > 0}).withColumn(
        "valid_15", F.timestamp_add("MINUTE", F.col("_copy") * 15, F.col("source_15"))).drop("_copy")


def _unmatchable_salt(spread_col: str):
    # A key that no station can equal (it starts with NUL) but that spreads
    # rows without a usable key over all partitions instead of one.
    return F.concat(F.lit("\u0000"), F.col(spread_col).cast("string"))


def attach_weather(flights: DataFrame, buckets: DataFrame, measures=None, roles=ROLES,
                   hit_flags: bool = False, spread_col: str = "leg_id") -> DataFrame:
    """Add ``DEP_m`` / ``ARR_m`` for each measure by exact bucket lookup.

    ``flights`` must hold the airport and rounded-time columns named in
    ``roles``. Every flight row is kept exactly once. A prefixed name that
    equals an existing flight column (ignoring case) is an error. With
    ``hit_flags``, ``_DEP_hit`` / ``_ARR_hit`` tell whether a bucket existed.

    Rows whose airport or time is null cannot match; they are keyed by
    ``spread_col`` (a row id) instead of null, so that they spread over all
    join partitions rather than piling into the one that holds null.
    """
    if measures is None:
        measures = [c for c in buckets.columns if c not in ("station", "valid_15")]
    existing = {c.lower() for c in flights.columns}
    clash = [f"{p}_{m}" for p, _, _ in roles for m in measures if f"{p}_{m}".lower() in existing]
    if clash:
        raise ValueError(f"weather columns would overwrite flight columns: {clash}")
    out = flights
    for prefix, airport, at in roles:
        right = buckets.select(
            F.col("station").alias("_w_station"),
            F.col("valid_15").alias("_w_time"),
            *[F.col(m).alias(f"{prefix}_{m}") for m in measures],
            F.lit(True).alias(f"_{prefix}_hit"),
        )
        usable = F.col(airport).isNotNull() & F.col(at).isNotNull()
        out = out.withColumn("_k_station", F.when(usable, F.col(airport)).otherwise(_unmatchable_salt(spread_col)))
        out = out.join(
            right,
            (F.col("_k_station") == F.col("_w_station")) & (F.col(at) == F.col("_w_time")),
            "left",
        ).drop("_k_station", "_w_station", "_w_time")
        out = out.withColumn(f"_{prefix}_hit", F.coalesce(F.col(f"_{prefix}_hit"), F.lit(False)))
    base = [c for c in flights.columns]
    weather_cols = [f"{p}_{m}" for m in measures for p, _, _ in roles]
    flags = [f"_{p}_hit" for p, _, _ in roles] if hit_flags else []
    return out.select(*base, *weather_cols, *flags)
