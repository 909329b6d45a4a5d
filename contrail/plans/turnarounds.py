"""Time that aircraft spend on the ground, and what late arrivals pass on.

Each aircraft's landings and departures form one sequence in time. Reading it
backwards, the departure seen last is the next one, so every landing finds its
departure in a single window per aircraft: no join compares one flight with
another. A hub's level of parked aircraft is a running total over minutes, to
which flights are added up first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import DEFAULT_HUBS
from contrail.functions import add_clock_minutes, clean_code
from contrail.plans import flights as fl
from contrail.sources import read_table

DAY = 1440


def movements(legs: DataFrame, tails: DataFrame) -> DataFrame:
    """Departure and landing of each leg that flew with a known aircraft, in minutes since 1970.

    ``tails`` has ``leg_id, TAIL_NUM``. A leg departs on its flight date at its
    scheduled time plus its delay, and lands as much later as its clocks say.
    Without a date or clock there is no departure and no landing, and a
    diverted leg has no landing.
    """
    known = tails.select("leg_id", F.nullif(clean_code("TAIL_NUM"), F.lit("")).alias("tail")).where("tail is not null")
    flown = legs.where(F.coalesce(F.col("CANCELLED"), F.lit(0.0)) != 1)
    timed = add_clock_minutes(fl.with_delays(fl.with_flight_date(flown)), {"CRS_DEP_TIME": "_crs", "DEP_TIME": "_dep", "ARR_TIME": "_arr"})
    departed = F.unix_date(F.to_date("FL_DATE_TS")).cast("long") * DAY + F.col("_crs") + F.col("dep_delay")
    landed = F.when(F.coalesce(F.col("DIVERTED"), F.lit(0.0)) != 1, F.col("departed") + F.pmod(F.col("_arr") - F.col("_dep"), F.lit(DAY)))
    return (
        timed.withColumn("departed", departed).withColumn("landed", landed)
        .select("leg_id", clean_code("ORIGIN").alias("origin"), clean_code("DEST").alias("dest"), "departed", "landed", "dep_delay", "YEAR", "MONTH")
        .join(known, "leg_id")
    )


def turnarounds(moves: DataFrame, hubs=DEFAULT_HUBS) -> DataFrame:
    """Each landing at a hub from which the same aircraft's next flight leaves.

    The next flight is the earliest other one that departs at or after the
    landing, of equally early ones that with the smaller ``leg_id``. Columns:
    ``tail``, ``airport``, ``landed`` and ``departed`` in minutes since 1970,
    and of the departing flight ``dep_delay``, ``YEAR`` and ``MONTH``.
    """
    def event(at, airport, leaves):
        return F.struct(F.col(at).alias("at"), F.lit(leaves).alias("leaves"), F.col(airport).alias("airport"))

    events = moves.withColumn("event", F.explode(F.array(event("departed", "origin", True), event("landed", "dest", False)))).where("event.at is not null")
    events = events.select("tail", "leg_id", "event.*", F.when(F.col("event.leaves"), F.struct(
        "leg_id", F.col("event.at").alias("at"), F.col("event.airport").alias("airport"), "dep_delay", "YEAR", "MONTH")).alias("departure"))
    # Backwards in time; a departure in the minute of a landing comes before it, for it may be the next one.
    later = Window.partitionBy("tail").orderBy(F.desc("at"), F.desc("leaves"), F.desc("leg_id")).rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("after", F.last("departure", ignorenulls=True).over(later))
    both = F.when(F.col("leaves"), F.struct("departure", "after"))
    events = events.withColumn("next", F.last(both, ignorenulls=True).over(later)).where(~F.col("leaves"))
    # A flight without duration departs in the minute in which it lands, but isn't its own successor.
    chosen = F.when(F.col("next.departure.leg_id") == F.col("leg_id"), F.col("next.after")).otherwise(F.col("next.departure"))
    return (
        events.where(F.col("airport").isin(list(hubs))).withColumn("chosen", chosen).where(F.col("airport") == F.col("chosen.airport"))
        .select("tail", "airport", F.col("at").alias("landed"), F.col("chosen.at").alias("departed"), "chosen.dep_delay", "chosen.YEAR", "chosen.MONTH")
    )


def stored_turnarounds(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Turnarounds of all stored flights, repeated deliveries counted once."""
    legs = fl.dedupe_legs(fl.load_legs(spark, tables_dir))
    return turnarounds(movements(legs, read_table(spark, tables_dir, "leg_tails")), hubs)


def day_of(minutes: str):
    """The date of a time in minutes since 1970."""
    return F.date_from_unix_date(F.floor(F.col(minutes) / DAY).cast("int"))


def hub_turnaround_times(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Per hub and day of landing: number of turnarounds, and mean, least and greatest minutes on the ground."""
    minutes = F.col("departed") - F.col("landed")
    return stored_turnarounds(spark, tables_dir, hubs).groupBy("airport", day_of("landed").alias("day")).agg(
        F.count(F.lit(1)).alias("turnarounds"), F.avg(minutes).alias("avg_minutes"),
        F.min(minutes).alias("min_minutes"), F.max(minutes).alias("max_minutes"))


def late_inbound_delay(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Per hub and month: how many minutes of departure delay come from aircraft that landed too late.

    A flight inherits the minutes from its scheduled departure to the landing
    of its aircraft, never more than its delay.
    """
    delay = F.greatest(F.col("dep_delay"), F.lit(0)).cast("long")
    inherited = F.greatest(F.col("landed") - F.col("departed") + F.col("dep_delay"), F.lit(0))
    sums = stored_turnarounds(spark, tables_dir, hubs).groupBy("airport", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(inherited > 0).alias("late_inbound"),
        F.sum(delay).alias("delay_minutes"), F.sum(inherited).alias("inherited_minutes"))
    return sums.withColumn("inherited_share", F.when(F.col("delay_minutes") > 0, F.col("inherited_minutes") / F.col("delay_minutes")))


def ground_levels(turns: DataFrame) -> DataFrame:
    """``airport, at, level``: aircraft on the ground from each minute on at which that changes, and at every midnight.

    An aircraft counts once even if its turnarounds overlap. Changes are added
    up by minute, so the running total of a hub reads at most one row a minute.
    """
    before = Window.partitionBy("tail", "airport").orderBy("landed", "departed").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("landed", F.max("departed").over(before))
    stays = turns.withColumn("start", start).where("start < departed").select("airport", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("departed").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    days = turns.groupBy("airport").agg((F.floor(F.min("landed") / DAY) * DAY).alias("first"), (F.floor(F.max("departed") / DAY) * DAY).alias("last"))
    midnights = days.select("airport", F.explode(F.sequence("first", "last", F.lit(DAY).cast("long"))).alias("at"), F.lit(0).alias("change"))
    changes = stays.select("airport", "e.at", "e.change").union(midnights).groupBy("airport", "at").agg(F.sum("change").alias("change"))
    return changes.select("airport", "at", F.sum("change").over(Window.partitionBy("airport").orderBy("at")).alias("level"))


def hub_ground_peak(spark: SparkSession, tables_dir: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Per hub and day: aircraft on the ground at midnight, the largest number at any minute, and when it was first reached."""
    best = F.min(F.struct((-F.col("level")).alias("less"), "at"))
    return (
        ground_levels(stored_turnarounds(spark, tables_dir, hubs)).groupBy("airport", day_of("at").alias("day"))
        .agg(F.min_by("level", "at").alias("at_midnight"), best.alias("best"))
        .select("airport", "day", "at_midnight", (-F.col("best.less")).alias("peak"),
                F.timestamp_add("MINUTE", F.col("best.at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("peak_at"))
    )
