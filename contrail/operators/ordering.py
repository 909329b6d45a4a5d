"""Input order, keep-first dedupe and distributed ordinals.

Several jobs keep "the first row" of a group. Spark has no implicit row
order, so every such step takes explicit ordering columns. Keep-first is a
``row_number() == 1`` window: Spark plans it with a partial group limit
before the shuffle, so even a key holding a large share of the rows sends
at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def keep_first(df: DataFrame, keys, order, null_as_empty: bool = False) -> DataFrame:
    """Keep the whole first row per key, in ``order``.

    Keys compare null-equal-to-null; with ``null_as_empty`` a null key text
    also equals the empty text. An unknown key column raises.
    """
    missing = [k for k in keys if isinstance(k, str) and k not in df.columns]
    if missing:
        raise ValueError(f"unknown key column(s): {missing}")
    part = [F.coalesce(F.col(k), F.lit("")) if null_as_empty else F.col(k) for k in keys]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_value_by(value: Column, order: Column) -> Column:
    """Aggregate: value on the row with the least ``order`` among non-null values."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def ordinal(df: DataFrame, order, name: str = "ordinal") -> DataFrame:
    """Add 1-based positions in ``order`` without funnelling rows through one task.

    The frame is range-partitioned by the order, each partition is counted,
    and a row's position is its partition's offset (running total of the
    earlier partitions' counts, one row per partition) plus its place inside
    the partition. Ordering columns must make the order total. Runs one job
    to materialise the numbered rows.
    """
    order = _cols(order)
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Both the counts and the numbering must see the same partitions, so the
    # numbered rows are materialised once in the shared checkpoint folder.
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ).checkpoint()
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total needs no shuffle of the data.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )
