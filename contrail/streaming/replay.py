"""A stored table replayed as a stream, in the order in which its rows arrived.

A stream forgets what is older than its lateness limit, counted from the
newest row that it has seen. Files of a stored table come in any order, so a
stream over them may see new rows first and then drop older ones. Here the
rows land in slices of rising time, and the stream reads each slice to its end
before the next one lands.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay(table: DataFrame, time_col: str, landing: str, run: Callable[[DataFrame], None], slices: int = 4) -> None:
    """Land ``table`` in up to ``slices`` slices of about equal size, and call ``run`` on the stream after each.

    ``run`` starts a query with the same checkpoint each time and waits for its
    end. Rows without a time land first. A slice is read at once, so choose
    their number by what the cluster takes in one batch.
    """
    spark, time = table.sparkSession, F.col(time_col)
    shares = [k / slices for k in range(1, slices)]
    bounds = table.agg(F.percentile_approx(time, shares)).first()[0] if shares else None
    for lower, upper in pairwise([None, *sorted(set(bounds or [])), None]):
        own = F.lit(True) if upper is None else time.isNull() | (time <= F.lit(upper))
        table.where(own if lower is None else own & (time > F.lit(lower))).write.mode("append").parquet(landing)
        run(spark.readStream.schema(table.schema).parquet(landing))
