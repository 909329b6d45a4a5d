"""Weather bucket table maintained from a stream of observations.

The stream is aggregated per ``(station, valid_15)`` with Spark's state
store holding, per bucket and measure, the first non-null value in
observation-id order; a late observation with a smaller id than those
already seen still changes its bucket. Each micro-batch stores the buckets
it changed; of each bucket, readers take the last row stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.weather import MEASURES, observation_scan, weather_buckets
from contrail.streaming import start_query
from contrail.streaming.batches import BATCH, read_batches, write_batch


def bucket_updates(observations: DataFrame, measures=MEASURES) -> DataFrame:
    """Streaming (or batch) bucket aggregation of raw observations."""
    return weather_buckets(observation_scan(observations), measures)


def start_bucket_stream(spark: SparkSession, observations: DataFrame, table_path: str, checkpoint_path: str,
                        measures=MEASURES, available_now: bool = True, partitions: int | None = None):
    """Start the bucket stream; returns the running query.

    Buckets are never dropped, so the state holds one entry per bucket.
    """
    updates = bucket_updates(observations, measures)

    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, table_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return start_query(spark, w, partitions)


def read_bucket_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current buckets."""
    return read_batches(spark, table_path, ["station", "valid_15"], [F.col(BATCH).desc()])
