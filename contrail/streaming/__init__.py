"""Incremental and Structured Streaming versions of the ingest and enrichment jobs.

Tables that a stream keeps are plain Parquet folders with one sub-folder per
micro-batch, so a batch that runs again after a failure replaces only its
own rows.
"""


def start_query(spark, writer, partitions=None):
    """Start a streaming writer, optionally with its own shuffle partition count.

    A query copies the session's settings when it starts and records its
    partition count in the checkpoint at the first start, so the setting
    is changed only around ``start()`` and applies to this query alone.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)
