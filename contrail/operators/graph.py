"""Breadth-first search over a directed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir


def shortest_hops(edges: DataFrame, sources: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Fewest edges from each source to every node reachable from it.

    ``edges`` has ``src, dst``; ``sources`` has ``source``. Output:
    ``source, node, hops`` (the source itself at 0). Each round joins the
    newest frontier to the edges and removes nodes already reached; the
    loop ends when a round finds nothing new. Every round's frontier is
    checkpointed to the shared checkpoint folder, so lineage stays short
    and a lost executor only repeats the current round.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col("src"), F.col("dst")).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    e = e.checkpoint()
    frontier = sources.select(F.col("source"), F.col("source").alias("node")).distinct().withColumn(
        "hops", F.lit(0)
    ).checkpoint()
    reached = frontier
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            break
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select("source", F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("source", "node"), ["source", "node"], "left_anti")
            .withColumn("hops", F.lit(rounds))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        if rounds % 4 == 0:
            reached = reached.checkpoint()
        frontier = step
    return reached
