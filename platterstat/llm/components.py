"""Connected components of a large graph, with bounded work per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``);
    the root is the smallest node that can be reached.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then each node's smaller neighbours
    are. Both need only the smallest neighbour per node, which is aggregated
    before the shuffle, and paths shrink by about half each time. Every pass is
    written to the shared checkpoint folder.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    previous = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours of a node go to the smallest one near it.
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = checkpointed(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
