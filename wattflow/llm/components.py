"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.session import checkpointed


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node they can see.

    For each node ``u`` with smallest neighbour ``m`` (or itself): with ``larger``, every
    neighbour above ``u`` gets an edge to ``m``; else every neighbour below ``u``, and ``u``.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    hung = both.join(smallest, "a")
    if larger:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates the two star operations until nothing moves, which takes about as many
    rounds as the logarithm of the longest chain.  Each round is checkpointed.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = checkpointed(edges.filter("a <> b").select("a", "b").distinct())
    before = None
    while (now := state(current)) != before:
        before = now
        current = checkpointed(_toward_smallest(_toward_smallest(current, True), False))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
