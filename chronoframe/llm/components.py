"""Connected components of links spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored


def nearer(links: DataFrame, upward: bool) -> DataFrame:
    """One step of star contraction: connect the neighbours of every node to the smallest
    node among itself and its neighbours, either those above the node or those below it."""
    if upward:
        links = links.union(links.select("b", "a"))
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = links.join(lowest, "a")
    moved = joined.where("b > a" if upward else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        moved = moved.union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def lowest_reachable(links: DataFrame) -> DataFrame:
    """For links `a`, `b`: each `node` with the smallest node it is connected to, `root`.

    Alternates two contractions until all links of a component point at its smallest node;
    the number of rounds grows with the logarithm of the longest path. Every round keeps at most as
    many links as it found, and a node with very many links is reduced before it is shuffled.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = stored(ordered.distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = stored(nearer(nearer(current, True), False))
