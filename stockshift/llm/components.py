"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.llm.tables import saved


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on its smallest neighbour: the larger ones, or the smaller ones and the node."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(smallest, "a")
    if larger_only:
        moved = moved.filter("b > a")
        return moved.select(F.col("low").alias("a"), "b").distinct()
    kept = moved.select(F.col("low").alias("a"), "b").union(smallest.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return kept.filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a < b); root is the smallest node reachable.

    Two alternating steps turn each component into a star around its smallest
    node.  Every round is written to the shared folder, so a lost executor costs
    one round.  The number of rounds grows with the logarithm of the longest chain.
    """
    now, state = saved(links.select("a", "b"), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = mark
        now = saved(_towards_smallest(_towards_smallest(now, True), False), "links")
