"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import materialise


def _hang_on_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them.

    With `only_larger` the neighbours above the node are moved, otherwise the node itself and those below it.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    around = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))) if only_larger else both
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    met = around.join(least, "u")
    if only_larger:
        moved = met.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (columns a and b) can reach: columns node and component.

    Neighbours are hung on ever smaller nodes, in turn from above and from
    below, until every component is a star around its smallest node. Each
    round is written to shared storage and costs two joins; no task sees more
    of a component than its share of rows.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = materialise(edges.select(larger.alias("a"), smaller.alias("b")).where("a > b").distinct(), "edges")
    seen = None
    while True:
        edges = materialise(_hang_on_smallest(_hang_on_smallest(edges, True), False), "edges")
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = state
