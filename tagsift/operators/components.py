"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed


def _followed(parents: DataFrame) -> DataFrame:
    """Each node's last ancestor, found by pointer jumping: the distance covered doubles each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        jumped = parents.join(above, "parent", "left").select(
            "node", F.coalesce("_above", "parent").alias("parent"), F.col("_above").isNotNull().alias("_moved")
        )
        parents = checkpointed(jumped)
        if parents.where(F.col("_moved") & (F.col("parent").isNotNull())).limit(1).count() == 0:
            return parents.select("node", "parent")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge ``a, b``: the smallest node it is connected to.

    Each round every node that has a smaller neighbour points to the smallest one. Following the pointers to
    their ends merges whole trees, and the edges left between different ends make the next
    round's graph. Rounds go on until no edge is left. Edges may repeat, and may join a node to itself.
    """
    left = checkpointed(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    )
    merged: DataFrame | None = None
    while left.limit(1).count():
        roots = _followed(left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        ends = left.select("a", "b")
        for side in ("a", "b"):
            to = roots.select(F.col("node").alias(side), F.col("parent").alias("_end"))
            ends = ends.join(to, side, "left").withColumn(side, F.coalesce("_end", side)).drop("_end")
        left = checkpointed(
            ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
        )
        if merged is None:
            merged = roots
        else:
            to = roots.select(F.col("node").alias("parent"), F.col("parent").alias("_end"))
            moved = merged.join(to, "parent", "left").select("node", F.coalesce("_end", "parent").alias("parent"))
            # Roots of earlier rounds that have now found a parent of their own.
            merged = checkpointed(moved.unionByName(roots.join(merged.select("node"), "node", "left_anti")))
    if merged is None:
        return left.select(F.col("a").alias("node"), F.col("a").alias("component"))
    tops = merged.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("parent"))
    return merged.unionByName(tops).select("node", F.col("parent").alias("component"))
