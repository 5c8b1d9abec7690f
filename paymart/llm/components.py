"""Connected components of a list of links, for near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.workspace import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node
    that can be reached from it. Nodes without a link to another one don't occur.

    Every round merges each node into the smallest of its neighbours and itself,
    and keeps the links between what is left. A dense group shrinks to a few links
    at once, so its links are read once and not in every round. Each round is
    checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    left = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    roots = None
    while roots is None or not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("a").alias("into")).union(left.select("b", "a"))
        merged = ends.groupBy("node").agg(F.min("into").alias("into")).checkpoint()
        if roots is None:
            roots = merged.select("node", F.col("into").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root")).checkpoint()
        first = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        second = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        left = left.join(first, "a").join(second, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return roots
