"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs every node under the smallest node it or a neighbour knows, and then follows
    the pointers twice as far, so the rounds grow with the logarithm of the longest chain. All state
    stays in tables with one row per link or node.
    """
    pairs = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    pairs = cut_lineage(pairs)
    found = None
    while not pairs.isEmpty():
        # Every node points to the smallest node among itself and its neighbours.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent")).withColumnRenamed("a", "node")
        parent = cut_lineage(parent)
        for _ in range(2):
            up = parent.select(F.col("node").alias("parent"), F.col("parent").alias("_up"))
            parent = parent.join(up, "parent", "left").select("node", F.coalesce("_up", "parent").alias("parent"))
        parent = cut_lineage(parent)
        # What was found before moves along with its root; links between roots remain to be followed.
        if found is None:
            found = parent
        else:
            moved = parent.select(F.col("node").alias("parent"), F.col("parent").alias("_up"))
            found = cut_lineage(found.join(moved, "parent", "left").select("node", F.coalesce("_up", "parent").alias("parent")))
        ends = [parent.select(F.col("node").alias(c), F.col("parent").alias(f"_{c}")) for c in ("a", "b")]
        pairs = cut_lineage(pairs.join(ends[0], "a").join(ends[1], "b")
                            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                            .where("a < b").distinct())
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    return found.withColumnRenamed("parent", "component")
