"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.sources.state import write_state


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)``; component: its smallest node.

    Each round points every node's neighbours at the smallest node around it, first the larger
    neighbours, then the smaller ones, until nothing changes; the number of rounds grows with
    the logarithm of the longest path. Each round is written down, so a lost executor costs
    one round at most. Edges with a null end are left out."""
    smallest = lambda rows: rows.groupBy("a").agg(F.min("b").alias("least"))
    current = write_state(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = large.distinct()
        to = small.join(smallest(small), "a")
        lower = to.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = write_state(lower.union(to.select("a", F.col("least").alias("b"))).distinct(), "components")
        now = current.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
