"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armslot.plans.grains import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every
    node of ``links`` (columns a and b, any orderable type) that has a link.

    Rounds of star contraction: each node passes the smallest neighbour it
    knows to the larger ones, then to the smaller ones, until nothing changes.
    The number of rounds grows with the logarithm of the longest chain, no
    round has more rows than about twice the links, and minima are combined
    before each shuffle.  Each round is written as a table in the shared folder,
    so a lost executor costs one round at most.
    """

    def contracted(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges run from the larger node a to the smaller node b.
        around = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        joined = around.join(least, F.col("a") == F.col("node"))
        if larger:
            moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select(F.col("node").alias("a"), F.col("least").alias("b"))
            )
        return moved.filter(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        # A sum of hashes as a decimal: it neither depends on the order nor overflows.
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialized(edges.filter(F.col("a") != F.col("b")).distinct())
    before = state(edges)
    while before[0]:
        edges = materialized(contracted(contracted(edges, True), False))
        after = state(edges)
        if after == before:
            break
        before = after
    # Every edge now leads to the root of its component.
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
