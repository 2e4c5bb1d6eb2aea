"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.session import shared_folder


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours (or only those larger than it) to the smallest among them and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(smallest, "a")
    if larger_only:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected edges ``a``, ``b``.

    Alternates between two ways of hanging neighbours on smaller nodes, until
    all edges are stars around their smallest node. That takes a number of
    rounds near the logarithm of the longest chain. Loops and repeated edges do
    no harm; a node whose only edge is a loop is left out.
    """
    shared_folder(edges.sparkSession)
    current = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_smallest(both, larger_only=True).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
        current = _hang_on_smallest(down, larger_only=False).filter("a != b").distinct().checkpoint()
        state = current.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
