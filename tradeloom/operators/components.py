"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Returns ``node`` and ``root``, the
    smallest node reachable. Links are rewired to ever smaller neighbours in alternating rounds
    (large-star, small-star) until each node points at its root; the rounds grow with the
    logarithm of the longest chain. Each round is checkpointed in the shared work folder.
    """
    work_dir(links.sparkSession)  # sets the checkpoint folder of a local session
    edges = _ordered(links).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least))
