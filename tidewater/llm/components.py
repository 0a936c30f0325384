"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """(node, near) -> (node, near, low): low is the smallest of a node and all it is near to.

    The minimum is aggregated and joined back, not taken over a window, so that the many
    neighbours of one node can be split between tasks.
    """
    low = pairs.groupBy("node").agg(F.min("near").alias("low"))
    return pairs.join(low.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest member.

    Alternates two steps until nothing changes: link all larger neighbours of a node to its
    smallest neighbour, then link a node and its smaller neighbours to the smallest of them.
    Each step is two shuffles over the links, which become stars after a number of steps that
    grows with the logarithm of the longest chain. Every pass is checkpointed.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node > near").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _toward_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        small = _toward_smallest(large)
        edges = (
            small.select(F.col("near").alias("node"), F.col("low").alias("near"))
            .union(small.select("node", F.col("low").alias("near")))
            .where("node > near").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near") % 1_000_003), F.sum(F.hash("near", "node").cast("long"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    roots = edges.select(F.col("near").alias("node")).distinct()
    return edges.select("node", F.col("near").alias("component")).union(roots.select("node", F.col("node").alias("component")))
