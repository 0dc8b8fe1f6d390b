"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.common import stored


def _to_least(directed: DataFrame) -> DataFrame:
    """Each row (node, other) with ``least``: the smallest of the node and its others."""
    least = directed.groupBy("node").agg(F.min("other").alias("least"))
    return directed.join(least.select("node", F.least("node", "least").alias("least")), "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is the smallest
    node that can be reached.

    Alternating stars: every node points its larger neighbours at the smallest
    one it knows, then itself and its smaller neighbours.  Each round halves
    long paths, and minima are taken before anything is joined, so a node with
    very many links costs no more than its links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003)).first()
        if state == before:
            return links.select("node", F.col("other").alias("root")).union(links.select("other", "other").distinct())
        before = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outward = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        inward = _to_least(outward.where("node <> other").distinct())
        joined = inward.select("node", F.col("least").alias("other")).union(inward.select("other", "least").where("other <> least"))
        links = stored(joined.distinct(), "links")
