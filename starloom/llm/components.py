"""Connected components of a graph that is held in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node that has a link the smallest node it can reach.

    ``edges`` has the long columns ``a`` and ``b``; nulls, loops, repeats and either
    direction are fine.  Returns ``node`` and ``component``, one row per linked node.

    Alternating star rounds: first each node hands its larger neighbours to its
    smallest neighbour, then each node hands its smaller ones.  The links stay about
    as many as at first, and the number of rounds grows with the logarithm of the
    longest path.  Each round is stored, so no lineage grows.
    """
    links = edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first()
        if state == before:
            break
        before = state
        links = stored(_hand_down(_hand_up(links)), "links")
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.union(roots).select("node", F.col("parent").alias("component"))


def _hand_up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of itself and all neighbours."""
    both = links.union(links.select("parent", "node"))
    least = both.groupBy("node").agg(F.min("parent").alias("low")) \
        .select("node", F.least("node", "low").alias("low"))
    return both.where("parent > node").join(least, "node") \
        .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()


def _hand_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("low"))
    rest = links.join(least, "node").where("parent != low") \
        .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return least.select("node", F.col("low").alias("parent")).union(rest).distinct()
