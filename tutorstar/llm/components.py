"""Connected components of a large graph by repeated star contraction.

Each round links every node to the smallest node it can see, first through its larger neighbours
and then through its smaller ones. Edges keep their components and turn into stars around the
smallest node, in a number of rounds that grows with the logarithm of the graph. Nodes with very
many neighbours are safe: a round takes minima, which combine before the shuffle, and joins both
sides through shuffles that adaptive execution can split. No neighbour list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import stage


def _linked_to_least(links: DataFrame, kept: str, and_self: bool) -> DataFrame:
    """Edges (node, root): every `v` that a `u` links, where `kept` holds, to the least node `u` sees."""
    least = links.groupBy(F.col("u").alias("hub")).agg(F.least(F.first("u"), F.min("v")).alias("root"))
    # Dealt out evenly first: the join then shuffles both of its sides, and a hub's links can be split.
    joined = links.where(kept).join(least.hint("rebalance"), F.col("u") == F.col("hub"))
    pairs = joined.select(F.col("v").alias("node"), "root")
    if and_self:
        pairs = pairs.unionByName(least.select(F.col("hub").alias("node"), "root"))
    return stage(pairs.where("node <> root").distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected `edges` (a, b) but the roots themselves.

    `root` is the smallest node of the component. Self links, repeated links and links in either
    direction are allowed; an empty table gives an empty result.
    """
    current = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .distinct(), "links")
    before, now = None, _state(current)
    while now[0] and now != before:
        both = current.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
            current.select(F.col("root").alias("u"), F.col("node").alias("v")))
        larger = _linked_to_least(both, "v > u", and_self=False)
        downward = larger.select(F.col("node").alias("u"), F.col("root").alias("v"))
        current = _linked_to_least(downward, "true", and_self=True)
        before, now = now, _state(current)
    return current
