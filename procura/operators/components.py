"""Connected components of records linked directly or through shared keys.

Links are rewired in rounds until every component is a star around its smallest
node.  A round has two steps.  First, each node connects its larger neighbours
to the smallest node it knows; then each node connects itself and its smaller
neighbours to that smallest node.  Both keep components intact, and long chains
fold together, so the number of rounds grows with the logarithm of a
component's size, not with its length.  The loop ends when a round changes
nothing, which is the only way it ends.

A round consists of grouped minimums, which reduce before the shuffle, and of
joins, whose hot partitions adaptive execution splits: neither a key shared by a
third of all records nor a node with as many links has to fit in one task.
Every round's links are written to the shared folder, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.session import saved


def _link_larger(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with a > b: connect each node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with a > b: connect each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components_of_links(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``node, component`` for every linked node; a component is named by its smallest node.

    Null ends and links of a node with itself are ignored.
    """
    links = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        links = saved(_link_smaller(_link_larger(links)), "links")
        before, now = now, _state(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(node, key)`` -> ``node, component`` (smallest node id).

    Nodes sharing a key belong together; each is linked to the smallest node of
    its key, so no pairs are formed.  Null keys link nothing.
    """
    edges = edges.where(F.col("key").isNotNull()).select("node", "key").distinct()
    firsts = edges.groupBy("key").agg(F.min("node").alias("b"))
    links = edges.join(firsts, "key").select(F.col("node").alias("a"), "b")
    found = components_of_links(links)
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def with_cluster_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component")
