"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch


def _link_to_lowest(edges: DataFrame) -> DataFrame:
    """Link every ``node`` of an edge list to the lowest ``other`` of its edges' common end.

    ``edges`` holds (hub, node); each node is joined to the hub's lowest neighbour, which
    keeps what was connected connected.
    """
    lowest = edges.groupBy("hub").agg(F.min("node").alias("low")).select("hub", F.least("hub", "low").alias("low"))
    return edges.join(lowest, "hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component), the component being its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node of its neighbourhood. Every step is an
    aggregation and a join, so a node with very many links is combined before the shuffle.
    Links of a node to itself and repeated links do no harm; nodes without a link to
    another node are absent from the result.
    """
    ends = edges.toDF("a", "b").where("a <> b")
    current = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    current, before = store_scratch(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select("node", F.col("low").alias("component"))
        before = state
        both = current.select(F.col("node").alias("hub"), F.col("low").alias("node")).union(
            current.select(F.col("low").alias("hub"), "node")
        )
        larger = _link_to_lowest(both).where("node > hub").select("node", "low").distinct()
        smaller = _link_to_lowest(larger.select(F.col("node").alias("hub"), F.col("low").alias("node")))
        links = smaller.select(F.explode(F.array("hub", "node")).alias("node"), "low").where("node <> low")
        current = store_scratch(links.distinct(), "links")
