"""Connected components of a graph given as an edge table.

Alternating star contraction: every node's larger neighbours are moved to its
smallest neighbour, then its smaller neighbours are.  Each step is an
aggregate and a join, so a node with a large share of the edges is combined
map-side and split by adaptive execution; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import shared_root


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b`` of one orderable type).

    The component is its smallest node.  Edges may repeat, point either way or
    join a node to itself; rows with a null end are left out.  An empty table
    gives an empty result.
    """
    shared_root(edges.sparkSession)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    seen = _checksum(now)
    while seen[0]:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = small.where("a <> b").distinct().checkpoint()
        found = _checksum(now)
        if found == seen:
            break
        seen = found
    alone = nodes.where("node IS NOT NULL").distinct()
    return alone.join(now, alone["node"] == now["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component"))
