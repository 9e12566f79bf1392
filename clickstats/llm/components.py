"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the lowest of itself and its neighbours."""
    return edges.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))


def _round(edges: DataFrame) -> DataFrame:
    """Hangs each node's higher neighbours, then its lower ones, on its lowest neighbour."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    up = (both.join(_lowest(both), "node").where("other > node")
          .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
    down = up.join(_lowest(up), "node")
    return (down.select(F.explode(F.array(
        F.struct(F.col("node"), F.col("low").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e"))
        .select("e.*").where("node > other").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, other) that isn't its component's lowest.

    Rounds of large-star and small-star steps turn each component into a star
    around its lowest node; their number grows with the logarithm of the longest
    path.  Each round's edges are stored in the shared folder.
    """
    edges = saved(edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "components")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    before = mark(edges)
    while before[0]:
        edges = saved(_round(edges), "components")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("other", "root")
