"""Moves of a visitor from one content item to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moves(hits: DataFrame, gap: str = "30 minutes", chunk: str = "hour") -> DataFrame:
    """Pairs of items that follow each other within a visit, with how often and how long between them.

    ``hits`` has visitor, ts, type and id.  A visitor's hits are in order of time,
    then type, then id; two neighbours up to ``gap`` apart are a move.

    Neighbours are found within each visitor's ``chunk`` of time, and then between
    the last hit of a chunk and the first of the visitor's next, so that a visitor
    with very many hits is spread over many tasks.  Give ``hits`` as a stored table:
    it is read twice.
    """
    hits = hits.select("visitor", F.date_trunc(chunk, "ts").alias("chunk"), F.struct("ts", "type", "id").alias("hit"))
    inside = hits.select("hit", F.lag("hit").over(Window.partitionBy("visitor", "chunk").orderBy("hit")).alias("before"))
    ends = hits.groupBy("visitor", "chunk").agg(F.min("hit").alias("hit"), F.max("hit").alias("last"))
    between = ends.select("hit", F.lag("last").over(Window.partitionBy("visitor").orderBy("chunk")).alias("before"))
    near = F.col("hit.ts") <= F.col("before.ts") + F.expr(f"INTERVAL {gap}")
    stay = F.unix_seconds("hit.ts") - F.unix_seconds("before.ts")
    return inside.unionByName(between).where(near).groupBy(
        F.col("before.type").alias("from_type"), F.col("before.id").alias("from_id"),
        F.col("hit.type").alias("to_type"), F.col("hit.id").alias("to_id"),
    ).agg(F.count(F.lit(1)).alias("moves"), F.sum(stay).alias("stay_seconds"))
