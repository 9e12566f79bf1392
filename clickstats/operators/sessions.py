"""Sessions: a client's hits grouped until a gap of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ip_sessions(hits: DataFrame, gap: str = "30 minutes", zone: str = "+08:00",
                chunk: str = "hour") -> DataFrame:
    """One row per (ip, session): first hit, last hit plus ``gap``, hits and
    distinct video ids.  A hit more than ``gap`` after the previous one starts a
    new session; hits exactly ``gap`` apart share one.

    ``time`` is wall-clock text in ``zone``; it is read as the instant it names
    there, whatever the session time zone.

    Hits first meet within each (ip, ``chunk`` of time, video), which spreads a very busy
    client over many tasks.  What they leave, few rows for each client, says where one
    session ends and the next begins, and goes back to the videos to count them.
    """
    ts = F.to_timestamp(F.concat(F.col("time"), F.lit(" " + zone)), "yyyy-MM-dd HH:mm:ss XXX")
    video = F.when(F.col("cmsType") == "video", F.col("cmsId"))
    gap_seconds = F.expr(f"INTERVAL {gap}")
    # All hits in one window as long as the gap are in the same session.
    cell = ["ip", "_chunk", "_cell"]
    per_video = hits.select("ip", ts.alias("ts"), video.alias("video")).groupBy(
        "ip", F.date_trunc(chunk, "ts").alias("_chunk"), F.window("ts", gap).alias("_cell"), "video").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("hits"))
    cells = per_video.groupBy(*cell).agg(F.min("first").alias("from"), F.max("last").alias("to"))
    before = Window.partitionBy("ip").orderBy("from", "to")
    starts = F.coalesce(F.col("from") > F.lag("to").over(before) + gap_seconds, F.lit(True))
    numbered = cells.withColumn("_new", starts.cast("int")).select(
        *cell, F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("_sid"))
    return per_video.join(numbered, cell).groupBy("ip", "_sid").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + gap_seconds).alias("session_end"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.count_distinct("video").alias("videos"),
    ).select("ip", "session_start", "session_end", "hits", "videos")
