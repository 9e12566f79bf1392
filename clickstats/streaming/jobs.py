"""Streaming transforms: each takes a streaming DataFrame and returns the
stream to write.  The same functions run on batch DataFrames, which is how
their results are checked against one-batch computations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickstats.functions.ip import ipv4_number
from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.functions.text import split_all, split_keep_inner
from clickstats.operators.geo import RangeLookup, with_range_value
from clickstats.operators.logs import UNREADABLE_DAY
from clickstats.operators.relational import words

DEVICE_SCHEMA = (
    "guid STRING, device STRING, device_type STRING, signal DOUBLE, "
    "event_time TIMESTAMP, arrival_time TIMESTAMP"
)
WORD_LINES_SCHEMA = "arrival_time TIMESTAMP, event_time TIMESTAMP, line STRING"
TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def device_filter(events: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings above ``threshold`` (NaN passes, null never does)."""
    return events.where(F.col("signal") > F.lit(threshold)).select("device", "signal", "event_time")


def word_counts(lines: DataFrame) -> DataFrame:
    """Cumulative count per word (complete mode)."""
    return words(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def per_second_word_counts(batch: DataFrame) -> DataFrame:
    """Word counts per second of arrival time, within one micro-batch."""
    w = batch.select(F.date_trunc("second", "arrival_time").alias("batch_second"),
                     F.explode(split_keep_inner(F.col("line"), " ")).alias("word"))
    return w.groupBy("batch_second", "word").agg(F.count(F.lit(1)).alias("n"))


def running_device_type_stats(events: DataFrame) -> DataFrame:
    """Readings and mean signal per device type (update mode)."""
    return events.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("signal").alias("mean_signal"))


def totals_sql(spark, view: str) -> DataFrame:
    """A running total over a streaming view, written in SQL."""
    return spark.sql(
        "SELECT count(*) AS total, count(signal) AS with_signal FROM IDENTIFIER(:v)", args={"v": view})


def tumbling_counts(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Readings per fixed event-time window."""
    return events.groupBy(F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def sliding_word_counts(lines: DataFrame, length: str = "10 minutes", slide: str = "5 minutes",
                        watermark: str | None = None) -> DataFrame:
    """Word counts per overlapping event-time window, optionally with a
    watermark that drops lines whose window has closed and evicts its state."""
    if watermark:
        lines = lines.withWatermark("event_time", watermark)
    w = lines.select("event_time", F.explode(split_keep_inner(F.col("line"), " ")).alias("word"))
    return w.groupBy(F.window("event_time", length, slide).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def first_arrivals(events: DataFrame, keys: list[str], watermark: str | None = None) -> DataFrame:
    """One row per key: the row with the earliest arrival time.

    Kept as an aggregation state per key (``min_by`` on arrival time), so the
    choice among repeats is exact whatever order rows reach a task.  With a
    watermark on event time (which must then be a key) rows at or before the
    watermark are dropped as late and older keys are evicted.
    """
    if watermark:
        events = events.withWatermark("event_time", watermark)
    others = [c for c in events.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.col("arrival_time")).alias("_r")
    return events.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


#: What is kept of a device's readings: how many, and the latest with what orders it.
DEVICE_STATE = ("readings LONG, event_time TIMESTAMP, arrival_time TIMESTAMP, guid STRING, rank DOUBLE, "
                "signal DOUBLE, missing BOOLEAN")
_LATEST = ["event_time", "arrival_time", "guid", "rank"]


def _folded(rows: pd.DataFrame) -> pd.DataFrame:
    """Readings, or what is left of some, as one row for each device."""
    latest = rows.sort_values(_LATEST).drop_duplicates("device", keep="last")
    return latest.drop(columns="readings").merge(rows.groupby("device", as_index=False)["readings"].sum(), on="device")


def device_state_updates(events: DataFrame) -> DataFrame:
    """Per device, user-defined state updated by each batch: reading count and
    the latest reading (greatest event time, then arrival time, then guid; among
    readings equal in all three, a present signal before a missing one, then
    the larger signal, NaN largest).

    Each task first folds its own readings to one row for each device, so the task
    that holds a very busy device's state gets a row from each of the others.
    """
    columns = ["device", *(x.split()[0] for x in DEVICE_STATE.split(", "))]
    out_schema = "device STRING, readings LONG, last_event_time TIMESTAMP, last_signal DOUBLE, not_a_number BOOLEAN"

    def fold(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in chunks:
            held = _folded(rows if held is None else pd.concat([held, rows]))
        if held is not None:
            yield held[columns]

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [pd.DataFrame([(key[0], *state.get)], columns=columns)] if state.exists else []
        held = next(fold(iter([pd.concat([*known, *chunks])]))).iloc[0]
        plain = lambda x: x.to_pydatetime() if isinstance(x, pd.Timestamp) else x.item() if hasattr(x, "item") else x
        state.update(tuple(plain(held[c]) for c in columns[1:]))
        nan = not held["missing"] and math.isnan(held["signal"])
        yield pd.DataFrame({"device": [key[0]], "readings": [held["readings"]], "last_event_time": [held["event_time"]],
                            "last_signal": [None if held["missing"] or nan else held["signal"]], "not_a_number": [nan]})

    # Orders signals: missing lowest, NaN highest.
    rank = F.coalesce(F.when(F.isnan("signal"), F.lit(math.inf)).otherwise(F.col("signal")), F.lit(-math.inf))
    rows = events.select("device", F.lit(1).cast("long").alias("readings"), "event_time", "arrival_time", "guid",
                         rank.alias("rank"), "signal", F.col("signal").isNull().alias("missing"))
    states = rows.mapInPandas(fold, "device STRING, " + DEVICE_STATE).groupBy("device").applyInPandasWithState(
        update, out_schema, DEVICE_STATE, "update", GroupStateTimeout.NoTimeout)
    # pandas has one value for missing and NaN, so NaN comes back as a flag.
    return states.withColumn("last_signal", F.when(F.col("not_a_number"), F.lit(math.nan)).otherwise(
        F.col("last_signal"))).drop("not_a_number")


def device_totals(events: DataFrame) -> DataFrame:
    """Per device: readings, latest event time and sum of numeric signals."""
    good = F.when(~F.isnan("signal"), F.col("signal"))
    return events.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("event_time").alias("last_event_time"),
        F.sum(good).alias("signal_sum"),
    )


def partition_progress(records: DataFrame) -> DataFrame:
    """Records read, greatest offset and latest timestamp per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_timestamp"),
    )


def lines_with_city(lines: DataFrame, lookup: RangeLookup, how: str = "left") -> DataFrame:
    """Formatted lines with the city of their client address, from the static
    range table.  The stream is the left side; a right join is refused."""
    if how not in ("left", "inner"):
        raise ValueError(f"join '{how}' is not supported with the stream on the left; use left or inner")
    f = split_all(F.col("value"), "\t")
    kept = lines.where(F.size(f) >= 4).select("value", F.get(f, 3).alias("ip"))
    joined = with_range_value(kept, ipv4_number(F.col("ip")), lookup, "city")
    if how == "inner":
        joined = joined.where(F.col("city").isNotNull())
    return joined.select("value", "ip", "city")


def silences(events: DataFrame, gap: str = "6 hours") -> DataFrame:
    """One row each time a device has sent nothing for over ``gap``: since when, and after how many readings.

    The clock is the latest arrival of any device.  A row comes once the clock has
    passed, whether or not the device speaks again, and the device's state goes with it
    (append mode).  Readings exactly ``gap`` apart are no silence: the watermark stays a
    millisecond, its own unit, behind the clock."""
    spells = events.withWatermark("arrival_time", "1 millisecond").groupBy("device", F.session_window("arrival_time", gap))
    return spells.agg(F.max("arrival_time").alias("silent_since"), F.count("*").alias("readings")).select(
        "device", "silent_since", "readings")


def window_traffic(hits: DataFrame, width: str = "10 minutes", delay: str = "10 minutes", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Hits and bytes per window and content type, each once, when its window closes (append mode).

    A window closes when the latest hit is ``delay`` past its end; later hits in it are
    dropped.  ``hits`` are clean hits with times as text in ``zone``; sentinel rows and
    unreadable times don't count."""
    at = F.to_timestamp(F.concat("time", F.lit(zone)), "yyyy-MM-dd HH:mm:ssXXX")
    timed = hits.where(~F.col("day").isin("", UNREADABLE_DAY)).select(at.alias("at"), "cmsType", "traffic")
    return timed.withWatermark("at", delay).groupBy(F.window("at", width).alias("w"), "cmsType").agg(
        F.count("*").alias("hits"), F.sum("traffic").alias("traffic")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cmsType", "hits", "traffic")


def device_file_stream(spark, root: str, fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """Device reading files (CSV, JSON Lines or Parquet) under ``arrival_day=``
    folders as a stream with a declared schema; the folder value becomes the
    ``arrival_day`` column.  Timestamps in text formats carry microseconds."""
    reader = (spark.readStream.format(fmt).schema(DEVICE_SCHEMA + ", arrival_day STRING")
              .option("maxFilesPerTrigger", files_per_batch))
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    return reader.load(root)


def log_line_stream(spark, root: str, files_per_batch: int = 1) -> DataFrame:
    """Rolled log files (``<collector>/<file>``, plain or gzip) as a stream of lines."""
    return (spark.readStream.schema("value STRING").option("maxFilesPerTrigger", files_per_batch)
            .text(root.rstrip("/") + "/*/*"))


TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
