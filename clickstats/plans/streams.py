"""Streaming jobs over a folder of input tables.

The inputs are read as file streams (``readStream`` on the folder, narrowed to
one table's files), run with ``availableNow`` into a sink under the shared work
folder, and each function returns the sink's content as a DataFrame.  The
broker-facing jobs read and write records with Kafka's columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``).  They use the
broker that the session setting ``clickstats.kafka.servers`` names, which needs
Spark's Kafka connector; without it, the table ``topic_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.operators import logs
from clickstats.plans import access
from clickstats.session import new_run_dir, path_exists, read_table, table_path, unique_name
from clickstats.sources import intake, topics
from clickstats.sources.access import CLEAN_SCHEMA
from clickstats.streaming import jobs
from clickstats.streaming.sinks import BatchStore, VersionedSink, run_available, run_to_parquet, run_update


def table_stream(spark: SparkSession, folder: str, table: str, schema: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table, stored as one Parquet file or a folder of them, as a file stream.

    Raises if there is no such table."""
    path = table_path(folder, table)
    spark.read.schema(schema).parquet(path)  # a stream would wait for a missing table
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path of a single file is accepted too.
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def _run_dir(spark: SparkSession, job: str) -> tuple[str, str]:
    base = new_run_dir(spark, job)
    return base + "/out", base + "/checkpoint"


def _latest(spark: SparkSession, stream: DataFrame, keys: list[str], job: str,
            mode: str = "update", state_partitions: int | None = None,
            conf: dict[str, str] | None = None) -> DataFrame:
    out, ckpt = _run_dir(spark, job)
    sink = VersionedSink(out, keys)
    run_update(stream, sink, ckpt, mode, state_partitions, conf)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema.fields)
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return sink.latest(spark, schema)


def _appended(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    out, ckpt = _run_dir(spark, job)
    run_to_parquet(stream, out, ckpt)
    return spark.read.schema(stream.schema).parquet(out)


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "device_events", jobs.DEVICE_SCHEMA)


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "word_lines", jobs.WORD_LINES_SCHEMA)


def stream_device_filter(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Readings above a threshold, appended as they stream in."""
    return _appended(spark, jobs.device_filter(devices(spark, folder), threshold), "device_filter")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative word counts, complete output mode."""
    return _latest(spark, jobs.word_counts(word_lines(spark, folder)), ["word"], "word_count", "complete")


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per one-second batch of arrival time, not cumulative."""
    out, ckpt = _run_dir(spark, "batch_word_count")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.per_second_word_counts(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(word_lines(spark, folder).writeStream.foreachBatch(per_batch), ckpt)
    parts = spark.read.schema("batch_second TIMESTAMP, word STRING, n BIGINT").parquet(out)
    return parts.groupBy("batch_second", "word").agg(F.sum("n").cast("bigint").alias("n"))


def stream_running_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Running readings and mean signal per device type, update mode."""
    return _latest(spark, jobs.running_device_type_stats(devices(spark, folder)), ["device_type"],
                   "running_agg")


def stream_sql_total(spark: SparkSession, folder: str) -> DataFrame:
    """A running total written in SQL over a streaming view."""
    view = unique_name("device_stream")
    devices(spark, folder).createOrReplaceTempView(view)
    totals = jobs.totals_sql(spark, view)
    out, ckpt = _run_dir(spark, "sql_total")
    sink = VersionedSink(out, [])
    run_update(totals, sink, ckpt, "complete")
    return sink.latest(spark, "total BIGINT, with_signal BIGINT")


def stream_tumbling_counts(spark: SparkSession, folder: str, width: str = "1 minute") -> DataFrame:
    """Readings per fixed event-time window, late rows included."""
    return _latest(spark, jobs.tumbling_counts(devices(spark, folder), width), ["window_start"],
                   "tumbling")


def stream_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in 10-minute windows sliding every 5 minutes."""
    return _latest(spark, jobs.sliding_word_counts(word_lines(spark, folder)),
                   ["window_start", "word"], "sliding")


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per id, the earliest arrival, with state kept for every id."""
    out = _latest(spark, jobs.first_arrivals(devices(spark, folder), ["guid"]), ["guid"], "dedup")
    return out.select("guid", "device", "device_type", "signal", "event_time", "arrival_time")


def stream_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device user state: reading count and latest reading."""
    return _latest(spark, jobs.device_state_updates(devices(spark, folder)), ["device"], "device_state")


def stream_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition progress kept in a table queryable by name."""
    records = table_stream(spark, folder, "topic_records", jobs.TOPIC_SCHEMA)
    name = unique_name("topic_progress")
    _, ckpt = _run_dir(spark, "live_table")
    writer = jobs.partition_progress(records).writeStream.outputMode("complete") \
        .format("memory").queryName(name)
    run_available(writer, ckpt)
    return spark.table(name)


def stream_hits_city(spark: SparkSession, folder: str, how: str = "left") -> DataFrame:
    """Formatted lines enriched with city from the static range table."""
    lines = table_stream(spark, folder, "formatted_lines", "value STRING, file_name STRING")
    return _appended(spark, jobs.lines_with_city(lines, access.load_lookup(spark, folder), how),
                     "hits_city")


def stream_ip_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes",
                       chunk: str = "hour") -> DataFrame:
    """Each client's hits grouped into sessions split by ``gap`` of inactivity.

    ``chunk`` is the time unit sessions are first built in before merging per
    client; it changes how work spreads, not the result.
    """
    from clickstats.operators.sessions import ip_sessions

    hits = access.clean_hits(spark, folder).where(F.col("ip") != "")
    return ip_sessions(hits, gap, chunk=chunk)


# ------------------------------------------------------------ broker records

def record_stream(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Records of the named topics from the earliest offset, from the broker if there is one."""
    if options := topics.broker(spark):
        return spark.readStream.format("kafka").options(
            **options, subscribe=",".join(names), startingOffsets="earliest").load()
    return table_stream(spark, folder, "topic_records", jobs.TOPIC_SCHEMA)


def topic_format_relay(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Raw log records formatted for a second topic, unusable ones sent to a dead-letter topic.

    Each batch is stored under its number before it is published, so a restart stores
    nothing twice; what a failed batch had published is published again."""
    base = new_run_dir(spark, "topic_relay")
    store = BatchStore(base + "/out")
    schema = "topic STRING, key BINARY, value BINARY, source_partition INT, source_offset BIGINT"

    def relay(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)
        if topics.broker(spark):
            topics.publish(store.read(spark, schema).where(F.col("batch_id") == batch_id))

    records = topics.relay_formatted(record_stream(spark, folder, ["weblog"]), zone)
    run_available(records.writeStream.foreachBatch(relay), base + "/checkpoint")
    if not path_exists(spark, base + "/out"):
        return spark.createDataFrame([], schema)
    return store.read(spark, schema).drop("batch_id")


def topic_daily_intake(spark: SparkSession, folder: str, partitions: list[intake.Partition] | None = None,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """New records of topic partitions (default: all) fetched once for each day, every record stored once.

    The table ``topic_records`` stands for the broker as it was on each day: a record is
    there once its partition has reached its timestamp's day."""
    records = read_table(spark, folder, "topic_records")
    offsets = {p: days for p, days in intake.daily_offsets(records, zone).items() if partitions is None or p in partitions}
    store = intake.TopicStore(spark, new_run_dir(spark, "topic_intake"))
    every = sorted({day for days in offsets.values() for day in days})
    for day in intake.days_between(every[0], every[-1]) if every else []:
        store.take(records, {p: intake.end_offset(days, day) for p, days in offsets.items()}, day)
    return store.records()


def topic_read_decode(spark: SparkSession, folder: str,
                      key_formats: dict[str, str] | None = None,
                      partitions: dict[str, list[int]] | None = None) -> DataFrame:
    """Broker records from the earliest offset with keys and values decoded.

    ``key_formats`` names the subscribed topics and how their keys decode;
    ``partitions`` instead assigns given partitions of topics.
    """
    key_formats = key_formats or {"weblog": "string", "notice": "int"}
    records = record_stream(spark, folder, list(key_formats))
    if partitions:
        records = topics.assigned(records, partitions)
    decoded = topics.decode(records, key_formats)
    return _appended(spark, decoded, "topic_decode")


def topic_log_clean(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE,
                    prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Forwarded log lines from the broker cleaned into hits with their position."""
    records = record_stream(spark, folder, ["weblog"])
    hits = topics.clean_log_records(records, access.load_lookup(spark, folder), zone, prefix)
    out, ckpt = _run_dir(spark, "topic_clean")
    run_to_parquet(hits, out, ckpt, partition_by=["day"])
    back = spark.read.schema("partition INT, offset BIGINT, " + CLEAN_SCHEMA).option("basePath", out).parquet(out)
    return back.withColumn("day", F.coalesce("day", F.lit("")))


def topic_write_records(spark: SparkSession, folder: str, topic: str = "devices") -> DataFrame:
    """Device readings published as keyed JSON records."""
    records = topics.device_records(read_table(spark, folder, "device_events"), topic)
    return topics.write_records(records, new_run_dir(spark, "topic_devices"))


def log_forward_topic(spark: SparkSession, folder: str, topic: str = "weblog") -> DataFrame:
    """Access-log lines forwarded as records keyed by their collector."""
    records = topics.log_records(read_table(spark, folder, "access_lines"), topic)
    return topics.write_records(records, new_run_dir(spark, "topic_weblog"))
