"""Message-broker records with Kafka's columns: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp``.

Decoding keys by topic: 'string' keys are UTF-8 text; 'int' keys are 4-byte
big-endian two's-complement integers.  Values are UTF-8 text, null when not
valid UTF-8.  Writing records: with Spark's Kafka connector and a
``kafka.bootstrap.servers`` target the records go to the broker; otherwise they
are stored as Parquet files with the same columns, partitioned so that records
of one key share a partition, as a broker's default partitioner does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.operators import logs
from clickstats.operators.geo import RangeLookup

#: Partitions of a topic, unless it is set up with others.
TOPIC_PARTITIONS = 8
#: Session setting with the broker's addresses; needs Spark's Kafka connector.
BROKER_CONF = "clickstats.kafka.servers"


def broker(spark: SparkSession) -> dict[str, str]:
    """Connection options of the session's broker; none if it isn't set."""
    servers = spark.conf.get(BROKER_CONF, None)
    return {"kafka.bootstrap.servers": servers} if servers else {}


def publish(records: DataFrame) -> None:
    """Send key, value and topic of each record to the session's broker."""
    records.select("key", "value", "topic").write.format("kafka").options(**broker(records.sparkSession)).save()


def relay_formatted(records: DataFrame, zone: str = DEFAULT_ZONE, source: str = "weblog",
                    formatted: str = "weblog-formatted", rejected: str = "weblog-rejected") -> DataFrame:
    """A record for each record of topic ``source``: its log line formatted, or unchanged for ``rejected``.

    Rejected are values that aren't UTF-8 text or that the format step doesn't accept."""
    lines = records.where(F.col("topic") == source).select(
        "key", F.col("value").alias("raw"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), utf8_text(F.col("value")).alias("value"))
    return logs.format_fields(lines, zone).select(
        F.when(F.col("accepted"), formatted).otherwise(rejected).alias("topic"), "key",
        F.when(F.col("accepted"), F.encode(logs.formatted_text(), "UTF-8")).otherwise(F.col("raw")).alias("value"),
        "source_partition", "source_offset")


def utf8_text(b: Column) -> Column:
    """Binary as UTF-8 text; null when not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def int_key(b: Column) -> Column:
    """A 4-byte big-endian two's-complement integer; null unless 4 bytes."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def decode(records: DataFrame, key_formats: dict[str, str]) -> DataFrame:
    """Records of the listed topics with keys decoded by each topic's format."""
    fmt = F.create_map(*[x for t, f in key_formats.items() for x in (F.lit(t), F.lit(f))])
    key_format = fmt[F.col("topic")]
    return records.where(F.col("topic").isin(list(key_formats))).select(
        "topic", "partition", "offset", "timestamp",
        F.when(key_format == "string", utf8_text(F.col("key"))).alias("key_text"),
        F.when(key_format == "int", int_key(F.col("key"))).alias("key_int"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def assigned(records: DataFrame, partitions: dict[str, list[int]]) -> DataFrame:
    """Only the given partitions of the given topics (``assign`` rather than
    ``subscribe``)."""
    cond = F.lit(False)
    for topic, parts in partitions.items():
        cond = cond | ((F.col("topic") == topic) & F.col("partition").isin(parts))
    return records.where(cond)


def clean_log_records(records: DataFrame, lookup: RangeLookup, zone: str = DEFAULT_ZONE,
                      prefix: str = logs.DEFAULT_PREFIX, topic: str = "weblog") -> DataFrame:
    """Raw log lines carried in records of ``topic`` cleaned into hits, each
    with its record's partition and offset.  Null or invalid values drop."""
    lines = records.where(F.col("topic") == topic).select(
        "partition", "offset", utf8_text(F.col("value")).alias("value")).where(F.col("value").isNotNull())
    f = logs.format_fields(lines, zone).where("accepted")
    kept = f.where(logs.keep_formatted(F.col("url"), F.col("ip")))
    return logs.clean_hits(kept, lookup, prefix, "time", "url", "traffic", "ip",
                           keep=("partition", "offset"))


def device_records(events: DataFrame, topic: str = "devices") -> DataFrame:
    """Readings as records keyed by device; the value is a JSON object of
    guid, device_type, signal and event_time (ISO-8601 UTC, microseconds),
    null fields left out and NaN written as the text "NaN"."""
    body = F.to_json(
        F.struct("guid", "device_type", F.col("signal").alias("signal"), "event_time"),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return events.select(
        F.encode(F.col("device"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.date_format("arrival_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("position"),
    )


def log_records(lines: DataFrame, topic: str = "weblog") -> DataFrame:
    """Log lines as records keyed by their collector (the first path part of
    the file they arrived in); the value is the line unchanged."""
    return lines.select(
        F.encode(F.substring_index("file_name", "/", 1), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("file_name").alias("position"),
    )


def write_records(records: DataFrame, target: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Store records with a topic partition chosen by key hash; returns them read back.

    Within a topic partition, records are in the order of their ``position``.  A
    partition's records are cut into as many files as their volume asks for, each
    written by a task of its own, so a busy key doesn't wait for one task.

    ``target`` is a folder on shared storage.  If the session has a broker, the records
    are published to it too, each key's from one task so that they stay in order.
    """
    if broker(records.sparkSession):
        publish(records.repartition("key").sortWithinPartitions("key", "position"))
    keyed = records.withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)).cast("int"))
    ordered = keyed.repartitionByRange("partition", "position").sortWithinPartitions("partition", "position")
    ordered.write.mode("overwrite").partitionBy("partition").parquet(target)
    stored = records.sparkSession.read.schema(
        "key BINARY, value BINARY, topic STRING, position STRING, partition INT").parquet(target)
    return stored.orderBy("partition", "position").select("key", "value", "topic")
