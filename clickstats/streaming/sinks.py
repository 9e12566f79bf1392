"""Stream sinks and runners.

* ``run_to_parquet``: append-mode output to Parquet files with a checkpoint.
* ``VersionedSink``: for update or complete mode, each micro-batch's changed
  rows are written under their batch id (overwriting a replayed batch), and
  ``latest`` reads the newest row of every key, the stream's current result.
* ``BatchStore``: an external store written once per batch id, so a batch
  replayed after a failure replaces its own output instead of adding to it.

Runs process what is available, in as many micro-batches as the source's limits
allow, and stop; ``start`` can also keep a stream running.  Running again on the
same checkpoint picks up only new input.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstats.session import completed_builds


# With a single stateful operator, drop late rows by the watermark of the
# current batch (greatest event time of earlier batches minus the delay) rather
# than by the one before it, which Spark uses so operators can be chained.
CURRENT_WATERMARK_FOR_LATE_ROWS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start(writer: DataStreamWriter, checkpoint: str, interval: str | None = None, table: str | None = None,
          state_partitions: int | None = None, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start a stream on ``checkpoint``, going on where an earlier run on it stopped.

    With an ``interval`` such as ``1 minute`` the stream runs on and takes in what has
    arrived each time; without one it ends when all that is there is in.  ``table`` names
    a catalog table to append to, which other sessions can read meanwhile.
    ``state_partitions`` sets the number of state-store partitions of a stream
    starting on a new checkpoint (the checkpoint keeps it afterwards); by
    default the session's shuffle partitions apply.  ``conf`` holds further
    session settings the query is started with; the session keeps its own.
    """
    spark = SparkSession.getActiveSession()
    settings = dict(conf or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {k: spark.conf.get(k, None) for k in settings}
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return writer.toTable(table) if table else writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None,
                  conf: dict[str, str] | None = None, table: str | None = None) -> None:
    """Run a stream over all available input, wait for its end, raise its error (see ``start``)."""
    query = start(writer, checkpoint, None, table, state_partitions, conf)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_between_batches(query: StreamingQuery, wait: float = 0.1) -> None:
    """Stop a running stream once the batch it works on is done; raises the stream's error."""
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(wait)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                   partition_by: list[str] | None = None, state_partitions: int | None = None) -> None:
    """Append a stream's rows to Parquet files."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint, state_partitions)


class BatchStore:
    """Files under ``path/batch_id=N``; writing batch N again replaces it."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema + ", batch_id BIGINT")
        return reader.parquet(self.path)

    def last(self, spark: SparkSession) -> int | None:
        """The number of the last batch written whole."""
        return max((int(x.rpartition("=")[2]) for x in completed_builds(spark, self.path)), default=None)


class VersionedSink:
    """Sink for update and complete output modes.

    Each batch's emitted rows are stored under the batch id; the latest row per
    key is the current value.  Keys may be null (null is one group).
    """

    def __init__(self, path: str, keys: list[str]):
        self.store = BatchStore(path)
        self.keys = keys

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.store.write(df, batch_id)

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        rows = self.store.read(spark, schema)
        w = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(F.desc("batch_id"))
        return rows.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v", "batch_id")


def run_update(stream: DataFrame, sink: VersionedSink, checkpoint: str, mode: str = "update",
               state_partitions: int | None = None, conf: dict[str, str] | None = None) -> None:
    """Run an aggregating stream in update (or complete) mode into ``sink``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink.write_batch)
    run_available(writer, checkpoint, state_partitions, conf)
