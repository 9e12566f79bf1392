"""Online periods of devices, kept up to date by a stream whose readings may come at any time.

A device is online while its readings are at most a gap apart.  A late reading can
extend a period, start one or join two, so periods are never final.  The stream keeps
two things:

* Spark's state has, for every reading id, the event times it came with.  That
  tells re-sent readings from new ones, and is spread over tasks by id.
* A stored table has every device's periods.  Each batch joins its new readings to
  the periods of the batch before and stores the outcome under its own number, so a
  batch that runs again after a failure starts from the same periods.

Readings reach the step that joins periods only as one span for each device and gap's
length of time, however busy the device is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstats.streaming.sinks import BatchStore

PERIODS = "device STRING, online_from TIMESTAMP, online_to TIMESTAMP, readings BIGINT"
ECHOES = "device STRING, earlier TIMESTAMP, later TIMESTAMP, weight BIGINT"


def reading_times(events: DataFrame) -> DataFrame:
    """Per device and reading id: the event times it came with, each with the times of its batches."""
    stamped = events.select("device", "guid", "event_time", F.current_timestamp().alias("batch"))
    return stamped.groupBy("device", "guid").agg(F.collect_set(F.struct("event_time", "batch")).alias("seen"))


def joined(spans: DataFrame, gap: str) -> DataFrame:
    """Spans of readings (as PERIODS) at most ``gap`` apart as one period."""
    before = Window.partitionBy("device").orderBy("online_from", "online_to").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.col("online_from") > F.max("online_to").over(before) + F.expr(f"INTERVAL {gap}")
    return (spans.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("period", F.sum("starts").over(upto)).groupBy("device", "period")
            .agg(F.min("online_from").alias("online_from"), F.max("online_to").alias("online_to"),
                 F.sum("readings").alias("readings")).drop("period"))


class OnlinePeriods:
    """The stored periods of a stream of ``reading_times``, in a folder of their own."""

    def __init__(self, path: str, gap: str = "1 hour"):
        self.gap = gap
        self.periods, self.echoes = BatchStore(path + "/periods"), BatchStore(path + "/echoes")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Joins the batch's new readings to the periods that the batch before left."""
        spark = batch.sparkSession
        now = F.array_max(F.transform("seen", lambda x: x["batch"]))
        times = lambda part: F.array_sort(F.array_distinct(F.transform(part, lambda x: x["event_time"])))
        known = batch.select("device", times(F.filter("seen", lambda x: x["batch"] < now)).alias("old"),
                             times("seen").alias("every")).where("size(every) > size(old)").persist()
        try:
            spans = (known.select("device", F.explode(F.array_except("every", "old")).alias("at"))
                     .groupBy("device", F.window("at", self.gap)).agg(F.min("at").alias("online_from"), F.max("at").alias("online_to"),
                                                  F.count("*").alias("readings")))
            spans = spans.select("device", "online_from", "online_to", "readings")
            if batch_id:
                spans = spans.unionByName(self._at(spark, batch_id - 1))
            self.periods.write(joined(spans, self.gap), batch_id)
            # An id with several times counts once in a period: each pair of neighbouring times in it takes one off.
            pairs = lambda t: F.transform(F.sequence(F.lit(1), F.size(t) - 1), lambda i: F.struct(
                F.get(t, i - 1).alias("earlier"), F.get(t, i).alias("later")))
            many = known.where("size(every) > 1")
            change = lambda t, weight: many.where(F.size(t) > 1).select("device", F.explode(pairs(F.col(t))).alias("pair")).select(
                "device", "pair.*", F.lit(weight).cast("bigint").alias("weight"))
            self.echoes.write(change("every", 1).unionByName(change("old", -1)), batch_id)
        finally:
            known.unpersist()

    def _at(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(PERIODS).parquet(f"{self.periods.path}/batch_id={batch_id}")

    def outages(self, spark: SparkSession) -> DataFrame:
        """All periods after the last batch: device, online_from, online_to, readings and silent_since,
        the end of the device's period before (null for its first)."""
        last = self.periods.last(spark)
        if last is None:
            return spark.createDataFrame([], PERIODS + ", silent_since TIMESTAMP")
        periods = self._at(spark, last)
        echoes = self.echoes.read(spark, ECHOES).where(F.col("batch_id") <= last)
        inside = [periods["device"] == echoes["device"], echoes["earlier"] >= periods["online_from"],
                  echoes["later"] <= periods["online_to"]]
        twice = echoes.join(periods, inside).groupBy(periods["device"], "online_from").agg(F.sum("weight").alias("twice"))
        by_time = Window.partitionBy("device").orderBy("online_from")
        return periods.join(twice, ["device", "online_from"], "left").select(
            "device", "online_from", "online_to", (F.col("readings") - F.coalesce("twice", F.lit(0))).alias("readings"),
            F.lag("online_to").over(by_time).alias("silent_since"))
