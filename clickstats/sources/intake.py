"""Records of topic partitions stored run by run, each exactly once.

A run reads from every partition it is given, from the offset where the last run that
had it stopped.  Its records are written first, the new offsets after them: a run counts
once its offsets are stored.  One that fails before that has changed nothing, and the
next one takes its number and writes over what it left.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.session import completed_builds
from clickstats.sources import topics

#: A topic's name and the number of one of its partitions.
Partition = tuple[str, int]
OFFSETS = "topic STRING, partition INT, next_offset BIGINT"
STORED = "topic STRING, partition INT, offset BIGINT, run_day STRING, key BINARY, value BINARY"


def daily_offsets(records: DataFrame, zone: str = DEFAULT_ZONE) -> dict[Partition, dict[str, tuple[int, int]]]:
    """By partition and day of their timestamp (yyyyMMdd in ``zone``): the first and last offset of the records.

    A few numbers for each partition and day, however many records there are."""
    session = records.sparkSession.conf.get("spark.sql.session.timeZone")
    day = F.date_format(F.convert_timezone(F.lit(session), F.lit(zone), F.col("timestamp").cast("timestamp_ntz")), "yyyyMMdd")
    found = defaultdict(dict)
    for x in records.groupBy("topic", "partition", day.alias("day")).agg(F.min("offset").alias("a"), F.max("offset").alias("b")).collect():
        found[x["topic"], x["partition"]][x["day"]] = (x["a"], x["b"])
    return dict(found)


def end_offset(days: dict[str, tuple[int, int]], day: str) -> int:
    """The offset up to which a partition is there by ``day``: a record waits for all before it."""
    return min((a for d, (a, _) in days.items() if d > day), default=1 + max(b for _, b in days.values()))


def read_ranges(spark: SparkSession, records: DataFrame | None, ranges: dict[Partition, tuple[int, int]]) -> DataFrame:
    """The records from the first to before the second offset of each partition, from the table
    ``records`` or, without one, from the session's broker."""
    if records is not None:
        wanted = (((F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= a) & (F.col("offset") < b))
                  for (t, p), (a, b) in ranges.items())
        return records.where(reduce(or_, wanted, F.lit(False)))
    options: dict[str, dict] = {"assign": defaultdict(list), "startingOffsets": defaultdict(dict), "endingOffsets": defaultdict(dict)}
    for (topic, partition), (first, end) in ranges.items():
        options["assign"][topic].append(partition)
        options["startingOffsets"][topic][str(partition)] = first
        options["endingOffsets"][topic][str(partition)] = end
    return spark.read.format("kafka").options(**topics.broker(spark), **{k: json.dumps(v) for k, v in options.items()}).load()


class TopicStore:
    """Records taken in from topic partitions, and the next offset of each, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def runs(self) -> list[int]:
        """The numbers of the runs that are done."""
        return sorted(int(x.rpartition("=")[2]) for x in completed_builds(self.spark, self.path + "/offsets"))

    def next_offsets(self) -> dict[Partition, int]:
        """Where the next run starts, for each partition that any run has read."""
        runs = self.runs()
        if not runs:
            return {}
        found = self.spark.read.schema(OFFSETS).parquet(f"{self.path}/offsets/run={runs[-1]}")
        return {(x["topic"], x["partition"]): x["next_offset"] for x in found.collect()}

    def take(self, records: DataFrame | None, ends: dict[Partition, int], run_day: str) -> None:
        """One run: stores what each partition in ``ends`` holds from its next offset to before its end."""
        known, run = self.next_offsets(), (self.runs() or [-1])[-1] + 1
        ranges = {p: (known.get(p, 0), end) for p, end in ends.items() if end > known.get(p, 0)}
        found = read_ranges(self.spark, records, ranges).select(
            "topic", "partition", "offset", F.lit(run_day).alias("run_day"), "key", "value")
        self.store_records(found, run)
        offsets = known | {p: end for p, (_, end) in ranges.items()}
        self.spark.createDataFrame([(*p, n) for p, n in offsets.items()], OFFSETS).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/offsets/run={run}")

    def store_records(self, records: DataFrame, run: int) -> None:
        records.write.mode("overwrite").parquet(f"{self.path}/records/run={run}")

    def records(self) -> DataFrame:
        """What all runs that are done have stored."""
        paths = [f"{self.path}/records/run={run}" for run in self.runs()]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)


def days_between(first: str, last: str) -> list[str]:
    """All calendar days from ``first`` to ``last``, as yyyyMMdd."""
    a, b = (datetime.strptime(x, "%Y%m%d").date() for x in (first, last))
    return [(a + timedelta(days=n)).strftime("%Y%m%d") for n in range((b - a).days + 1)]
