"""The clean access table, growing with the log: each log file is parsed once.

A run parses the files that the table doesn't have yet and writes their hits as a part
of its own, by day.  Then it writes the list of all files taken in, each with its part,
and with that list the part belongs to the table.  No stored row is written again, and
days that new files don't touch aren't either.  A run that fails before its list is
written has changed nothing and can simply be repeated; readers keep the list that they
began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.operators import logs
from clickstats.operators.geo import RangeLookup
from clickstats.session import completed_builds
from clickstats.sources.access import write_clean

FILES = "file_name STRING, part STRING"


class GrowingTable:
    """A clean access table under ``path``, as its last list of files has it.

    One job at a time may take in files; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        lists = completed_builds(spark, self.path + "/files")
        self.list = max(lists, key=lambda x: x.rpartition("/")[2]) if lists else None

    def files(self) -> DataFrame:
        """The files taken in (file_name), and the part that holds each one's hits."""
        return self.spark.read.schema(FILES).parquet(self.list) if self.list else self.spark.createDataFrame([], FILES)

    def take_in(self, lines: DataFrame, lookup: RangeLookup, zone: str = DEFAULT_ZONE, prefix: str = logs.DEFAULT_PREFIX,
                note: str = "") -> bool:
        """Adds the hits of those log files in ``lines`` (value, file_name) that the table doesn't have;
        says whether there were any.  ``note`` becomes part of the list's name."""
        known = self.files()
        # Without a list there is nothing to leave out, and a join would shuffle the whole log.
        new = lines.join(known, "file_name", "left_anti") if self.list else lines
        part = uuid.uuid4().hex
        names = new.select("file_name").distinct().withColumn("part", F.lit(part))
        if names.isEmpty():
            return False
        self.write_part(logs.ingest_raw(new, lookup, zone, prefix, keep=("file_name",)), part)
        number = int(self.list.rpartition("/")[2].split("-")[0]) + 1 if self.list else 0
        after = f"{self.path}/files/{number:08d}-{note}-{part}"
        known.unionByName(names).write.parquet(after)
        self.list = after
        return True

    def write_part(self, hits: DataFrame, part: str) -> None:
        write_clean(hits, f"{self.path}/hits/part={part}", replace="all")

    def read(self, days: list[str] | None = None, files: Column | None = None) -> DataFrame:
        """The table's hits with the ``file_name`` that each came in, of some ``days`` or all.

        ``files`` is a condition on file_name; parts without such files aren't read.
        Sentinel rows have a null day."""
        schema = f"file_name STRING, {logs.CLEAN_SCHEMA}, part STRING"
        held = self.files() if files is None else self.files().where(files)
        parts = [f"{self.path}/hits/part={x['part']}" for x in held.select("part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], schema).drop("part")
        hits = self.spark.read.schema(schema).option("basePath", self.path + "/hits").parquet(*parts).drop("part")
        hits = hits if files is None else hits.where(files)
        return hits if days is None else hits.where(F.col("day").isin(list(days)))


def arrival_day(file_name: str = "file_name") -> Column:
    """The day (yyyyMMdd) on which a log file arrived, from the hour that its name has before ``.log``."""
    return F.regexp_extract(file_name, r"([0-9]{8})[0-9]{2}\.log", 1)


def load_history(table: GrowingTable) -> DataFrame:
    """How the files of each day of arrival filled up the days of the log.

    One row per load_day and day that it brought hits of: files that had some, their
    hits, and the day's total so far."""
    hits = table.read().select(arrival_day().alias("load_day"), F.coalesce("day", F.lit("")).alias("day"), "file_name")
    so_far = Window.partitionBy("day").orderBy("load_day")
    per_file = hits.groupBy("load_day", "day", "file_name").count()
    return per_file.groupBy("load_day", "day").agg(F.count("*").alias("files"), F.sum("count").alias("hits")).withColumn(
        "total", F.sum("hits").over(so_far))
