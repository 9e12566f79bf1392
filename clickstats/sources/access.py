"""Reading and writing the access-log tables.

The clean access table is Parquet partitioned by ``day``.  It is read back with
a declared schema so ``day`` stays text (partition type inference would turn
``20240301`` into a number), and day filters prune partition folders.  Writes
replace only the days present in the new rows unless a full overwrite is asked
for, and spread each day over several files through a rebalance, not one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstats.operators.logs import CLEAN_SCHEMA


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines stored as a Parquet table (``value``, ``file_name``)."""
    return spark.read.schema("value STRING, file_name STRING").parquet(path)


def read_clean(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The day-partitioned clean table, ``day`` as text.

    With ``days`` only those partition folders are listed and read.  Rows whose
    day was empty (sentinel rows) read back with a null day.
    """
    df = spark.read.schema(CLEAN_SCHEMA).option("basePath", path).parquet(path)
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return df


def write_clean(df: DataFrame, path: str, replace: str = "days") -> None:
    """Write clean rows as Parquet partitioned by day.

    ``replace='days'`` overwrites only the day folders present in ``df`` and
    keeps the others; ``replace='all'`` replaces the whole folder;
    ``replace='append'`` adds files.  Rows are rebalanced by day so a large
    day is split over several tasks and files.
    """
    mode = {"days": "overwrite", "all": "overwrite", "append": "append"}[replace]
    writer = df.hint("rebalance", "day").write.mode(mode).partitionBy("day")
    if replace == "days":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace == "all":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column text DataFrame as text files (one line per row)."""
    lines.write.mode("overwrite").text(path)


@dataclass
class WriteCounts:
    """Totals gathered by ``observe`` while a job writes."""

    values: dict = field(default_factory=dict)

    def __getitem__(self, key: str):
        return self.values[key]


def observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, collected when ``df`` is next written."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs
