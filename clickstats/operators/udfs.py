"""User functions: scalar, aggregate, table-valued and per-partition.

Built-in expressions do the bulk of the work everywhere else; these show each
user-function form with the scalable variant of it:

* ``ip_number_udf``: a scalar pandas UDF (Arrow batches, not row by row).
* ``mean_merge_udf``: a mean registered for SQL that merges partial
  (sum, count) states, so no group is ever gathered whole into one task.
* ``partial_means``: per-partition partial states from ``mapInPandas``,
  merged by an ordinary ``groupBy``.
* ``UrlSegments``: a table function returning any number of rows per input.
* ``partition_summary``: a function over each whole partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\Z"


def ip_numbers(ips: pd.Series) -> pd.Series:
    """Dotted IPv4 texts to numbers; null unless four decimal parts 0-255."""
    parts = ips.str.extract(_DOTTED)
    nums = parts.apply(pd.to_numeric, errors="coerce")
    ok = nums.notna().all(axis=1) & (nums <= 255).all(axis=1)
    value = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
    return value.where(ok).astype("Int64")


@pandas_udf(LongType())
def ip_number_udf(ips: pd.Series) -> pd.Series:
    return ip_numbers(ips)


@pandas_udf(DoubleType())
def mean_merge_udf(sums: pd.Series, counts: pd.Series) -> float:
    """Merge partial (sum, count) states into a mean; null when no values."""
    n = counts.sum()
    return sums.sum() / n if n else None


def register_mean(spark: SparkSession, name: str = "mean_of_partials") -> str:
    """Register the partial-state mean for SQL under ``name``."""
    spark.udf.register(name, mean_merge_udf)
    return name


def partial_mean_sql(table: str, group_expr: str, value_expr: str, fn: str) -> str:
    """SQL computing a null-skipping mean per group with the registered merge.

    The inner query folds each (group, input partition) to one (sum, count)
    state with built-in aggregates; the registered function merges at most one
    state per partition per group.
    """
    return f"""
        SELECT g AS grp, {fn}(s, c) AS mean_value FROM (
          SELECT {group_expr} AS g, spark_partition_id() AS p,
                 sum({value_expr}) AS s, count({value_expr}) AS c
          FROM {table}
          GROUP BY 1, 2)
        GROUP BY g"""


def partial_means(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, mean of non-null values (NaN if any is NaN) and their count.

    Each partition folds its rows to one (sum, count, nan) state per key with
    pandas; the states are merged with ``groupBy``.  A very large key only
    ever contributes one state per partition.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Arrow hands null doubles to pandas as NaN, so null and NaN arrive as
        # flags computed in the JVM.
        parts = []
        for pdf in batches:
            good = ~pdf["_null"] & ~pdf["_nan"]
            frame = pd.DataFrame({
                key: pdf[key],
                "s": pdf[value].where(good, 0.0),
                "c": good.astype("int64"),
                "nan": pdf["_nan"].astype("int64"),
            })
            parts.append(frame.groupby(key, dropna=False, sort=False).sum().reset_index())
        if parts:
            merged = pd.concat(parts).groupby(key, dropna=False, sort=False).sum().reset_index()
            yield merged[[key, "s", "c", "nan"]]

    flagged = df.select(
        key, F.col(value).cast("double").alias(value),
        F.col(value).isNull().alias("_null"),
        F.coalesce(F.isnan(value), F.lit(False)).alias("_nan"),
    )
    states = flagged.mapInPandas(fold, f"{key} string, s double, c bigint, nan bigint")
    merged = states.groupBy(key).agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("nan").alias("nan"))
    n = (F.col("c") + F.col("nan")).cast("bigint")
    return merged.select(
        key,
        F.when(F.col("nan") > 0, F.lit(float("nan"))).when(n > 0, F.col("s") / F.col("c"))
        .alias("mean_signal"),
        n.alias("n"),
    )


@udtf(returnType=StructType([StructField("idx", IntegerType()), StructField("segment", StringType())]))
class UrlSegments:
    """Path segments after a site prefix: trailing empty segments dropped,
    inner empty ones kept; no rows when the prefix is absent."""

    def eval(self, url: str | None, prefix: str):
        if url is None:
            return
        at = url.find(prefix)
        if at < 0:
            return
        segs = url[at + len(prefix):].split("/")
        while segs and segs[-1] == "":
            segs.pop()
        for i, s in enumerate(segs):
            yield i, s


def partition_summary(df: DataFrame) -> DataFrame:
    """One row per partition: its index, rows, characters and distinct files.

    The index comes from ``spark_partition_id``; the function sees each whole
    partition as a stream of Arrow batches.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chars = 0
        files: set[str] = set()
        pid = None
        for batch in batches:
            if not batch.num_rows:
                continue
            pid = batch["_pid"][0].as_py()
            rows += batch.num_rows
            # Counted in Arrow's own memory, without a Python text for each line.
            chars += pc.sum(pc.utf8_length(batch["value"])).as_py() or 0
            files.update(pc.unique(batch["file_name"]).drop_null().to_pylist())
        if pid is not None:
            yield pa.RecordBatch.from_pydict({
                "partition": pa.array([pid], pa.int32()), "lines": [rows], "chars": [chars], "files": [len(files)]})

    with_pid = df.select("value", "file_name", F.spark_partition_id().alias("_pid"))
    return with_pid.mapInArrow(summarize, "partition int, lines bigint, chars bigint, files bigint")
