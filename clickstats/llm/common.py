"""Pieces that the corpus operators share: words, document keys, stored tables."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.session import new_run_dir

#: Separators of words: space, and tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often body uses it.

    Catalyst copies an expression to each place that names it; inside a lambda
    the name is bound to the finished value instead."""
    return F.transform(F.array(value), body)[0]


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``text_key``, which with doc_id names a document in a later scan.

    Rows that repeat both doc_id and text are the same document twice, so
    whatever is found out about one holds for the other."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents that ``dropped`` names by doc_id and text_key."""
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_key"])
    return docs.join(gone, same, "left_anti")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared folder and read back.

    Cuts the lineage: a lost executor costs its running tasks only."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for files that tasks write themselves."""
    return new_run_dir(spark, job)


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path and the path within it, for use inside tasks."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def attempt_file(folder: str, suffix: str) -> str:
    """A file name that no other attempt of the same task uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def in_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each; a longer text is a run alone."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
    for a, b in itertools.pairwise(cuts):
        if b > a:
            yield batch.slice(a, b - a)
