"""A global random order of the records, dealt into equal shards.

An external shuffle in two passes.  The first scatters the records by a seeded
hash into buckets that fit in memory; the second shuffles each bucket (Fisher and
Yates' method, Spark's ``shuffle``) and writes it.  Buckets in turn then read as
one random order of all records, which is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import saved, shared_folder

BUCKET_BYTES = 24 << 20


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8, and one for its end; null has none but that."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffle_into_shards(docs: DataFrame, record: list[Column], shards: int = 16, seed: int = 11,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes ``docs`` in random order into ``shards`` shards and returns what was written.

    ``record`` tells the rows apart, such as the file and the row in it; rows that
    agree on it land in one bucket.  Adds ``shard`` and ``slot``, the row's place in
    its shard from 0, in place of columns that have these names.  Shard lengths differ
    by one row at most.  The same rows, record columns and seed give the same order as
    long as Spark deals the buckets to the same partitions: another number of shuffle
    partitions gives another random order.  An empty table gives no rows.  The files are in
    a folder for each shard, with one file for each bucket, whose rows are in slot order.
    """
    docs = docs.drop("shard", "slot")
    size = text_size(F.col("text"))
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    buckets = total // bucket_bytes + 1
    named = docs.select(F.xxhash64(F.lit(seed), *record).alias("record"), F.struct(*docs.columns).alias("doc")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "record"), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(named.groupBy("bucket").count(), "sharding")
    starts = starts.select(
        F.col("bucket"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy(F.lit(0))).alias("rows"))
    # The rows are sorted before they are shuffled, as they arrive in any order.
    gathered = named.repartition("bucket").groupBy("bucket").agg(
        F.shuffle(F.array_sort(F.collect_list(F.struct("record", "doc"))), F.lit(seed)).alias("order"))
    dealt = gathered.join(starts, "bucket").select(
        "start", "rows", F.posexplode("order").alias("place", "row")).select(
        "row.doc", (F.col("start") + F.col("place")).alias("at"), "rows")
    # Shard s holds the places from ceil(s * rows / shards) on.
    shard = F.floor(F.col("at") * shards / F.col("rows"))
    first = lambda s: F.ceil(s * F.col("rows") / shards)
    path = shared_folder(docs.sparkSession, "shards")
    placed = dealt.select("doc.*", shard.cast("int").alias("shard"), (F.col("at") - first(shard)).alias("slot"))
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
