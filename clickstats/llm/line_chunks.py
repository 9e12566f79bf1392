"""Repeated runs of lines, however short and wherever they stand.

Every line is compared together with the next one.  A run of lines that two places
share is a row of such pairs, so it is found whole, up to its first and last line,
whatever stands around it.  Blank lines between two lines don't count: a lone line
that occurs often, with a blank one beside it, isn't a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, with_key

#: What makes a line other than blank.
CONTENT = r"[^\x20\x09-\x0D]"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _pairs(text: Column) -> Column:
    """Each line with content and the next such line: (first, last, digest); the last line's pair is null but for first."""

    def pair(lines: Column) -> Column:
        numbered = F.transform(lines, lambda x, i: F.when(x.rlike(CONTENT), i))
        return let(F.array_compact(numbered), lambda at: F.transform(at, lambda i, k: F.struct(
            i.alias("first"), F.get(at, k + 1).alias("last"),
            F.unhex(F.sha2(F.concat(F.get(lines, i), F.lit("\n"), F.get(lines, F.get(at, k + 1))), 256)).alias("digest"))))

    return let(_lines(text), pair)


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without repeated runs of lines, n_lines, n_removed.

    A line goes if it is part of two or more lines in a row that occur earlier too:
    in a document with a smaller doc_id, or further up in the same one.  So the first
    place of every line stays.  Blank lines go with the run around them.  Null texts
    stay null and have one empty line; rows that repeat a doc_id and its text are one
    document and are treated alike.
    """
    keyed = with_key(docs).select("doc_id", "text", "text_key")
    pairs = keyed.select("doc_id", "text_key", F.explode(_pairs(F.col("text"))).alias("p")).where(
        "p.last is not null").select("doc_id", "text_key", "p.first", "p.last", "p.digest")
    place = F.struct("doc_id", "text_key", "first")
    repeated = pairs.groupBy("digest").agg(
        F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest").select("digest", "earliest")
    surplus = pairs.join(repeated, "digest").where(place > F.col("earliest")).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_set(F.sequence("first", "last"))).alias("gone"))
    found = keyed.join(surplus.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "gone"),
                       keyed["doc_id"].eqNullSafe(F.col("id")) & (keyed["text_key"] == F.col("key")), "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return let(kept, lambda at: F.struct(
            F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n").alias("text"), F.size(at).alias("lines")))

    n_lines = F.size(_lines(F.col("text")))
    untouched = F.struct(F.col("text"), n_lines.alias("lines"))
    return found.select(
        "doc_id", F.when(F.col("gone").isNull(), untouched).otherwise(let(_lines(F.col("text")), rest)).alias("left"),
        n_lines.cast("long").alias("n_lines"),
    ).select("doc_id", "left.text", "n_lines", (F.col("n_lines") - F.col("left.lines")).alias("n_removed"))
