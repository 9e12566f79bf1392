"""Benchmark passages in training documents, found by winnowed fingerprints.

Of each run of ``span`` words, the smallest hash of its k-word grams is kept on
both sides.  A passage of ``span`` words in both a document and a benchmark item
then has the same smallest hash in both, so no shared passage is missed though
most grams are never compared.  Each hit is extended to the whole passages around
it, word by word, before it counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, lower_ascii, saved, with_key, without, words

#: Everything in ASCII but digits and small letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 5


def _word_hashes(text: Column) -> Column:
    return F.transform(words(lower_ascii(text), SEPARATORS), lambda w: F.xxhash64(w))


def _winnowed(hashes: Column, span: int, gram: int) -> Column:
    """The kept grams as (gram hash, place, first word of ``around``, around).

    ``around`` has the words of every ``span``-word passage that holds the gram."""
    reach = span - gram
    starts = lambda n: F.sequence(F.lit(1), F.size(hashes) - (n - 1))
    grams = F.transform(starts(gram), lambda i: F.xxhash64(F.slice(hashes, i, gram)))

    def places(g: Column) -> Column:
        return F.array_distinct(F.transform(starts(span), lambda i: let(
            F.slice(g, i, reach + 1), lambda s: i + F.array_position(s, F.array_min(s)).cast("int") - 1)))

    def kept(g: Column) -> Column:
        first = lambda p: F.greatest(p - reach, F.lit(1))
        return F.transform(places(g), lambda p: F.struct(
            F.get(g, p - 1).alias("gram"), p.alias("place"), first(p).alias("first"),
            F.slice(hashes, first(p), p + span - first(p)).alias("around")))

    return F.when(F.size(hashes) >= span, let(grams, kept))


def _hits(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Passages of ``span`` words in both: doc_id, text_key, item and first word in the document."""
    gram = min(GRAM, span)
    shape = F.when(F.size("hashes") >= 0, _winnowed(F.col("hashes"), span, gram))
    theirs = saved(items.select("item", F.explode(shape).alias("b")).select("item", "b.*"), "decontamination")
    grams = saved(theirs.select("gram").distinct(), "decontamination")
    ours = docs.select("doc_id", "text_key", F.explode(shape).alias("d")).select("doc_id", "text_key", "d.*")
    candidates = ours.join(grams, "gram", "left_semi")
    pairs = candidates.alias("d").join(theirs.alias("b"), "gram")
    # A passage may begin up to span - gram words before the gram.
    begins = F.filter(F.sequence(F.lit(0), F.lit(span - gram)), lambda back: let(
        F.struct((F.col("d.place") - back - F.col("d.first") + 1).alias("d"),
                 (F.col("b.place") - back - F.col("b.first") + 1).alias("b")),
        lambda at: F.when((at["d"] >= 1) & (at["b"] >= 1), let(
            F.struct(F.slice("d.around", F.greatest(at["d"], F.lit(1)), span).alias("d"),
                     F.slice("b.around", F.greatest(at["b"], F.lit(1)), span).alias("b")),
            lambda x: (F.size(x["d"]) == span) & (x["d"] == x["b"]))).otherwise(False)))
    return pairs.select(
        "doc_id", "text_key", "item",
        F.explode(F.transform(begins, lambda back: F.col("d.place") - back)).alias("start"),
    ).withColumn("span", F.lit(span))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit and ``items``.

    n_hit counts the words inside any ``span``-word passage of a benchmark item; an
    item of fewer words is one passage, one without words none.  ``items`` holds
    the sorted item_ids as text, with an empty name for null.  Null texts have no
    words.  Repeated rows each get a row.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        _word_hashes(F.col("text")).alias("hashes"))
    items = saved(items.where(F.size("hashes") > 0), "decontamination")
    ours = with_key(docs).select("doc_id", "text_key", _word_hashes(F.col("text")).alias("hashes"))
    length = F.least(F.size("hashes"), F.lit(span))
    spans = [n for (n,) in items.select(length).distinct().collect()]  # at most ``span`` of them
    base = ours.select("doc_id", "text_key", F.size("hashes").cast("long").alias("n_words"))
    if not spans:
        return base.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.unionByName, [_hits(ours, items.where(length == n), n) for n in spans])
    inside = F.flatten(F.transform(F.collect_set(F.struct("start", "span")), lambda x: F.sequence(
        x["start"], x["start"] + x["span"] - 1)))
    found = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    same = base["doc_id"].eqNullSafe(found["hit_id"]) & (base["text_key"] == found["hit_key"])
    return base.join(found, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` less those that hold a benchmark passage."""
    return without(docs, benchmark_hits(docs, benchmark, span).where("n_hit > 0").select("doc_id", "text_key"))
