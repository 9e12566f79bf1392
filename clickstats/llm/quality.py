"""Quality rules: fixed limits, then robust outliers per language and source.

Every document gets a few statistics of its text.  Documents that break a fixed
limit go.  For the others, the minimum covariance determinant (MCD) gives the
centre and spread of ordinary documents of the same language and source: the
half to three quarters of documents that lie closest together, found by
re-estimating from the closest ones a few times.  Documents far outside that
spread, in Mahalanobis distance, go too.  The rejects themselves don't shift
the estimate, however bad they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import SPACES, let, saved, with_key, without, words

PHRASE = 8
MIN_WORDS = 20
#: Least standard deviation per feature: many documents have no symbols at all,
#: and a spread of zero would reject the first one that does.
LEAST_SPREAD = (0.25, 0.1, 0.1, 0.1, 0.03)
CORE = 0.75
STEPS = 6
#: Groups smaller than this are judged with the other small ones of their
#: language, or of all languages if those are still too few.
MIN_GROUP = 200
#: Squared distance beyond which a document goes.
MAX_DISTANCE = 30.0
#: Distances are ranked in steps of one part in 64.
GRADES = 64


def repeated_words(word_list: Column, phrase: int = PHRASE) -> Column:
    """How many words lie in a ``phrase``-word window found twice or more in the list."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(word_list) - (phrase - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(word_list, i, phrase)))

    def covered(found: Column) -> Column:
        by_hash = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeats = let(by_hash, lambda s: F.filter(s, lambda x, i: (
            (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        total = F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-phrase).alias("last")),
            lambda a, at: F.struct(
                (a["n"] + F.least(F.lit(phrase), at - a["last"])).alias("n"), at.alias("last")),
        )
        return total["n"]

    return F.when(F.size(word_list) <= phrase, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _count(text: Column, kept: str) -> Column:
    """Characters of ``text`` in the class ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, lang, source and the statistics of each document's text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = with_key(docs).select(
        "doc_id", "text_key", "lang", "source",
        let(words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        _count(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        _count(text, "A-Z").alias("n_capitals"),
        _count(text, ".,;:!?").alias("n_stops"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return found.select("doc_id", "text_key", "lang", "source", "w.*", *found.columns[5:])


def _features() -> Column:
    n = F.greatest("n_words", F.lit(1))
    return F.array(
        F.col("word_chars") / n,
        F.sqrt(F.col("n_symbols") / n),
        F.sqrt(F.col("n_capitals") / n),
        F.sqrt(F.col("n_stops") / n),
        F.log1p("n_distinct") / F.log1p(n),
    )


def _inverse(matrix: Column, size: int) -> Column:
    """Inverse of a positive definite matrix (array of rows), by Gauss-Jordan steps."""
    wide = F.transform(matrix, lambda row, i: F.concat(row, F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)), lambda j: F.when(i == j, 1.0).otherwise(0.0))))

    def step(m: Column, k: Column) -> Column:
        pivot = F.get(m, k)
        return F.transform(m, lambda row, i: F.when(
            i == k, F.transform(row, lambda x: x / F.get(row, k)),
        ).otherwise(F.zip_with(row, pivot, lambda x, p: x - p * F.get(row, k) / F.get(pivot, k))))

    done = F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), wide, step)
    return F.transform(done, lambda row: F.slice(row, size + 1, size))


def _spread(rows: DataFrame) -> DataFrame:
    """Per peer group, the mean and inverse covariance of the features in ``x``."""
    d = len(LEAST_SPREAD)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = rows.groupBy("peers").agg(
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)],
        *[F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}_{j}") for i, j in pairs],
    )
    cell = lambda i, j: F.col(f"c{max(i, j)}_{min(i, j)}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
    matrix = F.array(*[F.array(*[cell(i, j) for j in range(d)]) for i in range(d)])
    return sums.select(
        "peers", F.array(*[f"m{i}" for i in range(d)]).alias("centre"), _inverse(matrix, d).alias("inverse"))


def _start(rows: DataFrame) -> DataFrame:
    """Medians and the least spread, a first guess that outliers can't move."""
    d = len(LEAST_SPREAD)
    return rows.groupBy("peers").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(d)]).alias("centre"),
    ).withColumn("inverse", F.array(*[F.array(*[
        F.lit(LEAST_SPREAD[i] ** -2 if i == j else 0.0) for j in range(d)]) for i in range(d)]))


def _distance(d: int) -> Column:
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return reduce(lambda a, b: a + b, [
        F.col("inverse")[i][j] * off[i] * off[j] for i in range(d) for j in range(d)])


def _closest(measured: DataFrame, share: float) -> DataFrame:
    """The rows of each peer group up to the grade of distance that holds ``share`` of them."""
    graded = measured.withColumn("grade", F.floor(F.log(F.greatest("distance", F.lit(1e-6))) * GRADES))
    sizes = graded.groupBy("peers", "grade").count()
    upto = Window.partitionBy("peers").orderBy("grade")
    limit = (sizes
             .withColumn("below", F.sum("count").over(upto))
             .withColumn("all", F.sum("count").over(Window.partitionBy("peers")))
             .where(F.col("below") >= F.col("all") * share)
             .groupBy("peers").agg(F.min("grade").alias("limit")))
    return graded.join(limit, "peers").where(F.col("grade") <= F.col("limit"))


def judge(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rule with fewer than 20 words or with over 30 % of
    its words in repeated phrases; that includes null and blank texts.  Null
    languages and sources form groups of their own.  An empty table gives none.
    """
    stats = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    stats = saved(stats.withColumn("x", _features()), "quality")
    judged = stats.where(~F.col("base_failed"))
    name = lambda *c: F.to_json(F.array(*[F.col(x) for x in c]))
    sizes = judged.groupBy("lang", "source").count()
    small = F.col("count") < min_group
    of_lang = F.sum(F.when(small, F.col("count"))).over(Window.partitionBy("lang"))
    peers = sizes.withColumn("small_ones", of_lang).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.when(~small, name("lang", "source")).when(F.col("small_ones") >= min_group, name("lang"))
        .otherwise("other").alias("peers"))
    judged = saved(judged.join(peers, judged["lang"].eqNullSafe(peers["of_lang"]) & judged["source"].eqNullSafe(
        peers["of_source"])).drop("of_lang", "of_source"), "quality")
    d = len(LEAST_SPREAD)
    spread = _start(judged)
    for step in range(STEPS):
        if step:
            spread = saved(_spread(core), "quality")
        measured = judged.join(spread, "peers").withColumn("distance", _distance(d))
        core = _closest(measured, CORE)
    verdict = measured.select("*").unionByName(stats.where("base_failed"), allowMissingColumns=True)
    return verdict.select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` less those that ``judge`` rejects."""
    return without(docs, judge(docs).where("not kept").select("doc_id", "text_key"))
