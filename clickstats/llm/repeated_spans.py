"""Word sequences that occur twice anywhere, found in super-k-mers.

Every window of ``window`` words has a minimiser: the word gram in it with the
lowest hash.  Neighbouring windows mostly share it, so they travel together, as
one string, to the minimiser's bucket; equal windows have equal minimisers and
meet there.  The bucket sorts its windows and those that stand next to an equal one
are repeats.  Sorting spills to disk, so a passage that millions of documents share
fits too.

Windows whose minimiser occurs once can't repeat.  Minimisers are therefore counted
first, and a filter of fixed size keeps most of the others' strings at home.  It
may let some through, which the buckets then sort out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import in_slices, with_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 35
#: Words in the grams that minimisers are chosen from.
GRAM = 4
#: The filter of minimisers has two to this power bits, 16 MB in all.
FILTER_BITS = 27
BATCH_BYTES = 4_000_000


def runs(found: list[str], window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows with one minimiser.

    A run ends where the lowest gram's place changes, even to an equal gram: equal
    windows are thus never in the same run."""
    if len(found) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, found), np.uint64, len(found))
    grams = np.zeros(len(found) - gram + 1, np.uint64)
    for j in range(gram):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[j:len(found) - gram + 1 + j]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1)
    place = lowest + np.arange(len(lowest))
    starts = np.r_[0, np.flatnonzero(np.diff(place)) + 1]
    sizes = np.diff(np.r_[starts, len(place)])
    return grams[place[starts]], starts, sizes


def seen_twice(docs: DataFrame, window: int, gram: int) -> np.ndarray:
    """A filter of FILTER_BITS bits: set for every minimiser that more than one run has."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, "text", BATCH_BYTES):
                found = [runs(WORD.findall(x or ""), window, gram)[0] for x in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"minimiser": np.concatenate(found).view(np.int64)})

    repeated = docs.select("text").mapInArrow(each, "minimiser long").groupBy("minimiser").count().where("count > 1")
    bit = F.shiftrightunsigned("minimiser", 64 - FILTER_BITS)
    cells = repeated.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    held, out = cells.toArrow(), np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[held["cell"].to_numpy()] = held["bits"].to_numpy()
    return out.view(np.uint64)


def super_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The runs that may repeat: doc_id, text_key, minimiser, first window and ``packed`` words."""
    wanted = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, window, gram))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, "text", BATCH_BYTES):
                minimiser, first, packed, owner = [], [], [], []
                for row, text in enumerate(rows["text"].to_pylist()):
                    found = WORD.findall(text or "")
                    lowest, starts, sizes = runs(found, window, gram)
                    bit = lowest >> np.uint64(64 - FILTER_BITS)
                    may = (wanted.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                    minimiser += lowest[may].view(np.int64).tolist()
                    for start, size in zip(starts[may].tolist(), sizes[may].tolist(), strict=True):
                        first.append(start)
                        packed.append(" ".join(found[start:start + size + window - 1]))
                        owner.append(row)
                owner = pa.array(owner, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"].take(owner), "text_key": rows["text_key"].take(owner),
                    "minimiser": pa.array(minimiser, pa.int64()), "first": pa.array(first, pa.int32()),
                    "packed": pa.array(packed, pa.string())})

    return with_key(docs).select("doc_id", "text_key", "text").mapInArrow(
        cut, "doc_id long, text_key long, minimiser long, first int, packed string")


def repeated_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """doc_id, text_key and ``starts``, the windows whose words also start elsewhere."""
    bucket = Window.partitionBy("minimiser")
    met = super_windows(docs, window, gram).withColumn("runs", F.count("*").over(bucket)).where("runs > 1")
    found = F.split("packed", " ")
    windows = met.select("doc_id", "text_key", "minimiser", "first", found.alias("w")).select(
        "doc_id", "text_key", "minimiser", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("w") - window),
            lambda i: F.struct((F.col("first") + i).alias("start"), F.xxhash64(F.slice("w", i + 1, window)).alias("hash")),
        )).alias("x")).select("doc_id", "text_key", "minimiser", "x.*")
    equal = Window.partitionBy("minimiser", "hash")
    return (windows.withColumn("n", F.count("*").over(equal)).where("n > 1")
            .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts")))


def without_repeated_spans(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the ``kept`` words, joined by spaces.

    Each word inside a window that also starts anywhere else goes, in every copy.
    Null texts and texts shorter than a window lose nothing; null texts have no
    words.  Rows that repeat are copies of each other like any other rows.
    """
    found = repeated_windows(docs, window, gram).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "starts")
    keyed = with_key(docs).select("doc_id", "text_key", "text")
    joined = keyed.join(found, keyed["doc_id"].eqNullSafe(found["id"]) & (keyed["text_key"] == found["key"]), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, "text", BATCH_BYTES):
                n_words, n_removed, kept = [], [], []
                for text, starts in zip(rows["text"].to_pylist(), rows["starts"], strict=True):
                    words = WORD.findall(text or "")
                    n_words.append(len(words))
                    if starts.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        at = np.unique(starts.values.to_numpy())
                        edges[at] += 1
                        edges[at + window] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(" ".join(words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_words": n_words, "n_removed": n_removed, "kept": kept})

    return joined.select("doc_id", "text", "starts").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")
