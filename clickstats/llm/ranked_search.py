"""The best documents for each item of a query set, ranked by the words they share.

A document scores the sum, over the words it shares with an item, of how rare the
word is times how much the document makes of it.  To find the best ones exactly
without scoring every document for every item, each task indexes the documents it
reads:

* every word has a list of the documents that hold it;
* each list is cut into blocks of similar documents, and a block's summary has, for
  every word, the most that any of its documents makes of it;
* an item goes through its words from the rarest on and scores a block's documents
  only if the summary says that one of them could still be among the best.

Documents that an earlier list held are done with, so a block is judged only by the
words from its own list on, and an item can stop before its most common words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import in_slices, saved

WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")
#: Words of items that one pass over the documents looks for.  Tasks and the driver hold them all.
WORDS_PER_PASS = 1_000_000
#: Numbers in a task's table of words by documents, 4 bytes each, and the most words in it.
TABLE_NUMBERS, TABLE_WORDS = 1 << 24, 4096
#: Documents that a block has on average.
BLOCK = 32
#: Numbers that stand for a document where similar ones are looked for.
SKETCH = 32
#: Stands for a null doc_id, which comes after all others.
NO_ID = np.iinfo(np.int64).max
BATCH_BYTES = 4_000_000


def word_counts(text: bytes | None) -> Counter:
    """How often each word is in a text, A-Z in lower case.  Words are runs of ASCII digits and
    letters and of characters beyond ASCII."""
    found, low, at = Counter(), (text or b"").lower(), 0
    while at < len(low):
        gap = GAP.search(low, at + BATCH_BYTES)
        end = gap.start() if gap else len(low)
        found.update(WORD.findall(low, at, end))
        at = end
    return found


def item_words(items: DataFrame) -> DataFrame:
    """item_id and the words of all its texts, for each different item_id, numbered in ``item``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, "text", BATCH_BYTES):
                words = [list(word_counts(x)) for x in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["item_id"], pa.array(words, pa.list_(pa.binary()))], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        each, f"item_id {kind}, words array<binary>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")).withColumn(
        "item", F.monotonically_increasing_id())


def known_words(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """doc_id, ``length`` in words, and number and count of each of ``words`` that a document has."""
    numbers = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            for rows in in_slices(batch, "text", BATCH_BYTES):
                counts = [word_counts(x) for x in rows["text"].to_pylist()]
                shared = [[(known[w], n) for w, n in c.items() if w in known] for c in counts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "length": pa.array([c.total() for c in counts], pa.int64()),
                    "words": pa.array([[x[0] for x in s] for s in shared], pa.list_(pa.int32())),
                    "counts": pa.array([[x[1] for x in s] for s in shared], pa.list_(pa.int32()))})

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        each, "doc_id long, length long, words array<int>, counts array<int>")


class Best:
    """The best documents of each item so far: highest score, then smallest id."""

    def __init__(self, items: int, size: int):
        self.scores, self.ids = np.zeros((items, size), np.int64), np.full((items, size), NO_ID)

    def least(self, item: int) -> int:
        """The score below which a document can't be among the best; 1 while there is room."""
        return max(1, self.scores[item, -1])

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(item)
        if good.any():
            scores, ids = np.r_[self.scores[item], scores[good]], np.r_[self.ids[item], ids[good]]
            order = np.lexsort((ids, -scores))[:self.scores.shape[1]]
            self.scores[item], self.ids[item] = scores[order], ids[order]


def blocks(docs: np.ndarray, table: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A word's documents in blocks of similar ones: the documents, the blocks' sizes, the summaries (words x blocks).

    Every document joins the one of a few evenly chosen documents that it is most like."""
    starts = np.zeros(1, np.int64)
    if len(docs) > BLOCK:
        nearest = (sketches[docs] @ sketches[docs[::BLOCK]].T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        docs, nearest = docs[order], nearest[order]
        starts = np.r_[0, np.flatnonzero(np.diff(nearest)) + 1]
    return docs, np.diff(np.r_[starts, len(docs)]), np.maximum.reduceat(table[:, docs], starts, axis=1)


def search(ids: np.ndarray, table: np.ndarray, weights: np.ndarray, items: dict[int, np.ndarray], best: Best) -> None:
    """Adds to ``best`` the documents of ``table`` (words x documents) that belong there.

    ``items`` has each item's rows of the table, by falling weight."""
    most = table.max(1, initial=0) * weights
    # The most that a document can score with an item's words from each one on.
    rest = {item: most[words][::-1].cumsum()[::-1] for item, words in items.items()}
    users = defaultdict(list)
    for item, words in items.items():
        for place, word in enumerate(words.tolist()):
            users[word].append((item, place))
    signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (SKETCH, len(table)))
    sketches = (signs @ table.astype(np.float32)).T
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True) + 1e-9
    done = {item: np.zeros(len(ids), bool) for item in items}
    for word in sorted(users, key=lambda w: (-weights[w], w)):
        asking = [(item, items[item][place:]) for item, place in users[word] if rest[item][place] >= best.least(item)]
        docs = np.flatnonzero(table[word]) if asking else ()
        if not len(docs):
            continue
        asked = np.unique(np.concatenate([later for _, later in asking]))
        docs, sizes, summaries = blocks(docs, table[asked], sketches)
        for item, later in asking:
            bounds = weights[later] @ summaries[np.searchsorted(asked, later)]
            met = docs[np.repeat(bounds >= best.least(item), sizes)]
            met = met[~done[item][met]]
            if len(met):
                done[item][met] = True
                best.add(item, weights[items[item]] @ table[np.ix_(items[item], met)], ids[met])


def _groups(item_words: list[np.ndarray]) -> list[dict[int, np.ndarray]]:
    """The items in groups whose words together fit a table."""
    groups, held = [{}], set()
    for item, words in enumerate(item_words):
        if groups[-1] and len(held | set(words.tolist())) > TABLE_WORDS:
            groups.append({})
            held = set()
        held |= set(words.tolist())
        groups[-1][item] = words
    return groups


def _ranked(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """(item, doc_id, score): the best documents that each task found, for items that are few enough to be held."""
    held = items.select("item", "words").where(F.size("words") > 0).toArrow()
    keys, item_words = held["item"].to_numpy(), held["words"].to_pylist()
    words = sorted({w for x in item_words for w in x})
    number = {w: i for i, w in enumerate(words)}
    counted = saved(known_words(docs, words), "ranked_search").where("length > 0")
    n_docs, length = counted.agg(F.count("*"), F.sum("length")).first()
    found = counted.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    holders = np.zeros(len(words), np.int64)
    holders[found["word"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    by_weight = [np.array(sorted((number[w] for w in x), key=lambda i: (-weights[i], i)), np.int64) for x in item_words]
    shared = docs.sparkSession.sparkContext.broadcast((weights, _groups(by_weight), keys))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, groups, keys = shared.value
        best = Best(len(keys), size)
        for batch in batches:
            word, impact = (batch[x].flatten().to_numpy() for x in ("words", "impacts"))
            row = np.repeat(np.arange(len(batch)), batch["words"].value_lengths().to_numpy())
            ids = batch["doc_id"].to_numpy()
            for items in groups:
                own = np.unique(np.concatenate([*items.values(), np.empty(0, np.int64)]))
                place = np.full(len(weights), -1)
                place[own] = np.arange(len(own))
                columns = {item: place[x] for item, x in items.items()}
                step = TABLE_NUMBERS // max(1, len(own))
                for a in range(0, len(batch), step):
                    at = (row >= a) & (row < a + step) & (place[word] >= 0)
                    table = np.zeros((len(own), min(step, len(batch) - a)), np.int32)
                    table[place[word[at]], row[at] - a] = impact[at]
                    search(ids[a:a + step], table, weights[own], columns, best)
        item, rank = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[item]), pa.array(best.ids[item, rank]), pa.array(best.scores[item, rank])],
            ["item", "doc_id", "score"])

    # How much a document makes of a word: more for each repeat, up to a limit, and less in long documents.
    relative = F.expr(f"50 + (50 * length * {n_docs}) div {length or 1}")
    impacts = F.zip_with("counts", F.array_repeat(relative, F.size("counts")), lambda n, m: F.call_function(
        "div", F.lit(1_000_000_000).cast("long") * n, 1000 * n + 20 * m).cast("int"))
    return counted.select("doc_id", "words", impacts.alias("impacts")).mapInArrow(each, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, size: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``size`` highest-scoring documents, or all that share a word.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A word's weight is floor(1000 * ln((2 * N + 2) / (2 * df + 1))) with N
    documents that have words and df that have this one.  A document of n words, of
    L in all, makes 10^9 * tf div (1000 * tf + 20 * m) of a word that it has tf times,
    with m = 50 + 50 * n * N div L.  Its score sums weight times that over an item's
    different words.  Equal scores go by smaller doc_id, null last.

    Null and blank texts have no words; items without words, or whose words no
    document has, give no rows.  Items that share an item_id (or have none) are one
    item with the words of all.  Rows of documents that repeat are ranked each.
    """
    items = saved(item_words(items), "ranked_search")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = math.ceil(total / WORDS_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item"), F.lit(passes))
    found = reduce(DataFrame.unionByName, (_ranked(docs, items.where(part == i), size) for i in range(passes)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return ranked.join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
