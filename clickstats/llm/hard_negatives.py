"""Hard negatives for contrastive training: close vectors of another label.

Every anchor is scored against every row, in tiles: tasks hold a group of anchors
and stream a slice of the rows past it.  A tile's scores are one product of integer
matrices, worked out by Strassen's recursion with exact additions.  What a task
keeps of its tiles are small heaps, one for each search, which merge by keeping the
best again.  Two passes are needed: how far a negative may score from its anchor
depends on the anchor's positives, which only all rows together decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

#: Rows and columns of a tile of scores.
TILE = (1024, 2048)
#: Rows that a task scores against its group of anchors.
SLICE_ROWS = 4096
#: Numbers in a group of anchors, 8 bytes each.
GROUP_NUMBERS = 1 << 20
#: A side at which the recursion ends; below it, sums cost more than they save.
LEAF = 16
#: The score of a place in a heap that no row has taken.
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices, by Strassen's recursion in Winograd's form.

    Seven products of halves replace eight.  Odd sides are padded with zeros.  Sums
    that leave 64 bits come back, so the result is exact wherever it fits itself."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    if inner % 2 or columns % 2:
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = ((x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]) for x in np.split(a, 2))
    (b11, b12), (b21, b22) = ((x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]) for x in np.split(b, 2))
    low, right = a21 + a22, b12 - b11
    mixed_a, mixed_b = low - a11, b22 - right
    first = product(a11, b11)
    shared = first + product(mixed_a, mixed_b)
    lower = shared + product(a11 - a21, b22 - b12)
    cross = product(low, right)
    out = np.block([
        [first + product(a12, b21), shared + cross + product(a12 - mixed_a, b22)],
        [lower - product(a22, mixed_b - b21), lower + cross]])
    return out[:rows, :columns]


class Heaps:
    """For each of many searches, the best rows so far: highest score, then smallest id."""

    def __init__(self, searches: int, size: int):
        self.scores = np.full((searches, size), NONE)
        self.ids = np.full((searches, size), np.iinfo(np.int64).max)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Adds rows with ascending ``ids`` to the searches from ``first`` on.

        ``scores`` (searches x rows) is NONE where a row doesn't qualify; it is overwritten."""
        at = slice(first, first + len(scores))
        found_scores, found_ids, every = [self.scores[at]], [self.ids[at]], np.arange(len(scores))
        for _ in range(self.scores.shape[1]):
            best = scores.argmax(1)  # of equal ones the first, so the smallest id
            found_scores.append(scores[every, best][:, None])
            found_ids.append(ids[best][:, None])
            scores[every, best] = NONE
        both, names = np.hstack(found_scores), np.hstack(found_ids)
        order = np.lexsort((names, ~both), axis=1)[:, :self.scores.shape[1]]  # ~x falls as x grows, without overflow
        self.scores[at] = np.take_along_axis(both, order, 1)
        self.ids[at] = np.take_along_axis(names, order, 1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix; shorter lists end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(vectors: DataFrame, anchors: DataFrame, width: int, searches: int, size: int,
          qualifies: Callable[[int, dict, np.ndarray, dict], np.ndarray]) -> DataFrame:
    """(anchor_id, search, id, score, rank): the ``size`` best rows for each of an anchor's searches.

    ``anchors`` has the score that each search is about in ``wanted``.
    ``qualifies(search, anchors, scores, rows)`` says which rows of a tile may be taken."""
    groups = math.ceil(anchors.count() * width / GROUP_NUMBERS) or 1
    slices = math.ceil(vectors.count() / SLICE_ROWS) or 1
    cell = lambda group, part: (group * slices + part).cast("int").alias("cell")
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["id", "label", "vector", "wanted"]
    held = anchors.withColumn("part", every(slices)).select(cell(deal(groups), F.col("part")), F.lit(0).alias("kind"), *columns)
    streamed = (vectors.withColumn("wanted", F.lit(None).cast("array<bigint>")).withColumn("group", every(groups))
                .select(cell(F.col("group"), deal(slices)), F.lit(1).alias("kind"), *columns))

    def results(held: dict, heaps: list[Heaps]) -> Iterator[pa.RecordBatch]:
        for search, heap in enumerate(heaps):
            row, place = np.nonzero(heap.scores != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held["id"][row]), pa.array(np.full(len(row), search, np.int32)),
                 pa.array(heap.ids[row, place]), pa.array(heap.scores[row, place])],
                ["anchor_id", "search", "id", "score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, held, heaps = None, [], {}, []
        for batch in batches:
            steps = batch["cell"].to_numpy().astype(np.int64) * 2 + batch["kind"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                rows = {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vector": _matrix(part["vector"], width)}
                if steps[a] // 2 != now:
                    yield from results(held, heaps)
                    now, parts, held, heaps = steps[a] // 2, [], {}, []
                if steps[a] % 2 == 0:
                    rows["wanted"] = _matrix(part["wanted"], searches)
                    parts.append(rows)
                    continue
                if parts:
                    held = {k: np.concatenate([x[k] for x in parts]) for k in parts[0]}
                    heaps, parts = [Heaps(len(held["id"]), size) for _ in range(searches)], []
                for j in range(0, len(rows["id"]), TILE[1]) if held else ():
                    some = {k: v[j:j + TILE[1]] for k, v in rows.items()}
                    for i in range(0, len(held["id"]), TILE[0]):
                        tile = {k: v[i:i + TILE[0]] for k, v in held.items()}
                        scores = product(tile["vector"], some["vector"].T)
                        for search, heap in enumerate(heaps):
                            heap.add(i, np.where(qualifies(search, tile, scores, some), scores, NONE), some["id"])
        yield from results(held, heaps)

    found = (held.unionByName(streamed).repartitionById(groups * slices, "cell").sortWithinPartitions("cell", "kind", "id")
             .mapInArrow(scan, "anchor_id long, search int, id long, score long"))
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label that aren't too close.

    ``rows`` has vec_id, label (a whole number) and embedding; ``is_anchor`` is a
    condition on them.  A component x counts as floor(scale * x), and two rows score
    their inner product, which must fit 64 bits.  Positives are an anchor's
    ``positives`` best rows of its own label; negatives are the ``negatives`` best rows
    of other labels that score from ``least`` to ``most`` percent of the positive.
    Equal scores go by smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Rows with a null id, label, vector or component, or with a component that is not
    finite, take no part.  Rows that share an id count once, as the smallest by label
    and vector.  A shorter vector ends in zeros.  Columns besides these three are
    ignored; an empty table gives no rows.
    """
    number = lambda x: F.floor(x.cast("double") * scale)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
    ).select(F.col("vec_id").cast("long").alias("id"), is_anchor.alias("is_anchor"),
             F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", number).alias("vector")).alias("row"))
    vectors = saved(usable.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                    .select("id", "row.*", "is_anchor"), "hard_negatives")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")

    def same_label(search: int, held: dict, scores: np.ndarray, found: dict) -> np.ndarray:
        return (held["label"][:, None] == found["label"]) & (held["id"][:, None] != found["id"])

    def in_window(search: int, held: dict, scores: np.ndarray, found: dict) -> np.ndarray:
        positive = held["wanted"][:, search, None]
        low, high = -(-least * positive // 100), most * positive // 100
        return (held["label"][:, None] != found["label"]) & (scores >= low) & (scores <= high)

    nothing = F.array().cast("array<bigint>")
    closest = saved(_best(vectors, anchors.withColumn("wanted", nothing), width, 1, positives, same_label), "hard_negatives")
    windows = closest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("wanted"))
    found = _best(vectors, anchors.join(windows, "id"), width, positives, negatives, in_window)
    chosen = closest.select("anchor_id", (F.col("rank") - 1).alias("search"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
