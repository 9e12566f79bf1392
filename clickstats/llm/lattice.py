"""Text probability under a unigram vocabulary, over all segmentations.

A word can be one entry of the vocabulary or many ways of joining shorter pieces.
The model gives a word the sum over all of them: its own share of the training
words, and the probability of its spelling, worked out by a forward recursion over
the lattice of pieces.  The pieces are those of an existing tokenizer vocabulary.
Their scores begin as the vocabulary ranks them and are fitted to the spelling of
the training words in two forward-backward passes.

Words are independent of each other, so each distinct word is scored once.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, in_slices, let, lower_ascii, saved, words

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Pieces of up to eight bytes are looked up as one number, longer ones from there on byte by byte.
SHORT = 8
#: At most this many words can each make up one part in as many of all words.
FREQUENT = 500_000
#: Languages with scores of their own.
LANGUAGES = 4
LN10 = math.log(10)


class Longer(NamedTuple):
    """Where pieces over eight bytes occur in a matrix of words: few places, so each is listed."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class Pieces:
    """A vocabulary's pieces by length, for looking up many substrings at once."""

    def __init__(self, pieces: list[bytes]):
        self.count = len(pieces)
        self.keys, self.ids = [], []
        for size in range(1, SHORT + 1):
            chosen = sorted((int.from_bytes(p, "big"), i) for i, p in enumerate(pieces) if len(p) == size)
            self.keys.append(np.array([k for k, _ in chosen], np.uint64))
            self.ids.append(np.array([i for _, i in chosen], np.int32))
        # A beginning of a longer piece is known by its place among those of its length.
        number = {p: i for i, p in enumerate(pieces) if len(p) > SHORT}
        begun = sorted({p[:SHORT] for p in number})
        self.begun, self.steps = np.array([int.from_bytes(p, "big") for p in begun], np.uint64), []
        for size in range(SHORT + 1, max(map(len, number), default=0) + 1):
            place = {p: i for i, p in enumerate(begun)}
            begun = sorted({p[:size] for p in number if len(p) >= size})
            self.steps.append((np.array([place[p[:-1]] << 8 | p[-1] for p in begun], np.uint64),
                               np.array([number.get(p, -1) for p in begun], np.int32)))

    def find(self, letters: np.ndarray) -> tuple[list[np.ndarray], Longer]:
        """For each length up to eight, the piece at each place of each row, or -1; and the longer pieces."""
        out, key = [], np.zeros(letters.shape, np.uint64)
        width = letters.shape[1]
        for size in range(1, min(SHORT, width) + 1):
            key = (key[:, :width - size + 1] << np.uint64(8)) | letters[:, size - 1:]
            keys, ids = self.keys[size - 1], self.ids[size - 1]
            if not len(keys):
                out.append(np.full(key.shape, -1, np.int32))
                continue
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            out.append(np.where(keys[at] == key, ids[at], -1))
        return out, self._longer(letters, key)

    def _longer(self, letters: np.ndarray, key: np.ndarray) -> Longer:
        """The pieces over eight bytes, from the numbers of each place's first eight."""
        width, found = letters.shape[1], [np.zeros((4, 0), np.int64)]
        if width > SHORT and self.steps:
            begun = np.minimum(np.searchsorted(self.begun, key), len(self.begun) - 1)
            row, start = np.nonzero(self.begun[begun] == key)
            begun = begun[row, start]
            for size, (steps, ids) in enumerate(self.steps, SHORT + 1):
                inside = start + size <= width
                row, start, begun = row[inside], start[inside], begun[inside]
                if not len(row):
                    break
                step = (begun.astype(np.uint64) << np.uint64(8)) | letters[row, start + size - 1]
                begun = np.minimum(np.searchsorted(steps, step), len(steps) - 1)
                same = steps[begun] == step
                row, start, begun = row[same], start[same], begun[same]
                whole = ids[begun] >= 0
                found.append(np.stack([row[whole], start[whole], start[whole] + size, ids[begun[whole]]]))
        return Longer(*np.concatenate(found, axis=1))


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 and rank on each line), best first.

    Bytes that the file lacks come last, so that every text can be spelled."""
    with open(path, "rb") as f:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, f))
    pieces = [p for _, p in ranked]
    known = set(pieces)
    return pieces + [bytes([b]) for b in range(256) if bytes([b]) not in known]


def _sum_logs(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    top = stacked.max(axis=0)
    return np.where(np.isneginf(top), -np.inf, top + np.log(np.exp(stacked - np.where(np.isneginf(top), 0, top)).sum(axis=0)))


def _forward(scores: list[np.ndarray], longer: Longer, logs: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Log probability of each row's first j letters, over all ways to cut them."""
    total = np.full((width + 1, rows), -np.inf)
    total[0] = 0
    order = np.argsort(longer.end, kind="stable")
    row, start, end, piece = (x[order] for x in longer)
    upto = np.searchsorted(end, np.arange(width + 2))
    for j in range(1, width + 1):
        total[j] = _sum_logs([total[j - k] + scores[k - 1][:, j - k] for k in range(1, min(j, SHORT) + 1)])
        if upto[j] < upto[j + 1]:
            at = slice(upto[j], upto[j + 1])
            np.logaddexp.at(total[j], row[at], total[start[at], row[at]] + logs[piece[at]])
    return total


def _by_length(found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in the list and a matrix of their bytes."""
    sizes = np.array([len(w) for w in found])
    order = np.argsort(sizes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(part):
            step = max(1, 400_000 // max(1, int(sizes[part[0]])))
            for i in range(0, len(part), step):
                chosen = part[i:i + step]
                letters = np.frombuffer(b"".join([found[k] for k in chosen]), np.uint8)
                yield chosen, letters.reshape(len(chosen), -1)


def spelling(found: list[bytes], pieces: Pieces, logs: np.ndarray) -> np.ndarray:
    """Natural log of the sum over all segmentations of each word."""
    out, padded = np.zeros(len(found)), np.append(logs, -np.inf)
    for chosen, letters in _by_length(found):
        ids, longer = pieces.find(letters)
        out[chosen] = _forward([padded[i] for i in ids], longer, logs, *letters.shape)[-1]
    return out


def expected_pieces(found: list[bytes], pieces: Pieces, logs: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, over all segmentations."""
    out, padded = np.zeros(pieces.count + 1), np.append(logs, -np.inf)
    for _, letters in _by_length(found):
        ids, longer = pieces.find(letters)
        scores = [padded[i] for i in ids]
        rows, width = letters.shape
        before = _forward(scores, longer, logs, rows, width)
        # The same recursion from the end, on mirrored scores.
        mirrored = longer._replace(start=width - longer.end, end=width - longer.start)
        after = _forward([s[:, ::-1] for s in scores], mirrored, logs, rows, width)[::-1]
        for k, (i, s) in enumerate(zip(ids, scores, strict=True), 1):
            share = np.exp(before[:width - k + 1].T + s + after[k:].T - before[-1][:, None])
            out += np.bincount(i.ravel() % (pieces.count + 1), share.ravel(), pieces.count + 1)
        row, start, end, piece = longer
        out += np.bincount(piece, np.exp(before[start, row] + logs[piece] + after[end, row] - before[-1][row]), pieces.count + 1)
    return out[:-1]


def fit_pieces(known: DataFrame, pieces: list[bytes], passes: int = 2) -> np.ndarray:
    """Log scores of the pieces, fitted to the distinct words in ``known``.

    Words are cut in pieces with an end after each; the chance to go on is part of
    each piece's score.  What reaches the driver is one number for each piece."""
    table = Pieces(pieces)
    logs = -np.log(np.arange(len(pieces)) + 10.0)
    logs -= np.log(np.exp(logs).sum()) + math.log(2)
    for _ in range(passes):

        def count(batches: Iterator[pa.RecordBatch], logs=logs) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(table.count), 0
            for batch in batches:
                total += expected_pieces(batch["word"].cast(pa.binary()).to_pylist(), table, logs)
                n += len(batch)
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(np.append(held, -1), pa.int32()), "n": np.append(total[held], float(n))})

        sums = known.select("word").mapInArrow(count, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect()
        total = np.full(len(pieces), 0.05)
        ends = 1.0
        for piece, n in sums:
            if piece < 0:
                ends += n
            else:
                total[piece] += n
        logs = np.log(total / (total.sum() + ends))
    return logs


def _counts(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Each distinct word of all documents: its count in all, in training (known) and per training language."""
    language = F.when(F.col("training"), F.col("lang"))
    each = docs.select("training", language.alias("lang"), F.explode(words(lower_ascii(F.coalesce("text", F.lit(""))), SPACES)).alias("word"))
    return each.groupBy("word").agg(
        F.count("*").alias("total"), F.count_if("training").alias("known"),
        *[F.count_if(F.col("lang") == name).alias(f"known{i}") for i, name in enumerate(languages)])


def score_texts(docs: DataFrame, training: Column, pieces: list[bytes]) -> DataFrame:
    """Scores every text by a model of the texts where ``training`` holds.

    A text's tokens are its words, A-Z in lower case, and one end.  Returns doc_id,
    held_out, n_tokens, n_known (tokens that training has), train_tokens, base_score
    (log10 under add-one word counts) and score (log10 under this model).

    Each of the most common training languages has scores of its own beside those of
    all texts, and a text's probability is the sum over them; its own language isn't
    looked at.  Each keeps a part of every word's count for words it hasn't seen: a
    language leaves those to the scores of all texts, and these to the spelling.
    Null texts are empty and have one token, the end.  Without training texts the
    spelling alone counts.  Repeated rows each get a row, and count as often in
    training.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(training, F.lit(False)).alias("training"))
    per_language = docs.where("training").groupBy("lang").count().orderBy(F.desc("count"), "lang")
    common = per_language.where("lang is not null").limit(LANGUAGES).collect()
    counts = saved(_counts(docs, [r["lang"] for r in common]), "lattice")
    groups = ["known", *[f"known{i}" for i in range(len(common))]]
    facts = counts.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        *[F.coalesce(F.sum(g), F.lit(0)).alias(g) for g in groups],
        *[F.count_if(F.col(g) == n).alias(f"{g}_{n}") for g in groups for n in (0, 1, 2)], F.count("*").alias("types")).first()
    ends = docs.where("training").count()
    types = [facts["types"] - facts[f"{g}_0"] for g in groups]
    n, distinct = facts["known"] + ends, types[0] + (ends > 0)
    # The part of a count that is kept back, by how many words were seen once and twice.
    # It is never nothing, or an unseen word would be impossible.
    kept = [facts[f"{g}_1"] / (facts[f"{g}_1"] + 2 * facts[f"{g}_2"]) if facts[f"{g}_1"] and facts[f"{g}_2"] else 0.5 for g in groups]
    unseen = [k * t / facts[g] if facts[g] else 1.0 for k, t, g in zip(kept, types, groups, strict=True)]
    held = [facts[g] or 1 for g in groups]
    end = (ends + 1) / (n + 2)
    table, logs = Pieces(pieces), fit_pieces(counts.where("known > 0"), pieces)
    stop = math.log(max(1e-9, 1 - np.exp(logs).sum())) - math.log(min(1 - 1e-9, np.exp(logs).sum()))
    base = lambda known: np.log10((known + 1) / (n + distinct + 1))
    sums = ["is_known", "base", *[f"score{i}" for i in range(len(groups))]]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Shares stay logarithms: that of a long word is too small for a number.
            lower, out = spelling(batch["word"].cast(pa.binary()).to_pylist(), table, logs) + stop, []
            for i, g in enumerate(groups):
                counted = np.maximum(batch[g].to_numpy() - kept[i], 0) / held[i]
                seen = np.log(counted, out=np.full(len(batch), -np.inf), where=counted > 0)
                share = np.logaddexp(seen, math.log(unseen[i]) + lower)
                lower = lower if i else share
                out.append(share / LN10 + math.log10(1 - end))
            known = batch["known"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["total"], pa.array((known > 0).astype(float)), pa.array(base(known)), *map(pa.array, out)],
                names=["word", "total", *sums])

    numbers = ", ".join(f"{c} double" for c in sums)
    scored = saved(counts.mapInArrow(score, f"word string, total long, {numbers}"), "lattice")
    often = F.col("total") * FREQUENT >= facts["total"]
    frequent = scored.where(often).select("word", *sums).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(frequent["word"].to_pylist())},
        np.column_stack([frequent[c].to_numpy() for c in sums])))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its frequent words summed, and one for each other word."""
        places, values = shared.value
        for batch in batches:
            for rows in in_slices(batch, "text", 4_000_000):
                word, owner, first, n_tokens, total = [], [], [], [], []
                for i, text in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
                    found = WORD.findall((text or b"").lower())
                    at = list(map(places.get, found))
                    rare = [w for w, a in zip(found, at, strict=True) if a is None]
                    total.append(values[[a for a in at if a is not None]].sum(axis=0))
                    n_tokens.append(len(found) + 1)
                    # No word has a space, so a text's own row joins with none.
                    first.append(len(word))
                    word += [b" %d" % rows["row"][i].as_py(), *rare]
                    owner += [i] * (len(rare) + 1)
                spread = np.zeros((len(word), len(sums) + 1))
                spread[first] = np.column_stack([n_tokens, total])
                own = np.zeros(len(word), bool)
                own[first] = True
                only = lambda c: pc.if_else(pa.array(own), rows[c].take(pa.array(owner)), None)
                yield pa.RecordBatch.from_arrays(
                    [rows["row"].take(pa.array(owner)), only("doc_id"), only("held_out"),
                     pa.array(word, pa.binary()).cast(pa.string()), *map(pa.array, spread.T.copy())],
                    names=["row", "doc_id", "held_out", "word", "n_tokens", *sums])

    parts = docs.select("doc_id", "text", (~F.col("training")).alias("held_out"), F.monotonically_increasing_id().alias("row")).mapInArrow(
        add_up, f"row long, doc_id long, held_out boolean, word string, n_tokens double, {numbers}")
    rare = scored.where(~often).select("word", *[F.col(c).alias(f"rare_{c}") for c in sums])
    texts = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").cast("long").alias("n_tokens"),
        *[F.sum(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))).alias(c) for c in sums])
    # All texts' scores stand in for the languages that have none.
    weights = [max(1, ends - sum(r["count"] for r in common)), *[r["count"] for r in common]]
    logs10 = F.array(*[F.col(f"score{i}") + math.log10(w / sum(weights)) for i, w in enumerate(weights)])
    together = let(logs10, lambda x: F.array_max(x) + F.log10(F.aggregate(
        x, F.lit(0.0), lambda a, y: a + F.pow(F.lit(10.0), y - F.array_max(x)))))
    return texts.select(
        "doc_id", "held_out", "n_tokens", (F.round("is_known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + float(base(ends))).alias("base_score"),
        (together + math.log10(end)).alias("score"))
