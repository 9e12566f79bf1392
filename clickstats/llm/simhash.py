"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

To find all pairs within a radius without comparing all pairs, fingerprints meet
half way: each emits every variant of itself within half the radius, and two that
emit the same variant are within the radius of each other.  With an odd radius
the half is rounded up for one of the two: a variant links those that reach it in
the longer half only through one that reaches it in the shorter half.

A variant's bucket is made of parities of its bits, so that the few thousand
variants of a fingerprint fall into a few dozen buckets.  What travels is the
fingerprint, once for each of those buckets, and the bucket's task writes out the
variants that belong there.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, with_key, without
from .components import components

BITS = 64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Variants that one bucket should hold.
BUCKET_VARIANTS = 4_000_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of the XXH64 of a text's word shingles, A-Z in lower case.

    A bit is set if over half the shingles' hashes have it.  A text of fewer words
    than a shingle is one shingle; null and blank texts give zero."""
    found = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not found:
        return 0
    joined = [b" ".join(found)] if len(found) < shingle else map(
        b" ".join, zip(*(found[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, seed) for x in joined), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key and ``print`` (the fingerprint as a signed long) of each document."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64).view(np.int64))

    return with_key(docs).select("doc_id", "text_key", prints("text").alias("print"))


def _masks(radius: int, parities: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By the parities they turn over: masks of up to ``radius // 2`` bits, and of one more if the radius is odd."""
    near, far = defaultdict(list), defaultdict(list)
    for weight in range((radius + 1) // 2 + 1):
        for bits in itertools.combinations(range(BITS), weight):
            turned = 0
            for b in bits:
                turned ^= 1 << b % parities
            (near if weight <= radius // 2 else far)[turned].append(sum(1 << b for b in bits))
    return {k: (np.array(near[k], np.uint64), np.array(far[k], np.uint64)) for k in {*near, *far}}


def _parities(prints: np.ndarray, parities: int) -> np.ndarray:
    out = np.zeros(len(prints), np.int64)
    for p in range(parities):
        mask = np.uint64(sum(1 << b for b in range(p, BITS, parities)))
        out |= (np.bitwise_count(prints & mask).astype(np.int64) & 1) << p
    return out


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (node, other) that connect all distinct fingerprints within ``radius`` bits.

    Fingerprints that share a variant hang on the lowest of them, so a large group
    gives as many links as it has members, not one for each pair."""
    count = prints.count()
    every = sum(math.comb(BITS, w) for w in range((radius + 1) // 2 + 1))
    parities = min(24, max(1, math.ceil(math.log2(max(2, count * every / BUCKET_VARIANTS)))))
    masks = _masks(radius, parities)

    def to_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = np.array(sorted(masks))
        for rows in batches:
            values = rows["print"].to_numpy()
            home = _parities(values.view(np.uint64), parities)
            yield pd.DataFrame({"bucket": (home[:, None] ^ turns).ravel(), "print": np.repeat(values, len(turns))})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["print"].to_numpy()).view(np.uint64)
        turned = _parities(values, parities) ^ key[0]
        groups = [(values[turned == t], *masks[t]) for t in np.unique(turned)]
        near = np.concatenate([(v[:, None] ^ m).ravel() for v, m, _ in groups])
        owner = np.concatenate([np.repeat(v, len(m)) for v, m, _ in groups])
        order = np.lexsort((owner.view(np.int64), near))
        near, owner = near[order], owner[order]
        first = np.flatnonzero(np.r_[True, near[1:] != near[:-1]][:len(near)])
        variants, lowest = near[first], owner[first]
        found = [(owner, np.repeat(lowest, np.diff(np.r_[first, len(near)])))]
        for v, _, m in groups:
            for part in range(0, len(v), 4096) if len(m) and len(variants) else ():
                reached = (v[part:part + 4096, None] ^ m).ravel()
                at = np.minimum(np.searchsorted(variants, reached), len(variants) - 1)
                hit = variants[at] == reached
                found.append((np.repeat(v[part:part + 4096], len(m))[hit], lowest[at[hit]]))
        pairs = np.concatenate([np.stack(x, 1) for x in found])
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).view(np.int64)
        return pd.DataFrame({"node": pairs[:, 0], "other": pairs[:, 1]})

    return (prints.select("print").mapInPandas(to_buckets, "bucket long, print long")
            .groupBy("bucket").applyInPandas(meet, "node long, other long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, text_key, ``print``, ``root`` and component_id.

    Documents with fingerprints ``radius`` or fewer bits apart are linked;
    component_id is the smallest doc_id reachable over links, ``root`` the
    component's own number.  Texts without words have fingerprint zero and link
    like others.  Null doc_ids count as larger than any; a component of only
    such documents has a null id.  Repeated rows each get a row.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("lowest")), "simhash")
    roots = components(links(distinct, radius))
    nodes = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "lowest", F.coalesce("root", "print").alias("root"))
    ids = nodes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(nodes.join(ids, "root").drop("lowest"), "print")


def keep_one_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id."""
    found = saved(near_duplicates(docs, shingle, radius), "simhash")
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    chosen = found.where(stays).groupBy("root").agg(F.min("text_key").alias("chosen"), F.count("*").alias("rows"))
    gone = found.join(chosen, "root").where(~stays | (F.col("text_key") != F.col("chosen")))
    kept = without(docs, gone)
    # What is left can still hold rows that repeat; most tables have none.
    return kept if chosen.where("rows > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
