"""Token ids on disk, each in as few bits as the vocabulary needs.

A file holds blocks of packed ids and, after them, where each block and document
starts.  Every id has the same width, so any stretch of ids can be read without
what comes before and unpacked with a few array operations.

    blocks     ids of BLOCK ids each (the last may be shorter), packed high bit first
    index      block offsets in bytes (u64), then of all documents the end among the ids (u64)
               and the doc_id (i64, the lowest number for null)
    trailer    magic, bits per id, block count, document count, id count (5 u64)
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import attempt_file, file_system, in_slices, saved, shared_folder, with_key

MAGIC = int.from_bytes(b"packids1", "little")
BLOCK = 1 << 16
TRAILER = 5 * 8
NO_ID = -1 << 63
#: Text that is encoded at once.
BATCH_BYTES = 8_000_000
#: Distinct words whose ids a worker remembers, about 60 MB.
KNOWN_WORDS = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as one run of ``bits``-bit numbers."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` numbers of a run that ``pack`` made."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype(np.uint32)
    narrow = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = narrow
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class Writer:
    """Writes documents' ids to an open file, block by block."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.rest, self.count, self.at = out, bits, np.empty(0, np.uint32), 0, 0
        self.offsets: list[int] = []
        self.ends: list[np.ndarray] = []
        self.doc_ids: list[np.ndarray] = []

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.offsets.append(self.at)
        self.at += len(data)
        self.out.write(data)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Adds documents of the given lengths, whose ids follow each other."""
        self.doc_ids.append(doc_ids)
        self.ends.append(self.count + np.cumsum(lengths, dtype=np.uint64))
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self._block(ids[i:i + BLOCK])
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        ends = np.concatenate([np.empty(0, np.uint64), *self.ends]).astype("<u8")
        names = np.concatenate([np.empty(0, np.int64), *self.doc_ids]).astype("<i8")
        self.out.write(np.array(self.offsets, "<u8").tobytes() + ends.tobytes() + names.tobytes())
        self.out.write(np.array([MAGIC, self.bits, len(self.offsets), len(ends), self.count], "<u8").tobytes())


class Reader:
    """Reads any stretch of ids or any documents of a file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        magic, self.bits, blocks, docs, self.count = map(int, np.frombuffer(self._read(size - TRAILER, TRAILER), "<u8"))
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        self.data_size = size - TRAILER - 8 * (blocks + 2 * docs)
        index = np.frombuffer(self._read(self.data_size, 8 * (blocks + 2 * docs)), "<i8")
        self.offsets, self.ends, self.doc_ids = np.split(index, [blocks, blocks + docs])

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        begin = int(self.offsets[first])
        end = int(self.offsets[last + 1]) if last + 1 < len(self.offsets) else self.data_size
        held = min((last + 1) * BLOCK, self.count) - first * BLOCK
        return unpack(self._read(begin, end - begin), self.bits, held)[start - first * BLOCK:stop - first * BLOCK]

    def document(self, n: int) -> np.ndarray:
        return self.ids(int(self.ends[n - 1]) if n else 0, int(self.ends[n]))


@functools.lru_cache(1)
def _encoder(tokenizer_json: str):
    """A function from a list of texts to (all their ids, ids per text).

    Byte-level pairs never join across a space between two words, so each distinct
    word is encoded once and remembered, also for the worker's next tasks.  Texts
    where spaces meet other white space are encoded as they are."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    odd = r"^\s|\s$|\s\s|[\x00-\x09\x0B-\x1F\x7F-\x{A0}\x{1680}\x{180E}\x{2000}-\x{200F}\x{2028}-\x{202F}\x{205F}-\x{206F}\x{3000}\x{FEFF}]|<\|"

    def plain(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # All words met so far, their ids in a row, and where each word's ids end.
    words, flat, ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(new: pa.Array) -> None:
        nonlocal words, flat, ends
        listed = new.to_pylist()
        found = plain([" " + " ".join(listed[i:i + 1000]) for i in range(0, len(listed), 1000)])
        ids = np.concatenate(found)
        words = pa.concat_arrays([words, new])
        ends = np.r_[ends, np.r_[np.flatnonzero(opens[ids])[1:], len(ids)] + len(flat)]
        flat = np.concatenate([flat, ids])

    def by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal words, flat, ends
        split = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        # The first word of a text has no space before it.
        first = np.zeros(int(sizes.sum()), bool)
        first[np.r_[0, np.cumsum(sizes)[:-1]]] = True
        coded = split.flatten().dictionary_encode()
        if len(words) > KNOWN_WORDS:
            words, flat, ends = words[:0], flat[:0], ends[:1]
        new = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, words)))
        if len(new):
            learn(new)
        place = pc.index_in(coded.dictionary, words).to_numpy()
        at = place[coded.indices.to_numpy()]
        heads = plain(coded.dictionary.take(coded.indices.filter(pa.array(first))).to_pylist())
        starts, lengths = ends[:-1], np.diff(ends)
        n = lengths[at]
        n[first] = [len(x) for x in heads]
        begin = np.r_[0, np.cumsum(n)]
        source = np.repeat(starts[at] - begin[:-1], n) + np.arange(begin[-1])
        ids = flat[np.minimum(source, len(flat) - 1)]
        for b, x in zip(begin[:-1][first], heads, strict=True):
            ids[b:b + len(x)] = x
        return ids, np.add.reduceat(n, np.flatnonzero(first))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        other = pc.or_(pc.match_substring_regex(texts, odd), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        if other.any():
            parts: list = [None] * len(texts)
            for i, x in zip(np.flatnonzero(other), plain(texts.filter(pa.array(other)).to_pylist()), strict=True):
                parts[i] = x
            if not other.all():
                ids, n = by_word(texts.filter(pa.array(~other)))
                for i, x in zip(np.flatnonzero(~other), np.split(ids, np.cumsum(n)[:-1]), strict=True):
                    parts[i] = x
            return np.concatenate(parts), np.array([len(x) for x in parts])
        return by_word(texts)

    return encode


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes all documents' ids, in ascending doc_id order, and returns the list of files.

    ``end_id`` follows each document; null texts are empty.  Null doc_ids come first
    and documents with the same doc_id in the order of their text hashes.  Returns
    (part, path, first_id, n_tokens) for each file that a finished task wrote, where
    first_id counts the ids of the files before it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    bits = max(1, (max(tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length())
    spec, folder = tokenizer.to_str(), shared_folder(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                encode = _encoder(spec)
                stored = attempt_file(folder, ".ids")
                fs, path = file_system(stored)
                fs.create_dir(os.path.dirname(path), recursive=True)
                stream = fs.open_output_stream(path)
                out = Writer(stream, bits)
            for rows in in_slices(batch, "text", BATCH_BYTES):
                tokens, lengths = encode(rows["text"])
                names = pc.fill_null(rows["doc_id"], NO_ID).to_numpy()
                out.add(names, np.insert(tokens, np.cumsum(lengths), end_id), lengths + 1)
        if out is not None:
            out.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [stored], "n_tokens": [out.count]})

    ordered = with_key(docs).select("doc_id", "text_key", "text").repartitionByRange("doc_id", "text_key")
    ordered = ordered.sortWithinPartitions("doc_id", "text_key").select("doc_id", "text")
    files = ordered.mapInArrow(write, "path string, n_tokens long")
    files = saved(files.withColumn("part", F.spark_partition_id()), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_id"))
    return files.join(starts, "part")


def read_documents(files: DataFrame, digest, kind: str) -> DataFrame:
    """doc_id, start and n_tokens of every document in the files, with ``digest`` of its ids.

    ``start`` counts the ids of all documents before it.  ``digest`` takes an array
    of ids and gives a value of the SQL type ``kind``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                fs, path = file_system(batch["path"][row].as_py())
                with fs.open_input_file(path) as file:
                    reader = Reader(file)
                    ends = reader.ends
                    names = pa.array(reader.doc_ids, mask=reader.doc_ids == NO_ID)
                    step = 2000
                    for i in range(0, len(ends), step):
                        part = ends[i:i + step]
                        begin = int(ends[i - 1]) if i else 0
                        tokens = reader.ids(begin, int(part[-1]))
                        starts = np.r_[begin, part[:-1]]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": names[i:i + step],
                            "start": starts + batch["first_id"][row].as_py(),
                            "n_tokens": part - starts,
                            "digest": [digest(tokens[a - begin:b - begin]) for a, b in zip(starts, part, strict=True)],
                        })

    # With a number, since rows of a few bytes would otherwise be merged into one task.
    spread = files.select("path", "first_id").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, f"doc_id long, start long, n_tokens long, digest {kind}")


def open_ids(spark: SparkSession, path: str) -> Reader:
    """A reader for one file, for looking into it by hand."""
    fs, inner = file_system(path)
    return Reader(fs.open_input_file(inner))
