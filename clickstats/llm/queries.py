"""The corpus operators with production settings, over a folder of tables.

Each function takes (spark, folder) and returns one row per document or page,
with texts and ids summed up as counts and checksums.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.session import read_table

from . import (chat_format, decontamination, lattice, line_chunks, mixing, quality, ranked_search, repeated_spans, sharding, simhash,
               token_files, web_archives)
from .common import saved

#: Which sources belong to which domain, by pattern of the source's name.
DOMAINS = {"crawl": r"^src0$", "web": r"^src[1-9]$", "reference": r"^src1\d$"}
WEIGHTS = {
    "domain": {"crawl": 0.3, "web": 0.4, "reference": 0.3, "other": 0.1},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text; one document in seven is held out of training."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    pieces = lattice.read_pieces(_tokenizer("byte_bpe_50k.tiktoken"))
    return lattice.score_texts(read_table(spark, folder, "documents"), F.crc32(name) % 7 != 2, pieces)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in random order in sixteen shards of equal length."""
    record = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    shards = sharding.shuffle_into_shards(read_table(spark, folder, "documents"), record)
    return shards.select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of each document, for fingerprints up to three bits apart."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages' records as read back from the web archives they were written to."""
    archives = web_archives.write_archives(read_table(spark, folder, "pages"))
    return web_archives.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without runs of lines that another place already has."""
    return line_chunks.without_repeated_chunks(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents")).drop("text_key")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    hits = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """As many tokens as the corpus has, in documents at the target weights, by epoch."""
    counted, plan = mixing.mix(read_table(spark, folder, "documents"), DOMAINS, WEIGHTS)
    return mixing.take(counted, plan).select("doc_id", "domain", "language", "origin", "n_tokens", "epoch")


def span_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word sequences that occur twice."""
    return repeated_spans.without_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_ids(docs: DataFrame) -> DataFrame:
    """Writes the documents' token ids and reads back where each document's ids are, with their checksum."""
    files = token_files.write_ids(docs, _tokenizer("byte_bpe_50k.json"), END_ID)
    checksum = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return token_files.read_documents(files, checksum, "long").withColumnRenamed("digest", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents in packed files, one row per document."""
    return packed_ids(read_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Writes the conversations as training text and reads back what each says and what is learnt from it."""
    stored = saved(chat_format.format_conversations(messages), "chat_format")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch["text"], batch["loss"], strict=True):
                text, said, learnt, chars = text.as_py(), hashlib.sha256(), hashlib.sha256(), 0
                turns = chat_format.parse_turns(text)
                for turn in turns:
                    content = "".join(x.get("text", "") for x in turn["parts"])
                    said.update(f"{turn['role']}\n{content}\n".encode())
                for piece in chat_format.loss_texts(text, loss.as_py()):
                    learnt.update(piece.encode())
                    chars += len(piece)
                rows.append((len(turns), said.hexdigest(), chars, learnt.hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            digests = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, digests)], ["conv_id", *names])

    kind = stored.schema["conv_id"].dataType.simpleString()
    return stored.select("conv_id", "text", "loss").mapInArrow(
        each, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
