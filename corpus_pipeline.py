"""From raw documents to token files: the corpus operators in a row.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before it kept.  ``run`` stores what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstats.llm import decontamination, mixing, quality, queries, simhash
from clickstats.llm.common import saved
from clickstats.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs, shingle=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents at the target weights, each as often as it is taken."""
    return mixing.mixed_documents(docs, queries.DOMAINS, queries.WEIGHTS)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files, as one row per document with its place in them."""
    return queries.packed_ids(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline")
    return docs
