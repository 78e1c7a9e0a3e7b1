"""Prepare a training corpus: rules, near duplicates, test leaks, source mix, shards.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.llm import decision_list, decontaminate, mixing, near_dup, sharding
from riftlens.llm.queries import table
from riftlens.llm.staging import staged


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return decision_list.kept_documents(docs, table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dup.without_near_duplicates(docs)


def test_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("benchmark leaks", test_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
