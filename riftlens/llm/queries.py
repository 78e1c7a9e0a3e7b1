"""Runnable corpus queries: each takes a session and the folder of tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm import (
    decision_list, decontaminate, lexical_search, line_runs, mixing, near_dup, quality_net, repeated_text,
    sharding, toxicity)
from riftlens.llm import personal_data as pii


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def check_sql(name: str) -> str:
    """The DuckDB SQL text that states what a query returns."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, and its source's target."""
    return (mixing.mix_sources(table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over eight shards of near equal bytes."""
    return (sharding.shard_documents(table(spark, folder, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the rules keep it."""
    return (decision_list.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines that many documents share are dropped, as a digest."""
    return (line_runs.drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and which one of each stays."""
    return near_dup.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_net.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return (pii.find_personal_data(table(spark, folder, "documents"))
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                    F.sha2("base_spans", 256).alias("base_sha256"), "spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after passages of earlier documents are cut, as a digest."""
    return (repeated_text.cut_repeated_text(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
