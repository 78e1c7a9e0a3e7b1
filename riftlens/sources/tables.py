"""Readers of the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` (a file or a folder)
inside one folder.  Reads use the declared schemas, so column pruning and
filter pushdown reach the scan and no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def summoners(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summoners")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summoners_puuid")


def match_result(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_result")


def participants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_by_summoners")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")
