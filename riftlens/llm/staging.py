"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riftlens.session import run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared run folder and read it back.

    The result has no lineage to recompute: later steps read the files, which
    every executor can reach.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
