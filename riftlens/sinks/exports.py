"""Exports of the roster cohort and published serving snapshots."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.schemas import MATCH_BY_SUMMONERS
from riftlens.sinks.store import TableStore


def export_per_player(store: TableStore, cohort: DataFrame,
                      name: str = "summoners_match") -> DataFrame:
    """Write the cohort as one ``puuid=<id>`` folder per player, as a new version.

    The new version holds exactly the players with rows, so folders of
    players from earlier exports are no longer part of the export.  Rows are
    rebalanced by player before the write: adaptive execution keeps a
    player's rows in one task, packs small players together, and splits a
    very active player's partition over several tasks, so no task writes an
    unbounded share.  Returns the export as read back.
    """
    return store.replace(name, per_player_layout(cohort), partition_by=["puuid"])


def per_player_layout(cohort: DataFrame) -> DataFrame:
    """The cohort rebalanced by player, ready for a write partitioned by puuid."""
    return cohort.hint("rebalance", "puuid")


def per_player_summary(export: DataFrame) -> DataFrame:
    """One row per exported player folder: rows and distinct matches in it."""
    return export.groupBy("puuid").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("matchId").alias("matches"))


def utc_text(ts: datetime) -> str:
    """A run timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC (naive values are taken as UTC)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc)
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def refresh_time(spark, run_ts: datetime) -> DataFrame:
    """The refresh time of a run as a one-row table."""
    return spark.createDataFrame([(utc_text(run_ts),)], "last_updated string")


def player_rows(store: TableStore, puuid: str, name: str = "summoners_match") -> DataFrame:
    """One player's rows from the per-player export, in the stored column order.

    The filter is on the partition column, so only that player's folder is read.
    """
    rows = store.read(name).where(F.col("puuid") == puuid)
    return rows.select(*MATCH_BY_SUMMONERS.fieldNames())


# Timestamps keep their microseconds in JSON text (the default keeps milliseconds).
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text, the form a key-value serving layer stores."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_TIME_OPTIONS).alias("json"))


def from_json_rows(df: DataFrame, schema) -> DataFrame:
    """Rows back from their JSON texts, with the given schema."""
    parsed = df.select(F.from_json("json", schema, JSON_TIME_OPTIONS).alias("r"))
    return parsed.select("r.*")


def publish_json(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a published snapshot stored as JSON row texts; returns it as written."""
    return store.replace(name, to_json_rows(df))


def fields(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per row and column: record (its keys joined by '/'), field, text, number."""
    def cell(name: str, kind: str) -> Column:
        return F.struct(F.lit(name).alias("field"),
                        (F.col(name) if kind == "string" else F.lit(None)).cast("string").alias("text"),
                        (F.lit(None) if kind == "string" else F.col(name)).cast("double").alias("number"))

    return (df.select(F.concat_ws("/", *keys).alias("record"), F.explode(F.array(*[cell(*c) for c in df.dtypes])).alias("c"))
            .select("record", "c.field", "c.text", "c.number"))
