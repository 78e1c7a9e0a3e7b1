"""Collection health: landed response counts and document freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.functions.columns import instant_hour
from riftlens.sources.responses import one_value

LATE_SECONDS = 86_400

_TIMES = T.StructType([T.StructField("info", T.StructType([
    T.StructField("gameCreation", T.LongType()),
    T.StructField("gameDuration", T.LongType()),
    T.StructField("gameEndTimestamp", T.LongType()),
]))])


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per kind, UTC fetch hour and status: rows landed and distinct keys among them."""
    return (responses.withColumn("fetch_hour", instant_hour("fetched_at"))
            .groupBy("kind", "fetch_hour", "status")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("key").alias("distinct_keys")))


def ingest_freshness(responses: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per fetch hour: documents landed and their delay after the game's end.

    Exact repeated rows count once.  They are found by a digest of the body,
    so the large bodies themselves never cross a shuffle.
    """
    docs = responses.where((F.col("kind") == "match") & (F.col("status") == 200))
    t = one_value("body", _TIMES)
    parsed = docs.select(
        "key", "fetched_at", F.sha2("body", 256).alias("_digest"),
        t["info"]["gameCreation"].alias("c"), t["info"]["gameDuration"].alias("d"),
        t["info"]["gameEndTimestamp"].alias("e"))
    parsed = parsed.where(F.col("c").isNotNull() & F.col("d").isNotNull()).distinct()
    end = F.coalesce(F.col("e"), F.col("c") + F.col("d") * 1000)
    delay = F.unix_micros("fetched_at") / F.lit(1e6) - end / F.lit(1000.0)
    rows = parsed.select(instant_hour("fetched_at").alias("fetch_hour"), delay.alias("delay"))
    return rows.groupBy("fetch_hour").agg(
        F.count(F.lit(1)).alias("documents"), F.min("delay").alias("min_delay_s"),
        F.avg("delay").alias("avg_delay_s"), F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > late_seconds).alias("late"))
