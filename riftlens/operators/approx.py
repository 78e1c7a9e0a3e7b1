"""Approximate distinct counts and quantiles.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged map-side, so a group's size never lands in one task.
Exact companion counts are plain partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import epoch_ms_date
from riftlens.operators.matches import distinct_headers, distinct_rows, with_header

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summaries answer within 1/QUANTILE_ACCURACY of the rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players_per_champion(participants: DataFrame,
                                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per champion: exact games and an estimate of distinct players (never above games)."""
    rows = distinct_rows(participants, ["championId"])
    agg = rows.groupBy("championId").agg(
        F.count(F.lit(1)).alias("games"), F.approx_count_distinct("puuid", rsd).alias("players"))
    return agg.select("championId", "games", F.least("players", "games").alias("players"))


def approx_daily_active_players(participants: DataFrame, match_result: DataFrame,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day of a stored match: exact matches and estimated distinct players."""
    rows = (with_header(participants, match_result, [], ["gameCreation"])
            .select("matchId", "puuid", epoch_ms_date("gameCreation").alias("day")))
    # An exact distinct count beside the sketch would build one sketch per match.
    games = rows.select("day", "matchId").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("games"))
    players = rows.groupBy(F.col("day").alias("of")).agg(F.approx_count_distinct("puuid", rsd).alias("players"))
    return games.join(players, F.col("day").eqNullSafe(F.col("of"))).select("day", "games", "players")


def game_duration_quantiles(match_result: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per queue: matches with a duration, and approximate p50, p90, p99 durations."""
    heads = distinct_headers(match_result, ["queueId", "gameDuration"]).where(
        F.col("gameDuration").isNotNull())
    agg = heads.groupBy("queueId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("gameDuration", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("queueId", "matches", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
