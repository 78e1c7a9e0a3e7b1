"""In-game event totals, their leaders, and the per-player comparison table.

Totals are plain grouped aggregates with partial aggregation, so a very hot
key (one champion picked in a tenth of all games) is combined map-side before
the shuffle.  Leaders and top players are picked with ``min_by`` aggregates
rather than windows, so no group of rows is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import POSITIONS, count_true

SUM_MEASURES = ["inhibitorKills", "turretKills", "damagePerMinute", "visionScorePerMinute"]
FLAG_MEASURES = ["firstBloodKill", "firstTowerKill"]
LATE_SUM_MEASURES = ["pentaKills", "soloKills", "quickSoloKills", "soloBaronKills"]

# Output order of the event measures (the ten leader measures in this order).
EVENT_MEASURES = SUM_MEASURES + FLAG_MEASURES + LATE_SUM_MEASURES

TOP_PLAYER_COLUMNS = {
    "puuid": "puuid",
    "teamPosition": "Position",
    "gameLength": "Game Length",
    "win": "Win",
    "kda": "KDA",
    "totalDamageDealtToChampions": "Damage",
    "totalDamageTaken": "Damage Taken",
    "goldPerMinute": "Gold",
}

COMPARED = ["gameLength", "win", "kda", "totalDamageDealtToChampions", "totalDamageTaken",
            "goldPerMinute"]


def event_totals(cohort: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rows, sums of the event counters and rates, counts of the flags.

    Per-minute rates are summed, not averaged.  A sum over only NULLs is NULL;
    a NULL flag counts as not true.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    for m in EVENT_MEASURES:
        aggs.append((count_true(m) if m in FLAG_MEASURES else F.sum(m)).alias(m))
    return cohort.groupBy(key).agg(*aggs)


def event_totals_by_player(cohort: DataFrame) -> DataFrame:
    return event_totals(cohort, "puuid")


def event_totals_by_champion(cohort: DataFrame) -> DataFrame:
    return event_totals(cohort, "championId")


def event_leaders(by_player: DataFrame, by_champion: DataFrame) -> DataFrame:
    """The player and the champion with the highest total of each measure.

    Ties go to the smallest puuid or champion id.  A measure whose totals are
    all NULL has no leader.
    """
    stack = ", ".join(f"'{m}', cast(`{m}` as double)" for m in EVENT_MEASURES)
    parts = []
    for scope, df, key in (("player", by_player, "puuid"), ("champion", by_champion, "championId")):
        long = df.select(
            F.col(key).alias("_key"), F.col("count").alias("games"),
            F.expr(f"stack({len(EVENT_MEASURES)}, {stack}) as (measure, total)"))
        long = long.where(F.col("total").isNotNull())
        best = long.groupBy("measure").agg(
            F.min_by(F.struct("_key", "total", "games"),
                     F.struct((-F.col("total")).alias("t"), F.col("_key").alias("k"))).alias("b"))
        parts.append(best.select(
            "measure", F.lit(scope).alias("scope"), F.col("b._key").cast("string").alias("leader"),
            F.col("b.total").alias("total"), F.col("b.games").alias("games")))
    return parts[0].unionByName(parts[1])


def top_player_table(cohort: DataFrame) -> DataFrame:
    """The comparison export: eight cohort columns under display names."""
    return cohort.select(*[F.col(src).alias(dst) for src, dst in TOP_PLAYER_COLUMNS.items()])


def player_vs_top(cohort: DataFrame) -> DataFrame:
    """Each player's averages in a position minus those of the position's top player.

    The top player has the highest win share, then most games, then the
    smallest puuid.  Means skip NULLs; a difference with a NULL side is NULL.
    """
    rows = cohort.where(F.col("teamPosition").isin(POSITIONS))
    avgs = rows.groupBy("puuid", "teamPosition").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(F.col(m).cast("double") if m != "win" else F.col(m).cast("int"))
          .alias(f"avg_{m}") for m in COMPARED])
    top = avgs.groupBy("teamPosition").agg(
        F.min_by(F.struct("puuid", *[f"avg_{m}" for m in COMPARED]),
                 F.struct((-F.col("avg_win")).alias("w"), (-F.col("games")).alias("g"),
                          F.col("puuid").alias("p"))).alias("top"))
    joined = avgs.join(F.broadcast(top), "teamPosition")
    is_top = F.col("puuid") == F.col("top.puuid")
    return joined.select(
        "puuid", "teamPosition", "games", is_top.alias("is_top"),
        *[f"avg_{m}" for m in COMPARED],
        *[(F.col(f"avg_{m}") - F.col(f"top.avg_{m}")).alias(f"diff_{m}") for m in COMPARED])
