"""Reports over the ladder history (one row per entry per daily fetch).

A ladder player's history grows by one entry per fetch day, so per-player
windows span at most the number of days kept.  Per-day rankings are computed
over distinct league-point values rather than over rows, so a crowded day is
never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import instant_to_utc_ntz, nfc_trim
from riftlens.schemas import SUMMONERS


def latest_entry(summoners: DataFrame) -> DataFrame:
    """Each player's newest entry, with its number of fetches and first fetch.

    Entries sharing (summonerId, regDate) are identical, so the newest one is
    well defined without deduplicating first.
    """
    cols = [f.name for f in SUMMONERS.fields]
    agg = summoners.groupBy("summonerId").agg(
        F.max_by(F.struct(*cols), "regDate").alias("e"),
        F.count_distinct("regDate").alias("entries"),
        F.min("regDate").alias("first_seen"),
    )
    return agg.select(*[F.col(f"e.{c}").alias(c) for c in cols], "entries", "first_seen")


def _daily(summoners: DataFrame) -> DataFrame:
    """Per (day, summonerId): the league points of the day's newest entry."""
    return (summoners.withColumn("day", F.to_date("regDate"))
            .groupBy("day", "summonerId")
            .agg(F.max_by("leaguePoints", "regDate").alias("leaguePoints")))


def ladder_ranks(summoners: DataFrame) -> DataFrame:
    """Each player's rank by league points on each fetch day; ties share a rank.

    rank = 1 + players of the day with more points.  It is computed over the
    distinct point values of each day and joined back.
    """
    daily = _daily(summoners)
    values = daily.groupBy("day", "leaguePoints").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("day").orderBy(F.col("leaguePoints").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = Window.partitionBy("day")
    ranks = values.select(
        "day", "leaguePoints",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("ladder_rank"),
        F.sum("n").over(per_day).alias("players"))
    return daily.join(ranks, ["day", "leaguePoints"]).select(
        "day", "summonerId", "leaguePoints", "ladder_rank", "players")


def lp_history(summoners: DataFrame) -> DataFrame:
    """Per player and day: points, the previous listed day and the change since."""
    daily = _daily(summoners)
    w = Window.partitionBy("summonerId").orderBy("day")
    return daily.select(
        "summonerId", "day", "leaguePoints",
        F.lag("day").over(w).alias("previous_day"),
        (F.col("leaguePoints") - F.lag("leaguePoints").over(w)).alias("lp_change"))


def ladder_churn(summoners: DataFrame) -> DataFrame:
    """Per fetch day: players listed, players new since the previous fetch day, players gone.

    Each day's players are matched against the previous fetch day's with one
    full outer join on (day, summonerId).
    """
    present = summoners.select(F.to_date("regDate").alias("day"), "summonerId").distinct()
    days = present.select("day").distinct()
    # One row per fetch day: a small, bounded table.
    nxt = days.select("day", F.lead("day").over(Window.orderBy("day")).alias("next_day"))
    shifted = (present.join(F.broadcast(nxt), "day")
               .where(F.col("next_day").isNotNull())
               .select(F.col("next_day").alias("day"), "summonerId", F.lit(True).alias("_before")))
    now = present.withColumn("_now", F.lit(True))
    both = now.join(shifted, ["day", "summonerId"], "full_outer")
    per_day = both.groupBy("day").agg(
        F.count_if(F.col("_now").isNotNull()).alias("players"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_now").isNull()).alias("left"))
    return per_day.select("day", "players", "entered", "left")


def name_changes(summoners: DataFrame) -> DataFrame:
    """Players whose display name changed, compared after NFC and trimming.

    Case still matters.  changes counts entries whose compared name differs
    from the previous entry's; first and last names are those of the earliest
    and latest entries.
    """
    named = (summoners.where(F.col("summonerName").isNotNull())
             .select("summonerId", "regDate", "summonerName").distinct()
             .withColumn("name", nfc_trim("summonerName")))
    w = Window.partitionBy("summonerId").orderBy("regDate")
    flagged = named.withColumn(
        "_changed", (F.lag("name").over(w).isNotNull() & (F.lag("name").over(w) != F.col("name"))))
    per = flagged.groupBy("summonerId").agg(
        F.count_distinct("name").alias("names"),
        F.count_if("_changed").alias("changes"),
        F.min_by("name", "regDate").alias("first_name"),
        F.max_by("name", "regDate").alias("last_name"))
    return per.where(F.col("names") >= 2)


def ladder_climb(summoners: DataFrame, profiles: DataFrame, participants: DataFrame,
                 headers: DataFrame) -> DataFrame:
    """League points won or lost since a player's previous entry, with the games played in between.

    A game belongs to the first entry at or after its end; that entry is found
    with one window over each player's entries and games together, so no game
    meets more than one entry.  Games without a header or an end are left out.
    games and wins are NULL for ladder players without a profile.
    """
    entries = summoners.select("summonerId", "regDate", "leaguePoints").distinct()
    before = Window.partitionBy("summonerId").orderBy("regDate")
    climbs = (entries.withColumn("previous_regDate", F.lag("regDate").over(before))
              .withColumn("lp_change", F.col("leaguePoints") - F.lag("leaguePoints").over(before))
              .where("previous_regDate is not null").drop("leaguePoints"))
    players = profiles.select("puuid", F.col("id").alias("summonerId")).where("id is not null").distinct()
    end_ms = F.coalesce("gameEndTimestamp", F.col("gameCreation") + 1000 * F.col("gameDuration"))
    ends = (headers.select("matchId", instant_to_utc_ntz(F.timestamp_millis(end_ms)).alias("at"))
            .where("at is not null").distinct())
    games = (participants.select("matchId", "puuid", "win").distinct()
             .join(players, "puuid").join(ends, "matchId")
             .select("summonerId", "at", F.lit(None).cast("timestamp_ntz").alias("entry"), "win"))
    marks = entries.select("summonerId", F.col("regDate").alias("at"), F.col("regDate").alias("entry"),
                           F.lit(None).cast("boolean").alias("win"))
    onward = Window.partitionBy("summonerId").orderBy("at").rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    played = (games.withColumn("game", F.lit(True)).unionByName(marks.withColumn("game", F.lit(False)))
              .withColumn("regDate", F.min("entry").over(onward)).where("game")
              .groupBy("summonerId", "regDate").agg(F.count("*").alias("games"), F.count_if("win").alias("wins")))
    known = players.select("summonerId").distinct().withColumn("known", F.lit(0).cast("long"))
    return (climbs.join(played, ["summonerId", "regDate"], "left").join(known, "summonerId", "left")
            .select("summonerId", "regDate", "previous_regDate", "lp_change",
                    F.coalesce("games", "known").alias("games"), F.coalesce("wins", "known").alias("wins")))
