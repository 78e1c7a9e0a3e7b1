"""The roster of top players and the cohort of their participant rows.

The roster is the ``roster_size`` most recently written player profiles; the
cohort is every stored participant row of a roster player.  Limits are taken
with a total order (newest first, then key), so they are deterministic; Spark
plans them as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import instant_to_utc_ntz, ntz_hour_text

ROSTER_SIZE = 300


def newest(df: DataFrame, n: int | None, key: str, ts: str = "regDate") -> DataFrame:
    """The ``n`` rows with the latest ``ts`` (ties: ``key`` ascending); all if n is None."""
    ordered = df.orderBy(F.col(ts).desc(), F.col(key).asc())
    return ordered if n is None else ordered.limit(n)


def latest_profiles(profiles: DataFrame, roster_size: int | None = ROSTER_SIZE) -> DataFrame:
    """The profile rows of the roster, newest written first."""
    return newest(profiles, roster_size, "puuid")


def roster(profiles: DataFrame, roster_size: int | None = ROSTER_SIZE) -> DataFrame:
    """Distinct puuids of the roster.  ``None`` takes every profiled player."""
    if roster_size is None:
        return profiles.select("puuid").where(F.col("puuid").isNotNull()).distinct()
    return latest_profiles(profiles, roster_size).select("puuid").distinct()


def in_roster(rows: DataFrame, roster_df: DataFrame, roster_size: int | None) -> DataFrame:
    """Rows whose puuid is in the roster (a semi join).

    The default roster holds at most ROSTER_SIZE players and is broadcast, so
    the fact side is not shuffled; any larger one is left to the planner.
    """
    if roster_size is not None and roster_size <= ROSTER_SIZE:
        roster_df = F.broadcast(roster_df)
    return rows.join(roster_df, "puuid", "left_semi").select(*rows.columns)


def cohort(participants: DataFrame, profiles: DataFrame,
           roster_size: int | None = ROSTER_SIZE,
           columns: list[str] | None = None) -> DataFrame:
    """Participant rows of roster players, one per (matchId, puuid).

    Stored repeats of a (matchId, puuid) are identical, so a distinct over the
    needed columns (the key always included) keeps exactly one copy; it runs
    as a hash aggregate with a map-side partial step.
    """
    rows = in_roster(participants, roster(profiles, roster_size), roster_size)
    if columns is not None:
        keep = ["matchId", "puuid"] + [c for c in columns if c not in ("matchId", "puuid")]
        rows = rows.select(*keep)
    return rows.distinct()


def latest_roster(profiles: DataFrame, roster_size: int = ROSTER_SIZE) -> DataFrame:
    """The roster with each player's 1-based place in newest-first order."""
    top = latest_profiles(profiles, roster_size).select("puuid", "name", "regDate")
    # The window spans at most roster_size rows.
    w = Window.orderBy(F.col("regDate").desc(), F.col("puuid").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def player_directory(profiles: DataFrame, roster_size: int = ROSTER_SIZE) -> DataFrame:
    """The published directory: puuid to name of every roster player."""
    return latest_profiles(profiles, roster_size).select("puuid", "name")


def profile_fetch_keys(summoners: DataFrame, n: int = ROSTER_SIZE) -> DataFrame:
    """Summoner ids of the newest ``n`` ladder rows, not deduplicated."""
    return newest(summoners, n, "summonerId").select("summonerId", "regDate")


def ladder_snapshot(summoners: DataFrame, n: int = ROSTER_SIZE) -> DataFrame:
    """The latest ladder: newest ``n`` rows, then one per player, hour as text.

    The limit comes first, so a player who fills several places leaves fewer
    than ``n`` rows.
    """
    top = newest(summoners, n, "summonerId")
    w = Window.partitionBy("summonerId").orderBy(F.col("regDate").desc())
    one = top.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return one.select("summonerId", "summonerName", "leaguePoints",
                      ntz_hour_text("regDate").alias("regDate"))


def recent_matches_per_player(match_result: DataFrame, k: int = 5) -> DataFrame:
    """Each player's ``k`` newest stored matches of any queue.

    Players come from the comma-joined participants of each header.  Stored
    repeats of a header are identical, so they share a dense rank and are
    dropped after the cut.  The rank filter is planned as a per-partition
    group limit before the only shuffle, so a player with very many matches
    ships just a few rows per partition.
    """
    players = (match_result
               .select(F.explode(F.split("participants", ",")).alias("puuid"),
                       "matchId", "gameCreation", "queueId")
               .where(F.col("puuid") != ""))
    w = Window.partitionBy("puuid").orderBy(F.col("gameCreation").desc(), F.col("matchId").asc())
    top = (players.withColumn("position", F.dense_rank().over(w).cast("int"))
           .where(F.col("position") <= k)
           .dropDuplicates(["puuid", "matchId"]))
    return top.select("puuid", "position", "matchId", "gameCreation", "queueId")


def roster_periods(summoners: DataFrame, n: int = ROSTER_SIZE) -> DataFrame:
    """When each player was among the newest ``n`` ladder rows: summonerId, since, until (NULL: still).

    A row stays until newer fetches have brought enough rows to push it out,
    which the running number of rows per fetch tells; adjoining periods of a
    player are merged.  Only the first ``n`` rows of a fetch can be in a
    roster, so the windows over all fetches see few rows.
    """
    all_time = Window.orderBy("regDate").rowsBetween(Window.unboundedPreceding, 0)
    fetches = (summoners.groupBy("regDate").agg(F.count("*").alias("rows"))
               .select("regDate", F.sum("rows").over(all_time).alias("upto")))
    place = F.row_number().over(Window.partitionBy("regDate").orderBy("summonerId"))
    # A row leaves with the first fetch whose running number passes ``lasts``.
    rows = (summoners.select("summonerId", "regDate").withColumn("place", place).where(F.col("place") <= n)
            .join(fetches, "regDate")
            .select("summonerId", F.col("regDate").alias("since"), (F.col("upto") + n - F.col("place")).alias("lasts"),
                    F.lit(None).cast("timestamp_ntz").alias("fetch")))
    marks = fetches.select(F.lit(None).cast("string").alias("summonerId"), F.lit(None).cast("timestamp_ntz").alias("since"),
                           F.col("upto").alias("lasts"), F.col("regDate").alias("fetch"))
    onward = Window.orderBy(F.desc("lasts"), F.col("fetch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    periods = (rows.unionByName(marks).withColumn("until", F.last("fetch", ignorenulls=True).over(onward))
               .where("since is not null").select("summonerId", "since", "until"))
    own = Window.partitionBy("summonerId").orderBy("since")
    end = F.coalesce("until", F.lit("9999-12-31").cast("timestamp_ntz"))
    before = F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1))
    new = F.sum(F.coalesce((F.col("since") > before).cast("int"), F.lit(1))).over(own.rowsBetween(Window.unboundedPreceding, 0))
    return (periods.withColumn("before", before).withColumn("period", new).groupBy("summonerId", "period")
            .agg(F.min("since").alias("since"),
                 F.when(F.count("until") == F.count("*"), F.max("until")).alias("until")).drop("period"))


def past_cohort(participants: DataFrame, match_result: DataFrame, profiles: DataFrame, summoners: DataFrame,
                columns: list[str], n: int = ROSTER_SIZE) -> DataFrame:
    """Participant rows of games that a player began while in the roster, one per (matchId, puuid)."""
    periods = roster_periods(summoners, n)
    players = profiles.select("puuid", F.col("id").alias("of_player")).distinct().join(
        periods.select("summonerId").distinct(), F.col("of_player") == F.col("summonerId"), "left_semi")
    began = instant_to_utc_ntz(F.timestamp_millis("gameCreation"))
    games = match_result.select(F.col("matchId").alias("of_match"), began.alias("began")).distinct()
    rows = (participants.select("matchId", "puuid", *columns).distinct().join(players, "puuid")
            .join(games, F.col("matchId") == F.col("of_match")))
    inside = ((F.col("of_player") == F.col("summonerId")) & (F.col("began") >= F.col("since"))
              & (F.col("until").isNull() | (F.col("began") < F.col("until"))))
    return rows.join(periods, inside, "left_semi").select("matchId", "puuid", *columns)
