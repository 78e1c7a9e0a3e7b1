"""Active players over the last days, from a stored summary of each day.

A summary holds the day's number of games and a sketch of its players.  Sketches
can be merged, so a window of days needs no game rows.  A run summarises only
what has been stored since the last one, for whatever day it belongs to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.functions.columns import epoch_ms_date
from riftlens.plans.jobs import open_store
from riftlens.sinks.store import TableStore

SUMMARIES, READ = "daily_players", "summarised_parts"
PLAYERS, GAMES = "match_by_summoners", "match_result"
# 2^14 cells: an estimate is within 1% in most cases, 5% practically always.
SKETCH_BITS = 14


def summarise_new_games(store: TableStore) -> None:
    """Add summaries of the participant rows and headers stored since the last run.

    A row counts once both it and its match's header are stored, in whichever
    order they came.  Tables that were rewritten as a whole are summarised anew.
    """
    read = {r["path"] for r in store.read(READ).collect()} if store.has(READ) else set()
    paths = {name: store.paths(name) for name in (PLAYERS, GAMES)}
    if not read <= {p for own in paths.values() for p in own}:
        read = set()

    def part(name: str, seen: bool) -> DataFrame | None:
        own = [p for p in paths[name] if (p in read) == seen]
        columns = {PLAYERS: ["matchId", "puuid"], GAMES: ["matchId", "gameCreation"]}[name]
        # Parts may or may not be split into slices, so each is read by itself.
        return reduce(DataFrame.unionByName, [store.spark.read.parquet(p).select(*columns) for p in own]) if own else None

    new, old = ({name: part(name, seen) for name in paths} for seen in (False, True))
    pairs = [(new[PLAYERS], new[GAMES]), (new[PLAYERS], old[GAMES]), (old[PLAYERS], new[GAMES])]
    rows = [p.join(g, "matchId") for p, g in pairs if p is not None and g is not None]
    if not rows:
        return
    played = reduce(DataFrame.unionByName, rows).select("matchId", "puuid", epoch_ms_date("gameCreation").alias("day")).distinct()
    games = played.select("matchId", "day").distinct()
    if old[PLAYERS] is not None and old[GAMES] is not None:
        # A match whose missing rows came later has been counted before.
        games = games.join(old[PLAYERS].join(old[GAMES], "matchId", "left_semi"), "matchId", "left_anti")
    summaries = (played.groupBy("day").agg(F.hll_sketch_agg("puuid", SKETCH_BITS).alias("players"))
                 .join(games.groupBy("day").agg(F.count("*").alias("games")), "day", "left"))
    done = store.spark.createDataFrame([(p,) for own in paths.values() for p in own], "path string")
    if read:
        store.append_all({SUMMARIES: summaries}, replaced={READ: done})
    else:
        store.append_all({}, replaced={SUMMARIES: summaries, READ: done})


def active_players(store: TableStore, days: int = 28) -> DataFrame:
    """Per day with games: games and estimated distinct players of that day and the ``days`` - 1 before it."""
    summaries = store.read(SUMMARIES)
    ends = summaries.select("day").distinct()
    counted = summaries.select("players", "games", F.explode(F.sequence(
        "day", F.date_add("day", days - 1))).alias("day"))
    return (counted.join(ends, "day", "left_semi").groupBy("day")
            .agg(F.coalesce(F.sum("games"), F.lit(0)).alias("games"),
                 F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players")))


def active_players_28_days(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "active_players_28_days")
    summarise_new_games(store)
    return active_players(store)
