"""Active players from daily summaries, against exact counts while games keep coming."""

from pyspark.sql import functions as F

from riftlens.plans import activity, jobs
from riftlens.sinks.store import TableStore
from riftlens.sources import tables


def exact(players, games, days=28):
    day = F.timestamp_millis("gameCreation").cast("date")
    rows = players.select("matchId", "puuid").join(games.select("matchId", day.alias("day")), "matchId").distinct()
    ends = rows.select(F.col("day").alias("end")).distinct()
    inside = (F.col("day") <= F.col("end")) & (F.col("day") > F.date_sub("end", days))
    return {r.end: (r.games, r.players) for r in rows.join(ends, inside).groupBy("end").agg(
        F.count_distinct("matchId").alias("games"), F.count_distinct("puuid").alias("players")).collect()}


def check(store):
    activity.summarise_new_games(store)
    want = exact(jobs.stored(store, "match_by_summoners"), jobs.stored(store, "match_result"))
    got = {r.day: (r.games, r.players) for r in activity.active_players(store).collect()}
    assert got.keys() == want.keys()
    for day, (games, players) in want.items():
        assert got[day][0] == games and abs(got[day][1] - players) <= 0.05 * players


def test_summaries_follow_the_stored_games(spark, sf001, scratch):
    players, games = tables.participants(spark, sf001), tables.match_result(spark, sf001)
    half = F.xxhash64("matchId") % 2 == 0
    store = TableStore(spark, scratch)
    # Of some matches only five players, of others no header is stored at first.
    store.append("match_by_summoners", players.where(half | (F.col("teamId") == 100)))
    store.append("match_result", games.where(half))
    check(store)
    store.append("match_by_summoners", players.where(~half & (F.col("teamId") == 200)))
    check(store)
    store.append("match_result", games.where(~half))
    check(store)
    summaries = len(store.paths("daily_players"))
    check(store)
    assert len(store.paths("daily_players")) == summaries
    jobs.stored_match_compaction(store)
    check(store)
