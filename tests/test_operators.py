"""Operators on small hand-built rows, including odd ones, against exact expectations."""

import math
import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riftlens.operators import approx, graph, model, rating, roster
from riftlens.operators.components import connected_components
from riftlens.sources import fetch, tables

COHORT_SCHEMA = ("matchId string, puuid string, teamPosition string, championId bigint, "
                 "championName string, kda double, win boolean, bansChampionId bigint")


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.25,), (2.75,), (0.125,)], "x double")
    from riftlens.functions.columns import half_even
    assert [r.y for r in df.select(half_even("x").alias("y")).collect()] == [2.2, 2.8, 0.1]


def test_roster_limit_then_dedupe(spark):
    from datetime import datetime
    rows = [("A", "n", datetime(2026, 1, 3)), ("A", "n", datetime(2026, 1, 2)),
            ("B", "n", datetime(2026, 1, 1)), ("C", "n", datetime(2025, 1, 1))]
    lad = spark.createDataFrame(rows, "summonerId string, summonerName string, regDate timestamp_ntz")
    lad = lad.withColumn("leaguePoints", F.lit(1).cast("long"))
    snap = roster.ladder_snapshot(lad, 3).collect()
    assert sorted(r.summonerId for r in snap) == ["A", "B"]
    assert [r.regDate for r in snap if r.summonerId == "A"] == ["2026-01-03 00:00:00"]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = set()
    for _ in range(90):
        a, b = rnd.sample(nodes, 2)
        edges.add((min(a, b), max(a, b)))
    # A long chain, to need several rounds.
    edges |= {(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)}
    # A longer one whose two smallest ids stand at its ends.
    chain = ["d0000", *(f"d{i:04d}" for i in range(2, 1000)), "d0001"]
    edges |= {(min(a, b), max(a, b)) for a, b in zip(chain, chain[1:])}
    links = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == brute_components(edges)


def test_teammate_links_need_three_matches(spark):
    rows = []
    for m in range(3):
        rows += [(f"M{m}", "a", 100), (f"M{m}", "b", 100), (f"M{m}", "c", 200)]
    rows += [("M3", "c", 100), ("M3", "d", 100), ("M3", "d", 100)]  # repeated row
    df = spark.createDataFrame(rows, "matchId string, puuid string, teamId bigint")
    got = {(r.puuid, r.component, r.size) for r in graph.coplay_components(df).collect()}
    assert got == {("a", "a", 2), ("b", "a", 2)}


def test_ratings_rank_the_stronger_player(spark):
    # Made-up games: player "ace" wins every game, the others are random.
    rnd = random.Random(5)
    rows = []
    pool = [f"p{i}" for i in range(30)]
    for m in range(150):
        others = rnd.sample(pool, 9)
        team_a = ["ace"] + others[:4]
        for p in team_a:
            rows.append((f"M{m}", p, 100, True))
        for p in others[4:]:
            rows.append((f"M{m}", p, 200, False))
    df = spark.createDataFrame(rows, "matchId string, puuid string, teamId bigint, win boolean")
    got = {r.puuid: r.rating for r in rating.player_skill_ratings(df).collect()}
    assert max(got, key=got.get) == "ace"
    # Settled: at the fitted ratings every player's mean error equals the pull towards zero.
    teams = {}
    for m, p, team, _ in rows:
        teams.setdefault(m, {}).setdefault(team, []).append(p)
    errors = {p: [] for p in got}
    for sides in teams.values():
        gap = sum(got[p] for p in sides[100]) / 5 - sum(got[p] for p in sides[200]) / 5
        miss = 1 - 1 / (1 + math.exp(-gap))
        for team, sign in ((100, 1), (200, -1)):
            for p in sides[team]:
                errors[p].append(sign * miss)
    assert all(abs(sum(e) / len(e) - rating.L2 * got[p]) < 0.01 for p, e in errors.items())


def test_win_model_learns_a_strong_pick(spark):
    # Made-up games: whichever team has champion 1 in TOP wins; other picks are noise.
    rnd = random.Random(11)
    rows = []
    positions = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
    for m in range(400):
        strong_first = rnd.random() < 0.5
        for team in (100, 200):
            has = (team == 100) == strong_first
            for pos in positions:
                champ = 1 if (pos == "TOP" and has) else rnd.randint(2, 12)
                rows.append((f"M{m}", f"{m}-{team}-{pos}", team, pos, champ, has))
    df = spark.createDataFrame(rows, "matchId string, puuid string, teamId bigint, "
                                     "teamPosition string, championId bigint, win boolean")
    acc = {r.heldout: r.accuracy for r in
           model.heldout_accuracy(model.win_prediction_model(df)).collect()}
    assert acc[True] > 0.9


def test_fetch_retries_rate_limits(spark):
    calls = {}

    def transport(path):
        # Made-up API: the first call of each path is rate limited; "bad" answers 500.
        n = calls.get(path, 0) + 1
        calls[path] = n
        if "bad" in path:
            return 500, None
        return (429, None) if n == 1 else (200, '{"ok": true}')

    keys = spark.createDataFrame([("k1",), ("k2",), ("bad",), ("k1",), (None,)], "key string")
    out = {r.key: r for r in fetch.fetch_by_key(keys, "profile", fetch.profile_path(F.col("key")),
                                                transport, sleep=lambda s: None).collect()}
    assert set(out) == {"k1", "k2", "bad"}
    assert out["k1"].status == 200 and out["k1"].attempts == 2
    assert out["bad"].status == 500 and out["bad"].attempts == 1


def test_approx_within_bounds(spark, sf001):
    parts = tables.participants(spark, sf001)
    got = approx.approx_distinct_players_per_champion(parts).collect()
    exact = {r.championId: r for r in parts.select("matchId", "puuid", "championId").distinct()
             .groupBy("championId").agg(F.count(F.lit(1)).alias("g"),
                                         F.count_distinct("puuid").alias("p")).collect()}
    assert len(got) == len(exact)
    for r in got:
        assert r.games == exact[r.championId].g
        assert abs(r.players - exact[r.championId].p) <= 0.05 * exact[r.championId].p
        assert r.players <= r.games


def test_duration_quantiles_are_close(spark, sf001):
    import math
    heads = tables.match_result(spark, sf001).select("matchId", "queueId", "gameDuration") \
        .distinct().where("gameDuration is not null").toPandas()
    for r in approx.game_duration_quantiles(tables.match_result(spark, sf001)).collect():
        d = sorted(heads[heads.queueId == r.queueId].gameDuration)
        assert r.matches == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(d))
            positions = [i + 1 for i, x in enumerate(d) if x == v]
            assert any(abs(p - target) <= 0.01 * len(d) + 1e-9 for p in positions)
        assert r.p50 <= r.p90 <= r.p99


def brute_sessions(games, gap):
    out = {}
    for puuid in {g[0] for g in games}:
        mine = sorted((g for g in games if g[0] == puuid), key=lambda g: (g[2], g[1]))
        cur = None
        for _, mid, start, end, champ, win in mine:
            if cur is None or start > cur["max_end"] + gap:
                cur = {"start": start, "max_end": end, "games": 0, "wins": 0, "champs": set()}
                out[(puuid, start)] = cur
            cur["max_end"] = max(cur["max_end"], end)
            cur["games"] += 1
            cur["wins"] += int(win)
            cur["champs"].add(champ)
    return {(p, s, v["max_end"], v["games"], v["wins"], len(v["champs"]))
            for (p, s), v in out.items()}


def test_sessions_across_midnight(spark):
    from riftlens.operators import matches
    day = 86_400_000
    rnd = random.Random(2)
    games, parts, heads = [], [], []
    for p in ("alice", "bob"):
        t = 20 * day - 3 * 3_600_000  # evening before midnight
        for i in range(40):
            t += rnd.choice([5, 20, 29, 31, 45, 240]) * 60_000
            dur = rnd.choice([900, 1800, 2700, 6000])
            mid = f"{p}{i}"
            win = rnd.random() < 0.5
            games.append((p, mid, t, t + dur * 1000, i % 3, win))
            parts.append((mid, p, i % 3, win))
            heads.append((mid, t, dur))
    pdf = spark.createDataFrame(parts, "matchId string, puuid string, championId bigint, win boolean")
    hdf = spark.createDataFrame(heads, "matchId string, gameCreation bigint, gameDuration bigint")
    got = {tuple(r) for r in matches.player_sessions(pdf, hdf).collect()}
    assert got == brute_sessions(games, 1_800_000)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_coplay_components_on_stored_rows(spark, name):
    import itertools

    import pandas as pd

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = pd.read_parquet(os.path.join(folder, "match_by_summoners.parquet"),
                           columns=["matchId", "puuid", "teamId"]).drop_duplicates()
    shared = {}
    for _, team in rows.groupby(["matchId", "teamId"]):
        for a, b in itertools.combinations(sorted(set(team.puuid)), 2):
            shared.setdefault((a, b), set()).add(team.matchId.iloc[0])
    edges = [pair for pair, ms in shared.items() if len(ms) >= 3]
    comp = brute_components(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(p, c, sizes[c]) for p, c in comp.items()}
    got = {tuple(r) for r in graph.coplay_components(tables.participants(spark, folder)).collect()}
    assert got == want


def test_models_cover_every_match(spark, sf001):
    parts = tables.participants(spark, sf001)
    fitted = rating.player_skill_ratings(parts)
    rated = fitted.collect()
    chances = rating.predicted_win_rate(parts, fitted.select("puuid", "rating")).collect()
    assert chances and all(0.0 < r.p_win < 1.0 and r.won in (0.0, 1.0) for r in chances)
    games = (parts.select("matchId", "puuid", "teamId", "win").distinct()
             .groupBy("matchId").agg(F.count_distinct("teamId").alias("t"))
             .where("t = 2").count())
    assert rated and all(math.isfinite(r.rating) and 0 <= r.wins <= r.games for r in rated)
    scored = model.win_prediction_model(parts).collect()
    assert len(scored) == len({r.matchId for r in scored}) == games
    assert all(0.0 <= r.win_probability <= 1.0 for r in scored)


def test_daily_players_near_exact_counts(spark, sf001):
    parts, heads = tables.participants(spark, sf001), tables.match_result(spark, sf001)
    got = {r.day: (r.games, r.players) for r in approx.approx_daily_active_players(parts, heads).collect()}
    days = {r.matchId: datetime.fromtimestamp(r.gameCreation / 1000, timezone.utc).date()
            for r in heads.collect()}
    matches, players = {}, {}
    for r in parts.select("matchId", "puuid").distinct().collect():
        if r.matchId in days:
            matches.setdefault(days[r.matchId], set()).add(r.matchId)
            players.setdefault(days[r.matchId], set()).add(r.puuid)
    assert {d: g for d, (g, _) in got.items()} == {d: len(m) for d, m in matches.items()}
    assert all(abs(p - len(players[d])) <= 0.05 * len(players[d]) + 1 for d, (_, p) in got.items())


def test_rating_rounds_shuffle_only_numbers(spark):
    rows = [(f"m{m}", f"{side}{p}", 100 + 100 * (side == "b"), (m % 3 == 0) == (side == "b"))
            for m in range(6) for side in "ab" for p in range(m % 2, 5)]
    games = rating.team_games(spark.createDataFrame(rows, "matchId string, puuid string, teamId long, win boolean"))
    players, matches = rating._numbered(games)
    assert players.count() == 10 and players.select("player").distinct().count() == 10
    got = {(len(m.line_up), m.first, m.second, m.won) for m in matches.collect()}
    assert got == {(10, 5, 5, 0.0), (10, 5, 5, 1.0), (8, 4, 4, 0.0), (8, 4, 4, 1.0)}
    assert dict(matches.dtypes)["line_up"] == "array<struct<player:bigint,side:double>>"
    assert "puuid" not in matches.columns and "matchId" not in matches.columns
