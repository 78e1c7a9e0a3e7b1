"""Response parsing and document flattening against plain-Python versions of the rules."""

import json
import math
import os

import pandas as pd
import pytest

from riftlens.plans import collect
from riftlens.schemas import HEADER_FIELDS, PARTICIPANT_FIELDS

HEADER = [n for n, _ in HEADER_FIELDS]


def landed(folder):
    df = pd.read_parquet(os.path.join(folder, "api_responses.parquet"))
    df["fetched_at"] = df["fetched_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def load(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def reason(key, body):
    d = load(body)
    if not isinstance(d, dict):
        return "unparsable"
    meta = d.get("metadata") if isinstance(d.get("metadata"), dict) else None
    info = d.get("info") if isinstance(d.get("info"), dict) else {}
    if meta is None or meta.get("matchId") is None or meta.get("matchId") != key:
        return "key_mismatch"
    if any(f not in info and f not in meta for f in HEADER):
        return "missing_header_field"
    queue = info["queueId"] if "queueId" in info else meta.get("queueId")
    if queue == 420:
        parts = info.get("participants")
        if not isinstance(parts, list) or len(parts) != 10:
            return "participant_count"
        if any(not isinstance(p.get("challenges"), dict) for p in parts):
            return "missing_challenges"
        teams = info.get("teams")
        if (not isinstance(teams, list) or len(teams) != 2
                or any(not isinstance(t.get("bans"), list) or len(t["bans"]) != 5 for t in teams)):
            return "team_bans"
    return None


def accepted_docs(folder):
    df = landed(folder)
    return df[(df.kind == "match") & (df.status == 200)]


def chosen(folder):
    docs = accepted_docs(folder)
    best = {}
    for key, body, ts in zip(docs.key, docs.body, docs.fetched_at):
        if reason(key, body) is not None:
            continue
        mid = json.loads(body)["metadata"]["matchId"]
        cand = (ts, body)
        if mid not in best or cand < best[mid]:
            best[mid] = cand
    return {m: json.loads(b) for m, (_, b) in best.items()}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df):
    pdf = df.toPandas()
    return {tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_validate_match_documents(spark, folder):
    docs = accepted_docs(folder)
    want = {(k, ts.to_pydatetime(), reason(k, b))
            for k, b, ts in zip(docs.key, docs.body, docs.fetched_at) if reason(k, b)}
    assert spark_rows(collect.validate_match_documents(spark, folder)) == want


def test_match_header(spark, folder):
    want = set()
    for mid, d in chosen(folder).items():
        info, meta = d["info"], d["metadata"]
        vals = [info[f] if f in info else meta.get(f) for f in HEADER]
        want.add((mid, ",".join(meta["participants"]), *vals))
    assert spark_rows(collect.match_header(spark, folder)) == want


def test_participant_facts(spark, folder):
    names = [n for n, _ in PARTICIPANT_FIELDS]
    objectives = ["baron", "dragon", "inhibitor", "riftHerald"]
    want = set()
    for mid, d in chosen(folder).items():
        info = d["info"]
        queue = info["queueId"] if "queueId" in info else d["metadata"].get("queueId")
        if queue != 420:
            continue
        for s, p in enumerate(info["participants"]):
            c = p["challenges"]
            vals = []
            for n in names:
                v = c[n] if n in c else p.get(n)
                if n == "perks" and v is not None:
                    v = json.dumps(v, sort_keys=True)
                vals.append(v)
            team = info["teams"][s // 5]
            ban = team["bans"][s % 5]
            vals += [ban.get("championId"), ban.get("pickTurn")]
            vals += [team["objectives"][o]["first"] for o in objectives]
            want.add((mid, *vals))
    got_df = collect.participant_facts(spark, folder).toPandas()
    got_df["perks"] = [None if v is None else json.dumps(json.loads(v), sort_keys=True)
                       for v in got_df["perks"]]
    got = {tuple(norm(v) for v in r) for r in got_df.itertuples(index=False)}
    assert len(got_df) == len(got)
    assert got == want


def test_facts_of_stored_matches_equal_stored_rows(spark, sf001):
    """Documents of already stored matches flatten to the stored rows (perks aside)."""
    facts = collect.participant_facts(spark, sf001).drop("perks")
    stored = spark.read.parquet(os.path.join(sf001, "match_by_summoners.parquet")).drop("perks")
    both = facts.join(stored.select("matchId").distinct(), "matchId", "left_semi")
    assert both.count() > 0
    assert both.exceptAll(stored.distinct()).count() == 0


def test_ladder_entries(spark, folder):
    df = landed(folder)
    df = df[(df.kind == "ladder") & (df.status == 200)].drop_duplicates()
    fields = ["summonerId", "summonerName", "leaguePoints", "rank", "wins", "losses", "veteran",
              "inactive", "freshBlood", "hotStreak"]
    want = set()
    for body, ts in zip(df.body, df.fetched_at):
        d = load(body)
        if not isinstance(d, dict):
            continue
        for i, e in enumerate(d.get("entries") or [], start=1):
            want.add((d.get("leagueId"), ts.to_pydatetime(), i, *[e.get(f) for f in fields]))
    assert spark_rows(collect.ladder_entries(spark, folder)) == want


def test_match_id_lists(spark, folder):
    df = landed(folder)
    df = df[(df.kind == "match_ids") & (df.status == 200)].drop_duplicates()
    want = set()
    for key, body, ts in zip(df.key, df.body, df.fetched_at):
        ids = load(body)
        if isinstance(ids, list):
            for i, m in enumerate(ids):
                want.add((key, ts.to_pydatetime(), i, m))
    assert spark_rows(collect.match_id_lists(spark, folder)) == want


def test_player_profiles(spark, folder):
    df = landed(folder)
    df = df[(df.kind == "profile") & (df.status == 200)]
    best = {}
    for key, body, ts in zip(df.key, df.body, df.fetched_at):
        d = load(body)
        if not isinstance(d, dict) or d.get("puuid") is None:
            continue
        rev = d.get("revisionDate")
        order = (-ts.value, -(rev if rev is not None else -(2 ** 62)), key)
        if d["puuid"] not in best or order < best[d["puuid"]][0]:
            best[d["puuid"]] = (order, key, ts, d)
    known = ["puuid", "id", "accountId", "name", "profileIconId", "summonerLevel", "revisionDate"]
    want = {(d["puuid"], *[d.get(f) for f in known[1:]], key, ts.to_pydatetime(),
             tuple(sorted((k, v if isinstance(v, str) or v is None else json.dumps(v))
                          for k, v in d.items() if k not in known)))
            for _, key, ts, d in best.values()}
    got_df = collect.player_profiles(spark, folder).toPandas()
    got_df["extra"] = [tuple(sorted(dict(m).items())) for m in got_df["extra"]]
    got = {tuple(norm(v) for v in r) for r in got_df.itertuples(index=False)}
    assert got == want


def test_response_triage(spark, folder):
    df = landed(folder)
    want = set()
    for (kind, key), g in df.groupby(["kind", "key"]):
        outcome = ("accepted" if (g.status == 200).any()
                   else "retry" if (g.status == 429).any() else "failed")
        last = g.sort_values(["fetched_at", "status"]).iloc[-1]
        want.add((kind, key, outcome, len(g), int(last.status),
                  g.fetched_at.min().to_pydatetime(), g.fetched_at.max().to_pydatetime()))
    assert spark_rows(collect.response_triage(spark, folder)) == want
