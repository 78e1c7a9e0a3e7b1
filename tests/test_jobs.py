"""Jobs and streams: reruns, restarts and re-batching leave the same stored tables."""

import datetime
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riftlens.operators import documents, matches, roster
from riftlens.plans import jobs
from riftlens.sinks.store import TableStore
from riftlens.sources import responses as responses_of
from riftlens.sources import tables
from riftlens.streaming import ingest


def new_store(spark, root, folder):
    store = TableStore(spark, root)
    for name in jobs.STORED_TABLES:
        store.attach(name, tables.table_path(folder, name))
    return store


def snapshot(store, name):
    return sorted(map(tuple, jobs.stored(store, name).distinct().collect()), key=str)


def counts(store):
    return {n: jobs.stored(store, n).count() for n in ("match_result", "match_by_summoners")}


def test_store_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    store.append("t", spark.range(3, 5))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.replace("t", spark.range(1))
    assert store.read("t").count() == 1
    reopened = TableStore(spark, scratch)
    assert reopened.read("t").count() == 1


def test_ingest_rerun_and_resume(spark, sf001, scratch):
    responses = tables.responses(spark, sf001)
    once = new_store(spark, f"{scratch}/once", sf001)
    added = jobs.hourly_match_ingest(once, responses).count()
    assert added > 0
    first = counts(once)
    assert jobs.hourly_match_ingest(once, responses).count() == 0
    assert counts(once) == first
    # Stopped after the participant rows were stored: the next run completes the headers.
    resumed = new_store(spark, f"{scratch}/resumed", sf001)
    jobs.insert_participants(resumed, documents.chosen_documents(responses))
    jobs.hourly_match_ingest(resumed, responses)
    assert snapshot(resumed, "match_result") == snapshot(once, "match_result")
    assert snapshot(resumed, "match_by_summoners") == snapshot(once, "match_by_summoners")


def test_ingest_quarantines_invalid(spark, odd, scratch):
    store = new_store(spark, scratch, odd)
    jobs.hourly_match_ingest(store, tables.responses(spark, odd))
    bad = store.read("quarantine")
    assert bad.count() > 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "unparsable", "key_mismatch", "missing_header_field", "participant_count",
        "missing_challenges", "team_bans"}
    # Quarantined documents stored nothing.
    ids = bad.select(F.col("key").alias("matchId"))
    fresh = jobs.stored(store, "match_result").join(ids, "matchId", "left_semi")
    base = tables.match_result(spark, odd).join(ids, "matchId", "left_semi")
    assert fresh.distinct().count() == base.distinct().count()


def split_landing(folder, dest, parts):
    """Land the responses as ``parts`` files, in shuffled fetch order."""
    df = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pandas()
    df = df.sample(frac=1.0, random_state=7).reset_index(drop=True)
    os.makedirs(dest, exist_ok=True)
    chunks = [df.iloc[i::parts] for i in range(parts)]
    return chunks


def write_chunk(chunk, dest, i):
    chunk.to_parquet(os.path.join(dest, f"part-{i:03d}.parquet"), index=False)


@pytest.mark.parametrize("kind", ["match", "ladder"])
def test_stream_restart_equals_batch(spark, sf001, scratch, kind):
    landing = f"{scratch}/landing"
    chunks = split_landing(sf001, landing, 3)
    batch_store = new_store(spark, f"{scratch}/batch", sf001)
    stream_store = new_store(spark, f"{scratch}/stream", sf001)
    responses = tables.responses(spark, sf001)
    if kind == "match":
        jobs.hourly_match_ingest(batch_store, responses)
        run, table = ingest.match_stream_ingest, "match_by_summoners"
    else:
        jobs.append_ladder(batch_store, responses)
        run, table = ingest.roster_stream_ingest, "summoners"
    write_chunk(chunks[0], landing, 0)
    write_chunk(chunks[1], landing, 1)
    run(stream_store, ingest.landed_responses(spark, landing, max_files_per_trigger=1))
    # Restart from the saved progress after more data has landed.
    write_chunk(chunks[2], landing, 2)
    restarted = TableStore(spark, stream_store.root)
    run(restarted, ingest.landed_responses(spark, landing, max_files_per_trigger=1))
    assert snapshot(restarted, table) == snapshot(batch_store, table)
    if kind == "match":
        assert snapshot(restarted, "match_result") == snapshot(batch_store, "match_result")


def test_monitor_streams_match_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    for i, chunk in enumerate(split_landing(sf001, landing, 4)):
        write_chunk(chunk, landing, i)
    store = TableStore(spark, f"{scratch}/s")
    stream = ingest.landed_responses(spark, landing, max_files_per_trigger=1)
    ingest.throttle_windows_stream(store, stream)
    ingest.response_stream_dedupe(store, stream)
    df = pd.read_parquet(os.path.join(sf001, "api_responses.parquet"))
    got = {r.kind: r for r in ingest.throttle_windows(store).groupBy("kind").agg(
        F.sum("responses").alias("n"), F.sum("throttled").alias("t")).collect()}
    for kind, g in df.groupby("kind"):
        assert got[kind].n == len(g)
        assert got[kind].t == int((g.status == 429).sum())
    copies = {r.key: r for r in ingest.response_copies(store).collect()}
    ok = df[(df.kind == "match") & (df.status == 200)]
    for key, g in ok.groupby("key"):
        assert copies[key].copies == len(g)
        assert copies[key].distinct_bodies == g.body.dropna().nunique()
    emitted = store.read("match_documents")
    assert emitted.count() == emitted.select("key").distinct().count() == ok.key.nunique()


def test_upsert_profiles_edge_cases(spark):
    target = spark.createDataFrame(
        [("p1", "s1", "a1", "old", 1, 10, 100, None)],
        "puuid string, id string, accountId string, name string, profileIconId bigint, "
        "summonerLevel bigint, revisionDate bigint, regDate timestamp_ntz")
    batch = spark.createDataFrame(
        [("p1", "s1-new", "a1-new", None, 2, 11, 200, datetime.datetime(2026, 5, 1, 15, 0, 0),
          {"tagLine": "X"}),
         ("p2", "s2", "a2", "new", 3, 12, 300, datetime.datetime(2026, 5, 1, 15, 0, 1), {})],
        "puuid string, id string, accountId string, name string, profileIconId bigint, "
        "summonerLevel bigint, revisionDate bigint, regDate timestamp_ntz, "
        "extra map<string,string>")
    from riftlens.sinks.merge import upsert_profiles
    rows = {r.puuid: r for r in upsert_profiles(target, batch).collect()}
    assert rows["p1"].name is None and rows["p1"].id == "s1" and rows["p1"].accountId == "a1"
    assert rows["p1"].summonerLevel == 11 and rows["p1"].extra == {"tagLine": "X"}
    assert rows["p2"].name == "new" and rows["p2"].id == "s2"


def test_append_ladder_replay(spark, sf001, scratch):
    store = new_store(spark, scratch, sf001)
    responses = tables.responses(spark, sf001)
    added = jobs.append_ladder(store, responses).count()
    before = snapshot(store, "summoners")
    assert jobs.append_ladder(store, responses).count() == 0
    assert snapshot(store, "summoners") == before
    assert added > 0


def test_changelog_compaction_keeps_latest(spark, scratch):
    store = TableStore(spark, scratch)
    log = ingest.changelog(store, "log")
    log(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    log(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    before = sorted(map(tuple, ingest.latest(store, "log", ["k"]).collect()))
    ingest.compact_changelog(store, "log", ["k"])
    assert store.read("log").count() == 2
    assert sorted(map(tuple, ingest.latest(store, "log", ["k"]).collect())) == before
    log(spark.createDataFrame([("b", 5)], "k string, v long"), 2)
    assert sorted(map(tuple, ingest.latest(store, "log", ["k"]).collect())) == [("a", 2), ("b", 5)]


def test_export_reads_and_json_snapshots(spark, sf001, scratch):
    from riftlens.operators import roster
    from riftlens.sinks import exports
    store = new_store(spark, scratch, sf001)
    cohort = roster.cohort(jobs.stored(store, "match_by_summoners"),
                           jobs.stored(store, "summoners_puuid"))
    exports.export_per_player(store, cohort)
    one = cohort.select("puuid").first().puuid
    rows = exports.player_rows(store, one)
    assert rows.columns == cohort.columns
    assert sorted(map(tuple, rows.collect())) == sorted(
        map(tuple, cohort.where(F.col("puuid") == one).collect()))
    snap = jobs.stored(store, "summoners_puuid").limit(5)
    back = exports.from_json_rows(exports.publish_json(store, "directory_json", snap), snap.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, snap.collect()))


def test_extra_profile_keys_survive_later_refreshes(spark, sf001, scratch):
    from riftlens.schemas import API_RESPONSES as R
    store = new_store(spark, scratch, sf001)
    first = tables.responses(spark, sf001).where("kind = 'profile' and status = 200").limit(1)
    row = first.collect()[0]
    # Made-up profile responses for the test: one with an extra key, then a later one without.
    import json as _json
    body = _json.loads(row.body)
    with_extra = dict(body, tagLine="EUW")
    later = dict(body, name="renamed")
    t1 = datetime.datetime(2030, 1, 1, 15, 0, tzinfo=datetime.timezone.utc)
    t2 = datetime.datetime(2030, 1, 2, 15, 0, tzinfo=datetime.timezone.utc)
    batch1 = spark.createDataFrame([("profile", row.key, 200, _json.dumps(with_extra), t1)], R)
    batch2 = spark.createDataFrame([("profile", row.key, 200, _json.dumps(later), t2)], R)
    jobs.daily_roster_refresh(store, batch1)
    jobs.daily_roster_refresh(store, batch2)
    kept = jobs.stored(store, "summoners_puuid").where(F.col("puuid") == body["puuid"]).collect()
    assert len(kept) == 1 and kept[0].name == "renamed" and kept[0].extra == {"tagLine": "EUW"}


class Stopped(Exception):
    pass


def stop_before_commit(store):
    """Make the store's next commit fail, as if the process had been stopped there."""
    commit = store._commit_all

    def fail(entries):
        store._commit_all = commit
        raise Stopped

    store._commit_all = fail


def test_writes_survive_a_stop_before_their_commit(spark, scratch):
    df = spark.range(3)
    for write in (lambda s: s.append("t", df), lambda s: s.replace("t", df), lambda s: s.replace_all({"t": df})):
        store = TableStore(spark, f"{scratch}/{len(os.listdir(scratch))}")
        store.append("t", spark.range(1))
        stop_before_commit(store)
        with pytest.raises(Stopped):
            write(store)
        again = TableStore(spark, store.root)
        assert again.read("t").count() == 1
        write(again)
        assert TableStore(spark, store.root).read("t").count() in (3, 4)


def test_invalid_documents_are_all_quarantined_once(spark, odd, scratch):
    landed = tables.responses(spark, odd)
    first = landed.where("kind = 'match' and status = 200").limit(1)
    # Made-up invalid bodies: no body, and two different ones of one key and time.
    more = (first.withColumn("body", F.explode(F.array(F.lit(None).cast("string"), F.lit("{"), F.lit("{}}x")))))
    landed = landed.unionByName(more.select(*landed.columns))
    store = new_store(spark, scratch, odd)
    for _ in range(2):
        jobs.quarantine_documents(store, landed)
    kept = store.read("quarantine")
    bad = documents.validate_match_documents(landed)
    assert kept.select("key", "fetched_at", "reason").distinct().count() == bad.count()
    assert kept.count() == kept.distinct().count() >= bad.count() + 2


def test_bodies_must_be_one_value(spark):
    # Made-up bodies with text after the JSON value, or elements that are no strings.
    rows = [("match_ids", str(i), 200, body) for i, body in enumerate(
        ['["A","B"]', ' [ ] ', '["A",5]', '["A"]x', '["A",{"a":1}]', '["q\\"]"]', None])]
    df = spark.createDataFrame(rows, "kind string, key string, status int, body string").withColumn(
        "fetched_at", F.current_timestamp())
    got = sorted((r.puuid, r.matchId) for r in responses_of.match_id_lists(df).collect())
    assert got == [("0", "A"), ("0", "B"), ("5", 'q"]')]


def test_strict_ingest_stops_before_storing(spark, odd, scratch):
    store = new_store(spark, scratch, odd)
    before = counts(store)
    with pytest.raises(ValueError, match="invalid match document"):
        jobs.hourly_match_ingest(store, tables.responses(spark, odd), strict=True)
    assert counts(store) == before and not store.has("quarantine")


def test_rune_setups_in_both_notations(spark):
    """Made-up setups: the same runes as JSON and in Python notation, in any order, count together."""
    python = ("{'x': None, 'y': True, 'styles': [{'style': 2, 'description': 'subStyle'}, "
              "{'description': 'primaryStyle', 'selections': [{'perk': 7, 'var1': None}, {'perk': 8}]}]}")
    text = ('{"styles":[{"description":"primaryStyle","selections":[{"perk":7}],"style":1},'
            '{"description":"subStyle","style":2}]}')
    rows = [("m1", "a", 1, True, python), ("m1", "a", 1, True, python), ("m2", "a", 1, False, text),
            ("m3", "a", 1, True, text + " x"), ("m4", "a", 1, False, None), ("m5", "a", 1, None, "{'styles': []}")]
    out = matches.rune_win_rates(spark.createDataFrame(
        rows, "matchId string, puuid string, championId long, win boolean, perks string"))
    assert {tuple(r) for r in out.collect()} == {(1, 7, 2, 2, 1, 0.5), (1, None, None, 3, 1, 1 / 3)}


def test_quarantine_table_holds_every_invalid_document(spark, odd):
    """As many rows as distinct invalid responses, bodies unchanged."""
    responses = tables.responses(spark, odd)
    got = {tuple(r) for r in jobs.run_quarantine_table(spark, odd).collect()}
    bad = {tuple(r) for r in documents.validate_match_documents(responses).collect()}
    assert {(k, t, why) for k, t, _, why in got} == bad
    landed = {tuple(r) for r in responses.where("kind = 'match'").select("key", "fetched_at", "body").collect()}
    assert {(k, t, b) for k, t, b, _ in got} <= landed


def test_inserts_after_a_compaction(spark, sf001, scratch):
    """Matches stored in several runs after a compaction are read together, as without one."""
    responses = tables.responses(spark, sf001)
    half = F.xxhash64("key") % 2 == 0
    plain, split = (new_store(spark, f"{scratch}/{name}", sf001) for name in ("plain", "split"))
    jobs.hourly_match_ingest(plain, responses)
    jobs.stored_match_compaction(split)
    added = [jobs.hourly_match_ingest(split, part).count() for part in (responses.where(half), responses.where(~half), responses)]
    assert added[0] > 0 and added[1] > 0 and added[2] == 0
    for name in ("match_result", "match_by_summoners"):
        assert snapshot(split, name) == snapshot(plain, name)
