"""Streams of match documents give one result however their input is split; the responses are made up."""

import glob
import json
import os
import random
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riftlens.operators import roster
from riftlens.plans import jobs
from riftlens.schemas import API_RESPONSES
from riftlens.sinks import merge
from riftlens.sinks.store import TableStore
from riftlens.sources import tables
from riftlens.streaming import ingest, overdue


@pytest.fixture(scope="module")
def landed(spark, sf001):
    """Real documents, and copies of them that differ in time, hour, queue, players or champions."""
    rng = random.Random(3)
    rows = tables.responses(spark, sf001)
    docs = rows.where("kind = 'match' and status = 200").join(
        tables.match_result(spark, sf001).select(F.col("matchId").alias("key")), "key", "left_anti").limit(25).collect()
    out = [(r.kind, r.key, r.status, r.body, r.fetched_at)
           for r in [*docs, *rows.where("kind = 'profile'").limit(120).collect()]]
    for r in docs:
        try:
            doc = json.loads(r.body)
        except json.JSONDecodeError:
            continue
        for i in range(rng.randrange(3)):
            doc["info"]["gameCreation"] += rng.choice([0, 7_200_000])
            doc["info"]["queueId"] = rng.choice([420, 420, 440])
            for p in doc["info"]["participants"]:
                p["championId"] = rng.randrange(1, 30)
            doc["info"]["participants"][0]["puuid"] = f"someone{rng.randrange(99)}"
            at = r.fetched_at.replace(minute=rng.choice([r.fetched_at.minute, 0]))
            out.append((r.kind, r.key, 200, json.dumps(doc), at))
    return out


def land(spark, rows, folder, parts, seed):
    """Write the responses in random order as files, one batch each."""
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], API_RESPONSES).coalesce(1).write.mode("append").parquet(folder)
    return ingest.landed_responses(spark, folder, max_files_per_trigger=1)


def new_store(spark, root, folder):
    store = TableStore(spark, root)
    store.attach_all({n: tables.table_path(folder, n) for n in jobs.STORED_TABLES})
    return store


def rows_of(df):
    return sorted(map(tuple, df.distinct().collect()), key=str)


def test_match_streams_do_not_depend_on_batches(spark, sf0001, scratch, landed):
    whole = new_store(spark, f"{scratch}/whole", sf0001)
    land(spark, landed, f"{scratch}/all", 1, 0)
    jobs.hourly_match_ingest(whole, spark.read.parquet(f"{scratch}/all"))
    want = {n: rows_of(jobs.stored(whole, n)) for n in ("match_result", "match_by_summoners")}
    counts = set()
    for parts, seed in ((1, 1), (2, 2)):
        store = new_store(spark, f"{scratch}/s{seed}", sf0001)
        stream = land(spark, landed, f"{scratch}/landing{seed}", parts, seed)
        ingest.match_stream_ingest(store, stream)
        assert {n: rows_of(jobs.stored(store, n)) for n in want} == want
        ingest.hourly_match_counts_stream(store, stream)
        counts.add(tuple(rows_of(ingest.hourly_match_counts(store))))
    assert len(counts) == 1
    # Compaction settles the streamed matches; nothing is lost or doubled.
    jobs.stored_match_compaction(store)
    assert {n: sorted(map(tuple, jobs.stored(store, n).collect()), key=str) for n in want} == want


def test_inserts_read_only_the_slices_they_need(spark, scratch):
    ids = [f"EU_{n * 1_000_000 + i}" for n in range(20) for i in range(5)] + ["odd"]
    stored = spark.createDataFrame([(m,) for m in ids], "matchId string").withColumn("slice", merge.match_slice())
    stored.write.partitionBy("slice").parquet(f"{scratch}/split")
    batch = spark.createDataFrame([(m,) for m in (ids[7], ids[90], "odd", "EU_19000099", "EU_4000099", "other")], "matchId string")
    batch.write.parquet(f"{scratch}/batch")
    added = merge.new_rows(spark.read.parquet(f"{scratch}/split"), spark.read.parquet(f"{scratch}/batch"), ["matchId"])
    assert {r.matchId for r in added.collect()} == {"EU_19000099", "EU_4000099", "other"}
    assert "dynamicpruning" in added._jdf.queryExecution().executedPlan().toString()


def test_overdue_matches(spark, scratch, sf0001):
    def at(minute):
        return F.to_timestamp(F.lit("2030-01-01")) + F.make_interval(mins=F.lit(minute))

    rows = [("match_ids", "p", 200, '["a", "b", "c", null, ""]', 0), ("match_ids", "q", 200, '["a", "d", "late"]', 5),
            ("match", "a", 429, None, 9), ("match", "a", 500, None, 9), ("match", "b", 200, "?", 60),
            ("match", "c", 404, None, 3), ("match", "c", 200, "{}", 61), ("match_ids", "p", 200, '["new"]', 30),
            ("ladder", "x", 503, None, 66)]
    frames = [spark.range(1).select(F.lit(k).alias("kind"), F.lit(key).alias("key"), F.lit(s).alias("status"),
                                    F.lit(b).cast("string").alias("body"), at(m).alias("fetched_at")) for k, key, s, b, m in rows]
    responses = [tuple(f.first()) for f in frames]
    found = set()
    for parts, seed in ((1, 1), (3, 2)):
        store = new_store(spark, f"{scratch}/s{seed}", sf0001)
        stream = land(spark, responses, f"{scratch}/l{seed}", parts, seed)
        overdue.watch_listed_matches(store, stream)
        overdue.watch_listed_matches(store, stream)
        found.add(tuple(sorted((r.matchId, r.last_status) for r in overdue.overdue_matches(store).collect())))
    assert found == {(("a", 500), ("c", 404), ("d", None), ("late", None))}
