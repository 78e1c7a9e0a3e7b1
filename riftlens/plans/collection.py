"""Collection jobs: ask the API for what is missing, land every response, store what came.

A job takes ``fetch``, a function from requests (kind, key) to responses (the
columns of landed responses and ``attempts``), one row per request; build it
on ``riftlens.sources.fetch`` for a live API.  Responses are landed in the
store before anything reads them, so each is requested once, and a run that
stopped after landing is completed by the next one from what has landed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.operators import collection, matches, roster
from riftlens.plans.jobs import append_ladder, hourly_match_ingest, publish_roster, stored
from riftlens.schemas import API_RESPONSES, MATCH_BY_SUMMONERS
from riftlens.sinks.store import TableStore
from riftlens.sources.responses import player_profiles

Fetch = Callable[[DataFrame], DataFrame]

LANDED = "landed_responses"
# One row: the newest part of the landed responses whose matches are all stored.
SETTLED = "settled_responses"
LADDER = "RANKED_SOLO_5x5"
# ``run`` names the daily run that asked; hourly runs have none.
LANDED_SCHEMA = T.StructType([*API_RESPONSES.fields, T.StructField("attempts", T.LongType()),
                              T.StructField("run", T.StringType())])


def land(store: TableStore, fetch: Fetch, kind: str, keys: DataFrame, run: str | None = None) -> DataFrame:
    """Request ``kind`` for every distinct key and land the responses; returns them as landed."""
    requests = keys.toDF("key").where("key is not null").distinct().select(F.lit(kind).alias("kind"), "key")
    answers = fetch(requests).withColumn("run", F.lit(run)).select(*[F.col(f.name).cast(f.dataType) for f in LANDED_SCHEMA.fields])
    return store.append(LANDED, answers, LANDED_SCHEMA)


def _store_matches(store: TableStore, responses: DataFrame, strict: bool = False) -> DataFrame:
    """Ingest match responses; returns (key, headers_added, participants_added) of matches with new rows."""
    before = len(store.paths("match_by_summoners"))
    headers = hourly_match_ingest(store, responses, strict)
    rows = store.spark.read.schema(MATCH_BY_SUMMONERS).parquet(*store.paths("match_by_summoners")[before:])
    added = (headers.select("matchId", F.lit(1).alias("h"), F.lit(0).alias("p"))
             .unionByName(rows.select("matchId", F.lit(0).alias("h"), F.lit(1).alias("p"))))
    return added.groupBy(F.col("matchId").alias("key")).agg(
        F.sum("h").alias("headers_added"), F.sum("p").alias("participants_added"))


def unsettled_responses(store: TableStore) -> DataFrame:
    """What landed since the last hourly run that finished; earlier parts are not opened."""
    paths = store.paths(LANDED)
    last = store.read(SETTLED).first()["path"] if store.has(SETTLED) else None
    if last in paths:
        paths = paths[paths.index(last) + 1:]
    if not paths:
        return store.spark.createDataFrame([], LANDED_SCHEMA)
    return store.spark.read.schema(LANDED_SCHEMA).parquet(*paths)


def _count(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("long")).alias(name)


def hourly_match_collection(store: TableStore, fetch: Fetch, strict: bool = False,
                            roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Fetch and store the roster's newest matches; one row per request of this run.

    Matches already stored, or landed by an earlier run with status 200 or
    404, are not requested again.  A run reads the documents landed since the
    last run that finished, so one that stopped after landing is completed by
    the next.  With ``strict`` an invalid document among them stops the job
    before any match is stored; its response stays landed.
    """
    players = roster.roster(stored(store, "summoners_puuid"), roster_size)
    lists = land(store, fetch, "match_ids", players)
    # Of earlier answers only key and status matter; their bodies stay unread.
    known = store.read(LANDED, LANDED_SCHEMA).where("kind = 'match'").withColumn("body", F.lit(None).cast("string"))
    plan = collection.match_fetch_plan(lists.unionByName(known), stored(store, "match_result"))
    documents = land(store, fetch, "match", plan.select("matchId"))
    newest = store.paths(LANDED)[-1]
    waiting = (unsettled_responses(store).where("kind = 'match'").drop("attempts", "run")
               .join(stored(store, "match_result").select(F.col("matchId").alias("key")), "key", "left_anti")
               .select(*API_RESPONSES.fieldNames()))
    added = _store_matches(store, waiting, strict)
    store.replace(SETTLED, store.spark.createDataFrame([(newest,)], "path string"))
    lists = lists.withColumn("headers_added", F.lit(None).cast("long")).withColumn(
        "participants_added", F.lit(None).cast("long"))
    return lists.unionByName(documents.join(added, "key", "left")).select(
        "kind", "key", "attempts", "status", _count("headers_added"), _count("participants_added"))


def daily_roster_collection(store: TableStore, fetch: Fetch, run: str | None = None,
                            roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Fetch the ladder and its newest players' profiles, store both and publish them; one row per request.

    ``run`` names the run, by default after today's date.  A run that stopped
    is started again under its name: what it landed is not requested again,
    and entries and profiles already stored are not added twice.
    """
    run = run or datetime.now(timezone.utc).strftime("%Y-%m-%d")

    def ask(kind: str, keys: DataFrame) -> DataFrame:
        keys = keys.toDF("key")
        if store.has(LANDED):
            done = store.read(LANDED, LANDED_SCHEMA).where((F.col("run") == run) & (F.col("kind") == kind))
            keys = keys.join(done.select("key"), "key", "left_anti")
        land(store, fetch, kind, keys, run)
        return store.read(LANDED, LANDED_SCHEMA).where((F.col("run") == run) & (F.col("kind") == kind))

    ladder = ask("ladder", store.spark.createDataFrame([(LADDER,)], "key string"))
    entries = append_ladder(store, ladder).count()
    profiles = ask("profile", roster.profile_fetch_keys(stored(store, "summoners"), roster_size).select("summonerId"))
    known = stored(store, "summoners_puuid").select("puuid", F.lit(True).alias("known")).distinct()
    merged = (player_profiles(profiles).select("puuid", "key").join(known, "puuid", "left").groupBy("key").agg(
        F.count_if(F.col("known").isNull()).alias("rows_added"), F.count("known").alias("rows_updated"))).checkpoint()
    publish_roster(store, profiles.select(*API_RESPONSES.fieldNames()), roster_size)
    first = ladder.withColumn("rows_added", F.lit(entries).cast("long")).withColumn("rows_updated", F.lit(0).cast("long"))
    return first.unionByName(profiles.join(merged, "key", "left")).select(
        "kind", "key", "attempts", "status", _count("rows_added"), _count("rows_updated"))


def orphan_match_repair(store: TableStore, fetch: Fetch) -> DataFrame:
    """Fetch again every match stored only in part and add its missing rows.

    Stored rows never change.  Returns one row per such match with its problem
    before and after; a match without a usable document keeps its problem.
    """
    def audit() -> DataFrame:
        return matches.orphan_match_audit(stored(store, "match_result"), stored(store, "match_by_summoners")).select(
            F.col("matchId").alias("key"), "problem")

    found = audit()
    answers = land(store, fetch, "match", found.select("key"))
    added = _store_matches(store, answers.select(*API_RESPONSES.fieldNames()))
    return (found.join(answers.select("key", "status"), "key", "left").join(added, "key", "left")
            .join(audit().withColumnRenamed("problem", "remaining_problem"), "key", "left")
            .select(F.col("key").alias("matchId"), "problem", "status", _count("headers_added"),
                    _count("participants_added"), "remaining_problem"))
