"""Hourly collection over several runs, answered from a table of landed responses."""

import pytest
from pyspark.sql import functions as F

from riftlens.plans import collection
from riftlens.plans.jobs import open_store, stored
from riftlens.sources import tables


def answers(spark, folder):
    """A stand-in for the API: the newest landed answer of each request, else 404."""
    last = tables.responses(spark, folder).groupBy("kind", "key").agg(
        F.max(F.struct("fetched_at", "status", "body")).alias("r"))

    def fetch(requests):
        return requests.join(last, ["kind", "key"], "left").select(
            "kind", "key", F.coalesce("r.status", F.lit(404)).alias("status"), "r.body",
            F.coalesce("r.fetched_at", F.current_timestamp()).alias("fetched_at"), F.lit(1).alias("attempts"))
    return fetch


def match_ids(store):
    return stored(store, "match_result").select("matchId").distinct().count()


def test_a_stopped_run_is_completed_and_a_finished_one_not_read_again(spark, sf0001, monkeypatch):
    store, fetch = open_store(spark, sf0001, "test-hourly"), answers(spark, sf0001)
    before = match_ids(store)

    def stop(*_):
        raise ConnectionError("stopped after landing")

    with monkeypatch.context() as patch:
        patch.setattr(collection, "_store_matches", stop)
        with pytest.raises(ConnectionError):
            collection.hourly_match_collection(store, fetch)
    landed = store.read(collection.LANDED).where("kind = 'match' and status = 200").select("key").distinct().count()
    assert landed > 0 and match_ids(store) == before
    assert collection.unsettled_responses(store).where("kind = 'match'").count() >= landed

    collection.hourly_match_collection(store, fetch)
    done = match_ids(store)
    assert before < done <= before + landed
    assert collection.unsettled_responses(store).isEmpty()

    again = collection.hourly_match_collection(store, fetch)
    assert again.agg(F.sum("headers_added") + F.sum("participants_added")).first()[0] == 0
    assert match_ids(store) == done


def test_only_parts_landed_since_the_last_finished_run_are_read(spark, sf0001):
    store, fetch = open_store(spark, sf0001, "test-hourly-parts"), answers(spark, sf0001)
    collection.hourly_match_collection(store, fetch)
    old = store.paths(collection.LANDED)
    collection.land(store, fetch, "match", spark.createDataFrame([("EUW1_0",)], "key string"))
    read = collection.unsettled_responses(store)
    assert [r.key for r in read.collect()] == ["EUW1_0"]
    assert not any(path in file for path in old for file in read.inputFiles())
