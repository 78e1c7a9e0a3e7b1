"""Watch over the collection: listed matches whose documents do not land in time.

A stream keeps three narrow logs of what landed: which matches were listed and
when, the answers to match requests, and the time of the newest response.  A
match is overdue if its time ran out without a document, so the logs are
compared when they are read: batches, their order and repeats don't matter, and
a document that lands late, or is read late, is judged by when it was fetched.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riftlens.plans.jobs import stored
from riftlens.sinks.store import TableStore
from riftlens.sources.responses import OK, match_id_lists
from riftlens.streaming.ingest import run_to_end

LISTED, ANSWERED, CLOCK = "listed_matches", "answered_matches", "newest_response"

# The time between two collection runs.
WAIT = timedelta(hours=1)


def watch_listed_matches(store: TableStore, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Log listings, answers and the newest fetch time of each batch, in one commit."""
    def log(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        store.append_all({
            LISTED: (match_id_lists(batch).where("matchId <> ''").groupBy("matchId")
                     .agg(F.min("fetched_at").alias("first_listed_at"))),
            ANSWERED: batch.where("kind = 'match'").select(F.col("key").alias("matchId"), "status", "fetched_at").distinct(),
            CLOCK: batch.agg(F.max("fetched_at").alias("fetched_at"))})
        batch.unpersist()

    return run_to_end(stream, store, "overdue_matches", log, available_now=available_now)


def overdue_matches(store: TableStore, wait: timedelta = WAIT) -> DataFrame:
    """One row per listed match that was neither stored before nor answered with a document in time.

    Returns matchId, first_listed_at, due_at and last_status, the status of
    the latest answer up to then (NULL without any).  A match whose time is
    not over, by the newest response of any kind, is not reported yet.
    """
    # Listings of a match are few after grouping, and stored matches are dropped before answers are looked up.
    listed = (store.read(LISTED).groupBy("matchId").agg(F.min("first_listed_at").alias("first_listed_at"))
              .withColumn("due_at", F.col("first_listed_at") + F.lit(wait))
              .join(stored(store, "match_result").select("matchId"), "matchId", "left_anti"))
    clock = store.read(CLOCK).agg(F.max("fetched_at").alias("now"))
    due = listed.join(F.broadcast(clock), F.col("now") > F.col("due_at")).drop("now")
    answers = store.read(ANSWERED).withColumnRenamed("matchId", "of_match")
    in_time = (F.col("of_match") == F.col("matchId")) & (F.col("fetched_at") <= F.col("due_at"))
    return (due.join(answers, in_time, "left").groupBy("matchId", "first_listed_at", "due_at").agg(
        F.max_by("status", F.struct("fetched_at", "status")).alias("last_status"),
        F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("landed"))
        .where("not landed").drop("landed"))
