"""Structured Streaming over landed responses: match and ladder ingest, and monitors.

Landed responses are read as a file stream (any number of files, in any
order).  Ingest streams hand each micro-batch to the same merges the batch
jobs use, through ``foreachBatch``; the merges skip keys already stored, so a
micro-batch replayed after a failure changes nothing.  Monitors keep their
running aggregates in the streaming state store (no watermark: late rows of
any age still count) and append every update to a change log in the table
store; the current result is the latest update of each key.  Where several
documents of a match compete, candidates are logged and the earliest is chosen
when the log is read, so batches and their order don't matter.

Progress is kept in a checkpoint folder inside the store, so a stopped query
started again with the same store resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riftlens.functions.columns import epoch_ms_hour
from riftlens.operators import documents
from riftlens.plans.jobs import append_ladder, quarantine_documents
from riftlens.schemas import API_RESPONSES
from riftlens.sinks import match_log
from riftlens.sinks.store import TableStore
from riftlens.sources.responses import accepted, body_digest

EPOCH = "_epoch"


def landed_responses(spark: SparkSession, landing: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed response rows from the Parquet files under ``landing``."""
    reader = spark.readStream.schema(API_RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def run_to_end(stream: DataFrame, store: TableStore, name: str,
               batch_fn: Callable[[DataFrame, int], None], output_mode: str = "append",
               available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` into ``batch_fn`` with its checkpoint in the store.

    With ``available_now`` the query processes everything landed so far, in
    as many micro-batches as the source limits allow, and stops.
    """
    writer = (stream.writeStream.queryName(f"{name}_{abs(hash(store.root)) % 10**8}")
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint(store, name))
              .foreachBatch(batch_fn))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def changelog(store: TableStore, table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink appending each micro-batch's updated rows with its epoch."""
    def write(batch: DataFrame, epoch: int) -> None:
        store.append(table, batch.withColumn(EPOCH, F.lit(epoch).cast("long")))
    return write


def latest(store: TableStore, table: str, keys: list[str], keep_epoch: bool = False) -> DataFrame:
    """The newest update of every key in a change log."""
    log = store.read(table)
    cols = [c for c in log.columns if c not in keys and c != EPOCH]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols, EPOCH), EPOCH).alias("_v"))
    out = [*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]]
    if keep_epoch:
        out.append(F.col(f"_v.{EPOCH}").alias(EPOCH))
    return best.select(*out)


def compact_changelog(store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """Rewrite a change log as its newest update per key, as a new version.

    Each key keeps the epoch of its newest update, so updates appended later
    still win; readers see the old log until the compacted one is committed.
    """
    return store.replace(table, latest(store, table, keys, keep_epoch=True))


# Ingest -----------------------------------------------------------------------------

def match_stream_ingest(store: TableStore, stream: DataFrame,
                        available_now: bool = True) -> StreamingQuery:
    """Keep participant rows and headers current from a stream of responses.

    Each micro-batch quarantines invalid documents, then logs participant
    rows, then headers.  Readers of the stored tables see them at once; where
    batches bring different documents of a match, the earliest fetched counts.
    """
    def ingest(batch: DataFrame, epoch: int) -> None:
        batch = batch.where((F.col("kind") == "match") & (F.col("status") == 200)).persist()
        checked = documents.checked_documents(batch)
        quarantine_documents(store, batch, checked)
        for table, rows in match_log.candidates(batch, checked).items():
            store.append(table, rows)
        batch.unpersist()

    return run_to_end(stream, store, "match_stream_ingest", ingest, available_now=available_now)


def roster_stream_ingest(store: TableStore, stream: DataFrame,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the ladder history current from a stream of responses."""
    def ingest(batch: DataFrame, epoch: int) -> None:
        batch = batch.where((F.col("kind") == "ladder") & (F.col("status") == 200)).persist()
        append_ladder(store, batch)
        batch.unpersist()

    return run_to_end(stream, store, "roster_stream_ingest", ingest, available_now=available_now)


# Monitors ---------------------------------------------------------------------------

def hourly_match_counts_stream(store: TableStore, stream: DataFrame,
                               available_now: bool = True) -> StreamingQuery:
    """Log the game-start hour and queue of each batch's earliest valid document of a match."""
    def log(batch: DataFrame, epoch: int) -> None:
        batch = batch.where((F.col("kind") == "match") & (F.col("status") == 200)).persist()
        docs = documents.chosen_documents(batch).select(
            *documents.ORIGIN, epoch_ms_hour("gameCreation").alias("window_start"), "queueId")
        bodies = documents.landed_bodies(batch).dropDuplicates(documents.ORIGIN)
        store.append("match_windows_log", docs.join(bodies, documents.ORIGIN))
        batch.unpersist()

    return run_to_end(stream, store, "hourly_match_counts", log, available_now=available_now)


def hourly_match_counts(store: TableStore) -> DataFrame:
    """Distinct matches per game-start hour and queue, each where its earliest document puts it."""
    log = store.read("match_windows_log")
    return (log.select(*documents.ORIGIN, "window_start", "queueId").distinct()
            .join(documents.earliest_documents(log, log), documents.ORIGIN, "left_semi")
            .groupBy("window_start", "queueId").agg(F.count(F.lit(1)).alias("matches")))


def response_stream_dedupe(store: TableStore, stream: DataFrame,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Pass each match document downstream once, and keep per-key copy statistics.

    Two queries share the stream: one emits the first document of each key to
    the ``match_documents`` table (skipping keys already there, so a replayed
    micro-batch adds nothing); one keeps, per (key, body digest), the copies
    and the first fetch time in streaming state.
    """
    ok = accepted(stream, "match").select("key", "fetched_at", "body",
                                          body_digest().alias("_digest"))

    def emit(batch: DataFrame, epoch: int) -> None:
        first = batch.dropDuplicates(["key"])
        if store.has("match_documents"):
            first = first.join(store.read("match_documents").select("key"), "key", "left_anti")
        store.append("match_documents", first.drop("_digest"))

    once = ok.dropDuplicates(["key"])
    q1 = run_to_end(once, store, "match_documents", emit, available_now=available_now)
    stats = ok.groupBy("key", "_digest").agg(F.min("fetched_at").alias("first_fetched_at"),
                                             F.count(F.lit(1)).alias("copies"))
    q2 = run_to_end(stats, store, "response_copies", changelog(store, "response_copies_log"),
                    "update", available_now)
    return [q1, q2]


def response_copies(store: TableStore) -> DataFrame:
    """Per key: first fetch, copies (repeats included) and distinct non-null bodies."""
    per = latest(store, "response_copies_log", ["key", "_digest"])
    return per.groupBy("key").agg(F.min("first_fetched_at").alias("first_fetched_at"),
                                  F.sum("copies").alias("copies"),
                                  F.count("_digest").alias("distinct_bodies"))


THROTTLE_WINDOW = "10 minutes"


def throttle_windows_stream(store: TableStore, stream: DataFrame,
                            available_now: bool = True) -> StreamingQuery:
    """Running counts per 10-minute UTC window and kind: responses, throttled, failed."""
    agg = stream.groupBy(F.window("fetched_at", THROTTLE_WINDOW).alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if((F.col("status") != 200) & (F.col("status") != 429)).alias("failed"))
    rows = agg.select(F.col("w.start").alias("window_start"), "kind", "responses",
                      "throttled", "failed")
    return run_to_end(rows, store, "throttle_windows", changelog(store, "throttle_windows_log"),
                      "update", available_now)


def throttle_windows(store: TableStore) -> DataFrame:
    per = latest(store, "throttle_windows_log", ["window_start", "kind"])
    return per.withColumn("throttle_share", F.col("throttled") / F.col("responses"))
