"""The recurring jobs: daily roster refresh, hourly ingest, exports and ranking, compaction.

A job works on a :class:`TableStore` that holds the stored tables
(``summoners``, ``summoners_puuid``, ``match_result``, ``match_by_summoners``)
and the published snapshots.  Writes are ordered so that a job stopped at any
point and run again leaves the same tables: participant rows are stored
before their headers, and every insert skips keys already present.

The ``run_*`` functions take the folder of the stored tables, open a fresh
store in a run folder under the cluster's shared folder, attach the tables
there without copying them, and run the job.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.functions.columns import POSITIONS
from riftlens.operators import documents, events, ranking, roster
from riftlens.schemas import (MATCH_BY_SUMMONERS, MATCH_RESULT, SUMMONERS, SUMMONERS_PUUID_KEPT,
                              TABLE_SCHEMAS)
from riftlens.session import run_folder
from riftlens.sinks import exports, match_log, merge
from riftlens.sinks.store import TableStore
from riftlens.sources import responses as resp
from riftlens.sources import tables

STORED_TABLES = ["summoners", "summoners_puuid", "match_result", "match_by_summoners"]


def open_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A new store in a fresh run folder, with the stored tables of ``folder`` attached."""
    store = TableStore(spark, run_folder(spark, label))
    store.attach_all({name: tables.table_path(folder, name) for name in STORED_TABLES})
    return store


# Profiles are read with their kept extra keys, so an upsert never drops them.
STORED_SCHEMAS = {**TABLE_SCHEMAS, "summoners_puuid": SUMMONERS_PUUID_KEPT}


def stored(store: TableStore, name: str) -> DataFrame:
    """A stored table, with the matches that streams have added to it."""
    rows = written(store, name)
    streamed = match_log.resolved(store, name)
    if streamed is not None:
        rows = rows.drop(merge.SLICE).unionByName(merge.new_rows(rows, streamed, match_log.LOGS[name][2]))
    return rows.drop(merge.SLICE)


def written(store: TableStore, name: str) -> DataFrame:
    """What jobs have written of a table, with the column that splits it if it is split."""
    return store.read(name, STORED_SCHEMAS.get(name))


def _insert(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Append the rows of a match table whose key is not stored yet; returns them."""
    _, columns, keys = match_log.LOGS[name]
    target = written(store, name)
    added = merge.new_rows(target, batch, keys)
    streamed = match_log.resolved(store, name)
    if streamed is not None:
        added = merge.new_rows(streamed, added, keys)
    split = merge.SLICE in target.columns
    added = added.select(*columns, *[merge.match_slice()] * split)
    return store.append(name, added, STORED_SCHEMAS[name], [merge.SLICE] if split else None).select(*columns)


def _now() -> datetime:
    return datetime.now(timezone.utc)


# Daily roster refresh ---------------------------------------------------------------

def append_ladder(store: TableStore, responses: DataFrame) -> DataFrame:
    """Append new ladder entries to ``summoners``; returns the rows added."""
    batch = merge.ladder_batch(resp.ladder_entries(responses))
    added = merge.new_rows(stored(store, "summoners"), batch, merge.SUMMONER_KEYS)
    return store.append("summoners", added.select(*SUMMONERS.fieldNames()), SUMMONERS)


def upsert_profiles(store: TableStore, responses: DataFrame) -> DataFrame:
    """Write the upserted profile table as a new version; returns it."""
    batch = merge.profile_batch(resp.player_profiles(responses))
    merged = merge.upsert_profiles(stored(store, "summoners_puuid"), batch)
    return store.replace("summoners_puuid", merged)


def daily_roster_refresh(store: TableStore, responses: DataFrame,
                         roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Fold landed ladder and profile responses in, then publish snapshot and directory.

    Only responses with status 200 and a parsable body are used.  Returns the
    published player directory.
    """
    append_ladder(store, responses)
    return publish_roster(store, responses, roster_size)


def publish_roster(store: TableStore, responses: DataFrame, roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Merge landed profiles and publish them with the ladder snapshot and the directory; returns the latter."""
    batch = merge.profile_batch(resp.player_profiles(responses))
    merged = merge.upsert_profiles(stored(store, "summoners_puuid"), batch).persist()
    # The profiles and both published snapshots become visible in one commit.
    written = store.replace_all({
        "summoners_puuid": merged,
        "ladder_snapshot": roster.ladder_snapshot(stored(store, "summoners"), roster_size),
        "player_directory": roster.player_directory(merged, roster_size)})
    merged.unpersist()
    return written["player_directory"]


# Hourly match ingest ----------------------------------------------------------------

def insert_participants(store: TableStore, docs: DataFrame) -> DataFrame:
    """Append participant rows of (matchId, puuid) pairs not yet stored; returns them."""
    return _insert(store, "match_by_summoners", documents.participant_facts(docs))


def insert_match_headers(store: TableStore, docs: DataFrame) -> DataFrame:
    """Append header rows of match ids not yet stored; returns them."""
    return _insert(store, "match_result", documents.match_header(docs))


def quarantine_documents(store: TableStore, responses: DataFrame,
                         checked: DataFrame | None = None) -> DataFrame:
    """Append invalid documents, whole and with the reason, to the quarantine table."""
    bad = documents.quarantine(responses, checked)
    if store.has("quarantine"):
        known = store.read("quarantine").select(
            F.col("key").alias("k"), F.col("fetched_at").alias("t"), resp.body_digest().alias("d"))
        bad = bad.join(known, F.col("key").eqNullSafe(F.col("k")) & F.col("fetched_at").eqNullSafe(F.col("t"))
                       & resp.body_digest().eqNullSafe(F.col("d")), "left_anti")
    return store.append("quarantine", bad)


def hourly_match_ingest(store: TableStore, responses: DataFrame, strict: bool = False) -> DataFrame:
    """Store each new valid match once: participant rows first, then the header.

    Invalid documents go to the quarantine table; with ``strict`` they stop the
    job instead, before anything is stored.  Returns the header rows added by
    this run.
    """
    checked = documents.checked_documents(responses)
    if strict:
        bad = checked.where(F.col("reason").isNotNull()).select("key", "reason").first()
        if bad:
            raise ValueError(f"invalid match document {bad['key']}: {bad['reason']}")
    quarantine_documents(store, responses, checked)
    # Both inserts read the chosen documents: materialize the choice once.
    docs = documents.chosen_documents(responses, checked).checkpoint()
    insert_participants(store, docs)
    return insert_match_headers(store, docs)


# Hourly exports and ranking ---------------------------------------------------------

def hourly_match_exports(store: TableStore, roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Write the five cohort exports as new versions, committed together.

    Returns one row per export with the number of rows written.
    """
    cohort = roster.cohort(stored(store, "match_by_summoners"),
                           stored(store, "summoners_puuid"), roster_size).persist()
    written = store.replace_all(
        {"all_match_data": cohort,
         "top_player_table": events.top_player_table(cohort),
         "sp_table_by_puuid": events.event_totals_by_player(cohort),
         "sp_table_by_championId": events.event_totals_by_champion(cohort),
         "summoners_match": exports.per_player_layout(cohort)},
        partition_by={"summoners_match": ["puuid"]})
    counts = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("export"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    cohort.unpersist()
    return counts


def hourly_champion_ranking(store: TableStore, run_ts: datetime | None = None,
                            roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Publish the ban table, the ranking, best_<POSITION> snapshots and the refresh time.

    Ban and pick rates come from the same cohort of this run; all snapshots
    are committed together, so readers never mix two runs.
    """
    cohort = roster.cohort(stored(store, "match_by_summoners"), stored(store, "summoners_puuid"),
                           roster_size, ranking.RANKING_COLUMNS).persist()
    best = ranking.best_champions(cohort).persist()
    snapshots = {"champion_ban_table": ranking.ban_rate(cohort), "best_champions": best,
                 **ranking.position_snapshots(best),
                 "last_updated": exports.refresh_time(store.spark, run_ts or _now())}
    written = store.replace_all(snapshots)
    best.unpersist()
    cohort.unpersist()
    return written["best_champions"]


def json_snapshots(store: TableStore, position: int | None = None,
                   roster_size: int = roster.ROSTER_SIZE) -> DataFrame:
    """Publish every serving table as JSON and return what readers get, field by field.

    ``position`` publishes the ranking of one position only, 1 (TOP) to 5
    (UTILITY).  All snapshots are committed together, empty ones included.
    Returns snapshot, record (the row's key as text), field, text and number;
    truth values read as 1 and 0.
    """
    cohort = roster.cohort(stored(store, "match_by_summoners"), stored(store, "summoners_puuid"),
                           roster_size).persist()
    best = ranking.best_champions(cohort).persist()
    ranked = ranking.position_snapshots(best)
    if position is not None:
        name = f"best_{POSITIONS[position - 1]}"
        ranked = {name: ranked[name]}
    published = {"ranking_table": (roster.ladder_snapshot(stored(store, "summoners"), roster_size), ["summonerId"]),
                 "champion_table": (ranking.champion_table(cohort), ["matchId", "puuid"]),
                 "champion_ban_table": (ranking.ban_rate(cohort), ["bansChampionId"]),
                 **{name: (df, ["rank"]) for name, df in ranked.items()}}
    written = store.replace_all({name: exports.to_json_rows(df) for name, (df, _) in published.items()})
    best.unpersist()
    cohort.unpersist()
    return reduce(DataFrame.unionByName, (
        exports.fields(exports.from_json_rows(written[name], df.schema), keys)
        .select(F.lit(name).alias("snapshot"), "*") for name, (df, keys) in published.items()))


# Maintenance ------------------------------------------------------------------------

def stored_match_compaction(store: TableStore) -> DataFrame:
    """Rewrite both match tables without repeated rows, each as one new version split into slices.

    Rows sharing a key are identical copies, so a distinct keeps one of each.
    Readers keep seeing the previous version until the new one is committed.
    From then on an insert reads only the slices its matches belong to.
    """
    names = ["match_by_summoners", "match_result"]
    written = store.replace_all(
        {name: _in_slices(stored(store, name).distinct()) for name in names},
        partition_by={name: [merge.SLICE] for name in names})
    return written["match_result"].select(*MATCH_RESULT.fieldNames())


def _in_slices(rows: DataFrame) -> DataFrame:
    return rows.withColumn(merge.SLICE, merge.match_slice()).repartition(
        merge.SLICE, F.pmod(F.xxhash64("matchId"), F.lit(8)))


def stored_match_backfill(store: TableStore, responses: DataFrame) -> DataFrame:
    """Fill NULLs of stored participant rows from landed documents; returns the new participant table.

    Stored values never change, and no row is added or removed.  The table is
    replaced as a whole, without repeated rows and split into slices as after a
    compaction; readers keep the old version until the new one is committed.
    """
    facts = documents.participant_facts(documents.chosen_documents(responses)).dropDuplicates(merge.PARTICIPANT_KEYS)
    filled = merge.fill_gaps(stored(store, "match_by_summoners").distinct(), facts, merge.PARTICIPANT_KEYS)
    return store.replace("match_by_summoners", _in_slices(filled), [merge.SLICE]).select(*MATCH_BY_SUMMONERS.fieldNames())


# Runners over a folder of stored tables --------------------------------------------

def run_daily_roster_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "daily_roster_refresh")
    return daily_roster_refresh(store, tables.responses(spark, folder))


def run_append_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """The ladder history after appending the landed ladder entries."""
    store = open_store(spark, folder, "append_ladder")
    append_ladder(store, tables.responses(spark, folder))
    return stored(store, "summoners").distinct()


def run_upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table after merging the landed profile responses."""
    store = open_store(spark, folder, "upsert_profiles")
    merged = upsert_profiles(store, tables.responses(spark, folder))
    return merged.select(*merge.PROFILE_COLUMNS)


def run_insert_match_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The header table after inserting the headers of valid landed documents."""
    store = open_store(spark, folder, "insert_match_headers")
    docs = documents.chosen_documents(tables.responses(spark, folder)).checkpoint()
    insert_participants(store, docs)
    insert_match_headers(store, docs)
    return stored(store, "match_result").distinct()


def run_insert_participants(spark: SparkSession, folder: str) -> DataFrame:
    """The participant table after inserting rows of valid landed queue-420 documents."""
    store = open_store(spark, folder, "insert_participants")
    insert_participants(store, documents.chosen_documents(tables.responses(spark, folder)))
    return stored(store, "match_by_summoners").distinct()


def run_hourly_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "hourly_match_ingest")
    return hourly_match_ingest(store, tables.responses(spark, folder))


def run_quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined match documents after all landed responses are checked."""
    store = open_store(spark, folder, "quarantine_table")
    return quarantine_documents(store, tables.responses(spark, folder))


def run_hourly_match_exports(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_match_exports(open_store(spark, folder, "hourly_match_exports"))


def run_hourly_champion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_champion_ranking(open_store(spark, folder, "hourly_champion_ranking"))


def run_json_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return json_snapshots(open_store(spark, folder, "json_snapshots"))


def run_export_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-player export and summarize it as read back, one row per folder."""
    store = open_store(spark, folder, "export_per_player")
    cohort = roster.cohort(stored(store, "match_by_summoners"), stored(store, "summoners_puuid"))
    return exports.per_player_summary(exports.export_per_player(store, cohort))


def run_all_match_data(spark: SparkSession, folder: str) -> DataFrame:
    """Write the all-columns cohort export and return it as read back."""
    store = open_store(spark, folder, "all_match_data")
    cohort = roster.cohort(stored(store, "match_by_summoners"), stored(store, "summoners_puuid"))
    return store.replace("all_match_data", cohort, schema=MATCH_BY_SUMMONERS)


def run_ladder_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ladder snapshot and return it as read back."""
    store = open_store(spark, folder, "ladder_snapshot")
    return store.replace("ladder_snapshot", roster.ladder_snapshot(stored(store, "summoners")))


def run_player_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the player directory and return it as read back."""
    store = open_store(spark, folder, "player_directory")
    return store.replace("player_directory",
                         roster.player_directory(stored(store, "summoners_puuid")))


def run_stored_match_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return stored_match_compaction(open_store(spark, folder, "stored_match_compaction"))


def run_stored_match_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The participant table after its gaps are filled from the landed documents."""
    return stored_match_backfill(open_store(spark, folder, "stored_match_backfill"), tables.responses(spark, folder))
