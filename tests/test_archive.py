"""The response archive and the backfill of stored rows."""

import datetime

from pyspark.sql import functions as F

from riftlens.operators import documents
from riftlens.plans import archive, jobs
from riftlens.schemas import API_RESPONSES
from riftlens.sinks.store import TableStore
from riftlens.sources import tables

UTC = datetime.timezone.utc


def contents(df):
    return sorted(map(str, (tuple(r) for r in df.select(*API_RESPONSES.fieldNames()).collect())))


def test_archive_holds_every_response_once(spark, scratch):
    """Late, repeated and odd responses, made up for the test."""
    late = datetime.datetime(2026, 3, 1, 23, 59, 59, 999999, UTC)
    rows = [("", "a", 200, "", late), ("", "a", 200, None, late), ("match", "a", 200, "x", late), ("match", "a ", 200, "x", late),
            ("match", "a", 200, "x", late - datetime.timedelta(microseconds=1)), ("match", "b/=%", 404, "é\n", late),
            ("1", "a", 200, "x" * 100_000, late + datetime.timedelta(microseconds=1))]
    first = spark.createDataFrame(rows[:4] + rows[:2], API_RESPONSES)
    store = TableStore(spark, scratch)
    assert archive.archive_responses(store, first).count() == 4
    both = first.unionByName(spark.createDataFrame(rows, API_RESPONSES))
    assert archive.archive_responses(store, both).count() == 3
    assert archive.archive_responses(store, both).count() == 0
    assert contents(archive.archived_responses(store)) == contents(spark.createDataFrame(rows, API_RESPONSES))
    assert archive.archived_responses(store, "match").count() == 4
    assert archive.archived_responses(store, "").where("kind = '' and day = '2026-03-01'").count() == 2
    got = {(r.kind, str(r.day)): tuple(r)[2:] for r in archive.archive_summary(store, both).collect()}
    assert got == {("", "2026-03-01"): (6, 2, 1, 0), ("match", "2026-03-01"): (6, 4, 3, 6), ("1", "2026-03-02"): (1, 1, 1, 100_000)}


def test_archive_reads_back_all_landed_responses(spark, odd, scratch):
    store, landed = TableStore(spark, scratch), tables.responses(spark, odd)
    archive.archive_responses(store, landed)
    assert contents(archive.archived_responses(store)) == contents(landed.distinct())


def test_backfill_fills_only_gaps(spark, sf001, scratch):
    """Stored rows of landed matches, with some values removed and others changed for the test."""
    landed = tables.responses(spark, sf001)
    facts = documents.participant_facts(documents.chosen_documents(landed)).persist()
    gap, other = F.xxhash64("puuid", "matchId") % 3 == 0, F.xxhash64("puuid", "matchId") % 3 == 1
    known = facts.where("participantId <> 7").withColumns({
        "kda": F.when(~gap, F.when(other, F.lit(0.0)).otherwise(F.col("kda"))),
        "lane": F.when(~gap, F.when(other, F.lit("")).otherwise(F.col("lane"))),
        "perks": F.when(~gap, F.col("perks")), "win": F.when(~gap, F.lit(False))})
    unknown = known.limit(20).withColumns({"matchId": F.upper(F.concat("matchId", F.lit("x"))), "kda": F.lit(None).cast("double")})
    store = TableStore(spark, scratch)
    store.append("match_by_summoners", known.unionByName(unknown).unionByName(known.where("participantId = 3")))
    before = {(r.matchId, r.puuid): r.asDict() for r in jobs.stored(store, "match_by_summoners").collect()}
    source = {(r.matchId, r.puuid): r.asDict() for r in facts.collect()}
    want = {k: {c: source.get(k, {}).get(c) if v is None else v for c, v in row.items()} for k, row in before.items()}
    for _ in range(2):
        rows = jobs.stored_match_backfill(store, landed).collect()
        assert len(rows) == len(want) and {(r.matchId, r.puuid): r.asDict() for r in rows} == want
    assert any(before[k] != want[k] for k in want)
    assert jobs.stored(store, "match_by_summoners").count() == len(want)
