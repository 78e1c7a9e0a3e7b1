"""Streamed match documents: a log of candidates that is resolved when it is read.

A match may land several times, in any batches and any order; its earliest
document counts.  So a stream stores the rows of every batch's earliest
document of a match, with where they came from, and readers take those of the
earliest overall.  The result depends on what has landed, not on how it was
split.  A batch that is written twice adds equal rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riftlens.operators import documents
from riftlens.schemas import MATCH_BY_SUMMONERS, MATCH_RESULT
from riftlens.sinks import merge
from riftlens.sinks.store import TableStore

ROWS, HEADERS = "streamed_participants", "streamed_headers"
# Stored table -> its log, its columns and its key.
LOGS = {"match_by_summoners": (ROWS, MATCH_BY_SUMMONERS.fieldNames(), merge.PARTICIPANT_KEYS),
        "match_result": (HEADERS, MATCH_RESULT.fieldNames(), merge.HEADER_KEYS)}


def candidates(batch: DataFrame, checked: DataFrame | None = None) -> dict[str, DataFrame]:
    """Log entries of a batch of responses: participant rows, then headers with their bodies."""
    docs = documents.chosen_documents(batch, checked).checkpoint()
    bodies = documents.landed_bodies(batch).dropDuplicates(documents.ORIGIN)
    return {ROWS: documents.participant_facts(docs, ("fetched_at", "_digest")),
            HEADERS: docs.select(*MATCH_RESULT.fieldNames(), "fetched_at", "_digest").join(bodies, documents.ORIGIN)}


def resolved(store: TableStore, name: str) -> DataFrame | None:
    """Rows of the stored table ``name`` that the log stands for; None without a log."""
    if name not in LOGS or not store.has(HEADERS):
        return None
    log, columns, keys = LOGS[name]
    headers = store.read(HEADERS)
    winners = documents.earliest_documents(headers, headers)
    return (store.read(log).join(winners, documents.ORIGIN, "left_semi").dropDuplicates(keys).select(*columns))
