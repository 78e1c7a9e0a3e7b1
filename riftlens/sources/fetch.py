"""Live API calls: enrich a table of request keys with one response each.

Requests run inside Spark tasks through ``mapInPandas``; the caller supplies
the transport, a picklable callable ``transport(path) -> (status, body)``, so
tests use an in-process fake and production code an HTTP client with its
credentials.  A rate-limited answer (429) is retried after a wait, up to a
bounded number of attempts; any other answer is final.  Every key yields
exactly one row, with the last status, body, fetch time and attempt count,
so failures stay visible as rows instead of failing the job.

Spark may run a task again after a failure, repeating its requests, and a
rate limit is shared by all tasks: keep ``partitions`` small, land the result
once (write it) before reading it twice, and deduplicate by key downstream.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.sources.responses import RATE_LIMITED

FETCH_SCHEMA = ("kind string, key string, status int, body string, "
                "fetched_at timestamp, attempts int")

Transport = Callable[[str], tuple[int, str | None]]


def profile_path(key: F.Column) -> F.Column:
    """Request path of a profile: ``/<summonerId>``."""
    return F.concat(F.lit("/"), key)


def match_ids_path(key: F.Column, count: int = 5) -> F.Column:
    """Request path of a player's newest match ids: ``/<puuid>/ids?start=0&count=<n>``."""
    return F.format_string(f"/%s/ids?start=0&count={count}", key)


def match_path(key: F.Column) -> F.Column:
    """Request path of a match document: ``/<matchId>``."""
    return F.concat(F.lit("/"), key)


def _fetcher(transport: Transport, max_attempts: int, wait_s: float,
             sleep: Callable[[float], None]) -> Callable[[Iterator[pd.DataFrame]],
                                                         Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for kind, key, path in zip(pdf["kind"], pdf["key"], pdf["path"]):
                attempts = 0
                while True:
                    attempts += 1
                    status, body = transport(path)
                    if status != RATE_LIMITED or attempts >= max_attempts:
                        break
                    sleep(wait_s)
                out.append((kind, key, int(status), body,
                            pd.Timestamp(datetime.now(timezone.utc)), attempts))
            yield pd.DataFrame(out, columns=["kind", "key", "status", "body", "fetched_at",
                                             "attempts"])
    return run


def fetch_by_key(keys: DataFrame, kind: str, path: F.Column, transport: Transport,
                 partitions: int = 2, max_attempts: int = 5, wait_s: float = 10.0,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One response row per distinct ``key`` of ``keys``, fetched from ``path``, an expression over its columns.

    ``partitions`` caps how many tasks call the API at once.
    """
    requests = (keys.where(F.col("key").isNotNull()).dropDuplicates(["key"])
                .select(F.lit(kind).alias("kind"), "key", path.alias("path"))
                .repartition(partitions, "key"))
    return requests.mapInPandas(_fetcher(transport, max_attempts, wait_s, sleep), FETCH_SCHEMA)
