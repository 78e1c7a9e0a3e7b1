"""Collection planning: which listed match ids to fetch, and which are already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.sources.responses import match_id_lists

# Statuses after which a match document is not requested again.
SETTLED_STATUSES = [200, 404]


def _listed(responses: DataFrame) -> DataFrame:
    """Per listed match id: distinct listing players and the first listing time."""
    ids = match_id_lists(responses).where(
        F.col("matchId").isNotNull() & (F.col("matchId") != ""))
    return ids.groupBy("matchId").agg(
        F.count_distinct("puuid").alias("listed_by"),
        F.min("fetched_at").alias("first_listed_at"))


def match_fetch_plan(responses: DataFrame, match_result: DataFrame) -> DataFrame:
    """Distinct listed ids that are neither stored nor already fetched, with request paths.

    Listings are reduced to one row per id before the two anti joins, so the
    joins only see distinct ids.
    """
    listed = _listed(responses)
    stored = match_result.select("matchId")
    fetched = (responses.where((F.col("kind") == "match")
                               & F.col("status").isin(SETTLED_STATUSES))
               .select(F.col("key").alias("matchId")))
    todo = (listed.join(stored, "matchId", "left_anti")
            .join(fetched, "matchId", "left_anti"))
    return todo.select("matchId", "listed_by", "first_listed_at",
                       F.concat(F.lit("/"), F.col("matchId")).alias("path"))


def seen_matches(responses: DataFrame, match_result: DataFrame) -> DataFrame:
    """Listed ids already stored, with the stored creation time and listing count."""
    listed = _listed(responses).select("matchId", "listed_by")
    heads = match_result.select("matchId", "gameCreation").distinct()
    return listed.join(heads, "matchId").select("matchId", "gameCreation", "listed_by")
