"""Landed API responses: triage, and the ladder, profile and match-id payloads.

Responses land as rows ``(kind, key, status, body, fetched_at)``.  Bodies are
parsed with explicit schemas; rows are flattened before any shuffle, and exact
repeats are removed on the flattened (narrow) rows or on a digest of the
body, so large bodies never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.schemas import LADDER_BODY, LADDER_ENTRY_FIELDS, PROFILE_FIELDS

OK = 200
RATE_LIMITED = 429
LONG_MAX = 9_223_372_036_854_775_807


def accepted(responses: DataFrame, kind: str) -> DataFrame:
    """Responses of ``kind`` with status 200, spread over the cluster for parsing."""
    return spread(responses.where((F.col("kind") == kind) & (F.col("status") == OK)))


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least as many partitions as the cluster has cores.

    Landed responses often arrive as a few large files; parsing their bodies
    is the expensive step, so a scan with fewer partitions than cores is
    spread round-robin first.  A scan that already has enough partitions (any
    large landing) is left alone, so nothing is shuffled at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def body_digest(body: str | Column = "body") -> Column:
    """A SHA-256 digest of the body, to find exact repeats without moving bodies."""
    return F.sha2(F.col(body) if isinstance(body, str) else body, 256)


# Field of the value that is read after a body to see whether the body ended there.
END = "_end"


def one_value(body: str | Column, schema: T.StructType | T.MapType) -> Column:
    """The body's JSON object, or NULL unless the body is that object and nothing else.

    The JSON reader stops after the first value, whatever follows.  So the body
    is read as the first of two array elements; the second holds a checksum of
    the body.  Only if exactly the two come back did nothing else follow, not
    even a bracket that closes the array early.
    """
    body = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(body).cast("string")
    text = F.concat(F.lit("["), body, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(END, T.StringType())])
    read = F.struct(F.from_json(text, T.ArrayType(schema)).alias("values"), mark.alias("mark"))
    whole = F.filter(F.array(read), lambda r: (F.size(r["values"]) == 2) & (r["values"][1][END] == r["mark"]))
    return F.get(F.get(whole, F.lit(0))["values"], F.lit(0))


def response_triage(responses: DataFrame) -> DataFrame:
    """One row per (kind, key): accepted, retry or failed, with attempt counts and times.

    'accepted' if any attempt returned 200, else 'retry' if any was rate
    limited (429), else 'failed'.  Bodies are not inspected.
    """
    agg = responses.groupBy("kind", "key").agg(
        F.max((F.col("status") == OK).cast("int")).alias("_ok"),
        F.max((F.col("status") == RATE_LIMITED).cast("int")).alias("_limited"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "status")).alias("last_status"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    outcome = (F.when(F.col("_ok") == 1, F.lit("accepted"))
               .when(F.col("_limited") == 1, F.lit("retry"))
               .otherwise(F.lit("failed")))
    return agg.select("kind", "key", outcome.alias("outcome"), "attempts", "last_status",
                      "first_fetched_at", "last_fetched_at")


def retry_keys(responses: DataFrame) -> DataFrame:
    """Keys to request again: rate limited and never accepted."""
    return response_triage(responses).where(F.col("outcome") == "retry").select("kind", "key")


def ladder_entries(responses: DataFrame) -> DataFrame:
    """One row per entry of each accepted ladder response, with its 1-based position."""
    docs = accepted(responses, "ladder").select(
        "key", "fetched_at", body_digest().alias("_digest"),
        one_value("body", LADDER_BODY).alias("doc"))
    rows = docs.select(
        "key", "fetched_at", "_digest", F.col("doc.leagueId").alias("leagueId"),
        F.posexplode("doc.entries").alias("_pos", "e"))
    cols = [n for n, _ in LADDER_ENTRY_FIELDS]
    flat = rows.select("key", "_digest", "leagueId", "fetched_at",
                       (F.col("_pos") + 1).cast("int").alias("position"),
                       *[F.col(f"e.{c}").alias(c) for c in cols])
    return (flat.dropDuplicates(["key", "fetched_at", "_digest", "position"])
            .select("leagueId", "fetched_at", "position", *cols))


_PROFILE_KEYS = [n for n, _ in PROFILE_FIELDS]


def parsed_profiles(responses: DataFrame) -> DataFrame:
    """Accepted profile responses with the known fields typed and the rest kept as text."""
    m = one_value("body", T.MapType(T.StringType(), T.StringType()))
    docs = accepted(responses, "profile").select("key", "fetched_at", m.alias("m"))
    known = F.array(*[F.lit(k) for k in _PROFILE_KEYS])
    fields = [F.col("m")[n].try_cast(t).alias(n) for n, t in PROFILE_FIELDS]
    extra = F.map_filter("m", lambda k, v: ~F.array_contains(known, k))
    return (docs.where(F.col("m").isNotNull() & F.col("m")["puuid"].isNotNull())
            .select(*fields, "key", "fetched_at", extra.alias("extra")))


def player_profiles(responses: DataFrame) -> DataFrame:
    """One current profile per puuid, from accepted responses."""
    return newest_profiles(parsed_profiles(responses))


def newest_profiles(p: DataFrame) -> DataFrame:
    """Of parsed profiles, the latest fetched of each puuid (ties: higher revisionDate, lower key)."""
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"),
        F.coalesce(-F.col("revisionDate"), F.lit(LONG_MAX)).alias("r"),
        F.col("key").alias("k"))
    cols = [c for c in p.columns if c != "puuid"]
    best = p.groupBy("puuid").agg(F.min_by(F.struct(*cols), order).alias("b"))
    return best.select("puuid", *[F.col(f"b.{c}").alias(c) for c in cols])


_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ELEMENT = rf"(?:{_JSON_TEXT}|null)"
_TEXT_ARRAY = rf"^\s*\[\s*(?:{_ELEMENT}\s*(?:,\s*{_ELEMENT}\s*)*+)?\]\s*$"


def match_id_lists(responses: DataFrame) -> DataFrame:
    """One row per listed match id of each accepted id-list response (0-based position).

    Bodies that are not a JSON array of strings, and only that, give no rows.
    A null among the strings is kept as a NULL id.
    """
    ids = F.when(F.col("body").rlike(_TEXT_ARRAY), F.from_json("body", T.ArrayType(T.StringType())))
    docs = accepted(responses, "match_ids").select(
        F.col("key").alias("puuid"), "fetched_at", ids.alias("ids"))
    rows = docs.select("puuid", "fetched_at", F.posexplode("ids").alias("position", "matchId"))
    return rows.select("puuid", "fetched_at", F.col("position").cast("int").alias("position"),
                       "matchId").distinct()
