"""Match documents: validation, the header row, and the ten participant rows.

A document is parsed level by level into open ``map<string,string>`` objects,
so a key that is absent is told apart from a key holding JSON null, and every
nested object (challenges, perks) stays available as JSON text.  All of it is
per-document work with no shuffle; only the choice of one document per match
id aggregates, and it does so on narrow columns (id, fetch time, body digest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.schemas import HEADER_FIELDS, PARTICIPANT_FIELDS, TEAM_FIELDS
from riftlens.session import shared_root
from riftlens.sources.responses import accepted, body_digest, one_value

OBJ = T.MapType(T.StringType(), T.StringType())
TEAMS = T.ArrayType(T.StructType([
    T.StructField("bans", T.ArrayType(T.StructType([
        T.StructField("championId", T.LongType()), T.StructField("pickTurn", T.LongType())]))),
    T.StructField("objectives", T.StructType([
        T.StructField(o, T.StructType([T.StructField("first", T.BooleanType())]))
        for o in ("baron", "dragon", "inhibitor", "riftHerald")])),
]))

RANKED_SOLO = 420
TEAM_SIZE = 10
BANS_PER_TEAM = 5

# Validation reasons, in the order the checks run.
REASONS = ["unparsable", "key_mismatch", "missing_header_field", "participant_count",
           "missing_challenges", "team_bans"]


def _has(m: str | Column, key: str) -> Column:
    m = F.col(m) if isinstance(m, str) else m
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def _header_value(name: str) -> Column:
    """A header field from info, or from metadata when info lacks the key."""
    return F.when(_has("info", name), F.col("info")[name]).otherwise(F.col("meta")[name])


def parse_documents(responses: DataFrame) -> DataFrame:
    """Accepted match responses, parsed one level at a time, with a body digest.

    Columns: key, fetched_at, body, _digest, doc (top-level object), meta,
    info (objects as text maps), queueId, parts (participant objects), teams.
    """
    docs = accepted(responses, "match").select(
        "key", "fetched_at", "body", body_digest().alias("_digest"),
        one_value("body", OBJ).alias("doc"))
    docs = docs.withColumn("meta", F.from_json(F.col("doc")["metadata"], OBJ)) \
               .withColumn("info", F.from_json(F.col("doc")["info"], OBJ))
    return docs.select(
        "*",
        _header_value("queueId").try_cast("bigint").alias("queueId"),
        F.from_json(F.col("info")["participants"], T.ArrayType(OBJ)).alias("parts"),
        F.from_json(F.col("info")["teams"], TEAMS).alias("teams"))


def _reason() -> Column:
    missing_field = F.lit(False)
    for name, _ in HEADER_FIELDS:
        missing_field = missing_field | ~(_has("info", name) | _has("meta", name))
    ranked = F.col("queueId") == RANKED_SOLO
    bad_count = F.coalesce(F.size("parts") != TEAM_SIZE, F.lit(True))
    # A nested object is kept as its JSON text, so an object value starts with '{'.
    no_challenges = F.exists(
        "parts", lambda p: F.coalesce(~F.startswith(p["challenges"], F.lit("{")), F.lit(True)))
    bad_bans = (F.coalesce(F.size("teams") != 2, F.lit(True))
                | F.exists("teams", lambda t: F.coalesce(F.size(t["bans"]) != BANS_PER_TEAM,
                                                         F.lit(True))))
    return (F.when(F.col("doc").isNull(), F.lit("unparsable"))
            .when(~_has("meta", "matchId") | F.col("meta")["matchId"].isNull()
                  | (F.col("meta")["matchId"] != F.col("key")), F.lit("key_mismatch"))
            .when(missing_field, F.lit("missing_header_field"))
            .when(ranked & bad_count, F.lit("participant_count"))
            .when(ranked & F.coalesce(no_challenges, F.lit(True)), F.lit("missing_challenges"))
            .when(ranked & bad_bans, F.lit("team_bans")))


def document_checks(responses: DataFrame) -> DataFrame:
    """Parsed documents with ``reason`` (NULL when valid); lazy, usable on streams too.

    Filtering on ``reason`` directly would let the optimizer copy the parse
    into the filter once per field it reads; batch callers use
    :func:`checked_documents`, which materializes the checks first.
    """
    return parse_documents(responses).withColumn("reason", _reason())


def checked_documents(responses: DataFrame) -> DataFrame:
    """Every accepted match document parsed and checked once, without its body.

    Columns: key, fetched_at, _digest, reason, matchId, participants (joined
    with ','), the twelve typed header fields, parts and teams.  The result
    is checkpointed to the shared folder, so the parse runs once however many
    steps read it, and lineage stays short.
    """
    shared_root(responses.sparkSession)
    meta_parts = F.from_json(F.col("meta")["participants"], T.ArrayType(T.StringType()))
    header = [_header_value(n).try_cast(t).alias(n) for n, t in HEADER_FIELDS]
    checks = document_checks(responses)
    return checks.select(
        "key", "fetched_at", "_digest", "reason",
        F.col("meta")["matchId"].alias("matchId"),
        F.array_join(meta_parts, ",").alias("participants"), *header, "parts",
        "teams").checkpoint()


def validate_match_documents(responses: DataFrame,
                             checked: DataFrame | None = None) -> DataFrame:
    """One row per invalid accepted match response: key, fetch time and the first failed check.

    ``checked`` may pass the result of :func:`checked_documents` already computed.
    """
    checked = checked_documents(responses) if checked is None else checked
    bad = checked.where(F.col("reason").isNotNull())
    return bad.select("key", "fetched_at", "reason").distinct()


def quarantine(responses: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Invalid documents whole, with the reason, for the quarantine table."""
    checked = checked_documents(responses) if checked is None else checked
    bad = (checked.where(F.col("reason").isNotNull())
           .select(F.col("key").alias("_k"), F.col("fetched_at").alias("_t"),
                   F.col("_digest").alias("_d"), "reason").distinct())
    raw = accepted(responses, "match").select("key", "fetched_at", "body",
                                              body_digest().alias("_digest"))
    # A document without body has no digest, so NULL meets NULL.
    same = (F.col("key").eqNullSafe(F.col("_k")) & F.col("fetched_at").eqNullSafe(F.col("_t"))
            & F.col("_digest").eqNullSafe(F.col("_d")))
    return (raw.join(bad, same).dropDuplicates(["key", "fetched_at", "_digest"])
            .select("key", "fetched_at", "body", "reason"))


# What tells one landed document of a match from another.
ORIGIN = ["matchId", "fetched_at", "_digest"]


def landed_bodies(responses: DataFrame) -> DataFrame:
    """matchId, fetched_at, _digest and body of accepted match responses; a valid document's key is its match id."""
    return accepted(responses, "match").select(
        F.col("key").alias("matchId"), "fetched_at", body_digest().alias("_digest"), "body")


def earliest_documents(docs: DataFrame, bodies: DataFrame) -> DataFrame:
    """matchId, fetched_at and _digest of each match's earliest document, ties by the smallest body.

    Bodies are compared only for the rare matches with several different ones
    at the earliest time.
    """
    narrow = docs.select(*ORIGIN)
    first = narrow.groupBy("matchId").agg(F.min("fetched_at").alias("fetched_at"))
    cands = narrow.join(first, ["matchId", "fetched_at"]).distinct()
    per = cands.groupBy("matchId", "fetched_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_digest").alias("_digest"))
    single = per.where(F.col("_n") == 1).select(*ORIGIN)
    tied = per.where(F.col("_n") > 1).select("matchId", "fetched_at")
    tie_pick = (bodies.select(*ORIGIN, "body").join(tied, ["matchId", "fetched_at"])
                .join(cands, ORIGIN, "left_semi")
                .groupBy("matchId", "fetched_at").agg(F.min_by("_digest", "body").alias("_digest")))
    return single.unionByName(tie_pick)


def chosen_documents(responses: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """One valid document per match id: the earliest fetched, ties by the smallest body.

    The result carries the typed header (``matchId``, ``participants`` and
    the twelve header fields), ``queueId``, the participant objects and the
    teams.
    """
    checked = checked_documents(responses) if checked is None else checked
    slim = checked.where(F.col("reason").isNull()).drop("reason", "key")
    winners = earliest_documents(slim, landed_bodies(responses))
    return (slim.join(winners, ORIGIN, "left_semi")
            .dropDuplicates(["matchId"]))


def match_header(docs: DataFrame) -> DataFrame:
    """Header rows (all queues) in the stored layout, from chosen documents."""
    return docs.select("matchId", "participants", *[n for n, _ in HEADER_FIELDS])


def _participant_value(name: str) -> Column:
    c = F.col("_c")
    p = F.col("_p")
    return F.when(_has(c, name), c[name]).otherwise(p[name])


def participant_facts(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Ten participant rows per chosen queue-420 document, in the stored layout and with the columns ``also``.

    Each column takes the participant's key of that name, or the challenges
    key when present there (even as JSON null).  Ban and objective columns
    come from the team of the slot (slots 0-4: first team, 5-9: second).
    """
    ranked = docs.where(F.col("queueId") == RANKED_SOLO)
    slots = ranked.select("matchId", "teams", *also,
                          F.posexplode("parts").alias("_s", "_p"))
    slots = slots.withColumn("_c", F.from_json(F.col("_p")["challenges"], OBJ))
    team = F.get(F.col("teams"), (F.col("_s") / 5).cast("int"))
    ban = F.get(team["bans"], F.col("_s") % 5)
    obj = team["objectives"]
    cols = [_participant_value(n).try_cast(t).alias(n) for n, t in PARTICIPANT_FIELDS]
    team_cols = {
        "bansChampionId": ban["championId"], "pickTurn": ban["pickTurn"],
        "firstBaron": obj["baron"]["first"], "firstDragon": obj["dragon"]["first"],
        "firstInhibitor": obj["inhibitor"]["first"], "riftHerald": obj["riftHerald"]["first"],
    }
    return slots.select("matchId", *cols, *[team_cols[n].alias(n) for n, _ in TEAM_FIELDS], *also)
