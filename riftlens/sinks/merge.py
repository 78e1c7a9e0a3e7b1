"""Insert-if-absent and partial-upsert merges of a batch into a stored table.

Every function is a pure ``(target, batch) -> DataFrame``: the rows to add, or
the merged table.  Writing them is left to the caller (a store append or a new
version), so a replayed batch is harmless: rows already stored are found by
key and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import instant_to_utc_ntz
from riftlens.schemas import LADDER_ENTRY_FIELDS, SUMMONERS_PUUID


# Column by which stored matches are split, and how many game ids share a value of it.  Game ids
# rise with time, so a value covers some days, and a batch of new matches touches few.
SLICE, SLICE_IDS = "slice", 1_000_000


def match_slice(match_id: str | Column = "matchId") -> Column:
    """The slice a match is stored in, from the number at the end of its id; -1 without one."""
    number = F.regexp_extract(match_id, r"([0-9]{1,15})$", 1).try_cast("bigint")
    return F.coalesce(F.floor(number / SLICE_IDS), F.lit(-1)).cast("int").alias(SLICE)


def new_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not in the target, one per key."""
    return unstored(target, batch.dropDuplicates(keys), keys)


def unstored(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not in the target.

    Only the target's key columns are read; how they meet the batch is left to
    the planner, which ships the smaller side whole when its size allows.  Of
    a table split into slices, only those that the batch's matches belong to
    are read: Spark prunes the others when it knows the batch.
    """
    if SLICE in target.columns:
        # At most one row per slice of the table.
        touched = batch.select(match_slice()).distinct().where(F.col(SLICE) >= -1)
        target = target.join(F.broadcast(touched), SLICE, "left_semi")
    return batch.join(target.select(*keys), keys, "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The merged table: every target row once, plus batch rows with new keys."""
    cols = target.columns
    return target.distinct().unionByName(new_rows(target, batch, keys).select(*cols))


def fill_gaps(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The target with each NULL replaced by the source's value for the same key, if it has one.

    ``source`` has one row per key.  Every target row stays, and so does every value in it.
    """
    values = [c for c in target.columns if c not in keys]
    known = source.select(*keys, F.struct(*values).alias("_source"))
    return target.join(known, keys, "left").select(
        *[c if c in keys else F.coalesce(F.col(c), F.col("_source")[c]).alias(c) for c in target.columns])


def ladder_batch(entries: DataFrame) -> DataFrame:
    """Ladder entries as history rows: the fetch time becomes regDate (UTC wall clock)."""
    cols = [n for n, _ in LADDER_ENTRY_FIELDS]
    return entries.select(*cols, instant_to_utc_ntz("fetched_at").alias("regDate"))


SUMMONER_KEYS = ["summonerId", "regDate"]
HEADER_KEYS = ["matchId"]
PARTICIPANT_KEYS = ["matchId", "puuid"]

# Fields a known player's profile takes from a newer response, even when NULL.
UPDATED_PROFILE_FIELDS = ["name", "profileIconId", "summonerLevel", "revisionDate"]
PROFILE_COLUMNS = [f.name for f in SUMMONERS_PUUID.fields]


def profile_batch(profiles: DataFrame) -> DataFrame:
    """Current parsed profiles as upsert rows: regDate is the response's fetch time."""
    return profiles.select(*[c for c in PROFILE_COLUMNS if c != "regDate"],
                           instant_to_utc_ntz("fetched_at").alias("regDate"), "extra")


def upsert_profiles(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge profile rows: insert new puuids; for known ones overwrite four fields and regDate.

    Known players keep their id and accountId.  Unlisted keys (``extra``) are
    kept: the stored ones stay and new ones from the batch are added.  A
    target without ``extra`` gets an empty map.
    """
    if "extra" not in target.columns:
        target = target.withColumn("extra", F.create_map().cast("map<string,string>"))
    t = target.alias("t")
    b = batch.alias("b")
    joined = t.join(b, F.col("t.puuid") == F.col("b.puuid"), "full_outer")
    in_batch = F.col("b.puuid").isNotNull()
    in_target = F.col("t.puuid").isNotNull()
    out = []
    for c in PROFILE_COLUMNS:
        if c == "puuid":
            out.append(F.coalesce(F.col("t.puuid"), F.col("b.puuid")).alias(c))
        elif c in UPDATED_PROFILE_FIELDS or c == "regDate":
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    kept_extra = F.map_concat(
        F.coalesce(F.col("t.extra"), F.create_map().cast("map<string,string>")),
        F.map_filter(F.coalesce(F.col("b.extra"), F.create_map().cast("map<string,string>")),
                     lambda k, v: ~F.map_contains_key(
                         F.coalesce(F.col("t.extra"),
                                    F.create_map().cast("map<string,string>")), k)))
    out.append(kept_extra.alias("extra"))
    return joined.select(*out)
