"""Spread documents over shards of near equal bytes, keeping equal texts together.

Longest-processing-time scheduling: the largest groups first, each to the
least loaded shard.  Only the few groups large enough to matter alone are
scheduled one by one; all others travel in a fixed number of hash bundles.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged

BUNDLES = 4096


def least_loaded(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each item, largest first to the least loaded shard; ties by item, then shard."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def text_groups(docs: DataFrame, *keep: str) -> DataFrame:
    """Rows with their size and the two hashes that stand for their text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(*keep, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("g1"),
                       F.xxhash64(F.lit(1), text).alias("g2"))


def place_groups(rows: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The schedule: shards of the groups scheduled alone, and of the bundles.

    A group of at least 1/BUNDLES of all bytes is scheduled alone, of which
    there can be at most BUNDLES; the rest are bundled by text hash, so the
    scheduler sees at most 2 * BUNDLES items at any input size.
    """
    groups = staged(rows.groupBy("g1", "g2").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") >= math.ceil(total / BUNDLES)
    large = groups.where(alone).collect()
    bundles = (groups.where(~alone).groupBy(F.pmod("g1", F.lit(BUNDLES)).cast("int").alias("bundle"))
               .agg(F.sum("size").alias("size")).collect())
    placed = least_loaded([(r["size"], ("group", r["g1"], r["g2"])) for r in large]
                          + [(r["size"], ("bundle", r["bundle"], 0)) for r in bundles], shards)
    spark = rows.sparkSession
    return (spark.createDataFrame([(g1, g2, s) for (kind, g1, g2), s in placed.items()
                                   if kind == "group"], "g1 long, g2 long, own_shard int"),
            spark.createDataFrame([(b, s) for (kind, b, _), s in placed.items()
                                   if kind == "bundle"], "bundle int, bundle_shard int"))


def with_schedule(rows: DataFrame, schedule: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``shard`` to rows that carry g1 and g2; both parts hold at most BUNDLES rows."""
    own, bundles = schedule
    return (rows.join(F.broadcast(own), ["g1", "g2"], "left")
            .withColumn("bundle", F.pmod("g1", F.lit(BUNDLES)).cast("int"))
            .join(F.broadcast(bundles), "bundle", "left")
            .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
            .drop("own_shard", "bundle_shard", "bundle"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every input row.

    Size is the text's UTF-8 bytes plus one; NULL counts as the empty text.
    Rows with equal texts share a shard.  Slots number a shard's rows from 0
    without gaps.  Repeated rows get a slot each; no documents give no rows;
    other columns are ignored.
    """
    rows = staged(text_groups(docs, "doc_id"), "shard-sizes")
    parts = math.isqrt(rows.count()) + 1
    put = (with_schedule(rows, place_groups(rows, shards))
           .withColumn("part", F.pmod(F.xxhash64(F.lit(2), "doc_id", "g1"), F.lit(parts))))
    before = (Window.partitionBy("shard").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (put.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "g1", "g2"))
    return (put.withColumn("place", place).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).cast("long").alias("slot")))


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The documents with their ``shard`` (replacing a column of that name); no text is shuffled."""
    schedule = place_groups(text_groups(docs), shards)
    own = [c for c in docs.columns if c != "shard"]
    row = docs.select(F.struct(*own).alias("row"), "text")
    keyed = row.withColumns({"g1": F.xxhash64(F.coalesce("text", F.lit(""))),
                             "g2": F.xxhash64(F.lit(1), F.coalesce("text", F.lit("")))})
    return with_schedule(keyed, schedule).select("row.*", "shard")
