"""Trie of the conversations that begin with the same turns.

Every distinct sequence of first turns is a node.  Texts are hashed once;
from then on only narrow rows move.  A count-min sketch of all prefixes then
proves most of them to belong to a single conversation: their nodes are known
without any grouping.  Only prefixes that may be shared are grouped exactly.

Sums over a node's subtree need no walk through the trie.  A node is counted
by its smallest conversation; that one's nodes are the last of its path, from
some depth on.  With that depth known, each conversation adds its own part to
every node it passes, and one grouping by node gives children, leaves and
saved words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged
from riftlens.llm.words import word_count

NODE = ["depth", "k1", "k2"]
# Cells of a row of the sketch: eight for each prefix, up to this many (a bit each, in two rows).
CELLS = 1 << 28
BITMAP = 32_768
# A key that holds more than one in so many rows is joined by broadcast; there are at most so many.
COMMON = 1000
# Ids that are joined into one text at a time.
IDS = 4096

OUTPUT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _ordered(turns: DataFrame) -> DataFrame:
    """One narrow row per turn, dealt into chunks by conversation and order of turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("m1"),
        F.xxhash64(F.lit(2), role, text).alias("m2"), word_count(text).alias("words"))
    return staged(rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "m1", "m2")
                  .withColumn("chunk", F.spark_partition_id()), "turns")


def _running(rows: DataFrame, order: list[str | Column],
             folds: dict[str, tuple[Callable, str | Column, Callable]]) -> DataFrame:
    """Add running values over each conversation's turns: name -> (aggregate, column, how two parts combine).

    Each chunk folds its own turns.  Only conversations that lie in several
    chunks need what came before; a chunk has at most two of them, so that
    table is small, however long a conversation is.  ``in_all`` is the number
    of turns of the conversation.
    """
    own = Window.partitionBy("conv_id", "chunk")
    upto = own.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("of_conv")
    before = whole.orderBy("of_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col("conv_id").alias("of_conv"), F.col("chunk").alias("of_chunk")).agg(
        F.count("*").alias("turns"), *[fold(value).alias(name) for name, (fold, value, _) in folds.items()])
    spread = (totals.select("of_conv", "of_chunk", F.count("*").over(whole).alias("chunks"),
                            F.sum("turns").over(whole).alias("turns"),
                            *[fold(name).over(before).alias(f"{name}_before") for name, (fold, _, _) in folds.items()])
              .where("chunks > 1"))
    rows = rows.select("*", F.count("*").over(own).alias("in_chunk"),
                       *[fold(value).over(upto).alias(name) for name, (fold, value, _) in folds.items()])
    kept = [c for c in rows.columns if c not in folds and c != "in_chunk"]
    return (rows.join(F.broadcast(spread), (F.col("conv_id") == F.col("of_conv")) & (F.col("chunk") == F.col("of_chunk")),
                      "left")
            .select(*kept, F.coalesce("turns", "in_chunk").alias("in_all"),
                    *[combine(F.col(name), F.coalesce(f"{name}_before", F.lit(0))).alias(name)
                      for name, (_, _, combine) in folds.items()]))


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its node, the words up to it, and whether it is the whole conversation."""
    def add(a: Column, b: Column) -> Column:
        return a + b

    placed = _running(_ordered(turns), [F.col("turn").asc_nulls_first(), "m1", "m2"], {"depth": (F.sum, F.lit(1), add)}).drop("in_all")
    marked = placed.withColumns({k: F.xxhash64("depth", m) for k, m in (("h1", "m1"), ("h2", "m2"))})
    rows = _running(marked, ["depth"], {
        "k1": (F.bit_xor, "h1", Column.bitwiseXOR), "k2": (F.bit_xor, "h2", Column.bitwiseXOR),
        "words_upto": (F.sum, "words", add)})
    return staged(rows.select("conv_id", "chunk", "depth", "k1", "k2", "words", "words_upto",
                              (F.col("depth") == F.col("in_all")).alias("ends")), "prefixes")


def _cells(size: int) -> list[Column]:
    return [F.pmod(F.col(k), F.lit(size)).alias(f"cell_{k}") for k in ("k1", "k2")]


def crowded_cells(rows: DataFrame, size: int) -> list[np.ndarray]:
    """The count-min sketch, of which only this matters: cells, one bit each, that count more than one prefix."""
    cells = (rows.select(F.posexplode(F.array(*_cells(size))).alias("line", "cell"))
             .groupBy("line", "cell").count().where("count > 1"))
    bits = (cells.groupBy("line", F.floor(F.col("cell") / BITMAP).cast("long").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP).alias("bits")).collect())
    lines = [np.zeros(-(-size // BITMAP) * BITMAP // 8, np.uint8) for _ in range(2)]
    for r in bits:
        lines[r["line"]][r["part"] * BITMAP // 8:(r["part"] + 1) * BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    return lines


def _screened(rows: DataFrame, most: int) -> DataFrame:
    """Add ``single``: the sketch proves that no other conversation has this prefix."""
    size = min(most, 8 * rows.count() + 1)
    lines = rows.sparkSession.sparkContext.broadcast(crowded_cells(rows, size))

    @F.pandas_udf("boolean")
    def single(a: pd.Series, b: pd.Series) -> pd.Series:
        crowded = [line[c.to_numpy() >> 3] >> (c.to_numpy() & 7) & 1 for line, c in zip(lines.value, (a, b))]
        return pd.Series((crowded[0] & crowded[1]) == 0)

    return rows.withColumn("single", single(*_cells(size)))


def _attached(rows: DataFrame, table: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the one row of ``table`` for their keys; its column ``held`` counts the rows of a key.

    Keys that hold many rows are few; they are broadcast, so no task gets
    all rows of such a key.
    """
    common = F.col("held") * COMMON > total
    few, rest = table.where(common).drop("held"), table.where(~common).drop("held")
    return (rows.join(F.broadcast(few), keys)
            .unionByName(rows.join(F.broadcast(few.select(*keys)), keys, "left_anti").join(rest, keys)))


def _digests(rows: DataFrame) -> DataFrame:
    """ends_sha256 of each node where conversations end: SHA-256 of their ids, ascending, joined by commas.

    Ids are joined in ranges first; the digest then reads one range after
    another and never holds them all.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = rows.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids.alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, hashlib.sha256()
        for frame in frames:
            done = []
            for *key, ids in frame[[*NODE, "ids"]].itertuples(index=False):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    return (parts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
            .mapInPandas(digest, "depth long, k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    conv_id is the smallest conversation that starts with it, depth its number
    of turns, parent_conv_id the conv_id of the sequence without the last
    turn.  n_convs counts the conversations that start with it, n_children the
    different next turns, n_leaves the sequences in its subtree that nothing
    continues.  saved_tokens are the words that storing shared turns once
    saves in its subtree.  ends_sha256 digests the ids of the conversations
    that end there.

    Turns are ordered by ``turn``, NULL first; equal ones by a hash of their
    content.  NULL roles and texts are empty; repeated rows are turns of their
    own; turns without conv_id are ignored.  ``conversations`` (conv_id) adds
    conversations that may have no turns.  Without any conversation there are
    no rows.  ``cells`` bounds the sketch; a smaller one leaves more to group
    and changes no result.
    """
    every = prefixes(turns)
    rows = staged(_screened(every, cells), "screened-prefixes")
    root = {"depth": F.lit(0).cast("long"), "k1": F.lit(0).cast("long"), "k2": F.lit(0).cast("long"),
            "words": F.lit(0).cast("long"), "words_upto": F.lit(0).cast("long")}
    starts = rows.where("depth = 1").select("conv_id", *[v.alias(k) for k, v in root.items()], F.lit(False).alias("ends"))
    if conversations is not None:
        without = (conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
                   .join(starts.select("conv_id"), "conv_id", "left_anti"))
        starts = starts.unionByName(without.select(
            "conv_id", *[v.alias(k) for k, v in root.items()], F.lit(True).alias("ends")))
    shared = staged(rows.where("not single").select(*starts.columns).unionByName(starts), "shared-prefixes")
    total = shared.count()

    nodes = shared.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("held"),
                                      (~F.bool_and("ends")).alias("continued"))
    seen = staged(_attached(shared, nodes, NODE, total), "seen-prefixes")
    # Where the nodes counted by each conversation begin, below whose node, and the words before.
    other = F.when(F.col("first") < F.col("conv_id"), F.struct("depth", "first", "words_upto"))
    paths = seen.groupBy("conv_id").agg(
        F.max(other).alias("other"), F.count("*").alias("held"),
        F.bool_or(F.col("ends") & (F.col("continued") | (F.col("first") < F.col("conv_id")))).alias("within")).select(
        "conv_id", "held", F.coalesce(F.col("other.depth") + 1, F.lit(0)).alias("own_from"),
        F.col("other.first").alias("below"), F.coalesce("other.words_upto", F.lit(0)).alias("words_before"),
        (~F.col("within")).alias("leaf"))
    paths = staged(paths, "conversation-paths")

    parent = F.when(F.col("depth") > F.col("own_from"), F.col("conv_id")).otherwise(F.col("below"))
    onward = F.when(F.col("own_from") > F.col("depth"),
                    F.col("words_before") - F.col("words_upto") + F.col("words")).otherwise(0)
    grouped = (_attached(shared, paths, ["conv_id"], total).groupBy(*NODE).agg(
        F.min_by(parent, "conv_id").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("own_from") <= F.col("depth") + 1) & ~F.col("ends")).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(onward).alias("saved_tokens"))
        .join(_digests(shared.where("ends")), NODE, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

    # A tail needs its conversation's path only where it begins.
    previous = F.lag("single").over(Window.partitionBy("conv_id", "chunk").orderBy("depth"))
    tails = staged(rows.withColumn("goes_on", F.coalesce(previous, F.lit(False))).where("single"), "tails")
    alone = {"n_convs": F.lit(1), "n_children": (~F.col("ends")).cast("int"), "n_leaves": F.lit(1),
             "saved_tokens": F.lit(0),
             "ends_sha256": F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(""), 256)}
    inner = tails.where("goes_on").withColumn("parent_conv_id", F.col("conv_id"))
    heads = tails.where("not goes_on").join(paths.select("conv_id", "own_from", "below"), "conv_id").withColumn(
        "parent_conv_id", parent)
    long = [F.col(c).cast("long").alias(c) for c in OUTPUT[:-1]]
    return (grouped.select(*long, "ends_sha256")
            .unionByName(inner.withColumns(alone).select(*long, "ends_sha256"))
            .unionByName(heads.withColumns(alone).select(*long, "ends_sha256")))
