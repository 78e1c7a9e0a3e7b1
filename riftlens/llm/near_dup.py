"""Near duplicates by word shingles: one-permutation hashing, banded buckets, star links.

A text is its set of 5-word shingles.  One hash function deals the shingles
into bins and keeps each bin's minimum; empty bins borrow from occupied ones
(optimal densification), so similar sets agree in about as many bins as their
similarity says.  Texts that agree in all bins of a band share a bucket.  In
a bucket every text is compared with a few hubs, the texts with the most bucket
mates overall, so a large group of copies costs a few stars instead of all
pairs.  Texts of a large bucket that the stars leave outside its main group may
still match a text that is no hub, so they are compared, in blocks, with that
whole group and with each other.  Comparisons use the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged
from riftlens.llm.words import gram_hashes, mix, word_hashes
from riftlens.operators.components import connected_components

BANDS, ROWS = 32, 4
# Texts of a bucket that all its texts are compared with.
HUBS = 12
# Texts and bytes of text that one row holds, on average, when whole groups are compared.
BLOCK, BLOCK_BYTES = 64, 4 << 20


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted hashes of a text's distinct ``n``-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


@lru_cache(maxsize=1)
def _donors(bins: int, tries: int = 4096) -> np.ndarray:
    """Row t: the bin that each empty bin asks on its t-th try."""
    return np.random.default_rng(5).integers(0, bins, (tries, bins))


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Minimum hash per bin of a non-empty set, empty bins filled from others."""
    h = mix(shingles)
    at = (h % np.uint64(bins)).astype(np.int64)
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(out, at, h)
    full = np.zeros(bins, bool)
    full[at] = True
    empty = np.flatnonzero(~full)
    for t, ask in enumerate(_donors(bins)):
        if not len(empty):
            break
        found = full[ask[empty]]
        out[empty[found]] = out[ask[empty[found]]] + np.uint64(t + 1)
        empty = empty[~found]
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """One bucket number per band of a set's signature."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        out = mix(out ^ rows[:, r]) + np.uint64(r)
    return out.view(np.int64)


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            s = shingle_set(text)
            # Two sums over the scrambled elements identify the set.
            ids = (int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                   int(mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64)))
            rows.append((len(s), *ids, bands(s) if len(s) else None))
        yield batch[["doc_id", "text_key"]].assign(**dict(zip(
            ("n_shingles", "s1", "s2", "bands"), map(list, zip(*rows)))))


def _similar(threshold: int):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=64)(shingle_set)  # hubs come up again and again
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                x, y = shingle_set(a), known(b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]
    return verify


def shared_buckets(sets: DataFrame) -> DataFrame:
    """(bucket, node, size) of every bucket with two or more texts, from (node, bands)."""
    rows = sets.select("node", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "bucket")


def star_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first; at most about HUBS per text and band.

    A bucket's hubs are its texts with the largest buckets overall, so the
    copies of one original all meet that original, in whichever bucket.  In a
    bucket of up to HUBS texts every text is a hub, and all pairs meet.
    """
    score = shared.groupBy("node").agg(F.sum("size").alias("score"))
    best_first = Window.partitionBy("bucket").orderBy(F.desc("score"), "node")
    hubs = (shared.join(score, "node").withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= HUBS).select("bucket", F.col("node").alias("hub"), "score"))
    # The better connected of two texts stands second: it is compared most often.
    met = shared.select("bucket", "node").join(score, "node").join(hubs.withColumnRenamed("score", "hub_score"), "bucket")
    lead = F.struct("hub_score", "hub") > F.struct("score", "node")
    return (met.where("node <> hub")
            .select(F.when(lead, F.col("node")).otherwise(F.col("hub")).alias("a"),
                    F.when(lead, F.col("hub")).otherwise(F.col("node")).alias("b")).distinct())


def _similar_blocks(threshold: int):
    """Pairs of components that two blocks of texts link."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = set()
            for row in batch.itertuples(index=False):
                sets = [shingle_set(t) for t in row.texts]
                sizes = np.array([len(s) for s in sets])
                every, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
                for text, part in zip(row.asked_texts, row.asked_components):
                    mine = shingle_set(text)
                    at = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
                    both = np.add.reduceat((mine[at] == every).astype(np.int64), starts)
                    near = 100 * both >= threshold * (sizes + len(mine) - both)
                    links.update((part, other) for other in np.unique(row.components[near]) if other != part)
            yield pd.DataFrame(sorted(links), columns=["src", "dst"], dtype="int64")
    return compare


def remaining_links(shared: DataFrame, members: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Links (src, dst) between components that share a large bucket and hold similar texts.

    ``members`` has node and component as the stars left them, ``texts`` node
    and text.  In a bucket, the texts outside its largest component are
    compared with that whole component and with each other.
    """
    large = shared.where(F.col("size") > HUBS).select("bucket", "node").join(members, "node")
    main = (large.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1"))
    outside = staged(large.join(main, "bucket").where("component <> main"), "outside-main-groups")
    asked = (outside.select(F.lit("component").alias("kind"), F.col("main").alias("group"), "node", "component").distinct()
             .unionByName(outside.select(F.lit("bucket").alias("kind"), F.col("bucket").alias("group"), "node", "component")))
    groups = outside.select(F.col("main").alias("component")).distinct()
    held = (members.join(groups, "component")
            .select(F.lit("component").alias("kind"), F.col("component").alias("group"), "node", "component")
            .unionByName(asked.where("kind = 'bucket'")))

    lengths = texts.select("node", F.octet_length("text").alias("bytes"))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(lengths, "node").groupBy("kind", "group").agg(F.ceil(F.greatest(
            F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES, F.lit(1))).alias(name))

    # Staged, so that the rows of a very large group need not meet in one task to learn its number of blocks.
    groups_in = staged(counts(held, "blocks").join(counts(asked, "asked_blocks"), ["kind", "group"]), "compared-groups")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return (rows.join(groups_in.select("kind", "group", F.col(name).alias("of")), ["kind", "group"]).join(texts, "node")
                .groupBy("kind", "group", F.pmod(F.xxhash64("node"), "of").alias("block"))
                .agg(F.collect_list(F.struct("component", "text")).alias("t"))
                .select("kind", "group", "block", F.col("t.component").alias("components"), F.col("t.text").alias("texts")))

    # Blocks meet by their own numbers, so a group's texts spread over tasks like those of many groups.
    meetings = (groups_in.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("asked_block", F.explode(F.sequence(F.lit(0), F.col("asked_blocks") - 1)))
                .select("kind", "group", "block", "asked_block"))
    both = (meetings.join(blocks(held, "blocks"), ["kind", "group", "block"])
            .join(blocks(asked, "asked_blocks").withColumnsRenamed(
                {"block": "asked_block", "components": "asked_components", "texts": "asked_texts"}),
                ["kind", "group", "asked_block"]))
    return both.repartition("kind", "group", "block", "asked_block").mapInPandas(_similar_blocks(threshold), "src long, dst long")


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Texts whose shingle sets have at least ``threshold`` percent of their
    union in common are linked; component_id is the smallest doc_id reachable
    over links, and only that document is kept; of several texts with that doc_id
    in one group, one is.  Texts without words link with
    nothing, and neither do rows without doc_id, which are kept with a NULL
    component_id.  Rows that repeat a doc_id are judged each; other columns
    are ignored; no documents give no rows.

    Equal shingle sets are one node, represented by its smallest doc_id, so
    exact copies cost one comparison however many there are.
    """
    return judged_texts(docs, threshold).drop("text_key")


def judged_texts(docs: DataFrame, threshold: int) -> DataFrame:
    """The rows of near_duplicates with text_key, the hash of the text each is about."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prints = staged(keyed.mapInPandas(
        _fingerprints, "doc_id long, text_key long, n_shingles long, s1 long, s2 long, bands array<long>"),
        "shingle-prints")
    linked = prints.where("n_shingles > 0 and doc_id is not null")
    nodes = staged(linked.groupBy("s1", "s2").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("bands").alias("bands"))
        .select("s1", "s2", F.col("first.doc_id").alias("node_doc"),
                F.col("first.text_key").alias("text_key"), "bands",
                F.xxhash64("s1", "s2").alias("node")), "shingle-sets")
    shared = staged(shared_buckets(nodes), "shared-buckets")
    pairs = staged(star_pairs(shared), "pairs")
    wanted = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
              .join(nodes.select("node", "node_doc", F.col("text_key").alias("key")), "node"))
    # Texts move by merge join at every size, so cost follows the input evenly.
    texts = staged(keyed.join(wanted.hint("merge"), (F.col("doc_id") == F.col("node_doc"))
                              & (F.col("text_key") == F.col("key")))
                   .select("node", "text"), "compared-texts")
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b"))
    links = both.mapInPandas(_similar(threshold), "a long, b long")
    parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = staged(nodes.select("s1", "s2", "node", "node_doc", "text_key").join(parts, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "star-groups")
    late = remaining_links(shared, members.select("node", "component"), texts, threshold)
    merged = connected_components(late).toDF("component", "merged")
    members = members.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component"))
    smallest = members.groupBy("component").agg(F.min(F.struct("node_doc", "text_key")).alias("first"))
    of_set = members.select("s1", "s2", "component").join(smallest, "component").select(
        "s1", "s2", F.col("first.node_doc").alias("component_id"), F.col("first.text_key").alias("kept_key"))
    same_text = F.coalesce(F.col("text_key") == F.col("kept_key"), F.lit(True))
    return (prints.select("doc_id", "text_key", "n_shingles", "s1", "s2").join(of_set, ["s1", "s2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.when(
                F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.coalesce((F.col("doc_id") == F.col("component_id")) & same_text, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """The documents with one of each group of near duplicates, the smallest doc_id.

    Rows that share a doc_id but not the text are judged each; of rows equal in
    both, one stays.  Rows without doc_id all stay.  Any other columns are kept.
    """
    judged = staged(judged_texts(docs, threshold).where("doc_id is not null").select("doc_id", "text_key", "kept"), "judged-texts")
    text = ["doc_id", "text_key"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    left = rows.join(judged.where(~F.col("kept")).select(*text).distinct(), text, "left_anti")
    twice = staged(judged.where("kept").groupBy(*text).count().where("count > 1").drop("count"), "repeated-rows")
    if not twice.isEmpty():
        left = left.join(twice, text, "left_anti").unionByName(left.join(twice, text, "left_semi").dropDuplicates(text))
    return left.select("row.*")
