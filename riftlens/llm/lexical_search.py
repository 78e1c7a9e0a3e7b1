"""Exact ranked lexical search of a set of queries over all documents.

Documents become sparse vectors over the queries' terms.  Each posting list is
clustered into blocks of similar documents, and a block keeps the highest
impact of every term among its documents.  A query's product with that summary
bounds the score of every document in the block, so a block is skipped only
when the bound proves that none of its documents can enter the ranking.
Results are those of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged
from riftlens.llm.words import word_hashes

TOP = 20
# Documents in a block, and axes on which documents are compared.
BLOCK, AXES = 64, 8
# Postings indexed at once in a task.
SEGMENT = 1_000_000
# Bytes of query text searched at once; more queries take further passes.
PART_BYTES = 16 << 20

# Letters, digits and everything beyond ASCII make up terms.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_hashes(text: str | None) -> np.ndarray:
    """One hash per term of the text, A-Z in lower case."""
    return word_hashes((text or "").encode().lower(), BREAKS)


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after another."""
    size = end - start
    return np.repeat(end - size.cumsum(), size) + np.arange(size.sum())


def similar_blocks(points: np.ndarray, size: int = BLOCK) -> list[np.ndarray]:
    """Row numbers in blocks of at most ``size``, halved along the widest axis until they fit."""
    groups, blocks = [np.arange(len(points))], []
    while groups:
        rows = groups.pop()
        if len(rows) <= size:
            blocks.append(rows)
            continue
        own = points[rows]
        half = len(rows) // 2
        order = np.argpartition(own[:, np.ptp(own, 0).argmax()], half)
        groups += [rows[order[:half]], rows[order[half:]]]
    return blocks


class Queries:
    """Queries as sparse weight vectors over their own vocabulary, and the best documents of each so far."""

    def __init__(self, items: list[tuple[int | None, str]], top: int):
        self.ids, self.top = [i for i, _ in items], top
        held = [np.unique(term_hashes(t), return_counts=True) for _, t in items]
        self.vocabulary = np.unique(np.concatenate([h for h, _ in held])) if held else np.empty(0, np.uint64)
        self.terms = [np.searchsorted(self.vocabulary, h) for h, _ in held]
        self.times = [n for _, n in held]

    def weigh(self, documents: int, all_terms: int, df: np.ndarray) -> None:
        """Set term weights from the number of documents, of all their terms, and of those holding each term."""
        self.documents, self.all_terms = documents, all_terms
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        self.weight = weight
        self.weights = [weight[t] * n for t, n in zip(self.terms, self.times)]
        self.users: list[list[int]] = [[] for _ in weight]
        for q, terms in enumerate(self.terms):
            for t in terms:
                self.users[t].append(q)
        self.restart()

    def restart(self) -> None:
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.ids]

    def impact(self, length: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What an occurrence count adds per unit of weight, in whole numbers."""
        norm = 75 + 25 * length * self.documents // max(1, self.all_terms)
        return 1_000_000_000 * tf // (1000 * tf + 12 * norm)

    def limit(self, q: int) -> tuple[int, int]:
        """Score and id of the last document of a full ranking; (0, lowest id) before it is full."""
        scores, ids = self.best[q]
        return (int(scores[-1]), int(ids[-1])) if len(scores) == self.top else (0, -2**63)

    def offer(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge documents into a ranking: highest score first, then lowest id."""
        scores, ids = np.concatenate([self.best[q][0], scores]), np.concatenate([self.best[q][1], ids])
        order = np.lexsort((ids, -scores))[:self.top]
        self.best[q] = scores[order], ids[order]


class Segment:
    """Vectors of some documents, with their posting lists."""

    def __init__(self, queries: Queries, ids: np.ndarray, length: np.ndarray, count: np.ndarray,
                 terms: np.ndarray, tf: np.ndarray):
        self.queries, self.ids, self.terms = queries, ids, terms
        self.end = count.cumsum()
        self.start = self.end - count
        self.impact = queries.impact(np.repeat(length, count), tf.astype(np.int64))
        rows = np.repeat(np.arange(len(ids)), count)
        order = np.argsort(terms, kind="stable")
        self.postings = rows[order]
        self.list_end = np.bincount(terms, minlength=len(queries.weight)).cumsum()
        # Documents as points: random projections of their weighted vectors, scaled to length 1.
        axes = np.random.default_rng(5).normal(size=(len(queries.weight), AXES)).astype(np.float32)
        share = (queries.weight[terms] * self.impact).astype(np.float32)
        points = np.stack([np.bincount(rows, share * axes[terms, a], len(ids)) for a in range(AXES)], 1)
        self.points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        self.highest = np.zeros(len(queries.weight), np.int64)
        np.maximum.at(self.highest, terms, self.impact)

    def search(self) -> None:
        """Bring every query's ranking up to date with this segment.

        Terms come in order of weight.  A query is done once its remaining
        terms together can't lift a document into its ranking; a list that no
        query needs is never clustered.
        """
        queries = self.queries
        left = [int((w * self.highest[t]).sum()) for t, w in zip(queries.terms, queries.weights)]
        scored = [np.empty(0, np.int64) for _ in left]
        for t in np.argsort(-queries.weight, kind="stable"):
            docs = self.postings[self.list_end[t - 1] if t else 0:self.list_end[t]]
            if not len(docs) or not queries.weight[t]:
                continue
            users = [q for q in queries.users[t] if left[q] > 0 and left[q] >= queries.limit(q)[0]]
            if users:
                blocks = [docs[b] for b in similar_blocks(self.points[docs])]
                needed = np.unique(np.concatenate([queries.terms[q] for q in users]))
                summary = self.summarize(blocks, needed)
                lowest = np.array([self.ids[b].min() for b in blocks])
                for q in users:
                    bounds = summary[:, np.searchsorted(needed, queries.terms[q])] @ queries.weights[q]
                    scored[q] = self.rank(q, blocks, bounds, lowest, scored[q])
            for q in queries.users[t]:
                at = np.searchsorted(queries.terms[q], t)
                left[q] -= int(queries.weights[q][at] * self.highest[t])

    def summarize(self, blocks: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
        """Highest impact of each needed term in each block."""
        column = np.full(len(self.highest), -1)
        column[needed] = np.arange(len(needed))
        out = np.zeros((len(blocks), len(needed)), np.int64)
        for first in range(0, len(blocks), 256):
            some = blocks[first:first + 256]
            docs = np.concatenate(some)
            at = ranges(self.start[docs], self.end[docs])
            block = np.repeat(np.repeat(np.arange(first, first + len(some)), [len(b) for b in some]),
                              self.end[docs] - self.start[docs])
            cell = column[self.terms[at]]
            held = cell >= 0
            np.maximum.at(out.reshape(-1), block[held] * len(needed) + cell[held], self.impact[at[held]])
        return out

    def rank(self, q: int, blocks: list[np.ndarray], bounds: np.ndarray, lowest: np.ndarray,
             scored: np.ndarray) -> np.ndarray:
        """Score the documents of blocks that may hold a better one, highest bounds first."""
        queries = self.queries
        order = np.argsort(-bounds, kind="stable")
        weight = np.zeros(len(self.highest), np.int64)
        weight[queries.terms[q]] = queries.weights[q]
        step, at = 2, 0
        while at < len(order):
            score, last = queries.limit(q)
            some = order[at:at + step]
            some = some[(bounds[some] > score) | ((bounds[some] == score) & (score > 0) & (lowest[some] < last))]
            if not len(some) and bounds[order[at]] < score:
                break
            if len(some):
                docs = np.setdiff1d(np.concatenate([blocks[b] for b in some]), scored, assume_unique=True)
                scored = np.concatenate([scored, docs])
                if len(docs):
                    spans = ranges(self.start[docs], self.end[docs])
                    size = self.end[docs] - self.start[docs]
                    found = np.add.reduceat(weight[self.terms[spans]] * self.impact[spans], size.cumsum() - size)
                    queries.offer(q, found[found > 0], self.ids[docs[found > 0]])
            at, step = at + step, step * 2
        return scored


def _vectors(queries: Queries):
    """Arrow stage: number of terms of each document, and which query terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        for batch in batches:
            length, offsets, terms, counts = [], [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                hashes = term_hashes(text.as_py())
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                held, times = np.unique(at[vocabulary[at] == hashes], return_counts=True)
                length.append(len(hashes))
                offsets.append(offsets[-1] + len(held))
                terms.append(held)
                counts.append(times)
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(x), pa.int32()))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(length, pa.int64()), *lists],
                                             ["doc_id", "length", "terms", "counts"])
    return run


def _search(queries: Queries):
    """Arrow stage: the best documents of each query among those of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting, size = queries.value, [], 0
        # The process may have served another task before.
        own.restart()

        def index() -> None:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
            flat = terms.flatten().to_numpy()
            if len(flat):
                Segment(own, rows["doc_id"].to_numpy(), rows["length"].to_numpy(),
                        np.diff(terms.offsets.to_numpy()), flat, counts.flatten().to_numpy()).search()

        for batch in batches:
            waiting.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SEGMENT:
                index()
                waiting, size = [], 0
        if waiting:
            index()
        for q, (scores, ids) in enumerate(own.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), q), pa.int32()), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``top`` documents of each item by score: item_id, rank (from 1), doc_id, score.

    A term that df of N documents hold weighs floor(1000 ln((2N+2)/(2df+1))).
    Only scores above 0 rank; ties go to the lower doc_id.  NULL and empty
    texts hold no term and never match; rows without doc_id are ignored;
    repeated rows rank each; rows sharing an item_id count as one item, with
    the first of their texts; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).where("text is not null").collect()
        queries = Queries([(r["item_id"], r["text"]) for r in rows], top)
        if len(queries.vocabulary):
            out = out.unionByName(_search_part(docs, queries))
    return out


def _search_part(docs: DataFrame, queries: Queries) -> DataFrame:
    spark = docs.sparkSession
    vectors = staged(docs.mapInArrow(_vectors(spark.sparkContext.broadcast(queries)),
                                     "doc_id long, length long, terms array<int>, counts array<int>"), "term-vectors")
    documents, all_terms, postings = vectors.agg(
        F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0)),
        F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    df = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count
    queries.weigh(documents, all_terms, df)
    # Small partitions share an index, so the rankings sent on grow with the documents, not with their partitions.
    found = (vectors.coalesce(max(spark.sparkContext.defaultParallelism, postings // SEGMENT))
             .mapInArrow(_search(spark.sparkContext.broadcast(queries)), "query int, doc_id long, score long"))
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= queries.top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
