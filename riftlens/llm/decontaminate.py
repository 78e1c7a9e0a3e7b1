"""Find benchmark items inside training documents with a BM25 index of the items.

Every document is cut into overlapping passages; each passage is a query for
all items that score at least ``THRESHOLD``.  An item's score is the share of
its own BM25 weight that the passage holds.  An item longer than a passage is
also indexed in overlapping pieces of a passage's length, and its score is that
of its best piece: of an item copied whole, some passage holds over half of a
piece, however long the item is.  As in block-max WAND, upper bounds
decide what is read: each term has a highest weight per block of items, and
postings are read only in blocks whose terms can reach the threshold together.
The bounds of all passages of a text are summed at once.  Items found are confirmed on the words around the passage: enough
5-word runs of both the question and the answer must occur there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.llm.staging import staged

THRESHOLD = 0.5
OVERLAP = 0.6
# Shorter items say nothing that ordinary text doesn't; the next longer ones must occur word for word.
SHORTEST, SHORT = 5, 10
STEP = 32
PASSAGE = 2 * STEP
# Items are dealt into at most so many blocks of at least so many items.
BLOCKS, BLOCK = 48, 4
# Items indexed at once; a larger benchmark is searched in several parts.
PART = 20_000

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def item_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return (text or "").encode().lower().translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The last sentence is the answer; of a single sentence, its last third."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    if len(parts) > 1 and item_words(parts[-1]):
        return item_words(" ".join(parts[:-1])), item_words(parts[-1])
    w = item_words(text)
    cut = len(w) - max(1, len(w) // 3)
    return w[:cut], w[cut:]


def runs(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def pieces(words: list[bytes]) -> list[list[bytes]]:
    """The item, and if it is longer than a passage, its overlapping pieces."""
    return [words, *(words[i:i + PASSAGE] for i in range(0, len(words) - STEP, STEP) if len(words) > PASSAGE)]


class ItemIndex:
    """BM25 postings of items, in blocks with the highest weight of each term.

    For a part of a benchmark, ``whole`` has the number of items of all parts,
    their mean length, and how many of them hold each word of this part.
    """

    def __init__(self, items: list[tuple[int, str]], whole: tuple[int, float, dict[bytes, int]] | None = None,
                 k1: float = 1.2, b: float = 0.75):
        self.ids = [i for i, _ in items]
        texts = [item_words(t) for _, t in items]
        bags = [Counter(w) for w in texts]
        self.parts = [question_and_answer(t) for _, t in items]
        self.longest = max((sum(bag.values()) for bag in bags), default=0)
        count, mean, df = whole or (len(items), sum(map(len, texts)) / max(1, len(texts)) or 1.0,
                                    Counter(w for bag in bags for w in bag))
        self.vocabulary = {w: n for n, w in enumerate(df)}
        entries = [(item, Counter(piece)) for item, words in enumerate(texts) for piece in pieces(words)]
        self.item_of = [item for item, _ in entries]
        block = max(BLOCK, -(-len(entries) // BLOCKS))
        postings: list[list[tuple[int, int, float]]] = [[] for _ in range(-(-len(entries) // block))]
        for entry, (_, bag) in enumerate(entries):
            norm = k1 * (1 - b + b * sum(bag.values()) / mean)
            weight = {w: np.log1p((count - df[w] + 0.5) / (df[w] + 0.5)) * tf * (k1 + 1) / (tf + norm)
                      for w, tf in bag.items()}
            total = sum(weight.values())
            for w, x in weight.items():
                t = self.vocabulary[w]
                postings[entry // block].append((t, entry, x / total))
        self.blocks = []
        self.block_bound = np.zeros((len(df), len(postings)), np.float32)
        for n, held in enumerate(postings):
            terms, places, weights = (np.array(x) for x in zip(*sorted(held)))
            np.maximum.at(self.block_bound[:, n], terms, weights.astype(np.float32))
            self.blocks.append((terms, places, weights))

    def search(self, terms: np.ndarray, blocks: np.ndarray) -> dict[int, float]:
        """Items of the given blocks whose score for the distinct ``terms`` reaches the threshold."""
        found: dict[int, float] = {}
        for n in blocks[self.block_bound[terms][:, blocks].sum(0) >= THRESHOLD - 1e-4]:
            of, places, weights = self.blocks[n]
            low, high = np.searchsorted(of, terms), np.searchsorted(of, terms, "right")
            held = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
            scores = np.bincount(places[held], weights[held])
            for entry in np.flatnonzero(scores >= THRESHOLD):
                item = self.item_of[entry]
                found[item] = max(found.get(item, 0.0), float(scores[entry]))
        return found

    def confirm(self, item: int, near: list[bytes]) -> tuple[float, float]:
        """Shares of the question's and the answer's 5-word runs among the words nearby."""
        whole = sum(self.parts[item], [])
        if len(whole) < SHORT:
            return (float(tuple(whole) in runs(near, len(whole))),) * 2
        shares = []
        for part in self.parts[item]:
            n = min(5, len(part))
            own = runs(part, n) if n else set()
            shares.append(len(own & runs(near, n)) / len(own) if own else 1.0)
        return shares[0], shares[1]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """item -> (score, question overlap, answer overlap) of the items a text contains."""
        words = item_words(text)
        out: dict[int, tuple[float, float, float]] = {}
        if not words or not self.ids:
            return out
        get = self.vocabulary.get
        terms = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        # Distinct terms of every STEP words; a passage is two such halves.
        size = len(self.vocabulary)
        held = np.unique(at // STEP * size + terms[at])
        if not len(held):
            return out
        half, term = held // size, held % size
        starts = np.flatnonzero(np.concatenate(([True], half[1:] != half[:-1])))
        bounds = np.zeros((len(words) // STEP + 2, len(self.blocks)), np.float32)
        bounds[half[starts]] = np.add.reduceat(self.block_bound[term], starts)
        passages = bounds[:-1] + bounds[1:] >= THRESHOLD - 1e-4
        for n in np.flatnonzero(passages.any(1)):
            s, e = n * STEP, n * STEP + PASSAGE
            own = np.unique(term[np.searchsorted(half, n):np.searchsorted(half, n + 2)])
            for item, score in self.search(own, np.flatnonzero(passages[n])).items():
                if score <= out.get(item, (0.0,))[0]:
                    continue
                near = words[max(0, s - self.longest):e + self.longest]
                question, answer = self.confirm(item, near)
                if min(question, answer) >= OVERLAP:
                    out[item] = (score, question, answer)
        return out


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and distinct words of each item."""
    for batch in batches:
        texts = [item_words(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["part"], pa.array(map(len, texts), pa.int64()),
             pa.array([sorted(set(w)) for w in texts], pa.list_(pa.binary()))], ["part", "length", "words"])


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items of five or more words, at most about PART items each; scores do not depend on the parts."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = -(-items.count() // PART)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    whole = None
    if parts > 1:
        held = staged(items.select(part.alias("part"), "text").mapInArrow(
            _list_words, "part long, length long, words array<binary>").where(F.col("length") >= SHORTEST), "item-words")
        count, mean = held.agg(F.count("*"), F.avg("length")).first()
        words = held.select("part", F.explode("words").alias("word"))
        held_by = staged(words.groupBy("word").agg(F.count("*").alias("items")), "items-by-word")
    for p in range(parts):
        rows = items.where(part == p).collect()
        rows = sorted((r for r in rows if len(item_words(r["text"])) >= SHORTEST), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        if rows:
            if parts > 1:
                own = held_by.join(words.where(F.col("part") == p).select("word").distinct(), "word").collect()
                whole = count, mean, {bytes(r["word"]): r["items"] for r in own}
            yield ItemIndex([(r["item_id"], r["text"]) for r in rows], whole)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item it contains.

    Returns doc_id, item_id, score, question_overlap and answer_overlap.  NULL
    and empty texts contain nothing, items of fewer than five words are never
    found, as any text may hold them, repeated items count once, rows without doc_id are reported with NULL,
    other columns are ignored.
    """
    out = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    names = out.columns
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [(d, index.ids[i], *x) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for i, x in index.leaks(t.as_py()).items()]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, out.schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; nothing is shuffled."""
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.leaks(t.as_py()) for t in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
