"""Cut passages that an earlier document already has, word for word.

Every window of 50 words has an anchor: the smallest hash among its 8-word
runs.  Equal windows have equal anchors, so neighbouring windows with one
anchor travel as a segment, and only segments that share their anchor can hold
a repeated window.  Segments equal as a whole are settled by their smallest
doc_id.  Where one anchor has different segments, one copy of each goes to the
anchor's shard; a full-text index per shard finds the runs of words that
earlier documents have too.  An anchor whose segments would overfill a shard, as
of a passage that very many documents quote, is settled window by window
instead: each window's smallest doc_id is an aggregate, which no single task
has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.llm.fm_index import FMIndex, repeated_runs
from riftlens.llm.staging import staged
from riftlens.llm.words import gram_hashes, run_hashes, word_hashes

WINDOW, ANCHOR = 50, 8
# Words a shard's index holds on average, and those of one anchor at most.
SHARD_WORDS = 400_000


def segments(text: str | None) -> tuple[np.ndarray, ...]:
    """(anchor, segment hash, first word, end) of the segments of a text."""
    words = word_hashes((text or "").encode())
    grams = gram_hashes(words, ANCHOR)
    width = WINDOW - ANCHOR + 1
    if len(grams) < width:
        return (np.empty(0, np.int64),) * 4
    at = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(1) + np.arange(len(grams) - width + 1)
    starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    ends = np.append(starts[1:], len(at)) + WINDOW - 1
    return grams[at[starts]].view(np.int64), run_hashes(words, starts, ends).view(np.int64), starts, ends


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [segments(t.as_py()) for t in batch["text"]]
        row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(4)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row)), batch["text_key"].take(pa.array(row)),
             *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]],
            ["doc_id", "text_key", "anchor", "segment", "start", "end"])


def _copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the segments asked for, or the hashes of their windows if the anchor is crowded."""
    for batch in batches:
        out: list[tuple] = []
        for doc, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "wanted"))):
            words = text.encode().split()
            for w in wanted:
                own = b" ".join(words[w["start"]:w["end"]])
                out.append((doc, w["anchor"], w["segment"], *((None, window_hashes(own)) if w["crowded"] else (own, None))))
        columns = list(zip(*out)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "anchor", "segment", "words", "windows"])


def window_hashes(data: bytes) -> np.ndarray:
    """One hash per window of a segment, in order."""
    words = word_hashes(data)
    starts = np.arange(len(words) - WINDOW + 1)
    return run_hashes(words, starts, starts + WINDOW).view(np.int64)


def _search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of each segment that segments of earlier documents hold."""
    rows = rows.sort_values(["doc_id", "segment"], ignore_index=True)
    hashes = [word_hashes(bytes(w)) for w in rows["words"]]
    size = np.array([len(h) for h in hashes])
    end = np.cumsum(size + 1) - 1
    text = np.zeros(int(end[-1]) + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[end] = False
    text[inside] = np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1
    doc = pd.factorize(rows["doc_id"])[0]  # ids are sorted, so their numbers keep the order
    index = FMIndex(text, np.repeat(doc, size + 1).astype(np.int32), int(size.max()))
    query, a, b = repeated_runs(index, text, end - size, end, doc, WINDOW)
    found = rows.loc[query, ["anchor", "segment"]].reset_index(drop=True)
    begin = (end - size)[query]
    return found.assign(run_start=(a - begin).astype("int32"), run_end=(b - begin).astype("int32"))


def _search_windows(copies: DataFrame) -> DataFrame:
    """The run of each crowded segment that earlier documents hold.

    All windows of a segment lie over its anchor, so those found make one run.
    """
    windows = copies.where("windows is not null").select(
        "doc_id", "anchor", "segment", F.posexplode("windows").alias("at", "window"))
    # Staged, so that a window of very many documents can be split over tasks in the join.
    first = staged(windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low < high").select("anchor", "window", "low"), "repeated-windows")
    return (windows.join(first, ["anchor", "window"]).where("doc_id > low").groupBy("anchor", "segment")
            .agg(F.min("at").alias("run_start"), (F.max("at") + WINDOW).alias("run_end")))


def repeated_ranges(keyed: DataFrame) -> DataFrame:
    """Word ranges to cut: (doc_id, text_key, ranges) of documents that have any."""
    spans = staged(keyed.where("doc_id is not null").mapInArrow(
        _list_segments, "doc_id long, text_key long, anchor long, segment long, start int, end int"), "segments")
    classes = spans.groupBy("anchor", "segment").agg(
        F.min(F.struct("doc_id", "text_key", "start", "end")).alias("first"), F.max("doc_id").alias("last_doc"))
    size = F.col("first.end") - F.col("first.start")
    anchors = (classes.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("first.doc_id").alias("low"),
                                             F.max("last_doc").alias("high"), F.sum(size).alias("words"))
               .where("low < high").select("anchor", "variants", (F.col("words") > SHARD_WORDS).alias("crowded")))
    shared = staged(classes.join(anchors, "anchor"), "shared-segments")
    varied = shared.where("variants > 1").select("anchor", "segment", "first.*", "crowded")
    words = dict(varied.groupBy("crowded").agg(F.sum(F.col("end") - F.col("start"))).collect())
    shards = -(-words.get(False, 0) // SHARD_WORDS) or 1
    wanted = varied.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.collect_list(F.struct("anchor", "segment", "start", "end", "crowded")).alias("wanted"))
    copies = (keyed.join(
        wanted.hint("merge"), (F.col("doc_id") == F.col("of_doc")) & (F.col("text_key") == F.col("of_text")))
        .select("doc_id", "text", "wanted")
        .mapInArrow(_copy_segments, "doc_id long, anchor long, segment long, words binary, windows array<long>"))
    if True in words:
        copies = staged(copies, "segment-copies")
    runs = (copies.where("words is not null").select("doc_id", "anchor", "segment", "words")
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
            .applyInPandas(_search_shard, "anchor long, segment long, run_start int, run_end int"))
    if True in words:
        runs = runs.unionByName(_search_windows(copies))
    runs = runs.groupBy("anchor", "segment").agg(F.collect_set(F.struct("run_start", "run_end")).alias("runs"))
    # Staged, so that a segment of very many documents can be split over tasks in the join.
    known = staged(shared.select("anchor", "segment", F.col("first.doc_id").alias("first_doc"))
                   .join(runs, ["anchor", "segment"], "left"), "known-segments")
    # The smallest document of a segment loses the runs found; all others lose the whole segment.
    cut = F.when(F.col("doc_id") > F.col("first_doc"), F.array(F.struct("start", "end"))).otherwise(
        F.transform("runs", lambda r: F.struct((F.col("start") + r["run_start"]).alias("start"),
                                               (F.col("start") + r["run_end"]).alias("end"))))
    return (spans.join(known, ["anchor", "segment"]).select("doc_id", "text_key", F.explode(cut).alias("range"))
            .groupBy("doc_id", "text_key").agg(F.collect_list("range").alias("ranges")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, gone = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for r in ranges or ():
                keep[r["start"]:r["end"]] = False
            totals.append(len(words))
            gone.append(int(len(words) - keep.sum()))
            texts.append(b" ".join(words if not ranges else [words[i] for i in np.flatnonzero(keep)]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
             pa.array(gone, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def cut_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words and n_removed of every row, without repeated passages.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller doc_id; windows are judged on the input.  The
    words that stay are joined by single spaces.  NULL and empty texts come
    back empty; texts under 50 words lose nothing, nor do rows without doc_id;
    rows that repeat a doc_id never count as earlier than each other; other
    columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    ranges = repeated_ranges(keyed).withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})
    return (keyed.join(ranges.hint("merge"), (F.col("doc_id") == F.col("of_doc"))
                       & (F.col("text_key") == F.col("of_text")), "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long"))
