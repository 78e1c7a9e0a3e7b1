"""Drop boilerplate lines with levelled runs of line hashes.

A run holds, for line hashes in sorted order, in how many documents the line was
seen and the largest doc_id among them.  Documents arrive in batches, newest
ids first.  A batch anti-joins the lines that the runs have already settled and
adds the rest as a new run; full levels are merged into one larger run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.llm.staging import staged
from riftlens.llm.words import SPACE_CHARS, let

HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without outer ASCII whitespace, A-Z in lower case."""
    return let(F.btrim(line, F.lit(SPACE_CHARS)), lambda k: F.when(
        F.octet_length(k) == F.length(k), F.lower(k)).otherwise(
        F.translate(k, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def line_hash(line: Column, least: int) -> Column:
    """128 hash bits of a line's key; NULL for keys under ``least`` characters."""
    return let(line_key(line), lambda k: F.when(
        F.length(k) >= least, F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levels of sorted runs; ``fanout`` runs of a level are merged into one of the next."""

    def __init__(self, min_docs: int = 3, fanout: int = 4):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self) -> DataFrame | None:
        """All runs as one table: a row per line hash."""
        runs = [r for level in self.levels for r in level]
        if not runs:
            return None
        if len(runs) == 1:
            return runs[0]
        return (reduce(DataFrame.unionByName, runs).groupBy(*HASH)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def add(self, batch: DataFrame) -> None:
        """Add (h1, h2, doc_id) rows of documents whose ids lie below all earlier ones.

        Lines already in enough documents need no further counting: their
        largest doc_id is known, so the batch leaves them out.
        """
        seen = self.merged()
        if seen is not None:
            batch = batch.join(seen.where(F.col("n_docs") >= self.min_docs), HASH, "left_anti")
        self._put(0, batch.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._put(level + 1, full.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"),
                                                         F.max("last_doc").alias("last_doc")))


def drop_common_lines(docs: DataFrame, min_docs: int = 3, least: int = 20, batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except in the largest doc_id.

    Returns the input's columns with the cleaned ``text``, n_lines (before) and
    n_dropped (replacing columns of those names).  Lines are compared by
    ``line_key`` and count from ``least`` characters on.  NULL and empty texts
    are one empty line and come back empty.  Rows without doc_id are left as
    they are and do not count; rows that repeat a doc_id count as one document
    and are cleaned alike.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    hashes = F.array_distinct(F.array_compact(F.transform(lines(F.col("text")), lambda x: line_hash(x, least))))
    held = staged(docs.where("doc_id is not null").select("doc_id", F.explode(hashes).alias("h"))
                  .select("doc_id", "h.h1", "h.h2"), "line-hashes")
    low, high = held.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns(min_docs)
    if low is not None:
        edges = [low + (high - low + 1) * i // batches for i in range(batches + 1)]
        for start, end in reversed(list(zip(edges, edges[1:]))):
            if start < end:
                runs.add(held.where((F.col("doc_id") >= start) & (F.col("doc_id") < end)).distinct())
    seen = runs.merged()
    if seen is None:
        drops = held.select(F.col("doc_id").alias("of_doc"), F.array(F.struct("h1", "h2")).alias("gone")).limit(0)
    else:
        common = seen.where(F.col("n_docs") >= min_docs)
        drops = (held.join(common, HASH).where(F.col("doc_id") < F.col("last_doc"))
                 .groupBy(F.col("doc_id").alias("of_doc"))
                 .agg(F.collect_set(F.struct("h1", "h2")).alias("gone")))

    def clean(all_lines: Column) -> Column:
        return F.filter(all_lines, lambda x: ~F.coalesce(
            F.array_contains(F.col("gone"), line_hash(x, least)), F.lit(False)))

    text = F.coalesce("text", F.lit(""))
    cleaned = let(lines(F.col("text")), lambda x: F.struct(F.size(x).alias("n"), clean(x).alias("kept")))
    result = F.when(F.col("gone").isNull(), F.struct(
        text.alias("text"), F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"))).otherwise(let(cleaned, lambda c: F.struct(
            F.array_join(c["kept"], "\n").alias("text"), c["n"].cast("long").alias("n_lines"),
            (c["n"] - F.size(c["kept"])).cast("long").alias("n_dropped"))))
    return (docs.select(F.struct(*own).alias("row"), "doc_id", "text")
            .join(drops, F.col("doc_id") == F.col("of_doc"), "left")
            .withColumn("cleaned", result)
            .select(*[F.col("cleaned.text" if c == "text" else f"row.{c}") for c in own],
                    "cleaned.n_lines", "cleaned.n_dropped"))
