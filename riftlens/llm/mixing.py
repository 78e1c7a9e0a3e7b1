"""Mix sources to target weights: random order within each source, cut at its budget.

Documents of a source are ordered by a hash-random key.  Running word counts
over that order decide which documents the last, partial epoch takes; whole
epochs before it take every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged
from riftlens.llm.words import WORD, word_count

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Word target of each source: (source, source_size) -> the same with ``target``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``volume`` times all words by weight.  No target passes ``most`` times its
    source; what is cut off is shared again among the others.  With sources
    sorted by words per weight, one pass of running sums tells which reach
    their limit.  The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    limited = (F.coalesce(F.sum("cap").over(before), F.lit(0.0))
               + F.col("cap") / F.col("weight") * F.sum("weight").over(onward) <= F.col("budget"))
    left = F.sum(F.when(F.col("limited"), F.lit(0.0)).otherwise(F.col("weight"))).over(everything)
    spent = F.sum(F.when(F.col("limited"), F.col("cap")).otherwise(F.lit(0.0))).over(everything)
    share = F.col("weight") * F.try_divide(F.col("budget") - spent, left)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (turn % len(weights) + 1).cast("int")))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("budget", volume * F.sum("source_size").over(everything))
            .withColumn("limited", limited)
            .withColumn("target", F.when(F.col("limited"), F.col("cap"))
                        .otherwise(F.least(share, F.col("cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, seed: int = 11, weights: tuple[int, ...] = WEIGHTS,
                volume: float = 1.5, most: float = 2.0, tie: Column | None = None) -> DataFrame:
    """How much of each document the mix takes: one row per input row.

    Returns doc_id, source, row_key, size (words), source_size, target, epochs
    (whole passes over the source), extra (the last, partial pass takes it),
    ``taken`` = size times the passes that include the document, and for rows
    equal in doc_id, text and ``tie`` the number of each among its ``copies``.  The
    partial pass takes the documents whose middle lies before the cut, so a
    source misses its target by at most half a document.

    NULL and empty texts have size 0 and take nothing; NULL sources form one
    source; repeated rows count each; no documents give no rows.  The order
    depends on doc_id, text and seed only, so reruns agree.  Other columns are
    ignored.
    """
    rows = staged(docs.select(
        "doc_id", "source", row_key(seed).alias("row_key"), (F.lit(0) if tie is None else tie).cast("long").alias("tie"),
        word_count(F.col("text")).alias("size")), "mix-sizes")
    # A source's documents spread over about sqrt(n) even ranges of the random key, so neither
    # a range nor the list of range totals grows past that.
    ranges = math.isqrt(rows.count()) + 1
    unsigned = F.shiftrightunsigned(F.col("row_key").bitwiseXOR(F.lit(-2**63)), 11)
    rows = rows.withColumn("range", F.floor(unsigned / F.lit(2.0**53) * ranges).cast("long"))
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, volume, most)
    earlier = (Window.partitionBy("source").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
               .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
               .select("name", F.col("range").alias("of_range"), "offset", "source_size", "target"))
    order = Window.partitionBy("source", "range").orderBy("row_key", "tie")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    with_equals = order.rangeBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({"upto": F.sum("size").over(running), "copy": F.row_number().over(order) - F.rank().over(order) + 1,
                              "copies": F.count("*").over(with_equals) - F.rank().over(order) + 1})
            .join(offsets, F.col("source").eqNullSafe(F.col("name"))
                  & (F.col("range") == F.col("of_range")))
            .withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"),
                                                     F.lit(0.0))).cast("long"))
            .withColumn("extra", F.col("offset") + F.col("upto") - F.col("size") / 2
                        < F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumn("taken", F.col("size") * (F.col("epochs") + F.col("extra").cast("int")))
            .select("doc_id", "source", "row_key", "size", "source_size", "target", "epochs",
                    "extra", "taken", "tie", "copy", "copies"))


def row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: every document with words, once per pass that includes it.

    The plan reduces to one row per source: whole passes, and the row at which
    the partial pass ends.  Of rows equal in every column the pass may end
    between two.  NULL and empty texts are left out; other columns are kept.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    tie = F.xxhash64(F.to_json(F.struct(*others))) if others else F.lit(0)
    end = F.struct("row_key", "tie", "copy", "copies")
    cuts = staged(mix_sources(docs, seed, tie=tie).where("size > 0").groupBy(F.col("source").alias("of_source"))
                  .agg(F.max("epochs").alias("epochs"), F.max(F.when(F.col("extra"), end)).alias("end")), "mix-cuts")
    rows = (docs.select(F.struct(*docs.columns).alias("row"), "source", row_key(seed).alias("row_key"), tie.alias("tie"))
            .where(F.col("row.text").rlike(WORD))
            .join(cuts, F.col("source").eqNullSafe(F.col("of_source"))))
    here, last = F.struct("row_key", "tie"), F.struct("end.row_key", "end.tie")
    whole = F.col("end.copy") == F.col("end.copies")
    passes = F.col("epochs") + F.coalesce(((here < last) | ((here == last) & whole)).cast("int"), F.lit(0))
    mixed = rows.withColumn("times", passes)
    if not cuts.where(~whole).isEmpty():
        # Equal rows of which the partial pass takes some: one stands for all those taken.
        mixed = mixed.unionByName(rows.where((here == last) & ~whole).dropDuplicates(["source"])
                                  .withColumn("times", F.col("end.copy").cast("long")))
    return (mixed.where("times > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select("row.*"))
