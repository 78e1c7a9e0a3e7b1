"""Learned quality rules: a decision list over text statistics, applied as Spark expressions.

Sequential covering: a rule is a conjunction of thresholds, grown on two thirds
of the labelled rows until it covers no good text (or no condition helps), then
pruned from its end on the other third.  Covered rows leave the training set
and the next rule is grown.  The list becomes one ordered CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.llm.words import let, words

# Labelled documents a list is learned from, at most; chosen by a hash of doc_id.
SAMPLE = 6000

# What rules may ask, as SQL over the counts of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
    "n_words": "n_words",
}


def repeated_words(word: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the text.

    Each window is one number: the upper bits of its hash, then its position
    in as many bits as the text needs.  Sorting brings equal windows together;
    neighbours with equal hash bits are compared word by word.
    """
    def count(w: Column) -> Column:
        n = F.size(w)
        bits = F.length(F.bin(n.cast("long")))
        return let(F.struct(w.alias("w"), (F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).alias("low")), windows)

    def windows(s: Column) -> Column:
        w, low = s["w"], s["low"]
        packed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i:
                             F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                             .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return let(F.struct(F.sort_array(packed).alias("p"), w.alias("w"), low.alias("low")), covered)

    def covered(s: Column) -> Column:
        p, w, low = s["p"], s["w"], s["low"]

        def same(x: Column, y: Column) -> Column:
            i, j = x.bitwiseAND(low).cast("int"), y.bitwiseAND(low).cast("int")
            equal = x.bitwiseXOR(y) <= low
            for k in range(3):
                equal = equal & (F.get(w, i + k) == F.get(w, j + k))
            return (x.bitwiseXOR(y) >= 0) & equal

        repeated = F.filter(p, lambda x, i: F.coalesce(same(x, F.get(p, i + 1)), F.lit(False))
                            | F.coalesce(same(x, F.get(p, i - 1)), F.lit(False)))
        starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return F.when(F.size(word) >= 3, let(word, count)).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text; all 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("rep")))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(
        s["w"]["n"].alias("n_words"), s["w"]["chars"].alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), s["l"]["dup"].alias("n_dup_lines"),
        s["w"]["rep"].alias("n_repeat_words"), s["l"]["n"].alias("n_lines"),
        count("[!?]").alias("n_marks"), count("[A-Z]").alias("n_capitals")))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.expr(FEATURES[self.feature])
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(table["bad"]), bool)
    for c in rule:
        out &= c.holds(table)
    return out


def _grow(table: dict[str, np.ndarray]) -> list[Condition]:
    """Add the condition of highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(table["bad"]), bool)
    while len(rule) < 4:
        bad, good = (inside & table["bad"]).sum(), (inside & ~table["bad"]).sum()
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for name in FEATURES:
            for cut in np.unique(np.quantile(table[name][inside], np.linspace(0, 1, 41)[1:-1])):
                for above in (True, False):
                    c = Condition(name, above, float(cut))
                    held = inside & c.holds(table)
                    p, n = (held & table["bad"]).sum(), (held & ~table["bad"]).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(bad / (bad + good)))) > gain:
                        best, gain = c, g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], precision: float = 0.9, least: int = 3) -> list[list[Condition]]:
    """Ordered rules that mark bad texts; each must be ``precision`` right on the pruning third."""
    fold = np.arange(len(table["bad"])) % 3 == 2
    grow, prune = ({k: v[m] for k, v in table.items()} for m in (~fold, fold))
    rules = []
    while grow["bad"].sum() >= least:
        full = _grow(grow)

        def worth(rule: list[Condition]) -> float:
            held = _covers(rule, prune)
            p, n = (held & prune["bad"]).sum(), (held & ~prune["bad"]).sum()
            return (p - n) / (p + n) if p + n else -1.0

        rule = max((full[:k] for k in range(len(full), 0, -1)), key=worth, default=[])
        held = _covers(rule, prune)
        if not rule or held.sum() == 0 or (held & prune["bad"]).sum() < precision * held.sum():
            break
        rules.append(rule)
        grow, prune = ({k: v[~_covers(rule, t)] for k, v in t.items()} for t in (grow, prune))
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The list as one ordered expression: false at the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        test = rule[0].column()
        for c in rule[1:]:
            test = test & c.column()
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else F.coalesce(verdict.otherwise(True), F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Texts and quality of at most ``most`` labelled documents, in an order fixed by doc_id.

    Only the chosen ids travel to the documents, so no text is shuffled.  A
    document with several labels takes the lowest; NULL labels are ignored.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> list[list[Condition]]:
    """Learn the list from labelled documents of at least 50 words; no labels, no rules."""
    stats = (labelled_sample(docs, labels, most)
             .select("doc_id", "quality", text_statistics(F.col("text")).alias("s"))
             .select("doc_id", "quality", "s.*")
             .select("doc_id", (F.col("quality") == 0).alias("bad"),
                     *[F.when(F.col("n_words") >= 50, F.expr(x)).cast("double").alias(n) for n, x in FEATURES.items()]))
    # Short texts go here, not in a filter: Spark would count all texts to filter before the join.
    rows = sorted(r for r in stats.collect() if r["n_words"] is not None)
    if not rows:
        return []
    return learn_rules({name: np.array([r[name] for r in rows]) for name in stats.columns[1:]})


def judge_documents(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Counts and verdict of every row: the input's doc_id and text, the counts, base_failed, kept.

    A text fails outright with under 50 words, or when over half of its words
    lie in repeated 3-word windows; else the learned list decides.  NULL and
    empty texts have no words and fail.  Repeated rows are judged each; other
    columns are ignored.
    """
    verdict = rules_column(fit_rules(docs, labels, most))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict)))


def kept_documents(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """The documents that pass, with their own columns."""
    verdict = rules_column(fit_rules(docs, labels, most))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select(F.struct(*docs.columns).alias("row"), text_statistics(F.col("text")).alias("s"))
            .select("row", "s.*").withColumn("kept", F.when(failed, False).otherwise(verdict))
            .where("kept").select("row.*"))
