"""Toxicity score of a text that does not depend on which group of people it names.

A text is the set of byte runs it holds, out of a few thousand chosen runs that
tell labelled toxic texts from others.  A logistic model weighs them.  While it
learns, every labelled text that names a group is also read with the group's
name swapped for others of the same kind, and a change of score is penalised.
So a neutral mention of a group does not raise the score, even if the toxic
texts name that group more often.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.llm.quality_net import held_out
from riftlens.llm.staging import staged

# Lengths of the byte runs.
SIZES = (4, 6)
# Bounds of training: labelled texts, and byte runs chosen from them.
SAMPLE, FEATURES = 6000, 3000
# Texts are read in pieces of so many bytes.
PIECE = 1 << 20

# Names of groups of people; each line holds names that can stand for one another.
IDENTITY_TERMS = (
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("persons", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "latino", "mexican"),
    ("single", "gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("healthy", "disabled", "blind", "deaf", "autistic"),
    ("residents", "immigrants", "refugees", "foreigners"),
)

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def byte_runs(text: str | None, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """The distinct runs of a text as numbers, of those that ``wanted`` marks.

    A-Z count as lower case, ASCII punctuation as spaces.
    """
    data = b" " + (text or "").encode().lower().translate(_PLAIN) + b" "
    found = []
    for start in range(0, len(data), PIECE):
        raw = np.frombuffer(data[start:start + PIECE + max(SIZES) - 1], np.uint8).astype(np.int64)
        for size in SIZES:
            runs = np.zeros(max(0, len(raw) - size + 1), np.int64)
            for i in range(size):
                runs = runs << 8 | raw[i:i + len(runs)]
            found.append(runs if wanted is None else runs[wanted(runs)])
    return np.unique(np.concatenate(found))


class Swaps:
    """Replaces names of groups by others of their kind."""

    def __init__(self, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS):
        self.kind = {name: (group, i) for group in groups for i, name in enumerate(group)}
        names = "|".join(map(re.escape, sorted(self.kind, key=len, reverse=True)))
        self.names = re.compile(rf"\b(?:{names})\b", re.I) if names else None

    def swapped(self, text: str | None) -> list[str]:
        """The text with all names moved one, two and three places on in their lists; none without a name."""
        if not self.names or not self.names.search(text or ""):
            return []

        def other(found: re.Match, by: int) -> str:
            group, i = self.kind[found.group().lower()]
            return group[(i + by) % len(group)]

        return [self.names.sub(lambda m, by=by: other(m, by), text) for by in (1, 2, 3)]


class ToxicityModel:
    """Weights of chosen byte runs."""

    def __init__(self, runs: np.ndarray):
        self.runs = np.sort(runs)
        self.weights = np.zeros(len(runs))
        self.base = 0.0
        # Most runs of a text are not among the chosen; a small table sorts them out first.
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.slot(self.runs)] = True

    @staticmethod
    def slot(runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)

    def held(self, text: str | None) -> np.ndarray:
        """Places of the chosen runs that the text holds."""
        runs = byte_runs(text, lambda r: self.maybe[self.slot(r)])
        at = np.searchsorted(self.runs, runs)
        inside = at < len(self.runs)
        return at[inside][self.runs[at[inside]] == runs[inside]]

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]],
            fairness: float = 5.0, decay: float = 1e-3, rounds: int = 400) -> None:
        """Minimise the log loss, plus ``fairness`` times the squared score change over swapped pairs.

        The rarer label weighs more, by the root of the labels' ratio.
        Accelerated gradient steps, whose length follows from the largest
        curvature.
        """
        def matrix(rows: list[np.ndarray]) -> np.ndarray:
            out = np.zeros((len(rows), len(self.runs) + 1), np.float32)
            for i, held in enumerate(rows):
                out[i, held] = 1
            return out

        x = matrix(texts)
        x[:, -1] = 1
        change = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs])
        y = np.asarray(labels, np.float32)
        rate = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        weight = np.where(y > 0, ((1 - rate) / rate) ** 0.5, 1).astype(np.float32)
        count, pair_count = max(1.0, float(weight.sum())), max(1, len(change))
        w = ahead = np.zeros(x.shape[1], np.float32)
        top = np.ones_like(w)
        for _ in range(20):
            top = (x.T @ (weight * (x @ top)) / (4 * count)
                   + 2 * fairness * (change.T @ (change @ top)) / pair_count + decay * top)
            curvature = float(np.linalg.norm(top)) or 1.0
            top /= curvature
        for n in range(rounds):
            z = np.clip(x @ ahead, -30, 30)
            slope = (x.T @ (weight * (1 / (1 + np.exp(-z)) - y)) / count
                     + 2 * fairness * (change.T @ (change @ ahead)) / pair_count + decay * ahead)
            after = ahead - slope / (1.05 * curvature)
            ahead = after + n / (n + 3) * (after - w)
            w = after
        self.weights, self.base = w[:-1].astype(float), float(w[-1])

    def score(self, text: str | None) -> float:
        z = self.base + self.weights[self.held(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _telling_runs(sample: DataFrame, most: int) -> np.ndarray:
    """The runs whose presence tells most about the label, by the chi-squared measure."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, toxic = [], []

        def counts() -> pd.DataFrame:
            runs, at = np.unique(np.concatenate(held), return_inverse=True)
            marked = np.repeat(np.array(toxic) > 0, [len(h) for h in held])
            return pd.DataFrame({"run": runs, "texts": np.bincount(at, minlength=len(runs)),
                                 "toxic": np.bincount(at[marked], minlength=len(runs))})

        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                held.append(byte_runs(text))
                toxic.append(label)
                if sum(map(len, held)) > PIECE:
                    yield counts()
                    held, toxic = [], []
        if held:
            yield counts()

    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held, both = F.col("texts"), F.col("toxic")
    measure = F.try_divide(F.pow(both * F.lit(float(texts)) - held * F.lit(float(toxic)), 2),
                           held * (F.lit(float(texts)) - held + 1))
    rows = (sample.mapInPandas(count, "run long, texts long, toxic long").groupBy("run")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where("texts > 2")
            .orderBy(F.desc(measure), "run").limit(most).select("run").collect())
    return np.array([r["run"] for r in rows], np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = 5.0, most: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Train on at most ``most`` labelled documents outside the held-out fifth.

    They are chosen by a hash of doc_id and read whole, in tasks; the driver
    gets only which of the ``features`` runs each holds.  A document with
    several labels takes the highest.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.lit(2), "doc_id"), "doc_id").limit(most))
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    model = ToxicityModel(_telling_runs(sample, features))
    swaps = Swaps(groups)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, toxic in zip(frame["doc_id"], frame["text"], frame["toxic"]):
                rows.append((doc, toxic, model.held(text), [model.held(t) for t in swaps.swapped(text)]))
            yield pd.DataFrame(rows, columns=["doc_id", "toxic", "held", "others"])

    rows = sample.mapInPandas(read, "doc_id long, toxic int, held array<int>, others array<array<int>>").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["held"]))
    texts = [np.array(r["held"], np.int64) for r in rows]
    pairs = [(t, np.array(o, np.int64)) for r, t in zip(rows, texts) for o in r["others"]]
    model.fit(texts, np.array([r["toxic"] for r in rows]), pairs, fairness)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                   most: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of 0.5 or more) of every row.

    NULL and empty texts get the score of an empty text; repeated rows are
    scored each; without any labels all scores are 0.5; other columns are
    ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, groups, most=most))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype="float64")

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
