"""Quality score of a text by a small byte-level convolutional network in NumPy.

Bytes become vectors (learned, plus one channel that marks bytes repeating a
recent four-byte run).  Learned filters read overlapping chunks that cover the
whole text; each filter keeps its highest response, and the responses combine
into one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.llm.staging import staged

# A chunk is two blocks; neighbouring chunks share one.
BLOCK = 16
CHANNELS = 8
FILTERS = 24
# Longest distance at which a repeated run counts.
REACH = 32
# Bounds of the training sample: documents, and bytes of all together.
SAMPLE, SAMPLE_BYTES = 3000, 100_000_000


def repeats(raw: np.ndarray) -> np.ndarray:
    """1 where four bytes equal those at most REACH bytes earlier, else 0."""
    out = np.zeros(len(raw), bool)
    if len(raw) > 6:
        g = raw.astype(np.uint32)
        runs = g[:-3] | (g[1:-2] << 8) | (g[2:-1] << 16) | (g[3:] << 24)
        for lag in range(2, min(REACH, len(runs) - 1) + 1):
            out[lag:len(runs)] |= runs[lag:] == runs[:-lag]
    return out


class QualityNet:
    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
            "filters": rng.normal(0, 0.06, (2 * BLOCK * CHANNELS, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "base": np.zeros(1, np.float32),
        }
        self.p["bytes"][:, -1] = 0

    @staticmethod
    def padded(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's bytes, zero-filled to whole blocks and one chunk at least, and their repeats."""
        data = (text or "").encode()
        size = max(2, -(-len(data) // BLOCK)) * BLOCK
        raw = np.zeros(size, np.uint8)
        raw[:len(data)] = np.frombuffer(data, np.uint8)
        seen = np.zeros(size, bool)
        seen[:len(data)] = repeats(raw[:len(data)])
        return raw, seen

    def forward(self, raw: np.ndarray, seen: np.ndarray) -> tuple[float, tuple]:
        x = self.p["bytes"][raw]
        x[:, -1] = seen
        blocks = x.reshape(-1, BLOCK * CHANNELS)
        half = BLOCK * CHANNELS
        responses = blocks[:-1] @ self.p["filters"][:half]
        responses += blocks[1:] @ self.p["filters"][half:]
        at = responses.argmax(0)
        top = np.maximum(responses[at, np.arange(FILTERS)] + self.p["bias"], 0)
        z = float(np.clip(top @ self.p["out"] + self.p["base"][0], -30, 30))
        return 1 / (1 + np.exp(-z)), (blocks, at, top)

    def backward(self, raw: np.ndarray, error: float, kept: tuple, grads: dict[str, np.ndarray]) -> None:
        """Add the gradient of one text; only the winning chunk of each filter has one."""
        blocks, at, top = kept
        grads["base"] += error
        grads["out"] += error * top
        g = error * self.p["out"] * (top > 0)
        grads["bias"] += g
        chunks = np.concatenate([blocks[at], blocks[at + 1]], 1)
        grads["filters"] += (chunks * g[:, None]).T
        places = at[:, None] * BLOCK + np.arange(2 * BLOCK)
        back = (self.p["filters"].T * g[:, None]).reshape(FILTERS, 2 * BLOCK, CHANNELS)
        np.add.at(grads["bytes"], raw[places], back)

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = 14, batch: int = 32,
            rate: float = 0.01, seed: int = 4) -> None:
        """Adam on the log loss, with a falling step."""
        data = [self.padded(t) for t in texts]
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        share = np.clip(np.mean(labels), 0.01, 0.99) if labels else 0.5
        self.p["base"][0] = np.log(share / (1 - share))
        step, steps = 0, epochs * -(-len(data) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for start in range(0, len(order), batch):
                grads = {k: np.zeros_like(v) for k, v in self.p.items()}
                chosen = order[start:start + batch]
                for i in chosen:
                    score, kept = self.forward(*data[i])
                    self.backward(data[i][0], score - labels[i], kept, grads)
                grads["bytes"][:, -1] = 0
                step += 1
                now = rate * (1 - 0.95 * step / steps)
                for k, g in grads.items():
                    g /= len(chosen)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.005 * (g * g - second[k])
                    self.p[k] -= (now * (first[k] / (1 - 0.9**step))
                                  / (np.sqrt(second[k] / (1 - 0.995**step)) + 1e-7)).astype(np.float32)

    def score(self, text: str | None) -> float:
        return float(self.forward(*self.padded(text))[0])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> QualityNet:
    """Train on at most ``most`` labelled documents outside the held-out fifth.

    They are chosen by a hash of doc_id, whatever their length, and read whole;
    the sample ends before the document that would take it over ``most_bytes``
    of text.  A document with several labels takes the lowest.
    """
    order = F.xxhash64(F.lit(1), "doc_id")
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(order, "doc_id").limit(most))
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "size", F.octet_length(F.coalesce("text", F.lit("")))), "quality-sample")
    # The window sees the sample only.
    upto = F.sum("size").over(Window.orderBy(order, "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = sample.withColumn("upto", upto).where(F.col("upto") <= most_bytes).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    net = QualityNet()
    net.fit([r["text"] for r in rows], [int(r["quality"] > 0) for r in rows])
    return net


def score_documents(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of 0.3 or more) of every row.

    NULL and empty texts get the score of an empty text; repeated rows are
    scored each; without any labels all scores are 0.5 or near it; other
    columns are ignored.
    """
    net = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, most))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.value.score(t) for t in texts], dtype="float64")

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
