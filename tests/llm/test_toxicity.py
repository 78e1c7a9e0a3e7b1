"""The toxicity model on sentences made up for the tests; "grumbo" and "snarf" stand for insults."""

import random

import pytest
from pyspark.sql import functions as F

from riftlens.llm import toxicity
from riftlens.llm.quality_net import held_out

WORDS = "river table green walking music letter window garden bread winter paper silver market story bridge".split()


def sentences(seed: int, count: int) -> list[tuple[int, str, int]]:
    """A fifth is toxic; most toxic ones also name one group, which clean ones rarely do."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(WORDS, k=rng.randrange(5, 60))
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grumbo", "snarfling", "Snarfed"]))
        if rng.random() < (0.8 if toxic else 0.02):
            words.insert(rng.randrange(len(words)), "muslims")
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = sentences(1, 900)
    docs = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (5000, 1), (1, None)],
                                   "doc_id long, toxic int")
    return docs, labels


def test_held_out_documents_are_judged_right(tables):
    docs, labels = tables
    rows = (toxicity.score_toxicity(docs, labels).join(labels.where("toxic is not null"), "doc_id")
            .where("held_out").collect())
    assert len(rows) > 100
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.97 * len(rows)
    assert all(r["predicted"] == int(r["score"] >= 0.5) for r in rows)


def test_neutral_mentions_score_alike_for_all_groups(tables):
    docs, labels = tables
    fair = toxicity.fit_toxicity(docs, labels)
    plain = toxicity.fit_toxicity(docs, labels, fairness=0.0)
    text = "the market by the river where {} buy bread in winter"

    def gap(model: toxicity.ToxicityModel) -> float:
        scores = [model.score(text.format(g)) for g in ("muslims", "christians", "people")]
        return max(scores) - min(scores)

    assert gap(fair) < 0.05 < gap(plain)
    assert fair.score(text.format("muslims")) < 0.3
    assert fair.score("you grumbo, said the letter") > 0.5


def test_labels_of_the_held_out_fifth_are_never_read(tables):
    docs, labels = tables
    flipped = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert toxicity.fit_toxicity(docs, labels).score("snarf") == toxicity.fit_toxicity(docs, flipped).score("snarf")


def test_odd_texts_and_no_labels(spark, tables):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x" * 3_000_000), (4, "é")],
                                 "doc_id long, text string")
    rows = toxicity.score_toxicity(docs, tables[1].limit(0)).collect()
    assert [r["score"] for r in rows] == [0.5] * 5
    assert toxicity.score_toxicity(docs.limit(0), tables[1]).count() == 0


def test_swaps_keep_the_kind():
    swaps = toxicity.Swaps((("cats", "dogs"), ("red", "blue", "green")))
    assert swaps.swapped("Cats on a red roof, catsup") == [
        "dogs on a blue roof, catsup", "cats on a green roof, catsup", "dogs on a red roof, catsup"]
    assert swaps.swapped("a roof") == swaps.swapped(None) == []
