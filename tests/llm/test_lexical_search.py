"""Ranked search against scoring every document, on rows made up for the tests."""

import random

import numpy as np
import pytest

from riftlens.llm import lexical_search
from tests.llm import brute


def made_up(seed: int, count: int) -> tuple[list[tuple[int, str | None]], list[tuple[int, str | None]]]:
    """Documents with common and rare terms, copies, ties, odd characters and one long text; and items."""
    rng = random.Random(seed)
    terms = ["the", "THE", "Été", "x2", "naïve", *(f"t{i}" for i in range(60))]
    weights = [20, 5, 3, 3, 3, *(60 / (i + 1) for i in range(60))]

    def text(n: int) -> str:
        return "".join(w + rng.choice(" -\n.\x00") for w in rng.choices(terms, weights, k=n))

    texts = [None, "", " .-", *(text(rng.randrange(1, 80)) for _ in range(count)), text(5000)]
    texts += [texts[5]] * 40
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    items = [(i, text(rng.randrange(1, 25))) for i in range(12)]
    return list(zip(ids, texts)), [*items, (20, None), (21, ""), (22, "nowhere"), (23, texts[5]), (24, "the the t1")]


@pytest.mark.parametrize("segment", [300, lexical_search.SEGMENT])
def test_equals_scoring_every_document(spark, monkeypatch, segment):
    docs, items = made_up(1, 400)
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int"), top=7)
    assert {tuple(r) for r in found.collect()} == brute.ranked(docs, items, 7)


def test_parts_of_a_large_query_set_agree(spark):
    docs, items = made_up(2, 100)
    found = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), 5, part_bytes=400)
    assert {tuple(r) for r in found.collect()} == brute.ranked(docs, items, 5)


def test_blocks_are_skipped_only_by_their_bounds():
    """Few of many documents are scored, and a summary never lies below a document's score."""
    docs, _ = made_up(3, 3000)
    queries = lexical_search.Queries([(1, "t50 t51 t1 the"), (2, "t40 t58 t3")], 5)
    vectors = [(d, lexical_search.term_hashes(t)) for d, t in docs]
    held = [[np.flatnonzero(queries.vocabulary == h)[0] for h in v if h in queries.vocabulary] for _, v in vectors]
    bags = [np.unique(np.array(h, int), return_counts=True) for h in held]
    df = np.bincount(np.concatenate([t for t, _ in bags]), minlength=len(queries.vocabulary))
    queries.weigh(sum(len(v) > 0 for _, v in vectors), sum(len(v) for _, v in vectors), df)
    segment = lexical_search.Segment(
        queries, np.array([d for d, _ in docs]), np.array([len(v) for _, v in vectors]),
        np.array([len(t) for t, _ in bags]), np.concatenate([t for t, _ in bags]), np.concatenate([n for _, n in bags]))
    scored = []
    offer = queries.offer
    queries.offer = lambda q, scores, ids: (scored.append(len(ids)), offer(q, scores, ids))
    segment.search()
    assert sum(scored) < len(docs) / 2
    blocks = [np.arange(50, 90), np.arange(200, 230)]
    needed = queries.terms[0]
    bounds = segment.summarize(blocks, needed) @ queries.weights[0]
    for block, bound in zip(blocks, bounds):
        for d in block:
            own = slice(segment.start[d], segment.end[d])
            mine = dict(zip(segment.terms[own], segment.impact[own]))
            assert sum(w * mine.get(t, 0) for t, w in zip(needed, queries.weights[0])) <= bound


def test_no_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search_documents(none, item).count() == 0
    assert lexical_search.search_documents(spark.createDataFrame([(1, "the"), (None, "a")], none.schema),
                                           item.limit(0)).count() == 0
