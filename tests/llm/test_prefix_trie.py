"""The prefix trie against a walk through all conversations, made up for the tests."""

import random

import pytest

from riftlens.llm import prefix_trie as pt
from tests.llm import brute


def conversations(seed: int = 1) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats that branch, repeat whole, end inside others, are long, or have no turns."""
    rng = random.Random(seed)
    out = {-5: [], 3: [], 9000: [("user", "hi")]}
    for c in range(10, 150):
        out[c] = [(rng.choice(["user", ""]), "word " * rng.randrange(3)) for _ in range(rng.randrange(6))]
    for c in range(5000, 5030):
        out[c] = [("user", "the same first turn"), ("assistant", "the same answer")]
    long = [("user", f"turn {i}") for i in range(300)]
    return out | {200: long, 201: long, 202: long[:150] + [("user", "another")] * 90}


@pytest.mark.parametrize("cells", [pt.CELLS, 16])
def test_equals_a_walk_through_all_conversations(spark, cells):
    chats = conversations()
    rows = [(c, None if i == 0 else i, r or None, t or None, "x")
            for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*chats, 3]], "conv_id long")
    found = pt.prefix_trie(turns.repartition(5), ids, cells).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute.trie(chats)


def test_most_tails_are_proved_single(spark):
    rows = [(c, i, "user", f"{c} {i}" if i else "hello") for c in range(300) for i in range(5)]
    prefixes = pt.prefixes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    single = {(r["conv_id"], r["depth"]) for r in pt._screened(prefixes, pt.CELLS).where("single").collect()}
    assert not any(depth == 1 for _, depth in single)
    assert len(single) > 0.9 * 300 * 4


def test_repeated_rows_are_turns_and_no_turns_give_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "lost")]
    found = {(r["depth"], r["conv_id"], r["n_convs"]) for r in pt.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(0, 1, 2), (1, 1, 2), (2, 1, 1)}
    assert pt.prefix_trie(spark.createDataFrame([], schema)).count() == 0
