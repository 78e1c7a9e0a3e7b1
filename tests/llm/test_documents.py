"""Document operators against plain Python versions, on rows made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riftlens.llm import (
    decision_list, decontaminate, line_runs, mixing, near_dup, quality_net, repeated_text, sharding)
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Texts of odd forms: none, empty, copies, near copies, shared passages and lines, one very long."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Été", "ÉTÉ", "x|y", "a.b", "straße", "İx", *(f"w{i}" for i in range(400))]

    def text(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice("      \n\t") for _ in range(n))

    passage, line = text(70), "A line that many documents SHARE, word for word"
    near = text(300).split(" ")
    out: list[str | None] = [None, "", " \n\t ", "one", "a b c d", "A b C d", text(6000)]
    out += [passage + " " + text(40), text(30) + " " + passage, text(20) + "\n" + passage + "\n" + text(9)]
    for i in range(8):
        copy = list(near)
        for _ in range(i):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        out.append(" ".join(copy))
    out += [f"{text(12)}\n  {line.lower() if i % 2 else line}\t\n{line}" for i in range(5)]
    out += ["no break space words\x0b\x0cmore\x1cand\x85more " * 9] * 2
    return out + [out[7], out[6], "la la la " * 40, "# $ | " * 60]


@pytest.fixture(scope="module")
def texts():
    order = made_up_texts()
    random.Random(2).shuffle(order)
    return list(enumerate(order))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", [None, "a", "b", ""][i % 4] if i % 3 else "a", 0)
                                  for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(12)] + [(None, 1, 0), (3, None, 1), (4, 0, 0)],
                                 "doc_id long, quality int, toxic int")


def by_id(df) -> dict:
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_counts_match_plain_python(docs, labels, texts):
    got = by_id(decision_list.judge_documents(docs, labels))
    for i, t in texts:
        r, counts = got[i], brute.text_counts(t)
        assert counts == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words), t
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_rules_separate_what_a_threshold_separates():
    rng = decision_list.np.random.default_rng(0)
    table = {name: rng.random(900) for name in decision_list.FEATURES}
    table["bad"] = (table["capital_share"] > 0.8) | (table["symbols_per_word"] > 0.9)
    rules = decision_list.learn_rules(table)
    marked = decision_list.np.any([decision_list._covers(r, table) for r in rules], axis=0)
    assert (marked == table["bad"]).mean() > 0.95


def test_near_duplicates_match_all_pairs(docs, texts):
    got, want = by_id(near_dup.near_duplicates(docs)), brute.components(texts)
    for i, t in texts:
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(brute.shingles(t)), want[i], want[i] == i)


def test_texts_outside_a_buckets_main_group_find_their_only_partner(spark):
    """In one bucket: a group, a text that only one member resembles, one that none does, and a pair."""
    def text(words):
        return " ".join(f"w{w}" for w in words)

    texts = [text(range(300))] * 12
    texts[5] = text([*range(30, 300), *range(1000, 1030)])
    texts += [text([*range(60, 300), *range(1000, 1060)]), text(range(2000, 2100)),
              text(range(3000, 3100)), text(range(3001, 3101))]
    nodes = range(len(texts))
    got = near_dup.remaining_links(
        spark.createDataFrame([(7, n, len(texts)) for n in nodes], "bucket long, node long, size long"),
        spark.createDataFrame([(n, 0 if n < 12 else n) for n in nodes], "node long, component long"),
        spark.createDataFrame(list(zip(nodes, texts)), "node long, text string"), 75)
    similar = brute.components([(0, texts[0]), (12, texts[12])])
    assert similar[12] == 12, "the text must not resemble the rest of the group"
    assert {tuple(sorted(r)) for r in got.collect()} == {(0, 12), (14, 15)}


def test_near_duplicates_of_repeated_ids_go_by_text(spark):
    """A text goes only if it is a copy itself, and equal rows leave one."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c + " more"), (4, ""), (4, ""), (None, a), (None, a)]
    left = near_dup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    of_three = [r.text for r in left if r.doc_id == 3]
    assert len(of_three) == 1 and of_three[0] in (c, c + " more")
    assert sorted((r.doc_id or 0, r.text) for r in left if r.doc_id != 3) == [(0, a), (0, a), (1, a), (2, b), (4, "")]


def test_repeated_passages_match_all_windows(docs, texts):
    got, want = by_id(repeated_text.cut_repeated_text(docs)), brute.removed_words(texts)
    assert {i: (r.n_words, r.n_removed, brute.digest(r.text)) for i, r in got.items()} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_passage_quoted_everywhere_does_not_fill_one_shard(spark, monkeypatch):
    """Many documents quote one passage, each with words of its own around it."""
    quote = " ".join(f"q{i}" for i in range(55))
    texts = [(i, " ".join(f"d{i}w{j}" for j in range(45)) + f" {quote} " + " ".join(f"d{i}v{j}" for j in range(45)))
             for i in range(120)]
    texts += [(200 + i, t) for i, t in enumerate(made_up_texts())]
    limit, search = 1500, repeated_text._search_shard

    def search_small(rows):
        assert sum(len(bytes(w).split()) for w in rows["words"]) <= 3 * limit, "a shard holds too much"
        return search(rows)

    monkeypatch.setattr(repeated_text, "SHARD_WORDS", limit)
    monkeypatch.setattr(repeated_text, "_search_shard", search_small)
    got = by_id(repeated_text.cut_repeated_text(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {i: (r.n_words, r.n_removed, brute.digest(r.text)) for i, r in got.items()} == brute.removed_words(texts)


def test_common_lines_match_plain_python(docs, texts):
    got, want = by_id(line_runs.drop_common_lines(docs)), brute.kept_lines(texts)
    assert {i: (r.n_lines, r.n_dropped, brute.digest(r.text)) for i, r in got.items()} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_shards_are_even_and_keep_equal_texts(docs, texts):
    got = by_id(sharding.shard_documents(docs, 3))
    slots, shards = defaultdict(list), defaultdict(set)
    for i, t in texts:
        assert (got[i]["size"], got[i].text_crc32) == (len((t or "").encode()) + 1, brute.crc(t))
        slots[got[i].shard].append(got[i].slot)
        shards[t or ""].add(got[i].shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    loads = defaultdict(int)
    for r in got.values():
        loads[r.shard] += r["size"]
    largest = max(sum(len((t or "").encode()) + 1 for _, t in texts if (t or "") == u) for u in {t or "" for _, t in texts})
    assert max(loads.values()) <= max(largest, 1.1 * sum(loads.values()) / 3)
    assert sharding.least_loaded([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_mix_reaches_its_targets(docs, texts):
    got = by_id(mixing.mix_sources(docs))
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for i, t in texts:
        r = got[i]
        assert r["size"] == len(brute.words(t)) and 0 <= r.taken <= 2 * r["size"]
        words[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    longest = max(r["size"] for r in got.values())
    assert all(abs(taken[s] - target[s]) <= longest / 2 and target[s] <= 2 * words[s] for s in words)
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {i: r.taken // r["size"] for i, r in got.items() if r.taken}


def test_mix_shares_by_weight_and_reshares_what_a_source_cannot_give(spark):
    """Weights 5, 2, 1, 5 in code point order, NULL last; targets stop at twice a source."""
    sizes = {"B": 1000, "a": 400, "b": 3000, None: 100}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    # 6,750 words by weight would give 2,596, 1,038, 519 and 2,596: all but "b" reach their limit.
    assert got == pytest.approx({"B": 2000, "a": 800, "b": 3750, None: 200})
    even = spark.createDataFrame([(s, 10_000) for s in "abcdefgh"], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(even).collect()}
    assert got == pytest.approx({s: 20_000 if s in "adg" else w * 60_000 / 8 for s, w in zip("abcdefgh", [5, 2, 1] * 3)})


def test_mix_ends_between_equal_rows(spark):
    """Rows that repeat whole, or but for another column, don't overshoot the target."""
    rows = [(1, "ten words in this text which all the rows repeat", "a", 0)] * 50
    rows += [(i, "w " * 10, "b", i) for i in range(100, 200)] + [(2, "x " * 10, "c", i % 7) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, end long").repartition(7)
    target = {r.source: r.target for r in mixing.mix_sources(docs).collect()}
    taken = Counter(r.source for r in mixing.mixed_documents(docs).collect())
    assert all(abs(10 * taken[s] - target[s]) <= 5 for s in target)
    assert any(target[s] % 500 for s in "ac")


def test_leaks_are_found_with_question_and_answer(spark, docs):
    rng = random.Random(8)
    items = [" ".join(f"q{rng.randrange(900)}" for _ in range(20)) + ". " + " ".join(
        f"a{rng.randrange(900)}" for _ in range(8)) + "." for _ in range(150)]
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (998, None), (999, " ")], "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(200))
    rows = [(1000, filler + " " + items[7].upper() + " " + filler), (1001, items[9].split(". ")[0] + " " + filler),
            (None, items[3])]
    more = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA).unionByName(docs)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(more, bench).collect()} == {(1000, 7), (None, 3)}
    clean = decontaminate.without_leaks(more, bench)
    assert clean.columns == more.columns and clean.count() == more.count() - 2


def test_short_items_never_match_single_words(spark):
    """An item of a word or a few is no leak; one of several words counts only word for word."""
    items = [(1, "Yes."), (2, "True"), (3, "Is it? No."), (4, "Which river crosses the old town? Vltava.")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = ["Yes, is it true? No.", "yes " * 70, "The river Vltava crosses the old town, which is it?",
             "Q: which river crosses the old town -- VLTAVA!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == {(3, 4)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()} == {0, 1, 2, 4}


def test_leaks_equal_plain_bm25_over_all_passages_and_items():
    rng = random.Random(12)
    items = [(i, " ".join(f"q{int(rng.paretovariate(0.7)) % 200}" for _ in range(rng.randrange(10, 60))) + f". a{i} b{i}.")
             for i in range(60)]
    index = decontaminate.ItemIndex(items)
    bags = [Counter(decontaminate.item_words(t)) for _, t in items]
    mean = sum(b.total() for b in bags) / len(bags)
    df = Counter(w for b in bags for w in b)
    weights = [{w: math.log1p((len(items) - df[w] + 0.5) / (df[w] + 0.5)) * tf * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * b.total() / mean)) for w, tf in b.items()} for b in bags]
    found = 0
    for _ in range(60):
        text = " ".join(rng.choice(items)[1] if rng.random() < 0.3 else f"q{rng.randrange(200)}" for _ in range(60))
        words = decontaminate.item_words(text)
        want = {}
        for start in range(0, len(words), decontaminate.STEP):
            passage = set(words[start:start + decontaminate.PASSAGE])
            near = words[max(0, start - index.longest):start + decontaminate.PASSAGE + index.longest]
            for i, own in enumerate(weights):
                score = sum(x for w, x in own.items() if w in passage) / sum(own.values())
                if score >= decontaminate.THRESHOLD and min(index.confirm(i, near)) >= decontaminate.OVERLAP:
                    want[i] = max(score, want.get(i, 0))
        got = {i: x[0] for i, x in index.leaks(text).items()}
        assert got == pytest.approx(want)
        found += len(got)
    assert found > 50


def test_items_longer_than_a_passage_are_found():
    """Reading passages of any length, copied whole at any offset; only the question does not count."""
    rng = random.Random(5)
    items = [(n, " ".join(f"r{rng.randrange(5000)}" for _ in range(n)) + ". " + " ".join(
        f"a{rng.randrange(900)}" for _ in range(8)) + ".") for n in (20, 57, 90, 150, 400, 1000)]
    index = decontaminate.ItemIndex(items)
    for place, (_, text) in enumerate(items):
        for offset in (0, 17, 40):
            before, after = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("f", offset), ("g", 1100)))
            assert set(index.leaks(f"{before} {text} {after}")) == {place}
            assert not index.leaks(f"{before} {text.split('. ')[0]} {after}")


def test_leak_scores_do_not_depend_on_benchmark_parts(spark, monkeypatch):
    rng = random.Random(9)
    items = [" ".join(f"q{int(rng.paretovariate(0.6)) % 300}" for _ in range(20 + i % 9)) + f". a{i} b{i} c{i}." for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t.split()[4:])) for i, t in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (99, " ")], "item_id long, text string")

    def scores() -> dict:
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in decontaminate.find_leaks(docs, bench).collect()}

    whole = scores()
    monkeypatch.setattr(decontaminate, "PART", 25)
    assert len(whole) > 30 and scores() == whole


def test_network_learns_and_scores_any_text():
    rng = random.Random(3)
    good = [" ".join(f"{chr(97 + rng.randrange(26))}{rng.choice(['ing', 'er', 'tion'])}" for _ in range(60)) + "." for _ in range(80)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:40]] + ["word " * 90] * 5
    net = quality_net.QualityNet()
    net.fit(good[:60] + bad[:30], [1] * 60 + [0] * 30, epochs=10)
    assert all(net.score(t) > 0.5 for t in good[60:]) and all(net.score(t) < 0.3 for t in bad[30:40])
    assert all(0 <= net.score(t) <= 1 for t in (None, "", "x", "\x00" * 99, "é" * 100_000))


def test_stages_keep_columns_of_any_name(spark, docs, labels):
    """Filtering, mixing and sharding take repeated rows and columns named like their own."""
    odd = docs.unionByName(docs.where("doc_id < 9"))
    for name in ("of_doc", "of_text", "text_key", "row", "row_key", "tie", "end", "times", "kept", "g1"):
        odd = odd.withColumn(name, F.lit("clash"))
    bench = spark.createDataFrame([(1, "never said before anywhere at all. by anyone.")], "item_id long, text string")
    for stage in (lambda d: decision_list.kept_documents(d, labels), near_dup.without_near_duplicates,
                  lambda d: decontaminate.without_leaks(d, bench), mixing.mixed_documents):
        for some in (odd, odd.limit(0)):
            out = stage(some)
            assert out.columns == odd.columns and out.where("doc_id is null or row <> 'clash'").count() == 0
            assert (out.count() > 0) == (some is odd)
    sharded = sharding.with_shards(odd)
    assert sharded.columns == [*odd.columns, "shard"] and sharded.count() == odd.count()
    assert sharded.where("shard not between 0 and 7").count() == 0


@pytest.mark.parametrize("run", [
    lambda d, x: decision_list.judge_documents(d, x), lambda d, x: near_dup.near_duplicates(d),
    lambda d, x: repeated_text.cut_repeated_text(d), lambda d, x: line_runs.drop_common_lines(d),
    lambda d, x: sharding.shard_documents(d), lambda d, x: mixing.mix_sources(d),
    lambda d, x: quality_net.score_documents(d, x)])
def test_missing_and_repeated_ids_and_clashing_columns(docs, labels, run):
    """Every operator returns a row per input row, whatever the ids and extra columns."""
    odd = docs.limit(6).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(7)))
    odd = odd.unionByName(docs.where("doc_id < 9")).unionByName(docs.where("doc_id < 2"))
    for name in ("size", "node", "key", "shard", "row", "h1", "kept", "gone", "score"):
        odd = odd.withColumn(name, F.lit("clash"))
    assert run(odd, labels).count() == odd.count()
    assert run(docs.limit(0), labels.limit(0)).count() == 0
