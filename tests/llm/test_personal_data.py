"""Personal data in texts made up for the tests; no address, card or number is real."""

import random
import re
import time

from riftlens.llm import personal_data as pii


def test_fixed_patterns():
    text = "é a.b@c-d.example.org 1.2.3.4 1.2.3.400 4111 1111 1111 1111 4111111111111112 +1 (632) 555-4827 +12"
    spans = pii.written(pii.fixed_spans(text)).split(",")
    assert [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in spans] == [
        ("email", "a.b@c-d.example.org"), ("ip", "1.2.3.4"), ("phone", "+1 (632) 555-4827")]
    assert pii.written(pii.fixed_spans("card 4111-1111-1111-1111 here")) == "card:5:24"
    assert pii.redacted(text[:30], pii.written(pii.fixed_spans(text[:30]))) == "é [email] [ip] "


def test_trees_add_respelled_forms_only(spark):
    rng = random.Random(4)

    def number() -> str:
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    rows = []
    for i in range(600):
        kind = i % 4
        datum = (number() if kind == 0 else f"user{i}@mail.example.com" if kind == 1 else
                 f"code {rng.randrange(10**8, 10**9)}" if kind == 2 else f'token = "{rng.randrange(16**20):x}"')
        rows.append((i, f"some words before {datum} and some after"))
    rows += [(9000, "call (632) 555-4827 now"), (9001, 'token = "97f12345678901aa"'), (9002, None), (None, number())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert all((got[i].n_phone, got[i].n_email) == (int(i % 4 == 0), int(i % 4 == 1)) for i in range(600))
    assert all(not got[i].spans for i in range(600) if i % 4 > 1) and not got[9001].spans
    assert got[9000].spans.startswith("phone:") and not got[9000].base_spans
    assert got[9002].spans == "" and got[None].n_phone == 1
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_common_respelled_data_are_still_added(spark):
    """Data without the usual marks are found although most documents hold some; dates and codes are not."""
    rng = random.Random(6)

    def number() -> str:
        return f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    makers = [lambda i: f"+1 {number()}", lambda i: f"user{i}@mail.example.com", lambda i: number(),
              lambda i: f"name{i}(at)host(dot)org", lambda i: f"code {rng.randrange(10**8, 10**9)}",
              lambda i: f"{rng.randrange(1950, 2025)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}",
              lambda i: f"they met at home{i}. Then"]
    rows = [(i, f"some words before {makers[i % 7](i)} and some after") for i in range(1400)]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = ["phone", "email", "phone", "email", "", "", ""]
    assert all(got[i].spans.split(":")[0] == kinds[i % 7] for i in got)
    assert not any(got[i].base_spans for i in got if i % 7 > 1)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_spans_equal_the_plain_patterns():
    """On random texts of the characters that the patterns turn on."""
    rng = random.Random(8)
    for _ in range(30_000):
        text = "".join(rng.choices("ab1290.@-+ (_é", [3, 1, 3, 2, 1, 2, 5, 4, 1, 2, 2, 1, 1, 1], k=rng.randrange(30)))
        for kind, pattern in PLAIN.items():
            assert list(pii.matches(pii.PATTERNS, kind, text)) == [m.span() for m in re.finditer(pattern, text)], text


def test_long_tokens_take_seconds():
    judge = pii.Judge(pii.BoostedTrees(0.0), [0.5] * 4)
    for token in ("a", "7", "1.", "a@", "(at)b.c ,", "+1 ", "a-at-"):
        text = token * (2_000_000 // len(token))
        start = time.perf_counter()
        found = pii.fixed_spans(text)
        if token in ("a", "7"):
            assert judge.added(text, found) == [] == found
        assert time.perf_counter() - start < 20


def test_recall_of_each_kind():
    """Every datum in a usual form is found, whatever stands around it."""
    rng = random.Random(9)

    def card() -> str:
        digits = [rng.randrange(10) for _ in range(15)]
        last = next(d for d in range(10) if pii.luhn("".join(map(str, [*digits, d]))))
        return "".join(map(str, [*digits, last]))

    makers = {"email": lambda: f"u{rng.random()}@mail.example.org", "card": card,
              "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
              "phone": lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"}
    for kind, make in makers.items():
        for _ in range(300):
            text = rng.choice(["", "é ", "see: ", "x\n"]) + (datum := make()) + rng.choice(["", ", and", "\n", " é"])
            start = text.index(datum)
            assert (start, pii.KINDS.index(kind), start + len(datum)) in pii.fixed_spans(text)
