"""Find personal data: fixed patterns, and boosted trees over looser candidates.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms.  Looser patterns then propose overlapping candidates, such as
numbers without a country prefix or addresses spelled with "at" and "dot".
Boosted trees judge each from its form and surroundings, and a threshold per
kind, set on documents kept aside, decides which are added.  They learn from
data in known forms and from candidates that cannot be personal data; a
candidate that may be real teaches nothing, however common its form is.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Of an e-mail address these find the mark and the host; the name is what leads up to it.
# Numbers start only where a run of digits does, candidates also end where one does.  So no pattern reads a long token again and again.
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_AT, _DOT = r"(?:@|\(at\)|\[at\]|\bat\b)", r"(?:\.|\(dot\)|\[dot\]|\bdot\b)"
LOOSE = {
    "email": re.compile(rf"[ ]?{_AT}[ ]?[A-Za-z0-9-]+(?:[ ]?{_DOT}[ ]?[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:[ ]?[.,][ ]?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./_-]{0,2}[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ()./_-]{0,3}[0-9]){6,14}(?![0-9])"),
}
NAME_CHARS = string.ascii_letters + string.digits + "._%+-"
# Documents that candidates are learned from, at most; chosen by a hash of doc_id.
SAMPLE = 20_000
# Share of added spans that must be right on the documents kept aside.
PRECISION = 0.98
Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def matches(patterns: dict[str, re.Pattern], kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each match, from left to right and without overlaps."""
    if kind != "email":
        yield from (m.span() for m in patterns[kind].finditer(text))
        return
    done = 0
    for m in patterns[kind].finditer(text):
        before = text[done:m.start()]
        name = before[len(before.rstrip(NAME_CHARS)):]
        if patterns is LOOSE:
            name = name.lstrip(".")
        done = m.end() if name else m.start() + 1
        if name:
            yield m.start() - len(name), m.end()


class Taken:
    """Spans without overlaps, in order."""

    def __init__(self, spans: list[Span] = ()):
        self.spans: list[tuple[int, int]] = []
        for start, _, end in sorted(spans):
            if self.spans and start < self.spans[-1][1]:
                start, end = self.spans[-1][0], max(end, self.spans.pop()[1])
            self.spans.append((start, end))

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.spans, (end,))
        return at > 0 and self.spans[at - 1][1] > start

    def add(self, start: int, end: int) -> None:
        insort(self.spans, (start, end))


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that pass their checks, by start, then kind."""
    if not re.search("[0-9@]", text):
        return []
    return sorted((start, k, end) for k, kind in enumerate(KINDS)
                  for start, end in matches(PATTERNS, kind, text) if _valid(kind, text[start:end]))


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates of the looser patterns that touch no span already found."""
    if not re.search("[0-9@]| dot |[(\\[]dot[)\\]]", text):
        return []
    found = Taken(taken)
    return [(start, k, end) for k, kind in enumerate(KINDS) for start, end in matches(LOOSE, kind, text)
            if not found.touches(start, end)]


HINTS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|card|visa|credit|mail|contact|ip|host|address)\b")


def features(text: str, span: Span) -> list[float]:
    """Form and surroundings of a span.  The marks that fixed patterns insist on are left out."""
    start, kind, end = span
    body, before, after = text[start:end].lstrip("+"), text[max(0, start - 30):start], text[end:end + 1]
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    return [kind, len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            body.count("("), body.count("-"), body.count("."), body.count(" "), body.count("/") + body.count("_"),
            float(luhn(digits)) if digits else 0.0, float(max((int(g[:4]) for g in groups), default=0) <= 255),
            float(before[-1:].isalnum() or before[-1:] in ("+", "=", '"', ".", "-")) if before else 0.0,
            float(after.isalnum() or after in ('"', "-", "_")) if after else 0.0,
            float(bool(HINTS.search(before))),
            float(bool(re.search(r"@|[(\[]at[)\]]", body)) or bool(re.search(r"\bat\b.*\bdot\b", body))),
            float(len(re.findall("[A-Za-z]+", body)))]


# Marks of code, longer numbers and longer tokens right before and after a candidate.
CODE_BEFORE = re.compile(r"(?:[A-Za-z0-9_=/#$\[{]|[0-9][.,:-])$")
CODE_AFTER = re.compile(r"[A-Za-z0-9_\]}%]|[.,:/-][0-9]")


def surely_wrong(text: str, span: Span) -> bool:
    """Whether a loose candidate cannot be personal data, by its checksum, length, form or the code around it."""
    start, kind, end = span
    body = text[start:end]
    groups = re.findall("[0-9]+", body)
    if CODE_BEFORE.search(text[max(0, start - 2):start]) or CODE_AFTER.match(text[end:end + 2]):
        return True
    if KINDS[kind] == "email":  # a full stop between two sentences
        return bool(re.search(r"\. | \.", body))
    if KINDS[kind] == "ip":  # lists of numbers mix their marks or put a space after commas
        marks = set(re.findall("[^0-9]+", body))
        return max(map(int, groups)) > 255 or len(marks) > 1 or not marks <= {" . ", ". ", ","}
    if KINDS[kind] == "card":
        return not _valid("card", body)
    years = [bool(re.fullmatch("(?:19|20)[0-9]{2}", g)) for g in groups]
    dated = any(years) and all(y or len(g) <= 2 for y, g in zip(years, groups))
    short = len(groups) == 1 and len(groups[0]) < 10
    return dated or short or "_" in body or bool(re.fullmatch(r"[0-9]+\.[0-9]+", body))


def respelled(kind: int, body: str, rng: random.Random) -> str:
    """The same datum as people also write it; such forms count as right in training."""
    if KINDS[kind] == "email":
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("@", " dot ")])
        name, _, host = body.partition("@")
        return name + at + host.replace(".", dot)
    if KINDS[kind] == "phone":
        return rng.choice([body.lstrip("+"), re.sub(r"^\+[0-9]{1,3}[ .-]?", "", body)])
    if KINDS[kind] == "card":
        return rng.choice([".", "  "]).join(body[i:i + 4] for i in range(0, len(body), 4)) if body.isdigit() else body
    return body.replace(".", rng.choice([" . ", ". ", ","]))


@dataclass
class BoostedTrees:
    """Gradient boosting on the log loss; every tree asks DEPTH questions, one per level."""

    base: float = 0.0
    trees: list[tuple[list[tuple[int, float]], np.ndarray]] = field(default_factory=list)

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for splits, leaves in self.trees:
            out += leaves[self._leaf(splits, x)]
        return out

    @staticmethod
    def _leaf(splits: list[tuple[int, float]], x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), int)
        for f, cut in splits:
            at = 2 * at + (x[:, f] > cut)
        return at

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(x)))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3) -> None:
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        cuts = [(f, c) for f in range(x.shape[1])
                for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 18)))[:-1]]
        sides = np.array([x[:, f] > c for f, c in cuts], int) if cuts else np.zeros((0, len(x)), int)
        raw = np.full(len(x), self.base)
        for _ in range(rounds if cuts else 0):
            p = 1 / (1 + np.exp(-raw))
            g, h = y - p, p * (1 - p)
            at, splits = np.zeros(len(x), int), []
            for level in range(depth):
                leaves = 2 ** (level + 1)

                def gain(side: np.ndarray) -> float:
                    leaf = 2 * at + side
                    return float((np.bincount(leaf, g, leaves)**2 / (np.bincount(leaf, h, leaves) + 1)).sum())

                best = max(range(len(cuts)), key=lambda i: gain(sides[i]))
                splits.append(cuts[best])
                at = 2 * at + sides[best]
            values = rate * np.bincount(at, g, 2**depth) / (np.bincount(at, h, 2**depth) + 1)
            self.trees.append((splits, values))
            raw += values[at]


@dataclass
class Judge:
    """Trees and the probability from which a candidate of each kind is accepted."""

    trees: BoostedTrees
    least: list[float]

    def added(self, text: str, taken: list[Span]) -> list[Span]:
        """Accepted candidates; of overlapping ones the most probable stays."""
        spans = loose_spans(text, taken) if min(self.least) <= 1 else []
        if not spans:
            return []
        p = self.trees.probability(np.array([features(text, s) for s in spans]))
        out, kept = [], Taken()
        for chance, span in sorted(zip(p, spans), key=lambda x: (-x[0], x[1])):
            if chance >= self.least[span[1]] and not kept.touches(span[0], span[2]):
                out.append(span)
                kept.add(span[0], span[2])
        return out


def examples(text: str, rng: random.Random) -> Iterator[tuple[list[float], int]]:
    """Training rows of a text: fixed spans as found and respelled are right, candidates that cannot be real wrong."""
    found = fixed_spans(text)
    for span in found:
        start, kind, end = span
        yield features(text, span), 1
        other = respelled(kind, text[start:end], rng)
        yield features(text[max(0, start - 40):start] + other + text[end:end + 5],
                       (min(start, 40), kind, min(start, 40) + len(other))), 1
        for k in range(len(KINDS)):  # the same text under another kind is wrong
            if k != kind:
                yield features(text, (start, k, end)), 0
    for span in loose_spans(text, found):
        if surely_wrong(text, span):
            yield features(text, span), 0


def fit_judge(docs: DataFrame, most: int = SAMPLE) -> Judge:
    """Learn from at most ``most`` documents; every fourth sets the thresholds instead."""
    chosen = (docs.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64(F.lit(2), "doc_id"), "doc_id").limit(most))
    near = F.expr(r"text rlike '[0-9@]'")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, right = [], [], []
            for d, t in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for x, y in examples(t.as_py(), random.Random(d)):
                    ids.append(d)
                    rows.append(x)
                    right.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(pa.float64())),
                                              pa.array(right, pa.int32())], ["doc_id", "x", "y"])

    rows = (docs.select(F.col("doc_id").cast("long"), "text").where(near).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(learn, "doc_id long, x array<double>, y int").distinct()
            .orderBy(F.xxhash64("doc_id", "x", "y")).limit(2 * most).collect())
    trees, least = BoostedTrees(), [2.0] * len(KINDS)
    aside = np.array([zlib.crc32(str(r["doc_id"]).encode()) % 4 == 0 for r in rows], bool)
    y = np.array([r["y"] for r in rows])
    if aside.any() and not aside.all() and y.any():
        x = np.array([r["x"] for r in rows])
        trees.fit(x[~aside], y[~aside])
        p = trees.probability(x[aside])
        for k in range(len(KINDS)):
            mine = x[aside][:, 0] == k
            order = np.argsort(-p[mine], kind="stable")
            right = np.cumsum(y[aside][mine][order]) / np.arange(1, mine.sum() + 1)
            good = np.flatnonzero(right >= PRECISION)
            if len(good):
                least[k] = max(0.5, float(p[mine][order][good[-1]]))
    return Judge(trees, least)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def find_personal_data(docs: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Spans of personal data in every row's text.

    Returns doc_id, n_email, n_ip, n_card, n_phone (fixed patterns), base_spans
    and spans (all).  Spans are written kind:start:end in characters, the end
    exclusive, by start, then kind, joined by commas.  NULL and empty texts
    have none; repeated rows are searched each; other columns are ignored.
    """
    judge = docs.sparkSession.sparkContext.broadcast(fit_judge(docs, most))
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_spans", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for t in batch["text"]:
                text = t.as_py() or ""
                found = fixed_spans(text)
                counts.append([sum(k == s[1] for s in found) for k in range(len(KINDS))])
                base.append(written(found))
                every.append(written(found + judge.value.added(text, found)))
            by_kind = list(zip(*counts)) or [()] * len(KINDS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in by_kind],
                 pa.array(base, pa.string()), pa.array(every, pa.string())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string")


def redacted(text: str, spans: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    out, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(end) > at:
            out += [text[at:int(start)], f"[{kind}]" if int(start) >= at else ""]
            at = int(end)
    return "".join(out) + text[at:]
