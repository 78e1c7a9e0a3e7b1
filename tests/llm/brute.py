"""Plain Python versions of the text operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def text_counts(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    w = words(text)
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    times = Counter(grams)
    covered = {j for i, g in enumerate(grams) if times[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not w:
        return set()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def components(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    """Smallest doc_id reachable over pairs with a Jaccard similarity of 0.75 or more."""
    sets = {d: shingles(t) for d, t in docs}
    root = {d: d for d in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in ids}


def removed_words(docs: list[tuple[int, str | None]], size: int = 50) -> dict[int, tuple[int, int, str]]:
    """n_words, n_removed and digest after windows that also start in a smaller doc_id are cut."""
    first: dict[tuple[str, ...], int] = {}
    for d, t in docs:
        w = words(t)
        for i in range(len(w) - size + 1):
            g = tuple(w[i:i + size])
            first[g] = min(d, first.get(g, d))
    out = {}
    for d, t in docs:
        w = words(t)
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < d
                for j in range(i, i + size)}
        out[d] = (len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def kept_lines(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    """n_lines, n_dropped and digest after lines of three or more documents are cut."""
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    held = defaultdict(set)
    for d, t in docs:
        for x in (t or "").split("\n"):
            if len(key(x)) >= 20:
                held[key(x)].add(d)
    out = {}
    for d, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == d]
        out[d] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return out


def crc(text: str | None) -> int:
    return zlib.crc32((text or "").encode())


def ranked(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], top: int) -> set[tuple[int, ...]]:
    """item_id, rank, doc_id and score of the best documents of each item, by scoring all documents."""
    def terms(text: str | None) -> Counter:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    held = [(d, terms(t)) for d, t in docs]
    n = sum(bool(bag) for _, bag in held)
    total = sum(bag.total() for _, bag in held)
    df = Counter(w for _, bag in held for w in bag)
    out = set()
    for item, text in items:
        scores = []
        for d, bag in held:
            m = 75 + 25 * bag.total() * n // max(1, total)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w, times in terms(text).items())
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)}
    return out


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every distinct sequence of first turns with its counts, by walking all conversations."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(words(node[-1][1])) if node else 0
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
             saved[node], digest(",".join(str(c) for c in own if len(conversations[c]) == len(node))))
            for node, own in members.items()}
