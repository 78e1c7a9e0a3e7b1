"""Words of a text: maximal runs of characters other than ASCII whitespace.

The same rule in two forms: Spark columns, and NumPy over UTF-8 bytes for the
operators that work inside Python tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


# Random odd multiplier and per-byte values for word hashes; fixed, so hashes agree everywhere.
_RNG = np.random.default_rng(20240607)
_BYTE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RNG.integers(2**61, 2**62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` or more powers of the multiplier (or its inverse) modulo 2^64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if kind == "base" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every span of ``values``.

    Differences of one running sum give each span's part of it, which is then
    shifted back to the span's start.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("base", len(values))[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("inverse", len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, breaks: np.ndarray = _IS_SPACE) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; ``breaks`` marks the bytes between words."""
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(breaks[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _span_sums(_BYTE[raw], edges[::2], edges[1::2])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run of words, from the words' hashes."""
    return _span_sums(hashes, starts, ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mix(out)
