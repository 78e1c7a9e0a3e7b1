"""A compressed full-text index over word sequences, searched for many patterns at once.

The sequences are stored as their Burrows-Wheeler transform in a wavelet matrix
of packed bits.  Backward search extends matches word by word to the left.
Every occurrence knows its document, so a search can ask for occurrences in
documents before a given one.
"""

from __future__ import annotations

import numpy as np


# Mask k has the lowest k bits set.
_LOWEST = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class PackedBits:
    """Bits in 64-bit words with a running count, for ranks in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of set bits before each position."""
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & _LOWEST[at & 63])


class FMIndex:
    """Index of word sequences given as one array of codes, 0 after each sequence.

    ``docs`` holds the document of every position.  Patterns may be up to
    ``longest`` words long: suffixes are sorted that far.
    """

    def __init__(self, codes: np.ndarray, docs: np.ndarray, longest: int):
        n = len(codes)
        rank, reach = codes.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while reach < longest:
            later = np.zeros(n, np.int64)
            later[:-reach or None] = rank[reach:] + 1
            key = rank * (n + 2 + int(codes.max(initial=0))) + later
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            reach *= 2
        last = codes[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes))))
        self.size = n
        self.levels: list[tuple[int, PackedBits, int]] = []
        for bit in range(int(codes.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, PackedBits(ones), n - int(ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        # Where each word's own occurrences begin after the last level, so that searches need not follow them.
        every = np.arange(len(self.first) - 1)
        self.shift = self.first[:-1] - self._descend(every, np.zeros(len(every), np.int64))
        # Row k: the smallest document among 2^k suffixes from each on.
        self.minima = np.empty((n.bit_length(), n), docs.dtype)
        self.minima[0] = docs[order]
        for k in range(1, len(self.minima)):
            half, count = 1 << (k - 1), n - (1 << k) + 1
            np.minimum(self.minima[k - 1, :count], self.minima[k - 1, half:half + count], out=self.minima[k, :count])

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions of the transform through the levels, along each one's word."""
        for bit, ones, zeros in self.levels:
            count = ones.ones(at)
            at = np.where(word & (1 << bit), zeros + count, at - count)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of word + match, from the ranges of the matches."""
        ends = self._descend(np.concatenate((word, word)), np.concatenate((low, high)))
        shift = self.shift[word]
        return shift + ends[:len(word)], shift + ends[len(word):]

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document within each non-empty suffix range."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.minima[level, low], self.minima[level, high - (1 << level.astype(np.int64))])

    def reach_back(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Where each match stops that grows leftwards from ``end`` to ``start`` at most.

        Returns the position of the first word that no document before ``doc``
        has in front of the rest, or start - 1 if all of text[start:end] occurs.
        """
        stop = start - 1
        live, at = np.arange(len(start)), end.copy()
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size, np.int64)
        while len(live):
            at -= 1
            low, high = self.extend(text[at], low, high)
            good = high > low
            good[good] = self.earliest(low[good], high[good]) < doc[live[good]]
            stop[live[~good]] = at[~good]
            good &= at > start[live]
            live, at, low, high = live[good], at[good], low[good], high[good]
        return stop


def repeated_runs(index: FMIndex, text: np.ndarray, begin: np.ndarray, end: np.ndarray, doc: np.ndarray,
                  least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of at least ``least`` words of each query that occur in an earlier document.

    Queries are text[begin:end].  Returns query numbers, starts and ends; runs
    may overlap, and together cover every window of ``least`` words that occurs.

    A window is searched from its right end; where the match breaks off, every
    window over that place fails too and is skipped.  After a hit the longest
    possible run is tried before single windows.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    s, limit = begin.copy(), end.copy()
    live = np.flatnonzero(limit - s >= least)
    while len(live):
        stop = index.reach_back(text, s[live], s[live] + least, doc[live])
        hit = stop < s[live]
        s[live[~hit]] = stop[~hit] + 1
        grow, to = live[hit], limit[live[hit]]
        done_to = s[grow] + least
        while len(grow):
            stop = index.reach_back(text, s[grow], to, doc[grow])
            whole = stop < s[grow]
            found.append((grow[whole], s[grow[whole]], to[whole]))
            s[grow[whole]] = to[whole] - least + 1
            grow, to, stop, done_to = grow[~whole], to[~whole], stop[~whole], done_to[~whole]
            tail = to - stop - 1 >= least
            found.append((grow[tail], stop[tail] + 1, to[tail]))
            # A search from the query's end settles all windows that start after its break.
            last = to == limit[grow]
            limit[grow[last]] = np.minimum(limit[grow[last]], stop[last] + least)
            to = np.maximum(stop, done_to)
        live = live[limit[live] - s[live] >= least]
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))
