"""An FM-index over a sequence of word codes: which phrases occur in it, and where."""

from __future__ import annotations

import numpy as np


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, reach = len(ranks), 1
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:n - reach] = ranks[reach:] + 1
        keys = ranks * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[False], keys[order][1:] != keys[order][:-1]])
        ranks[order] = np.cumsum(steps)
        reach *= 2
        if steps[1:].all() or reach >= n:
            return order


class WaveletTree:
    """Counts of a code before a position, one level per bit of the codes."""

    def __init__(self, codes: np.ndarray, highest: int):
        self.levels = []
        for bit in range(max(1, int(highest).bit_length()) - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            before = np.zeros(len(codes) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each code occurs before each position."""
        first, last = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (code >> bit & 1).astype(bool)
            first = np.where(one, zeros + before[first], first - before[first])
            last = np.where(one, zeros + before[last], last - before[last])
        return last - first


class FMIndex:
    """Index of a sequence of codes from 1 to ``highest``; 0 separates parts that phrases never cross."""

    def __init__(self, codes: np.ndarray, highest: int, step: int = 8):
        codes = np.concatenate([codes, [0]]).astype(np.int64)
        gaps = codes == 0
        # each separator is a symbol of its own, so comparisons end there
        order = suffix_order(np.where(gaps, np.cumsum(gaps), codes + int(gaps.sum())))
        self.last = codes[order - 1]  # the symbol before each suffix
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=highest + 1))])
        self.tree = WaveletTree(self.last, highest)
        # positions are kept for every ``step``-th suffix and for the first of each part
        kept = (order % step == 0) | (self.last == 0)
        self.sampled = np.where(kept, np.cumsum(kept) - 1, -1)
        self.positions = order[kept]

    def search(self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, matched from its last word back.

        Phrases are stretches of ``words``, given by their ends (exclusive) and lengths.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), len(self.last), np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            code = words[ends[live] - back].astype(np.int64)
            low[live] = self.smaller[code] + self.tree.rank(code, low[live])
            high[live] = self.smaller[code] + self.tree.rank(code, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of the given ranks begin, walking back to a kept position."""
        rows, walked = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(self.sampled[rows] < 0)):
            code = self.last[rows[open_]]
            rows[open_] = self.smaller[code] + self.tree.rank(code, rows[open_])
            walked[open_] += 1
        return self.positions[self.sampled[rows]] + walked
