"""An FM-index over a list of numbers: count and locate many phrases at once.

The index holds the Burrows-Wheeler transform of the list in a wavelet
matrix, which answers "how often does symbol c occur before row i" with one
lookup per bit of c.  Phrases are searched from their last symbol to their
first, all phrases together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8  # list positions kept; others are found by walking back to one


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted prefix length."""
    n, width = len(symbols), 1
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-width or None] = rank[width:] if width < n else 0
        key = rank * (n + 2) + follow
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[1], (np.diff(key[order]) > 0).astype(np.int64)])
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == n:
            return order
        width *= 2


class FMIndex:
    """``symbols``: numbers from 1 up."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(np.asarray(symbols, np.int64), 0)  # 0 ends the list and sorts first
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])  # first row of each symbol
        self.last = last
        kept = order % SAMPLE_EVERY == 0
        self.kept, self.kept_before = kept, np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and row after the last of the suffixes that start with each phrase (rows of equal length)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            known = symbol < len(self.starts) - 1
            symbol = np.where(known, symbol, 0)
            low = self.starts[symbol] + self.rank(symbol, low)
            high = np.where(known, self.starts[symbol] + self.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """List positions of the suffixes in the given rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            symbol = self.last[rows[walking]]
            rows[walking] = self.starts[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[self.kept_before[rows]] + steps
