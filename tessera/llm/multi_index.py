"""An inverted multi-index over integer vectors, visited from the best cell on.

Vectors are cut in halves, and each half has a codebook of its own.  A cell
holds the vectors with the same code in both halves.  For a query, each half
gives every code an upper bound on its part of the inner product: the code's
own product plus its radius, the farthest that one of its vectors lies away.
Cells are met in order of the sums of their bounds, so the next cell's sum
holds for all vectors not yet seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOT = 2048  # vectors handed out first


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # einsum keeps to plain loops; threaded matrix routines can lock up in forked workers
    return np.einsum("nd,kd->nk", a, b)


def _nearest(part: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(axis=1)[None, :] - 2 * _products(part, codes), axis=1)


def learn_codes(part: np.ndarray, n_codes: int, rounds: int = 10) -> np.ndarray:
    """At most ``n_codes`` centres of ``part`` by k-means, started from its first different rows."""
    part = part.astype(np.float64)
    rows = np.sort(np.unique(part, axis=0, return_index=True)[1])[:n_codes]
    codes = part[rows] if len(rows) else np.zeros((1, part.shape[1]))
    for _ in range(rounds):
        nearest = _nearest(part, codes)
        for k in np.unique(nearest):
            codes[k] = part[nearest == k].mean(axis=0)
    return codes


class MultiIndex:
    """Index of the rows of ``vectors`` under two codebooks, one for each half."""

    def __init__(self, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        self.halves = []  # (centres in use, their radii)
        cells = np.zeros(len(vectors), np.int64)
        for part, codes in zip(self._cut(vectors), codebooks):
            nearest = _nearest(part, codes)
            used, code = np.unique(nearest, return_inverse=True)
            radii = np.zeros(len(used))
            np.maximum.at(radii, code, np.sqrt(((part - codes[nearest]) ** 2).sum(axis=1)))
            self.halves.append((codes[used], radii))
            cells = cells * len(used) + code
        rows = np.argsort(cells, kind="stable")
        self.cells, starts, self.sizes = np.unique(cells[rows], return_index=True, return_counts=True)
        self.rows = np.split(rows, starts[1:])  # of each cell that has any

    def _cut(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = vectors.astype(np.float64)
        return vectors[:, : self.half], vectors[:, self.half :]

    def bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest product that a vector with each code can have with each query."""
        # the last term covers rounding
        return [_products(q, codes) + (1 + 1e-9) * np.sqrt((q**2).sum(axis=1))[:, None] * radii[None, :] + 1e-3 for q, (codes, radii) in zip(self._cut(queries), self.halves)]

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Lots of row numbers for a query with these bounds, best cells first.

        Each lot has about twice the rows of the one before.  With it comes the
        highest product that any later row can have.
        """
        bounds = np.add.outer(first, second).ravel()[self.cells]
        order = np.argsort(-bounds)
        ends = np.cumsum(self.sizes[order])
        start, seen, size = 0, 0, LOT
        while start < len(order):
            stop = int(np.searchsorted(ends, seen + size)) + 1
            yield np.concatenate([self.rows[cell] for cell in order[start:stop].tolist()]), bounds[order[stop]] if stop < len(order) else -np.inf
            start, seen, size = stop, ends[min(stop, len(ends)) - 1], 2 * size
