"""Which lines of one list belong to a longest common subsequence with another.

Rows of the usual table are kept as the bits of one integer each, so a row
costs a few operations on long integers however many columns it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

TABLE_BITS = 1 << 28  # larger tables are solved in halves


def _rows(a: list, b: list) -> Iterator[int]:
    """Row k: a zero bit wherever the common length of ``a[:k + 1]`` and a prefix of ``b`` grows."""
    places: dict = {}
    for k, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        grown = row & places.get(line, 0)
        row = ((row + grown) | (row - grown)) & full
        yield row


def _lengths(a: list, b: list) -> np.ndarray:
    """Common length of ``a`` and every prefix of ``b``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_places(a: list, b: list) -> list[int]:
    """Ascending places in ``a`` of one longest common subsequence of ``a`` and ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    inner, other = a[start : len(a) - end], b[start : len(b) - end]
    found: list[int] = []
    if inner and other:
        if len(inner) > 1 and len(inner) * len(other) > TABLE_BITS:
            half = len(inner) // 2
            split = int(np.argmax(_lengths(inner[:half], other) + _lengths(inner[half:][::-1], other[::-1])[::-1]))
            found = common_places(inner[:half], other[:split]) + [half + k for k in common_places(inner[half:], other[split:])]
        else:
            rows = list(_rows(inner, other))
            i, j = len(inner), len(other)
            while i and j:
                if rows[i - 1] >> (j - 1) & 1:
                    j -= 1
                else:
                    i -= 1
                    if not i or rows[i - 1] >> (j - 1) & 1:
                        j -= 1
                        found.append(i)
            found.reverse()
    return [*range(start), *(start + k for k in found), *range(len(a) - end, len(a))]
