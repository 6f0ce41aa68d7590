"""How many sequences of each make-up hold all pieces with little padding: a cutting-stock plan.

Piece lengths are grouped into a few hundred size classes, so the problem
depends on the histogram of lengths and not on the number of pieces.  A
linear program chooses how often to use each pattern (a list of classes that
fit one sequence).  Patterns are generated as needed: the program's prices
say what a place for each class is worth, and a knapsack finds the pattern
worth most.  Whole multiples of the patterns are used; the few pieces that
remain are packed best fit, largest first.
"""

from __future__ import annotations

import numpy as np

GOOD_ENOUGH = 1.002  # stop when the plan is within 0.2 % of the best fractional one
STEPS = 32  # size classes between a length and its double


def size_class(lengths, capacity: int):
    """The class size (an upper bound of the length) of each piece length."""
    lengths = np.asarray(lengths, np.int64)
    step = 2 ** np.ceil(np.log2(np.maximum(lengths, 2 * STEPS) / (2 * STEPS))).astype(np.int64)
    return np.minimum(-(-lengths // step) * step, capacity)


def _times(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The matrix product without BLAS, whose threads can lock up in a process that has forked, as starting Spark does."""
    return np.einsum("ij,j...->i...", matrix, other)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the total price is highest within the capacity."""
    worth = np.zeros(capacity + 1)
    moves, took = [], []
    for k in np.flatnonzero(prices > 1e-9):
        copies = 1
        while copies * sizes[k] <= capacity:
            width = copies * sizes[k]
            offer = worth[:-width] + copies * prices[k]
            better = offer > worth[width:] + 1e-12
            worth[width:][better] = offer[better]
            moves.append((k, copies, width))
            took.append((width, better))
            copies *= 2
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for (k, copies, width), (_, better) in zip(reversed(moves), reversed(took)):
        if room >= width and better[room - width]:
            counts[k] += copies
            room -= width
    return counts


def _greedy_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns to start from: largest first, as often as the demand allows, until all is packed."""
    left, found = demand.copy(), []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        while len(fits := np.flatnonzero((left > pattern) & (sizes <= room))):
            k = fits[-1]
            pattern[k] += min(left[k] - pattern[k], room // sizes[k])
            room = capacity - pattern @ sizes
        held = pattern > 0
        left -= pattern * (left[held] // pattern[held]).min()
        found.append(pattern)
    return found


def _patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, fractions included."""
    m = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    wanted = demand + np.linspace(0, 1e-6, m)  # breaks ties between equal ratios
    use = _times(inverse, wanted)
    pool = np.array(_greedy_patterns(sizes, demand, capacity), float)
    before = np.inf
    for step in range(1, 40 * m + 100):
        if step % 100 == 0:
            if use.sum() > 0.999 * before:
                break  # few pieces leave many equal plans to go through, none of them better
            before = use.sum()
        prices = inverse.sum(axis=0)
        worth = _times(pool, prices)
        pattern = pool[np.argmax(worth)]
        if worth.max() <= GOOD_ENOUGH:
            pattern = _best_pattern(sizes, prices, capacity).astype(float)
            if pattern @ prices <= GOOD_ENOUGH:
                break
            pool = np.vstack([pool, pattern])
        change = _times(inverse, pattern)
        rising = np.flatnonzero(change > 1e-9)
        out = rising[np.argmin(use[rising] / change[rising])]
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        if step % 100 == 0:  # one Newton step removes the rounding errors gathered so far
            inverse = _times(inverse, 2 * np.eye(m) - _times(basis, inverse))
        use = np.maximum(_times(inverse, wanted), 0)
    return basis.astype(np.int64), use


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(class sizes in one sequence, number of such sequences)`` that hold exactly the pieces of the histogram.

    ``histogram`` counts the pieces of each class size.  Any plan holds every
    piece once; ending the program early only costs padding.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    left = np.array([histogram[int(s)] for s in sizes], np.int64)
    patterns, use = _patterns(sizes, left, capacity)
    chosen: list[tuple[tuple[int, ...], int]] = []
    for k in np.argsort(-use, kind="stable"):
        pattern = patterns[:, k]
        held = pattern > 0
        times = min(int(use[k] + 1e-4), int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= times * pattern
            chosen.append((tuple(int(s) for s in np.repeat(sizes, pattern)[::-1]), times))
    room: list[int] = []
    held_by: list[list[int]] = []
    for size in np.repeat(sizes, left)[::-1].tolist():
        fits = [r if r >= size else capacity + 1 for r in room]
        best = int(np.argmin(fits)) if fits else 0
        if not fits or fits[best] > capacity:
            room.append(capacity)
            held_by.append([])
            best = len(room) - 1
        room[best] -= size
        held_by[best].append(size)
    return chosen + [(tuple(x), 1) for x in held_by]
