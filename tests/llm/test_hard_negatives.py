import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import mine_hard_negatives
from tessera.llm.multi_index import MultiIndex, learn_codes


def _mine(rows, is_anchor, positives, negatives, low, high):
    """All anchors against all rows."""
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items())
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def _made_up(n, width, seed, spread):
    """Vectors around a few centres, with copies; ``spread`` 0 gives copies only."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(width)] for _ in range(5)]
    return [(k, [float(np.float32(x + draw.gauss(0, spread))) for x in draw.choice(centres)], draw.randrange(3)) for k in range(n)]


ODD = [
    (None, [1.0, 1.0], 1), (1000, None, 1), (1001, [1.0, 1.0], None), (1002, [1.0, None], 1), (1003, [float("nan"), 1.0], 1), (1004, [float("inf"), 1.0], 1),
    (1005, [], 1), (1010, [0.5], 1), (1020, [0.0] * 8, 2), (20, [0.5] * 8, 0), (20, [0.5] * 8, 0), (30, [0.1] * 8, 1), (30, [0.2] * 8, 0), (-10, [0.3] * 8, 1),
]


@pytest.mark.parametrize("width, spread, limits", [(8, 0.05, (50_000, 20_000)), (8, 0.3, (40, 7)), (8, 0.0, (40, 7)), (1, 0.2, (50_000, 20_000))])
def test_same_as_all_pairs(spark, width, spread, limits):
    rows = _made_up(300, width, 5, spread) + ODD
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, rank int").repartition(3)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4, (30, 90), *limits)
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    assert sorted(map(tuple, got.collect())) == _mine(rows, lambda i: i % 10 == 0, 3, 4, 30, 90)


@pytest.mark.parametrize("factor", [2**4, 2**20])
def test_scores_of_long_vectors_are_exact(spark, factor):
    rows = [(k, [float(factor * x) for x in v], label) for k, v, label in _made_up(200, 8, 3, 0.3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == _mine(rows, lambda i: i % 10 == 0, 3, 4, 30, 90)


def test_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).count() == 0


def test_cells_come_in_order_of_their_bounds():
    vectors = np.array([v for _, v, _ in _made_up(3000, 8, 1, 0.05)])
    vectors = np.floor(vectors * 256).astype(np.int64)
    index = MultiIndex(vectors, (learn_codes(vectors[:, :4], 8), learn_codes(vectors[:, 4:], 8)))
    first, second = index.bounds(vectors[:20])
    for k in range(20):
        scores, seen = vectors @ vectors[k], []
        for lot, later in index.visit(first[k], second[k]):
            seen += lot.tolist()
            rest = np.delete(scores, seen)
            assert not len(rest) or rest.max() <= later
        assert sorted(seen) == list(range(3000))
    lot, later = next(index.visit(first[0], second[0]))
    assert later < (vectors @ vectors[0]).max()  # the best rows need no second lot


def test_lots_grow():
    vectors = np.random.default_rng(0).integers(-99, 99, (20_000, 4))
    index = MultiIndex(vectors, (learn_codes(vectors[:, :2], 16), learn_codes(vectors[:, 2:], 16)))
    first, second = index.bounds(vectors[:1])
    assert len(list(index.visit(first[0], second[0]))) <= 4
