"""Shared areas against exact fractions: every slab between vertices and crossings, one by one."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tessera.operators import overlay as O
from tessera.operators import spatial as S
from tessera.plans import shapes as SH


def _edges(rings):
    return [(tuple(map(Fraction, a)), tuple(map(Fraction, b)), k) for k, ring in enumerate(rings) for a, b in zip(ring, ring[1:]) if a[0] != b[0]]


def _cuts(edges):
    xs = {p[0] for a, b, _ in edges for p in (a, b)}
    for (a, b, _), (c, d, _) in combinations(edges, 2):
        m, n = (b[1] - a[1]) / (b[0] - a[0]), (d[1] - c[1]) / (d[0] - c[0])
        if m != n:
            x = (c[1] - a[1] + m * a[0] - n * c[0]) / (m - n)
            if max(min(a[0], b[0]), min(c[0], d[0])) < x < min(max(a[0], b[0]), max(c[0], d[0])):
                xs.add(x)
    return sorted(xs)


def exact_areas(shapes):
    """``{covering shape numbers: area}`` for shapes given as lists of rings."""
    edges = [(*e, s) for s, rings in enumerate(shapes) for e in _edges(rings)]
    cuts, areas = _cuts([e[:3] for e in edges]), {}
    for left, right in zip(cuts, cuts[1:]):
        x = (left + right) / 2
        met = sorted((a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]), s, k) for a, b, k, s in edges if min(a[0], b[0]) < x < max(a[0], b[0]))
        inside = set()
        for (y, s, k), above in zip(met, met[1:]):
            inside ^= {(s, k)}
            held = frozenset(s for s, _ in inside)
            areas[held] = areas.get(held, 0) + (above[0] - y) * (right - left)
    return areas


def _vertices(spark, shapes):
    rows = [
        (layer, name, "", part, k, float(x), float(y))
        for (layer, name), rings in shapes.items() for part, ring in enumerate(rings) for k, (x, y) in enumerate(ring, 1)
    ]
    return spark.createDataFrame(rows, "layer string, shape_name string, shape_type string, part long, sequence_num long, longitude double, latitude double").repartition(3)


def _made_up(seed):
    """Rings with crossing edges, on a coarse lattice (shared edges and corners) or anywhere."""
    draw = random.Random(seed)
    shapes = {}
    for layer, n, reach in (("region", 4, 8), ("district", 9, 3)):
        for k in range(n):
            rings = []
            for _ in range(draw.choice([1, 1, 2])):
                x, y = draw.randint(-6, 6), draw.randint(-6, 6)
                points = [(x + draw.randint(0, reach), y + draw.randint(0, reach)) for _ in range(draw.randint(3, 6))]
                if seed % 2:
                    points = [(a + draw.random(), b + draw.random()) for a, b in points]
                rings.append([*points, points[0]])
            shapes[layer, f"{layer}{k}"] = rings
    return shapes


@pytest.mark.parametrize("seed, size", [(0, None), (1, None), (2, 1.0), (3, 0.7), (4, 100.0), (5, 2.5)])
def test_areas_equal_exact_ones(spark, seed, size):
    shapes = _made_up(seed)
    rings = S.valid_rings(_vertices(spark, shapes)).cache()
    got = {(r.shape_name, r.other_name): r.area for r in O.shared_areas(rings, "district", "region", size).collect()}
    whole = {r.shape_name: r for r in O.coverage(rings, "region", "district", size).collect()}
    names = list(shapes)
    regions = [k for k, n in enumerate(names) if n[0] == "region"]
    for d, (layer, name) in enumerate(names):
        if layer == "district":
            for r in [None, *regions]:
                kept = shapes[names[d]], *([] if r is None else [shapes[names[r]]])
                want = sum(a for held, a in exact_areas(kept).items() if len(held) == len(kept))
                assert got.get((name, None if r is None else names[r][1]), 0) == pytest.approx(float(want), abs=1e-9)
    areas = exact_areas(list(shapes.values()))
    for r in regions:
        held = {h: a for h, a in areas.items() if r in h}
        times = {h: sum(k not in regions for k in h) for h in held}
        found = whole.get(names[r][1])
        want = [sum(held.values()), sum(a for h, a in held.items() if not times[h]), sum(a for h, a in held.items() if times[h] > 1)]
        assert ([found.area, found.bare, found.double] if found else [0, 0, 0]) == pytest.approx([float(w) for w in want], abs=1e-9)


def _square(x, y, size=1.0):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_home_regions(spark):
    shapes = {
        ("region", "b"): [_square(0, 0, 10)], ("region", "a"): [_square(10, 0, 10)], ("region", "c"): [_square(0, 0, 10), _square(1, 1, 5)],
        ("district", "inside"): [_square(12, 3)], ("district", "border"): [_square(9.75, 3)], ("district", "even"): [_square(9.5, 5)],
        ("district", "touching"): [_square(20, 3)], ("district", "flat"): [[(1, 1), (2, 2), (3, 3), (1, 1)]], ("district", "open"): [[(1, 1), (2, 1), (2, 2), (3, 3)]],
        ("district", "reversed"): [_square(3, 3, 4)[::-1], _square(4, 4)],
    }
    got = {r.district_name: (r.home_region, round(r.share, 9)) for r in SH.district_home_region(_vertices(spark, shapes)).collect()}
    assert got == {
        "inside": ("a", 1), "border": ("a", 0.75), "even": ("a", 0.5), "touching": (None, 0), "flat": (None, 0), "reversed": ("b", 1),
    }


def test_region_coverage(spark):
    shapes = {
        ("region", "half"): [_square(0, 0, 2)], ("region", "bare"): [_square(50, 0, 2)], ("region", "flat"): [[(1, 1), (2, 2), (3, 3), (1, 1)]],
        ("district", "x"): [_square(0, 0), _square(0, 0)], ("district", "y"): [_square(0.5, 0)], ("district", "z"): [_square(1.5, 1.5, 9)],
    }
    got = {r.region_name: tuple(round(x, 9) for x in r[1:]) for r in SH.region_coverage(_vertices(spark, shapes)).collect()}
    assert got == {"half": (4, 0.5625, 0.125), "bare": (4, 1, 0)}
    assert SH.region_coverage(_vertices(spark, shapes).limit(0)).count() == 0
    assert SH.district_home_region(_vertices(spark, shapes).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_grid_does_not_matter(spark, tables, request):
    vertices = spark.read.parquet(f"{request.getfixturevalue(tables)}/boundary_vertices.parquet")
    for job in (SH.district_home_region, SH.region_coverage):
        rows = [{r[0]: tuple(r[1:]) for r in job(vertices, cell).collect()} for cell in (None, 1.0)]
        assert rows[0].keys() == rows[1].keys()
        for name, row in rows[0].items():
            for a, b in zip(row, rows[1][name]):
                assert a == b or a == pytest.approx(b, abs=1e-9)


def test_many_districts_over_the_same_place(spark):
    shapes = {("region", "west"): [_square(-10, -5, 10)], ("region", "east"): [_square(0, -5, 10)]}
    middles = {f"d{k}": k / 3000 for k in range(1, 3000)}
    shapes |= {("district", name): [[(x - 1, 0), (x, 1), (x + 1, 0), (x, -1), (x - 1, 0)]] for name, x in middles.items()}
    got = {r.district_name: (r.home_region, r.share) for r in SH.district_home_region(_vertices(spark, shapes)).collect()}
    assert got == {name: ("east", pytest.approx(1 - (1 - x) ** 2 / 2, abs=1e-9)) for name, x in middles.items()}


def test_coverage_by_many_districts_over_the_same_place(spark):
    shapes = {("region", "inside"): [_square(0.95, 0.6, 0.1)], ("region", "apart"): [_square(5, 5)]}
    shapes |= {("district", f"d{k}"): [_square(k / 3000, k * 37 % 3000 / 6000)] for k in range(3000)}
    got = {r.region_name: tuple(round(x, 9) for x in r[1:]) for r in SH.region_coverage(_vertices(spark, shapes)).collect()}
    assert got == {"inside": (0.01, 0, 1), "apart": (1, 1, 0)}
