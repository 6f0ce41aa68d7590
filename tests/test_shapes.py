import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import spatial as S
from tessera.operators.components import connected_components
from tessera.plans import shapes as SH
from tests.helpers import assert_same_as_sql


def _vertices(spark, d):
    return spark.read.parquet(f"{d}/boundary_vertices.parquet")


def ref_rings(rows):
    rings = {}
    for r in set(rows):
        layer, name, _type, part, seq, lon, lat = r
        rings.setdefault((layer, name, part), []).append((seq, lon, lat))
    out = {}
    for k, pts in rings.items():
        pts.sort(key=lambda p: (p[0], p[1] is not None, p[1] or 0, p[2] is not None, p[2] or 0))
        has_null = any(p[1] is None or p[2] is None for p in pts)
        closed = pts[0][1] is not None and pts[0][2] is not None and pts[0][1:] == pts[-1][1:]
        out[k] = (pts, has_null, closed, (not has_null) and closed and len(pts) >= 4)
    return out


def _orient(a, b, c):
    return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])


def _on(a, b, p):
    return (np.minimum(a[..., 0], b[..., 0]) <= p[..., 0]) & (p[..., 0] <= np.maximum(a[..., 0], b[..., 0])) & (
        np.minimum(a[..., 1], b[..., 1]) <= p[..., 1]) & (p[..., 1] <= np.maximum(a[..., 1], b[..., 1]))


def _edges_meet(P, Q):
    a, b = P[:-1][:, None, :], P[1:][:, None, :]
    c, d = Q[:-1][None, :, :], Q[1:][None, :, :]
    d1, d2, d3, d4 = _orient(c, d, a), _orient(c, d, b), _orient(a, b, c), _orient(a, b, d)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = ((d1 == 0) & _on(c, d, a)) | ((d2 == 0) & _on(c, d, b)) | ((d3 == 0) & _on(a, b, c)) | ((d4 == 0) & _on(a, b, d))
    return bool((proper | touch).any())


def _inside(p, Q):
    a, b = Q[:-1], Q[1:]
    P = np.broadcast_to(p, a.shape)
    if ((_orient(a, b, P) == 0) & _on(a, b, P)).any():
        return True
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = (b[:, 0] - a[:, 0]) * (p[1] - a[:, 1]) / (b[:, 1] - a[:, 1]) + a[:, 0]
    hits = ((a[:, 1] > p[1]) != (b[:, 1] > p[1])) & (p[0] < xs)
    return bool(hits.sum() % 2 == 1)


def polygons_meet(P, Q):
    return _edges_meet(P, Q) or _inside(P[0], Q) or _inside(Q[0], P)


def ref_pairs(rows):
    rings = {k: np.array([p[1:] for p in v[0]], dtype=float) for k, v in ref_rings(rows).items() if v[3]}
    regions = [(k, v) for k, v in rings.items() if k[0] == "region"]
    districts = [(k, v) for k, v in rings.items() if k[0] == "district"]
    pairs = set()
    for rk, rv in regions:
        for dk, dv in districts:
            if (rk[1], dk[1]) not in pairs and polygons_meet(rv, dv):
                pairs.add((rk[1], dk[1]))
    return pairs


def _rows(df):
    return [tuple(r) for r in df.select("layer", "shape_name", "shape_type", "part", "sequence_num", "longitude", "latitude").collect()]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_grid_join_equals_cross_join(spark, request, which):
    df = _vertices(spark, request.getfixturevalue(which))
    want = ref_pairs(_rows(df))
    got = {tuple(r) for r in SH.region_district_pairs(df).collect()}
    assert got == want
    counts = {r.nation_or_region: r.intersecting_constituencies for r in SH.region_overlap_counts(df).collect()}
    expect = {}
    for region, _ in want:
        expect[region] = expect.get(region, 0) + 1
    assert counts == expect


@pytest.mark.parametrize("cell", [0.05, 0.7, 5.0])
def test_grid_size_does_not_change_answer(spark, sf0001, cell):
    df = _vertices(spark, sf0001)
    base = {tuple(r) for r in SH.region_district_pairs(df).collect()}
    assert {tuple(r) for r in SH.region_district_pairs(df, cell).collect()} == base


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_validation_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_as_sql(SH.polygon_validation(_vertices(spark, d)), d, SH.POLYGON_VALIDATION_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_wkt_round_trip_loses_nothing(spark, request, which):
    df = _vertices(spark, request.getfixturevalue(which))
    back = {tuple(r) for r in S.from_wkt(SH.shape_wkt_text(df)).collect()}
    want = set()
    for (layer, name, part), (pts, has_null, _, _) in ref_rings(_rows(df)).items():
        if not has_null:
            want |= {(layer, name, part, i + 1, p[1], p[2]) for i, p in enumerate(pts)}
    assert back == want


def test_coordinate_text(spark):
    vals = [1.0e-4, 12.0, -0.000512, 9.994129, -180.0, 0.1, 1.23456789e7, 51.650808]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(S.coordinate_text(F.col("x"))).collect()]
    assert got == ["0.0001", "12", "-0.000512", "9.994129", "-180", "0.1", "12345678.9", "51.650808"]


def test_touching_and_containment(spark):
    # made-up shapes for the test: unit squares sharing an edge, a corner, nested, and boxes overlapping without meeting
    def square(layer, name, x, y, s=1.0, part=0):
        x, y, s = float(x), float(y), float(s)
        pts = [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
        return [(layer, name, None, part, i + 1, px, py) for i, (px, py) in enumerate(pts)]

    tri = [("district", "tri", None, 0, i + 1, px, py) for i, (px, py) in enumerate([(3.0, 0.0), (4.0, 0.0), (4.0, 1.0), (3.0, 0.0)])]
    rows = (
        square("region", "R", 0, 0, 2) + square("district", "edge", 2, 0) + square("district", "corner", 2, 2)
        + square("district", "inside", 0.5, 0.5, 0.5) + square("district", "far", 5, 5) + tri
        + square("region", "T", 3.1, 0.5, 0.2)
    )
    df = spark.createDataFrame(rows, "layer string, shape_name string, shape_type string, part long, sequence_num long, longitude double, latitude double")
    got = {tuple(r) for r in SH.region_district_pairs(df).collect()}
    assert got == {("R", "edge"), ("R", "corner"), ("R", "inside")}
    comps = {r.district_name: (r.component, r.size) for r in SH.district_adjacency_components(df).collect()}
    # edge's right side touches tri's corner at (3, 0); corner stands alone
    assert comps["edge"] == ("edge", 2) and comps["tri"] == ("edge", 2)
    assert comps["corner"] == ("corner", 1) and comps["inside"] == ("inside", 1) and comps["far"] == ("far", 1)


def test_components_chain(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    links = spark.createDataFrame([("g", "f"), ("f", "e"), ("e", "d"), ("b", "c")], "a string, b string")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "d", "e": "d", "f": "d", "g": "d"}


def test_great_circle_edges_bulge_poleward(spark):
    # made-up shapes for the test: a wide region whose top edge runs along 60N
    # (the great circle between its corners reaches about 61.5N at 20E) and a
    # small district at 60.5-60.7N under that bulge
    def ring(layer, name, pts):
        return [(layer, name, None, 0, i + 1, float(x), float(y)) for i, (x, y) in enumerate(pts)]

    rows = ring("region", "North", [(0, 50), (40, 50), (40, 60), (0, 60), (0, 50)]) + ring(
        "district", "Bulge", [(19.9, 60.5), (20.1, 60.5), (20.1, 60.7), (19.9, 60.7), (19.9, 60.5)]
    )
    df = spark.createDataFrame(rows, "layer string, shape_name string, shape_type string, part long, sequence_num long, longitude double, latitude double")
    assert SH.region_overlap_counts(df).count() == 0
    assert [tuple(r) for r in SH.region_overlap_spherical(df).collect()] == [("North", 1)]


def test_gnomonic_keeps_great_circle_points_collinear(spark):
    import math

    def unit(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))

    a, b = unit(0, 60), unit(40, 60)
    mid = [x + y for x, y in zip(a, b)]
    n = math.sqrt(sum(x * x for x in mid))
    mlon, mlat = math.degrees(math.atan2(mid[1], mid[0])), math.degrees(math.asin(mid[2] / n))
    pts = spark.createDataFrame([(0.0, 60.0), (40.0, 60.0), (mlon, mlat)], "longitude double, latitude double")
    p = [(r.longitude, r.latitude) for r in S.gnomonic(pts, S.gnomonic_center(pts)).collect()]
    cross = (p[1][0] - p[0][0]) * (p[2][1] - p[0][1]) - (p[1][1] - p[0][1]) * (p[2][0] - p[0][0])
    assert abs(cross) < 1e-12


def _shortest_plain(x):
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_coordinate_text_is_shortest_round_trip(spark, request, which):
    df = _vertices(spark, request.getfixturevalue(which))
    vals = df.select(F.explode(F.array("longitude", "latitude")).alias("x")).where(F.col("x").isNotNull()).distinct()
    got = {r.x: r.t for r in vals.select("x", S.coordinate_text(F.col("x")).alias("t")).collect()}
    bad = {x: t for x, t in got.items() if t != _shortest_plain(x)}
    assert not bad


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_has_no_cartesian_product(spark, sf0001):
    plan = _plan(SH.region_district_pairs(_vertices(spark, sf0001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_district_clusters_match_union_find(spark, request, which):
    df = _vertices(spark, request.getfixturevalue(which))
    rings = {k: np.array([p[1:] for p in v[0]], dtype=float) for k, v in ref_rings(_rows(df)).items() if v[3] and k[0] == "district"}
    names = sorted({k[1] for k in rings})
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    items = list(rings.items())
    for i, (ka, a) in enumerate(items):
        for kb, b in items[i + 1:]:
            if ka[1] != kb[1] and polygons_meet(a, b):
                ra, rb = find(ka[1]), find(kb[1])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in names}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(n, comp[n], sizes[comp[n]]) for n in names}
    assert {tuple(r) for r in SH.district_adjacency_components(df).collect()} == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_closed_rings_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    closed = SH.ring_close_repair_job(spark, d)
    assert_same_as_sql(closed, d, SH.RING_CLOSE_REPAIR_SQL)
    again = SH.close_rings(closed.select(F.lit("district").alias("layer"), "*"))
    assert again.where("repaired").count() == 0 and again.count() == closed.distinct().count()


def test_very_small_and_large_coordinates_read_back(spark):
    values = [5.551115123125783e-17, -1.25e-7, 0.0, 0.001, 1e7, 12345678.5, 1.5e10, 1e22, -179.99999999999997, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        texts = [r[0] for r in df.select(S.coordinate_text(F.col("x"))).collect()]
        assert [float(t) for t in texts] == values
        assert not any("e" in t.lower() or t.endswith(".0") for t in texts)
    spark.conf.unset("spark.sql.ansi.enabled")


def test_sphere_with_an_open_ring_and_uneven_shapes(spark):
    # made-up rings: many districts crowded in one place, one region far from them, and an open ring behind them all
    def square(x, y, size=1.0):
        return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]

    shapes = [("district", f"d{k}", square(k / 50, 0)) for k in range(40)] + [("region", "far", square(150, 5, 9)), ("district", "in", square(152, 7)), ("region", "near", square(0.1, 0.1))]
    shapes.append(("district", "open", [(-100, 0), (-101, 0), (-101, 1), (-102, 5)]))
    rows = [(layer, name, "", 0, k, float(x), float(y)) for layer, name, ring in shapes for k, (x, y) in enumerate(ring)]
    vertices = spark.createDataFrame(rows, "layer string, shape_name string, shape_type string, part long, sequence_num long, longitude double, latitude double")
    assert {tuple(r) for r in SH.region_overlap_spherical(vertices).collect()} == {("far", 1), ("near", 40)}


def test_clusters_of_many_districts_need_few_pairs(spark, monkeypatch):
    def square(x, y, size):
        return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]

    shapes = {f"m{k:03}": square(k / 600, k % 7 / 10, 1.0) for k in range(600)}
    shapes |= {"small": square(1.01, 0.81, 0.001), "corner": square(-1.0, -1.0, 1.0), "apart": square(-0.5, 0.25, 0.4), "far": square(9.0, 9.0, 1.0), "far too": square(9.25, 9.25, 0.5)}
    rows = [("district", name, None, 0, i, float(x), float(y)) for name, ring in shapes.items() for i, (x, y) in enumerate(ring, 1)]
    vertices = spark.createDataFrame(rows, "layer string, shape_name string, shape_type string, part long, sequence_num long, longitude double, latitude double")
    tested, meeting = [], S.meeting
    monkeypatch.setattr(S, "meeting", lambda pairs, *sides: tested.append(pairs.count()) or meeting(pairs, *sides))
    got = {r.district_name: (r.component, r.size) for r in SH.district_adjacency_components(vertices).collect()}
    assert got == {name: ("corner", 602) for name in shapes if name[0] == "m" or name in ("small", "corner")} | {
        "apart": ("apart", 1), "far": ("far", 2), "far too": ("far", 2),
    }
    assert sum(tested) < 10 * len(shapes)  # of 180,000
