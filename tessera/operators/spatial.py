"""Polygons from vertex rows, and an intersection join that scales.

**Rings.**  A ring is the vertices of one ``(layer, shape_name, part)`` in
``sequence_num`` order, exactly repeated vertex rows counted once.  Rings
are collected per part (never per whole layer), so a group is one polygon.

**Join.**  A cross product of regions and districts grows with both sides.
Instead each ring's bounding box is cut into grid cells; rings are
equi-joined on the cell (only ids and boxes travel through that shuffle),
and a pair is kept only in the cell holding the lower-left corner of the
two boxes' overlap, so every candidate pair appears exactly once.  Ring
geometry is joined back to the distinct candidates for the exact test.

**Exact test.**  Two polygons (boundary included) meet when an edge of one
crosses or touches an edge of the other, or a vertex of one lies inside or
on the other (containment).  Both checks are Spark higher-order functions
over edge arrays, evaluated in the JVM; before the quadratic edge test each
ring keeps only the edges whose boxes reach the other ring's box.

**Sphere.**  For great-circle edges the vertices are first mapped by a
gnomonic projection centred on the data, which sends great circles to
straight lines, and the planar test is applied to the projected rings.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

RING_KEY = ["layer", "shape_name", "part"]


# --------------------------------------------------------------------------
# Rings


def ring_vertices(vertices: DataFrame) -> DataFrame:
    """Distinct vertex rows (an exact repeat counts once)."""
    return vertices.distinct()


def rings(vertices: DataFrame) -> DataFrame:
    """One row per ``(layer, shape_name, part)`` with its ordered vertex array
    ``pts`` (structs of ``lon, lat``), validity facts and bounding box."""
    v = ring_vertices(vertices)
    pt = F.struct(F.col("sequence_num").alias("seq"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    order = F.struct("sequence_num", "longitude", "latitude")
    lonlat = F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    g = v.groupBy(*RING_KEY).agg(
        F.array_sort(F.collect_list(pt)).alias("_pts"),
        F.count(F.lit(1)).alias("vertex_count"),
        F.max(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("has_null"),
        F.min_by(lonlat, order).alias("_first"),
        F.max_by(lonlat, order).alias("_last"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
    )
    closed = (
        F.col("_first.lon").isNotNull() & F.col("_first.lat").isNotNull()
        & (F.col("_first.lon") == F.col("_last.lon")) & (F.col("_first.lat") == F.col("_last.lat"))
    )
    closed = F.coalesce(closed, F.lit(False))
    return g.select(
        *RING_KEY,
        F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("pts"),
        "vertex_count",
        "has_null",
        closed.alias("is_closed"),
        (~F.col("has_null") & closed & (F.col("vertex_count") >= 4)).alias("is_valid"),
        "min_lon", "max_lon", "min_lat", "max_lat",
    )


def valid_rings(vertices: DataFrame) -> DataFrame:
    return rings(vertices).where("is_valid")


# --------------------------------------------------------------------------
# Well-known text


def coordinate_text(x: Column) -> Column:
    """Shortest decimal text reading back as the same double, plain notation,
    whole numbers without a decimal point.  Very small and large doubles print
    as ``-1.25E-7``; their digits are moved to where the exponent puts them."""
    text = F.regexp_replace(x.cast("string"), r"\.0(?=E|$)", "")
    sign, whole, part, power = (F.regexp_extract(text, r"^(-?)(\d)\.?(\d*)E(-?\d+)$", k) for k in range(1, 5))
    power = F.nullif(power, F.lit("")).cast("int")
    rest = F.concat(F.substring(part, F.lit(1), power), F.lit("."), F.substring(part, power + 1, F.length(part)))
    large = F.concat(sign, whole, F.when(F.length(part) > power, rest).otherwise(F.rpad(part, power, "0")))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, part)
    return F.when(power < 0, small).when(power >= 0, large).when(x == 0, "0").otherwise(text)


def wkt(r: DataFrame) -> DataFrame:
    """``POLYGON((x y, ...))`` for closed rings, else ``LINESTRING(x y, ...)``."""
    pairs = F.array_join(F.transform("pts", lambda p: F.concat(coordinate_text(p["lon"]), F.lit(" "), coordinate_text(p["lat"]))), ", ")
    text = F.when(F.col("is_closed"), F.concat(F.lit("POLYGON(("), pairs, F.lit("))"))).otherwise(F.concat(F.lit("LINESTRING("), pairs, F.lit(")")))
    return r.select(*RING_KEY, text.alias("wkt"))


WKT_SHAPE = r"^\s*(?:POLYGON\s*\(\((.*)\)\)|LINESTRING\s*\((.*)\))\s*$"


def from_wkt(shapes: DataFrame, text_col: str = "wkt") -> DataFrame:
    """One row per coordinate pair of each text, ``sequence_num`` from 1."""
    body = F.coalesce(
        F.nullif(F.regexp_extract(text_col, WKT_SHAPE, 1), F.lit("")),
        F.nullif(F.regexp_extract(text_col, WKT_SHAPE, 2), F.lit("")),
    )
    keys = [c for c in shapes.columns if c != text_col]
    ex = shapes.select(*keys, F.posexplode(F.split(F.trim(body), r"\s*,\s*")).alias("i", "pair"))
    xy = F.split(F.trim("pair"), r"\s+")
    return ex.select(
        *keys,
        (F.col("i") + 1).cast("long").alias("sequence_num"),
        F.get(xy, 0).cast("double").alias("longitude"),
        F.get(xy, 1).cast("double").alias("latitude"),
    )


# --------------------------------------------------------------------------
# Exact planar intersection


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(e, px, py):
    return (
        (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def _segments_meet(e, f):
    d1 = _orient(f["x1"], f["y1"], f["x2"], f["y2"], e["x1"], e["y1"])
    d2 = _orient(f["x1"], f["y1"], f["x2"], f["y2"], e["x2"], e["y2"])
    d3 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x1"], f["y1"])
    d4 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x2"], f["y2"])
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = (
        ((d1 == 0) & _on_segment(f, e["x1"], e["y1"]))
        | ((d2 == 0) & _on_segment(f, e["x2"], e["y2"]))
        | ((d3 == 0) & _on_segment(e, f["x1"], f["y1"]))
        | ((d4 == 0) & _on_segment(e, f["x2"], f["y2"]))
    )
    return proper | touch


def edges(pts: Column) -> Column:
    """Edges ``struct(x1, y1, x2, y2)`` between consecutive vertices."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(pts) - 1, F.lit(1))),
        lambda i: F.struct(
            F.get(pts, i - 1)["lon"].alias("x1"), F.get(pts, i - 1)["lat"].alias("y1"),
            F.get(pts, i)["lon"].alias("x2"), F.get(pts, i)["lat"].alias("y2"),
        ),
    )


def _edges_in_box(es: Column, minx, maxx, miny, maxy) -> Column:
    return F.filter(
        es,
        lambda e: (F.greatest(e["x1"], e["x2"]) >= minx) & (F.least(e["x1"], e["x2"]) <= maxx)
        & (F.greatest(e["y1"], e["y2"]) >= miny) & (F.least(e["y1"], e["y2"]) <= maxy),
    )


def _inside_or_on(px: Column, py: Column, es: Column) -> Column:
    on = F.exists(es, lambda e: (_orient(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0) & _on_segment(e, px, py))
    crossings = F.aggregate(
        es,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e["y1"] > py) != (e["y2"] > py))
            & (px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]),
            1,
        ).otherwise(0),
    )
    return on | (crossings % 2 == 1)


def polygons_meet(a: str, b: str) -> Column:
    """Whether rings ``a`` and ``b`` (columns holding ``pts`` and a box) meet."""
    ea, eb = edges(F.col(f"{a}.pts")), edges(F.col(f"{b}.pts"))
    fa = _edges_in_box(ea, F.col(f"{b}.min_lon"), F.col(f"{b}.max_lon"), F.col(f"{b}.min_lat"), F.col(f"{b}.max_lat"))
    fb = _edges_in_box(eb, F.col(f"{a}.min_lon"), F.col(f"{a}.max_lon"), F.col(f"{a}.min_lat"), F.col(f"{a}.max_lat"))
    cross = F.exists(fa, lambda e: F.exists(fb, lambda f: _segments_meet(e, f)))
    pa, pb = F.get(F.col(f"{a}.pts"), 0), F.get(F.col(f"{b}.pts"), 0)
    return cross | _inside_or_on(pa["lon"], pa["lat"], eb) | _inside_or_on(pb["lon"], pb["lat"], ea)


# --------------------------------------------------------------------------
# Grid join


def _cells(r: DataFrame, size: float, side: str) -> DataFrame:
    cx0, cx1 = F.floor(F.col("min_lon") / size), F.floor(F.col("max_lon") / size)
    cy0, cy1 = F.floor(F.col("min_lat") / size), F.floor(F.col("max_lat") / size)
    return r.select(
        F.col("ring_id").alias(f"{side}_id"),
        *[F.col(c).alias(f"{side}_{c}") for c in ("min_lon", "max_lon", "min_lat", "max_lat")],
        F.explode(F.sequence(cx0, cx1)).alias("cx"),
    ).withColumn("cy", F.explode(F.sequence(F.floor(F.col(f"{side}_min_lat") / size), F.floor(F.col(f"{side}_max_lat") / size))))


def with_ring_id(r: DataFrame) -> DataFrame:
    """Add a unique ``ring_id``.  The ids depend on the partitioning, so store
    the result (as the shape jobs do) before reading it more than once."""
    return r.withColumn("ring_id", F.monotonically_increasing_id())


def candidate_pairs(left: DataFrame, right: DataFrame, size: float, same_side: bool = False) -> DataFrame:
    """Distinct ``(l_id, r_id)`` ring pairs whose bounding boxes overlap
    (for a self-join, each unordered pair once)."""
    lc, rc = _cells(left, size, "l"), _cells(right, size, "r")
    j = lc.join(rc, ["cx", "cy"])
    ox = F.greatest("l_min_lon", "r_min_lon")
    oy = F.greatest("l_min_lat", "r_min_lat")
    overlap = (ox <= F.least("l_max_lon", "r_max_lon")) & (oy <= F.least("l_max_lat", "r_max_lat"))
    home = (F.floor(ox / size) == F.col("cx")) & (F.floor(oy / size) == F.col("cy"))
    cond = overlap & home
    if same_side:
        # a self-join needs each unordered pair once, and never a ring with itself
        cond = cond & (F.col("l_id") < F.col("r_id"))
    return j.where(cond).select("l_id", "r_id")


def meeting_rings(left: DataFrame, right: DataFrame, size: float, same_side: bool = False) -> DataFrame:
    """Pairs of rings (with their keys) whose polygons meet."""
    return meeting(candidate_pairs(left, right, size, same_side), left, right)


def meeting(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Those of the pairs ``(l_id, r_id)`` whose polygons meet, with the rings' keys."""
    geo = ["ring_id", "layer", "shape_name", "part", "pts", "min_lon", "max_lon", "min_lat", "max_lat"]
    lg = left.select(F.col("ring_id").alias("l_id"), F.struct(*geo).alias("l"))
    rg = right.select(F.col("ring_id").alias("r_id"), F.struct(*geo).alias("r"))
    full = pairs.join(lg, "l_id").join(rg, "r_id")
    return full.where(polygons_meet("l", "r")).select(
        F.col("l.shape_name").alias("l_name"), F.col("l.part").alias("l_part"),
        F.col("r.shape_name").alias("r_name"), F.col("r.part").alias("r_part"),
    )


# --------------------------------------------------------------------------
# Crowded places
#
# Where many rings lie over each other, pairs grow with the square of their
# number.  There the grid is made finer until a ring covers a whole cell, which
# settles how the others in that cell are connected.

SPLIT = 4  # finer cells along each side of a crowded one
MOST_RINGS = 50  # in a cell that is not split
DEPTH = 4  # grids, each finer than the one before


def _box_cells(r: DataFrame, size: float) -> DataFrame:
    x = F.sequence(F.floor(F.col("min_lon") / size), F.floor(F.col("max_lon") / size))
    y = F.sequence(F.floor(F.col("min_lat") / size), F.floor(F.col("max_lat") / size))
    return r.withColumn("cx", F.explode(x)).withColumn("cy", F.explode(y))


def rings_near(r: DataFrame, size: float, cells: DataFrame) -> DataFrame:
    """The rings whose bounding boxes meet one of the cells ``(cx, cy)``."""
    boxes = _box_cells(r.select(*RING_KEY, "min_lon", "max_lon", "min_lat", "max_lat"), size)
    return r.join(boxes.join(cells, ["cx", "cy"], "left_semi").select(*RING_KEY).distinct(), RING_KEY, "left_semi")


def parts_of(rows: DataFrame, cells: DataFrame, cx: str = "cx", cy: str = "cy") -> DataFrame:
    """The rows whose cells are parts of the given coarser cells."""
    coarse = cells.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"))
    return rows.join(coarse, (F.floor(F.col(cx) / SPLIT) == F.col("_cx")) & (F.floor(F.col(cy) / SPLIT) == F.col("_cy")), "left_semi")


def ring_cells(r: DataFrame, size: float) -> DataFrame:
    """Each ring's row for every cell that its bounding box meets, without its
    vertices; ``whole`` if the ring surrounds the cell."""
    c = _box_cells(r.withColumn("_edges", edges(F.col("pts"))).drop("pts"), size)
    margin = size * 1e-9
    box = [F.col("cx") * size - margin, (F.col("cx") + 1) * size + margin, F.col("cy") * size - margin, (F.col("cy") + 1) * size + margin]
    crossed = F.size(_edges_in_box(F.col("_edges"), *box)) > 0
    inside = _inside_or_on((F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size, F.col("_edges"))
    return c.withColumn("whole", F.when(crossed, False).otherwise(inside)).drop("_edges")


def connecting_pairs(r: DataFrame, size: float) -> tuple[DataFrame, DataFrame]:
    """Enough pairs ``(l_id, l_name, r_id, r_name)`` to connect all rings that
    meet, directly or through others: those that certainly meet, and those
    still to be tested.

    If a ring surrounds a cell, whatever meets there also meets that ring, so
    each other ring of the cell is paired with it alone.
    """
    spark, sure, maybe, crowded = r.sparkSession, [], [], None
    for depth in range(DEPTH):
        near = r if crowded is None else rings_near(r, size * SPLIT, crowded)
        cells = ring_cells(near.select("ring_id", "shape_name", "pts", "min_lon", "max_lon", "min_lat", "max_lat"), size)
        cells = materialize(cells if crowded is None else parts_of(cells, crowded), spark, "ring_cells")
        extent = F.col("max_lon") - F.col("min_lon")
        cover = F.max(F.when(F.col("whole"), F.struct(extent.alias("extent"), "ring_id", "shape_name"))).alias("cover")
        known = materialize(cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"), cover), spark, "cells")

        covered = known.where("cover IS NOT NULL").select("cx", "cy", F.col("cover.ring_id").alias("l_id"), F.col("cover.shape_name").alias("l_name"))
        spokes = cells.join(covered, ["cx", "cy"]).where("ring_id <> l_id").select("l_id", "l_name", F.col("ring_id").alias("r_id"), F.col("shape_name").alias("r_name"), "whole")
        sure.append(spokes.where("whole").drop("whole"))
        maybe.append(spokes.where("NOT whole").drop("whole"))

        last = depth == DEPTH - 1
        few = cells.join(known.where(F.col("cover").isNull() & (F.lit(last) | (F.col("n") <= MOST_RINGS))), ["cx", "cy"], "left_semi")
        a, b = (few.select("cx", "cy", *[F.col(c).alias(f"{side}_{n}") for c, n in (("ring_id", "id"), ("shape_name", "name"), *[(m, m) for m in ("min_lon", "max_lon", "min_lat", "max_lat")])]) for side in "lr")
        overlap = "l_id < r_id AND l_min_lon <= r_max_lon AND r_min_lon <= l_max_lon AND l_min_lat <= r_max_lat AND r_min_lat <= l_max_lat"
        maybe.append(a.join(b, ["cx", "cy"]).where(overlap).select("l_id", "l_name", "r_id", "r_name"))

        crowded = known.where(F.col("cover").isNull() & (F.col("n") > MOST_RINGS)).select("cx", "cy")
        if last or crowded.isEmpty():
            break
        size /= SPLIT
    return tuple(reduce(DataFrame.unionByName, pairs).distinct() for pairs in (sure, maybe))


# --------------------------------------------------------------------------
# Sphere


def gnomonic_center(vertices: DataFrame, tries: int = 200) -> tuple[float, float, float]:
    """Unit vector of a direction with all vertices in front of it (three numbers).

    Starts from the mean direction and leans towards the vertex farthest behind
    as long as there is one, which ends if the vertices fit in a hemisphere.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    points = vertices.where("longitude IS NOT NULL AND latitude IS NOT NULL").select(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    ).distinct()
    center = tuple(v or 0.0 for v in points.agg(F.sum("x"), F.sum("y"), F.sum("z")).first())
    for _ in range(tries):
        length = math.sqrt(sum(v * v for v in center)) or 1.0
        center = tuple(v / length for v in center)
        ahead = sum((F.col(c) * v for c, v in zip("xyz", center)), F.lit(0.0))
        worst = points.agg(F.min_by(F.struct("x", "y", "z"), ahead).alias("p"), F.min(ahead).alias("ahead")).first()
        if worst.p is None or worst.ahead > 1e-6:
            return center
        center = tuple(v + p for v, p in zip(center, worst.p))
    raise ValueError("shapes do not fit in one hemisphere")


def gnomonic(vertices: DataFrame, center: tuple[float, float, float]) -> DataFrame:
    """Vertices mapped to the plane tangent at ``center``; great circles become
    straight lines.  Every vertex must lie in front of ``center``."""
    cx, cy, cz = center
    clon, clat = math.atan2(cy, cx), math.asin(max(-1.0, min(1.0, cz)))
    e1 = (-math.sin(clon), math.cos(clon), 0.0)
    e2 = (-math.sin(clat) * math.cos(clon), -math.sin(clat) * math.sin(clon), math.cos(clat))
    lon, lat = F.radians("longitude"), F.radians("latitude")
    px, py, pz = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    dot = px * cx + py * cy + pz * cz
    x = ((px * e1[0] + py * e1[1] + pz * e1[2]) / dot).alias("longitude")
    y = ((px * e2[0] + py * e2[1] + pz * e2[2]) / dot).alias("latitude")
    return vertices.select(*[x if c == "longitude" else y if c == "latitude" else F.col(c) for c in vertices.columns])
