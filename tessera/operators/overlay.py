"""How much area shapes share, without comparing shapes in pairs.

The plane is cut into square cells.  Each edge goes to the cells that it
passes, so a ring of a million vertices is spread over many tasks, and a cell
only holds what lies in it.  What covers a cell's lower left corner follows
from counting a ring's edges below that corner on the cell's left line; a cell
inside a ring therefore needs none of its edges.

Within a cell, vertical cuts through all vertices and crossings leave slabs in
which edges keep their order.  From bottom to top, each edge opens or closes its
ring, and a shape covers whatever one of its rings covers.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import spatial as S
from tessera.session import materialize

MOST_LINES = 2000  # of the grid in either direction
LOT_ROWS = 10_000  # edges of a cell measured in one go
_RING = ["layer", "shape_name", "part"]
_ENDS = ["x1", "y1", "x2", "y2"]


def cell_size(rings: DataFrame, layer: str) -> float:
    """Twice the usual extent of the layer's rings, but no more than :data:`MOST_LINES` cells in a row."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    found = rings.agg(
        F.percentile_approx(F.when(F.col("layer") == layer, extent), 0.5, 1000).alias("usual"),
        F.greatest(F.max("max_lon") - F.min("min_lon"), F.max("max_lat") - F.min("min_lat")).alias("whole"),
    ).first()
    return max(2 * (found.usual or 0.0), (found.whole or 0.0) / MOST_LINES) or 1.0


def _line(x: Column, size: float) -> Column:
    """Number of the last grid line at or before ``x``; exact, since all cells must agree on it."""
    k = F.floor(x / size)
    return k - (k * size > x).cast("long") + ((k + 1) * size <= x).cast("long")


def _cells(rings: DataFrame, size: float) -> DataFrame:
    """``(column, row, layer, shape_name, part)`` with an edge's ends in that cell's column, and the rows they lie in.

    Rows without an edge say that the ring covers the cell's lower left corner.
    """
    e = rings.select(*_RING, F.explode(S.edges(F.col("pts"))).alias("e")).select(*_RING, "e.*")
    flip = F.col("x1") > F.col("x2")
    pairs = [("x1", "x2"), ("y1", "y2"), ("x2", "x1"), ("y2", "y1")]
    e = e.select(*_RING, *[F.when(flip, F.col(b)).otherwise(F.col(a)).alias(f"_{a}") for a, b in pairs])
    e = e.withColumn("column", F.explode(F.sequence(_line(F.col("_x1"), size), _line(F.col("_x2"), size))))

    left, right = F.col("column") * size, (F.col("column") + 1) * size
    e = e.withColumns({"x1": F.greatest("_x1", left), "x2": F.least("_x2", right)})
    # Upright edges matter where they meet a cell's bottom; those on a grid line are settled by the corners.
    e = e.where((F.col("x1") < F.col("x2")) | ((F.col("_x1") == F.col("_x2")) & (F.col("_x1") > left)))

    def height(x: str) -> Column:
        return F.col("_y1") + (F.col("_y2") - F.col("_y1")) * ((F.col(x) - F.col("_x1")) / F.nullif(F.col("_x2") - F.col("_x1"), F.lit(0.0)))

    e = e.withColumns({end: F.when(F.col(f"x{k}") == F.col(f"_x{k}"), F.col(f"_{end}")).otherwise(height(f"x{k}")) for k, end in ((1, "y1"), (2, "y2"))})
    e = e.withColumns({"row1": _line(F.col("y1"), size), "row2": _line(F.col("y2"), size)}).select("column", *_RING, *_ENDS, "row1", "row2")

    # Between the first and the second crossing of the left line the ring covers the corners, and so on upwards.
    crossed = e.where(F.col("x1") == left).groupBy("column", *_RING, "row1").agg((F.count(F.lit(1)) % 2).alias("odd")).where("odd = 1")
    upwards = Window.partitionBy("column", *_RING).orderBy("row1")
    crossed = crossed.select("column", *_RING, "row1", F.lead("row1").over(upwards).alias("next"), F.row_number().over(upwards).alias("k"))
    corners = crossed.where("k % 2 = 1").select("column", F.explode(F.sequence(F.col("row1") + 1, "next")).alias("row"), *_RING)
    passed = e.withColumn("row", F.explode(F.sequence(F.least("row1", "row2"), F.greatest("row1", "row2"))))
    return passed.unionByName(corners, allowMissingColumns=True)


def _pieces(rows: pa.Table, row: int, left: float, right: float, bottom: float, top: float) -> tuple[np.ndarray, ...]:
    """The parts of all edges inside the cell, and its bottom wherever a ring covers it: ``(ring, x1, y1, x2, y2)``."""
    ring = rows["ring"].to_numpy()
    corner = np.isnan(rows["x1"].to_numpy())
    x1, y1, x2, y2, row1, row2 = (rows[c].to_numpy()[~corner] for c in (*_ENDS, "row1", "row2"))
    owner = ring[~corner]
    with np.errstate(divide="ignore", invalid="ignore"):
        at_bottom, at_top = (np.clip((y - y1) / (y2 - y1), 0, 1) for y in (bottom, top))
    start = np.where(row1 < row, at_bottom, np.where(row1 > row, at_top, 0.0))
    end = np.where(row2 < row, at_bottom, np.where(row2 > row, at_top, 1.0))
    ends = [np.where(t == 0, a, np.where(t == 1, b, a + t * (b - a))) for t in (start, end) for a, b in ((x1, x2), (y1, y2))]
    parts = [(owner, ends[0], np.clip(ends[1], bottom, top), ends[2], np.clip(ends[3], bottom, top))]
    enters = (row1 < row) != (row2 < row)
    cuts = np.concatenate([np.full(corner.sum(), left), (x1 + at_bottom * (x2 - x1))[enters]])
    cutters = np.concatenate([ring[corner], owner[enters]])
    open_ended = np.flatnonzero(np.bincount(cutters, minlength=1) % 2)
    cuts, cutters = np.concatenate([cuts, np.full(len(open_ended), right)]), np.concatenate([cutters, open_ended])
    order = np.lexsort((cuts, cutters))
    cuts, cutters, floor = cuts[order], cutters[order], np.full(len(cuts) // 2, bottom)
    parts.append((cutters[::2], cuts[::2], floor, cuts[1::2], floor))
    pieces = tuple(map(np.concatenate, zip(*parts)))
    wide = pieces[1] < pieces[3]
    return tuple(p[wide] for p in pieces)


def _crossings(x1, y1, x2, y2) -> np.ndarray:
    """Where two pieces cross each other."""
    slope = (y2 - y1) / (x2 - x1)
    found = []
    for k in range(0, len(x1), 256):
        a = slice(k, k + 256)
        low, high = np.maximum(x1[a, None], x1[None, :]), np.minimum(x2[a, None], x2[None, :])
        apart = [y1[a, None] + slope[a, None] * (x - x1[a, None]) - y1[None, :] - slope[None, :] * (x - x1[None, :]) for x in (low, high)]
        cross = (low < high) & (apart[0] * apart[1] < 0)
        first, last = apart[0][cross], apart[1][cross]
        found.append(low[cross] + first / (first - last) * (high - low)[cross])
    return np.concatenate([np.zeros(0), *found])


def _clipped(rows: pa.Table, size: float) -> tuple[list[tuple[str, str]], tuple[np.ndarray, ...], float]:
    """The shapes in a cell, the parts of their edges in it, and its top: ``(shapes, (shape, ring, x1, y1, x2, y2), top)``."""
    column, row = rows["column"][0].as_py(), rows["row"][0].as_py()
    left, right, bottom, top = column * size, (column + 1) * size, row * size, (row + 1) * size
    names = list(zip(*(rows[c].to_pylist() for c in _RING)))
    rings = {name: k for k, name in enumerate(dict.fromkeys(names))}
    shapes = {name: k for k, name in enumerate(dict.fromkeys(r[:2] for r in rings))}
    shape_of = np.array([shapes[r[:2]] for r in rings])
    numbered = rows.append_column("ring", pa.array([rings[n] for n in names], pa.int64()))
    numbered = pa.table({c: numbered[c].fill_null(float("nan")) if c in _ENDS else numbered[c].fill_null(0) for c in ("ring", *_ENDS, "row1", "row2")})
    ring, *ends = _pieces(numbered, row, left, right, bottom, top)
    return list(shapes), (shape_of[ring], ring, *ends), top


def _cover(pieces: tuple[np.ndarray, ...], top: float) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Small areas that divide a cell, and a function giving how many of the chosen shapes cover each of them."""
    shape, ring, x1, y1, x2, y2 = pieces
    cuts = np.unique(np.concatenate([x1, x2, _crossings(x1, y1, x2, y2)]))
    first, last = np.searchsorted(cuts, x1), np.searchsorted(cuts, x2)
    times = last - first
    piece = np.repeat(np.arange(len(x1)), times)
    slab = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + first[piece]
    middle = (cuts[slab] + cuts[np.minimum(slab + 1, len(cuts) - 1)]) / 2
    y = y1[piece] + (y2[piece] - y1[piece]) * ((middle - x1[piece]) / (x2[piece] - x1[piece]))
    order = np.lexsort((y, slab))
    slab, y, ring, shape = slab[order], y[order], ring[piece[order]], shape[piece[order]]
    starts = np.append(True, slab[1:] != slab[:-1])[: len(slab)]
    above = np.append(np.where(starts[1:], top, y[1:]), top)[: len(slab)]
    areas = (above - y) * (cuts[np.minimum(slab + 1, len(cuts) - 1)] - cuts[slab])

    # Every second edge of a ring in a slab closes it.
    by_ring = np.lexsort((np.arange(len(slab)), ring, slab))
    new = np.append(True, (ring[by_ring][1:] != ring[by_ring][:-1]) | (slab[by_ring][1:] != slab[by_ring][:-1]))[: len(slab)]
    place = np.arange(len(slab)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(slab) else np.zeros(0, np.int64)
    opens = np.empty(len(slab), np.int64)
    opens[by_ring] = 1 - 2 * (place % 2)
    begin = np.flatnonzero(starts)[np.cumsum(starts) - 1] if len(slab) else np.zeros(0, np.int64)

    # A shape begins to cover with the first of its rings that opens, and ends with the last that closes.
    by_shape = np.lexsort((np.arange(len(slab)), shape, slab))
    new = np.append(True, (shape[by_shape][1:] != shape[by_shape][:-1]) | (slab[by_shape][1:] != slab[by_shape][:-1]))[: len(slab)]
    depth = np.concatenate([[0], np.cumsum(opens[by_shape])])
    inside = depth[1:] > depth[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(slab) else np.zeros(0, bool)
    before = np.append(False, inside[:-1])[: len(slab)] & ~new
    turns = np.empty(len(slab), np.int64)
    turns[by_shape] = inside.astype(np.int64) - before

    def times(chosen: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(np.where(chosen[shape], turns, 0))])
        return total[1:] - total[begin]

    return areas, times


def shared_areas(rings: DataFrame, layer: str, other: str, size: float | None = None) -> DataFrame:
    """``(shape_name, other_name, area)``: what shapes of two layers both cover.

    ``other_name`` is null in the row with all that the shape itself covers.
    ``rings`` are the valid ones of :func:`tessera.operators.spatial.rings`; a
    ring encloses what its edges surround an odd number of times, and parts that
    several rings of a shape enclose count once.
    """
    size = size or cell_size(rings, layer)

    def measure(rows: pa.Table) -> pa.Table:
        shapes, pieces, top = _clipped(rows, size)
        order = np.argsort(pieces[0], kind="stable")
        pieces = [p[order] for p in pieces]
        each = np.arange(len(shapes))
        bounds = np.searchsorted(pieces[0], np.arange(len(shapes) + 1))
        others = [p[np.array([kind == other for kind, _ in shapes])[pieces[0]]] for p in pieces]
        found = []
        for s, (kind, name) in enumerate(shapes):
            if kind == layer and bounds[s] < bounds[s + 1]:
                own = [p[bounds[s] : bounds[s + 1]] for p in pieces]
                near = (others[2] < own[4].max()) & (others[4] > own[2].min())
                areas, times = _cover(tuple(np.concatenate([a, b[near]]) for a, b in zip(own, others)), top)
                part = np.where(times(each == s) > 0, areas, 0.0)
                found.append((name, None, part.sum()))
                found += [(name, shapes[o][1], part[times(each == o) > 0].sum()) for o in np.unique(others[0][near]).tolist()]
        names, others, sizes = zip(*[f for f in found if f[2] > 0]) if any(f[2] > 0 for f in found) else ((), (), ())
        return pa.table({"shape_name": pa.array(names, pa.string()), "other_name": pa.array(others, pa.string()), "area": pa.array(sizes, pa.float64())})

    # A crowded cell is dealt out in lots of its shapes, each with all that the other layer has there.
    cells = materialize(_cells(rings.where(F.col("layer").isin(layer, other)), size), rings.sparkSession, "cells")
    own = cells.where(F.col("layer") == layer)
    lots = own.groupBy("column", "row").agg(F.ceil(F.count(F.lit(1)) / LOT_ROWS).alias("lots"))
    own = own.join(lots, ["column", "row"]).withColumn("lot", F.pmod(F.xxhash64("shape_name"), "lots")).drop("lots")
    beside = cells.where(F.col("layer") == other).join(lots, ["column", "row"]).withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1))).drop("lots")
    parts = own.unionByName(beside).groupBy("column", "row", "lot").applyInArrow(measure, "shape_name string, other_name string, area double")
    return parts.groupBy("shape_name", "other_name").agg(F.sum("area").alias("area"))


def coverage(rings: DataFrame, layer: str, by: str, size: float | None = None) -> DataFrame:
    """``(shape_name, area, bare, double)`` of the layer's shapes: the area covered, and how much of
    it no shape of the layer ``by`` covers, or several."""
    size = size or cell_size(rings, by)
    parts, crowded = [], None
    for depth in range(S.DEPTH):
        near = rings if crowded is None else S.rings_near(rings, size * S.SPLIT, crowded)
        held, rows = S.ring_cells(near.where(F.col("layer") == by), size), _cells(near, size)
        if crowded is not None:
            held, rows = S.parts_of(held, crowded), S.parts_of(rows, crowded, "column", "row")
        # What else lies in a cell that two shapes cover makes no difference.
        whole = F.when(F.col("whole"), F.col("shape_name"))
        known = held.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.min(whole) < F.max(whole), F.lit(False)).alias("twice"))
        split = ~F.col("twice") & (F.col("n") > S.MOST_RINGS) & F.lit(depth < S.DEPTH - 1)
        known = materialize(known.select("cx", "cy", "twice", split.alias("split")), rings.sparkSession, "cells")
        rows = rows.join(known.withColumnsRenamed({"cx": "column", "cy": "row"}), ["column", "row"], "left").fillna(False, ["twice", "split"])
        rows = rows.where(~F.col("split") & ((F.col("layer") == layer) | ~F.col("twice")))
        parts.append(rows.groupBy("column", "row").applyInArrow(_coverage_in(layer, by, size), "shape_name string, area double, bare double, double double"))
        crowded = known.where("split").select("cx", "cy")
        if crowded.isEmpty():
            break
        size /= S.SPLIT
    return reduce(DataFrame.unionByName, parts).groupBy("shape_name").agg(*[F.sum(c).alias(c) for c in ("area", "bare", "double")])


def _coverage_in(layer: str, by: str, size: float) -> Callable[[pa.Table], pa.Table]:
    """A function that finds a cell's part of :func:`coverage`."""

    def measure(rows: pa.Table) -> pa.Table:
        found = []
        if layer in rows["layer"].unique().to_pylist():
            shapes, pieces, top = _clipped(rows, size)
            areas, times = _cover(pieces, top)
            held = times(np.array([kind == by for kind, _ in shapes])) + (2 if rows["twice"][0].as_py() else 0)
            for s, (kind, name) in enumerate(shapes):
                if kind == layer:
                    own = np.where(times(np.arange(len(shapes)) == s) > 0, areas, 0.0)
                    found.append((name, own.sum(), own[held == 0].sum(), own[held > 1].sum()))
        columns = list(zip(*found)) or [()] * 4
        types = [pa.string(), *[pa.float64()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["shape_name", "area", "bare", "double"])

    return measure


cloudpickle.register_pickle_by_value(sys.modules[__name__])
