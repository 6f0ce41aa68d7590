"""Boundary jobs: ring validation, well-known text both ways, shape
collection, the region/district intersection join (planar and on the
sphere) and clusters of touching districts.

The grid cell used by the intersection join defaults to the median size of
a district's bounding box, measured from the data, so a cell holds a few
districts whatever the scale and the candidate pairs stay proportional to
real neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import overlay
from tessera.operators import spatial as S
from tessera.operators.components import connected_components, star_links
from tessera.session import materialize, read_table

REGION, DISTRICT = "region", "district"
LEAST_SHARE = 1e-6  # smaller parts come from rounding
SAME_SHARE = 1e-9


def polygon_validation(vertices: DataFrame) -> DataFrame:
    """Per ring: distinct vertices, NULLs, closure, validity and bounding box."""
    return S.rings(vertices).select(
        *S.RING_KEY, "vertex_count", "has_null", "is_closed", "is_valid", "min_lon", "max_lon", "min_lat", "max_lat"
    )


def polygon_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every ring and keep the invalid ones in a quarantine table."""
    checked = materialize(polygon_validation(read_table(spark, tables_dir, "boundary_vertices")), spark, "ring_checks")
    materialize(checked.where(~F.col("is_valid")), spark, "ring_quarantine")
    return checked


def shape_wkt_text(vertices: DataFrame) -> DataFrame:
    """Well-known text per ring without NULL coordinates."""
    return S.wkt(S.rings(vertices).where(~F.col("has_null")))


def shape_wkt_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_wkt_text(read_table(spark, tables_dir, "boundary_vertices"))


def shape_from_wkt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: vertex rows to text and back to vertex rows."""
    return S.from_wkt(shape_wkt_text(read_table(spark, tables_dir, "boundary_vertices")))


def shape_collect(vertices: DataFrame) -> DataFrame:
    """Valid rings of each named shape gathered in part order."""
    v = S.valid_rings(vertices)
    g = v.groupBy("layer", "shape_name").agg(
        F.array_sort(F.collect_list(F.struct("part", "pts"))).alias("_parts"), F.count(F.lit(1)).alias("part_count")
    )
    return g.select("layer", "shape_name", "part_count", F.transform("_parts", lambda p: p["pts"]).alias("rings"))


def shape_collect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_collect(read_table(spark, tables_dir, "boundary_vertices"))


def grid_size(valid: DataFrame, layer: str = DISTRICT) -> float:
    """Median bounding-box extent of one layer's rings (at least a tiny epsilon)."""
    ext = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    size = valid.where(F.col("layer") == layer).agg(F.percentile_approx(ext, 0.5, 1000)).first()[0]
    if not size or size <= 0 or math.isnan(size):
        return 1.0
    return float(size)


def stored_rings(vertices: DataFrame) -> DataFrame:
    """Valid rings with ids, written once to the shared folder: the join reads
    them four times (cells and geometry of both sides) plus once for the grid
    size, and rebuilding them would re-run two shuffles each time."""
    return materialize(S.with_ring_id(S.valid_rings(vertices)), vertices.sparkSession, "rings")


def region_district_pairs(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """Distinct (region, district) name pairs whose shapes meet."""
    valid = stored_rings(vertices)
    size = cell or grid_size(valid)
    regions = valid.where(F.col("layer") == REGION)
    districts = valid.where(F.col("layer") == DISTRICT)
    met = S.meeting_rings(regions, districts, size)
    return met.select(F.col("l_name").alias("region_name"), F.col("r_name").alias("district_name")).distinct()


def region_district_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_district_pairs(read_table(spark, tables_dir, "boundary_vertices"))


def overlap_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("region_name").alias("nation_or_region")).agg(
        F.count(F.lit(1)).alias("intersecting_constituencies")
    )


def region_overlap_counts(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """Per region, the number of distinct districts meeting it."""
    return overlap_counts(region_district_pairs(vertices, cell))


def region_overlap_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_overlap_counts(read_table(spark, tables_dir, "boundary_vertices"))


def region_overlap_spherical(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """As :func:`region_overlap_counts` with great-circle edges: vertices are
    projected gnomonically, then joined planarly.  Only valid rings take part,
    and all of them must lie within one hemisphere."""
    kept = S.valid_rings(vertices).select(*S.RING_KEY)
    valid = materialize(vertices.join(kept, S.RING_KEY, "left_semi"), vertices.sparkSession, "valid_vertices")
    projected = S.gnomonic(valid, S.gnomonic_center(valid))
    return overlap_counts(region_district_pairs(projected, cell))


def region_overlap_spherical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_overlap_spherical(read_table(spark, tables_dir, "boundary_vertices"))


def district_adjacency_components(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """Each district with the smallest name in its cluster of touching
    districts, and the cluster's size."""
    valid = stored_rings(vertices)
    size = cell or grid_size(valid)
    districts = valid.where(F.col("layer") == DISTRICT)
    sure, maybe = S.connecting_pairs(districts, size)
    nodes = districts.select(F.col("shape_name").alias("node")).distinct()
    first = materialize(connected_components(nodes, sure.select(F.col("l_name").alias("a"), F.col("r_name").alias("b"))), vertices.sparkSession, "clusters")

    # Only pairs from different clusters still have to be tested.
    for side in "lr":
        maybe = maybe.join(first.select(F.col("node").alias(f"{side}_name"), F.col("component").alias(f"{side}_cluster")), f"{side}_name")
    met = S.meeting(maybe.where("l_cluster <> r_cluster").select("l_id", "r_id"), districts, districts)
    links = met.select(F.col("l_name").alias("node"), "r_name").join(first, "node").select(F.col("component").alias("a"), F.col("r_name").alias("node"))
    links = links.join(first, "node").select("a", F.col("component").alias("b"))
    merged = star_links(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    comp = first.join(merged, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("district_name"), "component", "size")


def district_adjacency_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_adjacency_components(read_table(spark, tables_dir, "boundary_vertices"))


def district_home_region(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """Each district with the region that covers most of its area, and the share that it covers.

    Equal shares go to the smallest region name.  A district that no region
    covers, or without an area, has no home region and share 0.
    """
    valid = stored_rings(vertices)
    areas = materialize(overlay.shared_areas(valid, DISTRICT, REGION, cell), vertices.sparkSession, "shared_areas")
    own = areas.where("other_name IS NULL").select("shape_name", F.col("area").alias("own"))
    parts = areas.where("other_name IS NOT NULL").join(own, "shape_name").withColumn("share", F.col("area") / F.col("own")).where(F.col("share") >= LEAST_SHARE)
    most = parts.groupBy("shape_name").agg(F.max("share").alias("most"))
    homes = parts.join(most, "shape_name").where(F.col("share") >= F.col("most") - SAME_SHARE)
    homes = homes.groupBy("shape_name").agg(F.min("other_name").alias("home_region"), F.least(F.max("share"), F.lit(1.0)).alias("share"))
    districts = valid.where(F.col("layer") == DISTRICT).select("shape_name").distinct()
    return districts.join(homes, "shape_name", "left").select(F.col("shape_name").alias("district_name"), "home_region", F.coalesce("share", F.lit(0.0)).alias("share"))


def district_home_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_home_region(read_table(spark, tables_dir, "boundary_vertices"))


def region_coverage(vertices: DataFrame, cell: float | None = None) -> DataFrame:
    """Each region's area, and which parts of it lie in no district, or in several."""
    found = overlay.coverage(stored_rings(vertices), REGION, DISTRICT, cell).where("area > 0")

    def share(part: str) -> Column:
        value = F.col(part) / F.col("area")
        return F.when(value >= LEAST_SHARE, F.least(value, F.lit(1.0))).otherwise(0.0)

    return found.select(F.col("shape_name").alias("region_name"), "area", share("bare").alias("gap_share"), share("double").alias("double_share"))


def region_coverage_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_coverage(read_table(spark, tables_dir, "boundary_vertices"))


POLYGON_VALIDATION_SQL = """
WITH v AS (SELECT DISTINCT * FROM boundary_vertices),
g AS (
  SELECT layer, shape_name, part, count(*) AS vertex_count,
         bool_or(longitude IS NULL OR latitude IS NULL) AS has_null,
         list(struct_pack(lon := longitude, lat := latitude)
              ORDER BY sequence_num, longitude NULLS FIRST, latitude NULLS FIRST) AS pts,
         min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat
  FROM v GROUP BY layer, shape_name, part
), c AS (
  SELECT *, coalesce(pts[1].lon IS NOT NULL AND pts[1].lat IS NOT NULL
                     AND pts[1].lon = pts[-1].lon AND pts[1].lat = pts[-1].lat, false) AS is_closed
  FROM g
)
SELECT layer, shape_name, part, vertex_count, has_null, is_closed,
       (NOT has_null AND is_closed AND vertex_count >= 4) AS is_valid, min_lon, max_lon, min_lat, max_lat
FROM c
"""


def close_rings(vertices: DataFrame) -> DataFrame:
    """District vertices with every open ring closed by repeating its first vertex.

    Rings with a NULL coordinate or fewer than three vertices stay as they
    are.  Only a ring's ends are gathered, never all of its vertices.
    """
    names = ["shape_name", "part"]
    values = ["sequence_num", "longitude", "latitude"]
    points = vertices.where(F.col("layer") == DISTRICT).select(*names, *values).distinct()
    ends = points.groupBy(*names).agg(
        F.min(F.struct(*values)).alias("first"),
        F.max(F.struct(*values)).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("has_null"),
    )
    is_open = (F.col("first.longitude") != F.col("last.longitude")) | (F.col("first.latitude") != F.col("last.latitude"))
    repaired = ends.where(~F.col("has_null") & (F.col("n") >= 3) & is_open)
    added = repaired.select(*names, (F.col("last.sequence_num") + 1).alias("sequence_num"), "first.longitude", "first.latitude", F.lit(True).alias("repaired"))
    marks = repaired.select(*names, F.lit(True).alias("repaired"))
    kept = points.join(marks, names, "left").select(*names, *values, F.coalesce("repaired", F.lit(False)).alias("repaired"))
    return kept.unionByName(added)


def ring_close_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the closed rings, and beside them a list of those that were repaired."""
    closed = materialize(close_rings(read_table(spark, tables_dir, "boundary_vertices")), spark, "closed_rings")
    materialize(closed.where("repaired").select("shape_name", "part").distinct(), spark, "repaired_rings")
    return closed


RING_CLOSE_REPAIR_SQL = """
WITH points AS (
  SELECT DISTINCT shape_name, part, sequence_num, longitude, latitude FROM boundary_vertices WHERE layer = 'district'
), places AS (
  SELECT *, row_number() OVER (PARTITION BY shape_name, part ORDER BY sequence_num, longitude, latitude) AS k,
         count(*) OVER (PARTITION BY shape_name, part) AS n,
         count(longitude + latitude) OVER (PARTITION BY shape_name, part) AS known
  FROM points
), opened AS (
  SELECT a.shape_name, a.part, b.sequence_num + 1 AS sequence_num, a.longitude, a.latitude
  FROM places a JOIN places b ON a.shape_name = b.shape_name AND a.part = b.part AND a.k = 1 AND b.k = b.n
  WHERE a.n >= 3 AND a.known = a.n AND (a.longitude <> b.longitude OR a.latitude <> b.latitude)
)
SELECT p.*, (shape_name, part) IN (SELECT (shape_name, part) FROM opened) AS repaired FROM points p
UNION ALL SELECT *, true FROM opened
"""
