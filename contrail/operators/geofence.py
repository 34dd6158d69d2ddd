"""Locating positions: rectangular airport boxes and airport proximity polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.geometry import bounding_box, edges_touching, inside_from_corner, point_in_ring, ring_edges, usable_ring
from contrail.operators.joins import computed_broadcast

# Default airport boxes, in match order: (label, lat_min, lat_max, lon_min, lon_max), bounds inclusive.
AIRPORT_BOXES: list[tuple[str, float, float, float, float]] = [
    ("JFK", 40.6, 40.8, -74.2, -73.9),
    ("LHR", 51.1, 51.2, -0.6, 0.3),
    ("CDG", 49.0, 49.1, 2.4, 2.7),
    ("MAD", 40.3, 40.5, -3.7, -3.4),
]


def box_label(boxes=AIRPORT_BOXES, lat: str = "latitude", lon: str = "longitude") -> Column:
    """Label of the first box containing the point, else NULL (NULL and NaN match nothing)."""
    expr = None
    for label, lat_lo, lat_hi, lon_lo, lon_hi in boxes:
        cond = F.col(lat).between(lat_lo, lat_hi) & F.col(lon).between(lon_lo, lon_hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tag_geofence(df: DataFrame, boxes=AIRPORT_BOXES, label: str = "airport") -> DataFrame:
    """Add the box label and keep only labelled rows.

    The filter sits before any aggregation, so only in-box rows are shuffled.
    """
    return df.withColumn(label, box_label(boxes)).filter(F.col(label).isNotNull())


# Cells that zones are cut into, in degrees: large ones, and small ones where a zone's border runs.
COARSE_DEGREES, FINE_PER_COARSE = 1.0, 8
# The grid is shifted so that no position or vertex lies on the border of a cell, nor a corner on an edge.
GRID_SHIFT = {"lat": 0.0003141592653589793, "lon": 0.0002718281828459045}

# Above this many cells and edges the zone side is shuffled instead of broadcast.
MAX_BROADCAST_ZONE_PARTS = 200_000


def _cell(axis: str, coordinate: Column, degrees: float) -> Column:
    return F.floor((coordinate - GRID_SHIFT[axis]) / degrees)


def _border(axis: str, cell: str, degrees: float) -> Column:
    return F.expr(f"{GRID_SHIFT[axis]!r}D + ({cell}) * {degrees!r}D")


def zone_cover(zones: DataFrame) -> DataFrame:
    """The usable zones as cells: (zone_code, fine, cell_lat, cell_lon, edges, corner_inside).

    Positions in a cell without edges are inside. Other cells carry only the edges that touch them and
    whether their upper right corner is inside. Large cells on a zone's border are cut into small ones, so
    a zone takes about as much room as it has vertices, whatever its area.
    """

    def bounds(degrees: float) -> tuple[Column, Column, Column, Column]:
        return tuple(_border(axis, f"cell_{axis} + {k}", degrees) for k in (0, 1) for axis in ("lon", "lat"))

    size, fine_size = COARSE_DEGREES, COARSE_DEGREES / FINE_PER_COARSE
    z = zones.select("zone_code", usable_ring("vertices").alias("ring")).filter(F.col("ring").isNotNull())
    z = z.withColumn("bbox", bounding_box("ring"))
    for axis in ("lat", "lon"):
        ends = (_cell(axis, F.col(f"bbox.{end}_{axis}"), size) for end in ("min", "max"))
        z = z.withColumn(f"cell_{axis}", F.explode(F.sequence(*ends)))
    corner = point_in_ring(bounds(size)[2], bounds(size)[3], "ring")
    edges = edges_touching(ring_edges("ring"), *bounds(size))
    columns = ["zone_code", "fine", "cell_lat", "cell_lon", "edges", "corner_inside"]
    coarse = z.select("zone_code", F.lit(False).alias("fine"), "cell_lat", "cell_lon", edges.alias("edges"), corner.alias("corner_inside"))
    whole = coarse.where((F.size("edges") == 0) & F.col("corner_inside"))

    cut = coarse.where(F.size("edges") > 0).select("*", bounds(size)[2].alias("right"), bounds(size)[3].alias("top"))
    for axis in ("lat", "lon"):
        first = F.col(f"cell_{axis}") * FINE_PER_COARSE
        cut = cut.withColumn(f"cell_{axis}", F.explode(F.sequence(first, first + (FINE_PER_COARSE - 1))))
    inside = inside_from_corner(*bounds(fine_size)[2:], F.col("edges"), F.col("right"), F.col("top"), F.col("corner_inside"))
    cut = cut.select("zone_code", F.lit(True).alias("fine"), "cell_lat", "cell_lon", edges_touching(F.col("edges"), *bounds(fine_size)).alias("edges"), inside.alias("corner_inside"))
    return whole.select(columns).unionByName(cut.where((F.size("edges") > 0) | F.col("corner_inside")))


def zones_containing(points: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (point row, usable zone containing it), with ``zone_code`` added.

    Each point looks up its large and its small cell in the zones' cover, so the polygon test becomes an
    equi-join; only points in border cells are tested, and only against the edges there. The cover is
    broadcast after its size is checked; beyond the bound the join falls back to a shuffle on the cell
    (where adaptive skew handling splits busy cells).
    """
    cell_and_part = F.struct("fine", "cell_lat", "cell_lon").alias("_cell"), F.struct("edges", "corner_inside").alias("_part")
    cover = zone_cover(zones).select(*cell_and_part, "zone_code", (F.size("edges") + 1).alias("_parts"))
    cover = computed_broadcast(cover, MAX_BROADCAST_ZONE_PARTS, "_parts").drop("_parts")
    lat, lon = F.col("latitude"), F.col("longitude")

    def cell(fine: bool) -> Column:
        size = COARSE_DEGREES / (FINE_PER_COARSE if fine else 1)
        return F.struct(F.lit(fine).alias("fine"), _cell("lat", lat, size).alias("cell_lat"), _cell("lon", lon, size).alias("cell_lon"))

    located = points.where(~F.isnan(lat) & ~F.isnan(lon))  # NULLs go too
    located = located.withColumn("_cell", F.explode(F.array(cell(False), cell(True))))
    edges, size = F.col("_part.edges"), COARSE_DEGREES / FINE_PER_COARSE
    right, top = (_border(axis, f"_cell.cell_{axis} + 1", size) for axis in ("lon", "lat"))
    inside = (F.size(edges) == 0) | inside_from_corner(lon, lat, edges, right, top, F.col("_part.corner_inside"))
    return located.join(cover, "_cell").where(inside).select(*points.columns, "zone_code")


def geo_enrich(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver positions paired with every airport proximity polygon that contains them."""
    pts = silver.select("icao24", "time_position", "ingest_ts", "latitude", "longitude")
    return zones_containing(pts, zones).select(
        "icao24", "time_position", "ingest_ts", "latitude", "longitude", "zone_code"
    )
