"""Planar polygon tests written as higher-order array expressions.

A zone ring is ``array<struct<lat: double, lon: double>>``. Points use longitude as x and latitude
as y; containment is the even-odd rule. Everything is a native Spark expression, so the test runs
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_ring(vertices: str | Column) -> Column:
    """The ring without a repeated closing vertex, or NULL when it cannot bound an area.

    A ring is usable when it is not NULL, no vertex has a NULL coordinate and it holds at least
    three distinct points.
    """
    v = F.col(vertices) if isinstance(vertices, str) else vertices
    n = F.size(v)
    closed = (n > 1) & (F.element_at(v, 1) == F.element_at(v, -1))
    open_ring = F.when(closed, F.slice(v, 1, n - 1)).otherwise(v)
    has_null = F.exists(v, lambda p: p.isNull() | p["lat"].isNull() | p["lon"].isNull())
    usable = v.isNotNull() & ~has_null & (F.size(F.array_distinct(v)) >= 3)
    return F.when(usable, open_ring)


def ring_edges(ring: str | Column) -> Column:
    """``array<struct<a, b>>``: edge i joins vertex i to vertex i+1, the last one leads back to the first."""
    r = F.col(ring) if isinstance(ring, str) else ring
    nxt = F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1))
    return F.arrays_zip(r.alias("a"), nxt.alias("b"))


def _parity(edges: Column, crosses) -> Column:
    """TRUE when an odd number of edges cross."""
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != F.coalesce(crosses(e["a"], e["b"]), F.lit(False)))


def _crossing(a: Column, b: Column, at: Column, along: str, across: str) -> Column:
    """Where the edge passes the line ``along`` = ``at``, as a value of ``across``; NULL if it doesn't."""
    straddles = (a[along] > at) != (b[along] > at)
    # Edges parallel to the line never straddle it; a NULL denominator keeps the division from failing.
    rise = F.when(b[along] != a[along], b[along] - a[along])
    return F.when(straddles, (b[across] - a[across]) * (at - a[along]) / rise + a[across])


def point_in_ring(lon: str | Column, lat: str | Column, ring: str | Column) -> Column:
    """Even-odd containment of (lon, lat) in an open ring; NULL coordinates are outside."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    inside = _parity(ring_edges(ring), lambda a, b: x < _crossing(a, b, y, "lat", "lon"))
    return F.when(x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y), F.lit(False)).otherwise(inside)


def inside_from_corner(lon: Column, lat: Column, edges: Column, corner_lon: Column, corner_lat: Column, corner_inside: Column) -> Column:
    """Even-odd containment of a point, given that of the upper right corner of its cell.

    Only the edges that touch the cell matter: those crossed on the way right to the cell's border and
    then up to its corner.
    """

    def crosses(a: Column, b: Column) -> Column:
        right, up = _crossing(a, b, lat, "lat", "lon"), _crossing(a, b, corner_lon, "lon", "lat")
        return F.coalesce((lon < right) & (right <= corner_lon), F.lit(False)) != F.coalesce((lat < up) & (up <= corner_lat), F.lit(False))

    return corner_inside != _parity(edges, crosses)


def edges_touching(edges: Column, min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """The edges whose bounding box meets a cell."""

    def meets(e: Column) -> Column:
        a, b = e["a"], e["b"]
        beside = (F.greatest(a["lon"], b["lon"]) < min_lon) | (F.least(a["lon"], b["lon"]) > max_lon)
        above = (F.greatest(a["lat"], b["lat"]) < min_lat) | (F.least(a["lat"], b["lat"]) > max_lat)
        return ~(beside | above)

    return F.filter(edges, meets)


def bounding_box(ring: str | Column) -> Column:
    """``struct<min_lat, max_lat, min_lon, max_lon>`` of a ring."""
    r = F.col(ring) if isinstance(ring, str) else ring
    lats = F.transform(r, lambda p: p["lat"])
    lons = F.transform(r, lambda p: p["lon"])
    return F.struct(
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
    )
