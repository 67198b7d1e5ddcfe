"""Planar geometry as native Spark expressions.

Region shapes are ``array<array<array<struct<x,y>>>>``: polygons, their rings (the first
ring is the outer boundary, later rings are holes) and the rings' vertices. Tests run in
the coordinates as stored; no projection is applied. All predicates are higher-order SQL
functions, so they run inside whole-stage code generation without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # sphere radius of the web Mercator projection (EPSG:3857)
GEOGRAPHIC_SRIDS = (4326, 4269)  # WGS 84 and NAD83 degrees, treated as equal
WEB_MERCATOR_SRID = 3857


def _edges(ring: str) -> str:
    """Edges of a ring as pairs (a, b), closing the ring from the last vertex to the first."""
    return (
        f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), "
        f"(a, b) -> named_struct('a', a, 'b', b))"
    )


def _on_edge(ring: str, px: str, py: str) -> str:
    return (
        f"exists({_edges(ring)}, e -> "
        f"(e.b.x - e.a.x) * ({py} - e.a.y) = (e.b.y - e.a.y) * ({px} - e.a.x) "
        f"AND {px} BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x) "
        f"AND {py} BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y))"
    )


def _odd_crossings(ring: str, px: str, py: str) -> str:
    """Even-odd rule: a horizontal ray from the point crosses the ring an odd number of times."""
    return (
        f"(size(filter({_edges(ring)}, e -> "
        f"((e.a.y > {py}) != (e.b.y > {py})) "
        f"AND ({px} < (e.b.x - e.a.x) * ({py} - e.a.y) / (e.b.y - e.a.y) + e.a.x))) % 2 = 1)"
    )


def point_in_shape_sql(geom: str, px: str, py: str) -> str:
    """SQL text: true when (px, py) lies in a polygon of ``geom`` or on any of its rings.

    Inside means inside the outer ring and outside that polygon's holes; a point on an
    outer or hole edge or vertex matches.
    """
    return (
        f"coalesce(exists({geom}, poly -> "
        f"exists(poly, ring -> {_on_edge('ring', px, py)}) "
        f"OR (size(poly) > 0 AND {_odd_crossings('poly[0]', px, py)} "
        f"AND NOT exists(slice(poly, 2, greatest(size(poly) - 1, 0)), "
        f"hole -> {_odd_crossings('hole', px, py)}))), false)"
    )


def point_in_shape(geom: str, px: str, py: str) -> Column:
    return F.expr(point_in_shape_sql(geom, px, py))


def shape_bounds(geom: Column) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` over all vertices of a shape."""
    verts = F.flatten(F.flatten(geom))
    xs = F.transform(verts, lambda v: v.getField("x"))
    ys = F.transform(verts, lambda v: v.getField("y"))
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def lon_lat(point: Column) -> tuple[Column, Column, Column]:
    """Longitude, latitude in degrees and an ok flag for a ``struct<x, y, srid>`` point.

    4326 and 4269 pass x and y through; 3857 is converted from spherical Mercator; any
    other SRID gives null coordinates and ok = false.
    """
    x, y, srid = point.getField("x"), point.getField("y"), point.getField("srid")
    geographic = srid.isin(*GEOGRAPHIC_SRIDS)
    mercator = srid == F.lit(WEB_MERCATOR_SRID)
    lon = F.when(geographic, x).when(mercator, F.degrees(x / F.lit(EARTH_RADIUS_M)))
    lat = F.when(geographic, y).when(
        mercator, F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))
    )
    ok = F.coalesce(geographic | mercator, F.lit(False))
    return lon, lat, ok


def ewkt_point(point: Column) -> Column:
    """Extended WKT text 'SRID=<srid>;POINT(<x> <y>)' with shortest round-trip decimals."""
    def num(c: Column) -> Column:
        # Plain decimal digits (no exponent), trailing zeros and a bare point removed.
        plain = c.try_cast("decimal(38,18)").cast("string")
        return F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")

    return F.when(
        point.isNotNull(),
        F.concat(
            F.lit("SRID="), point.getField("srid").cast("string"), F.lit(";POINT("),
            num(point.getField("x")), F.lit(" "), num(point.getField("y")), F.lit(")"),
        ),
    )
