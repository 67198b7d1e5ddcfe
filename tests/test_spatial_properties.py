"""Point-in-region assignment against a winding-number count on random star-shaped shapes."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kelpline.operators import regions


def winding(px, py, ring):
    """Winding number of a closed ring around a point not on the ring."""
    w = 0
    for a, b in zip(ring, ring[1:]):
        if a["y"] <= py < b["y"] and (b["x"] - a["x"]) * (py - a["y"]) - (px - a["x"]) * (b["y"] - a["y"]) > 0:
            w += 1
        elif b["y"] <= py < a["y"] and (b["x"] - a["x"]) * (py - a["y"]) - (px - a["x"]) * (b["y"] - a["y"]) < 0:
            w -= 1
    return w


def star(cx, cy, radii):
    """A closed star-shaped ring (a simple polygon) with vertices on a quarter grid."""
    n = len(radii)
    pts = [
        {"x": round((cx + r * math.cos(2 * math.pi * i / n)) * 4) / 4,
         "y": round((cy + r * math.sin(2 * math.pi * i / n)) * 4) / 4}
        for i, r in enumerate(radii)
    ]
    return pts + [pts[0]]


def on_ring(px, py, ring):
    for a, b in zip(ring, ring[1:]):
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        if cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]):
            return True
    return False


shape = st.tuples(
    st.integers(-20, 20), st.integers(-20, 20), st.lists(st.integers(2, 12), min_size=3, max_size=9)
)
points = st.lists(st.tuples(st.integers(-140, 140), st.integers(-140, 140)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(shapes=st.lists(shape, min_size=1, max_size=4), pts=points)
def test_assignment_matches_winding_numbers(spark, shapes, pts):
    # Made-up shapes and points on a quarter-unit grid, so edges and vertices are hit exactly.
    rings = [star(cx, cy, radii) for cx, cy, radii in shapes]
    area = spark.createDataFrame(
        [(f"R{i}", "Region", None, [[ring]]) for i, ring in enumerate(rings)],
        "area_id string, area_type string, description string, "
        "area_geom array<array<array<struct<x:double,y:double>>>>",
    )
    coords = [(x / 4, y / 4) for x, y in pts] + [(r[0]["x"], r[0]["y"]) for r in rings]
    location = spark.createDataFrame(
        [(f"L{j}", {"x": x, "y": y, "srid": 4326}) for j, (x, y) in enumerate(coords)],
        "location_id string, loc_geom struct<x:double,y:double,srid:int>",
    )
    got = {}
    for r in regions.assign_regions(location, area).collect():
        got.setdefault(r["location_id"], set()).add(r["area_id"])
    for j, (x, y) in enumerate(coords):
        want = {f"R{i}" for i, ring in enumerate(rings) if on_ring(x, y, ring) or winding(x, y, ring) != 0}
        assert got[f"L{j}"] == (want or {None}), (x, y)


def test_region_with_many_vertices_is_held_once(spark):
    # A made-up circle of 20,000 vertices: cells name it, its shape stays in one row.
    ring = [{"x": 10 * math.cos(2 * math.pi * i / 20_000), "y": 10 * math.sin(2 * math.pi * i / 20_000)} for i in range(20_000)]
    area = spark.createDataFrame(
        [("R", "Region", "circle", [[ring + ring[:1]]])],
        "area_id string, area_type string, description string, "
        "area_geom array<array<array<struct<x:double,y:double>>>>",
    )
    coords = [(0.0, 0.0), (9.9, 0.0), (9.0, 9.0), (0.0, 0.0)]
    location = spark.createDataFrame(
        [(f"L{j}", {"x": x, "y": y, "srid": 4326}) for j, (x, y) in enumerate(coords)] + [("L4", None)],
        "location_id string, loc_geom struct<x:double,y:double,srid:int>",
    )
    got = sorted((r["location_id"], r["area_id"]) for r in regions.assign_regions(location, area).collect())
    assert got == [("L0", "R"), ("L1", "R"), ("L2", None), ("L3", "R"), ("L4", None)]
    assert regions.region_grid(regions.region_shapes(area), 1.0).columns == ["area_id", "_cx", "_cy"]
