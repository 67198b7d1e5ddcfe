"""Stations and regions: point-in-region assignment, coordinates, catalog and GeoJSON.

Region assignment runs on the location table, never on fact rows. Regions are few (the
area table is a fixed list of shapes), so each region's bounding box is cut into a bounded
number of grid cells; a location meets only the regions of its own cell through an
equi-join, and the exact even-odd and on-edge tests run as native expressions. There is
no nested-loop join, and the planner broadcasts cells and shapes only while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelpline.functions import spatial
from kelpline.functions.text import slug

REGION_TYPE = "Region"  # area_type of the shapes stations are assigned to (exact text)
CELLS_PER_SIDE = 16  # grid cells across the largest region; bounds cells per region to 17 x 17


def region_shapes(area: DataFrame) -> DataFrame:
    """Areas of type exactly 'Region' that have a shape."""
    return area.where((F.col("area_type") == F.lit(REGION_TYPE)) & F.col("area_geom").isNotNull()).select(
        "area_id", F.col("description").alias("area_desc"), "area_geom"
    )


def _grid_size(regions: DataFrame) -> float:
    """Cell size from the largest region extent (one small action)."""
    b = regions.select(spatial.shape_bounds(F.col("area_geom")).alias("b"))
    extent = b.agg(
        F.max(F.greatest(F.col("b.max_x") - F.col("b.min_x"), F.col("b.max_y") - F.col("b.min_y")))
    ).first()[0]
    if extent is None or not extent > 0:
        extent = 1.0
    return float(extent) / CELLS_PER_SIDE


def region_grid(regions: DataFrame, cell: float) -> DataFrame:
    """Ids of the regions whose bounding box touches a grid cell, one row per cell and id."""
    b = spatial.shape_bounds(F.col("area_geom"))
    cells = regions.select("area_id", b.alias("b")).where(F.col("b.min_x").isNotNull())
    return cells.select(
        "area_id",
        F.explode(F.sequence(F.floor(F.col("b.min_x") / cell), F.floor(F.col("b.max_x") / cell))).alias("_cx"),
        F.sequence(F.floor(F.col("b.min_y") / cell), F.floor(F.col("b.max_y") / cell)).alias("_cys"),
    ).select("area_id", "_cx", F.explode("_cys").alias("_cy")).distinct()


def locate(location: DataFrame, area: DataFrame) -> DataFrame:
    """Each location row once per Region containing or touching its point.

    Adds ``area_id`` and ``area_desc``; a location with no geometry or no matching region
    keeps one row with both null. Points are compared as stored, whatever their SRID.
    """
    regions = region_shapes(area).where(F.col("area_id").isNotNull())
    cell = _grid_size(regions)
    loc = location.withColumn("_px", F.col("loc_geom.x")).withColumn("_py", F.col("loc_geom.y"))
    points = loc.select("_px", "_py").where("_px is not null and _py is not null").distinct()
    points = points.withColumn("_cx", F.floor(F.col("_px") / cell)).withColumn("_cy", F.floor(F.col("_py") / cell))
    # Cells carry ids alone; each shape is held once and joined by its id.
    near = points.join(region_grid(regions, cell), on=["_cx", "_cy"]).join(regions, on="area_id")
    inside = near.where(F.expr(spatial.point_in_shape_sql("area_geom", "_px", "_py")))
    return loc.join(inside.select("_px", "_py", "area_id", "area_desc"), on=["_px", "_py"], how="left").drop("_px", "_py")


def assign_regions(location: DataFrame, area: DataFrame) -> DataFrame:
    """(location_id, area_id) for every location and each Region its point lies in or on."""
    return locate(location.select("location_id", "loc_geom"), area).select("location_id", "area_id")


def locations_by_region(location: DataFrame, area: DataFrame) -> DataFrame:
    """Every location with the description of each Region it lies in and its raw coordinates."""
    located = locate(location.select("location_id", "description", "loc_geom"), area)
    return located.select(
        F.col("area_desc").alias("region"),
        "location_id",
        F.col("description").alias("loc_desc"),
        F.col("loc_geom.x").alias("x"),
        F.col("loc_geom.y").alias("y"),
        F.col("loc_geom.srid").alias("srid"),
    ).orderBy(F.col("region").asc_nulls_last(), F.col("location_id").asc_nulls_last())


def location_coordinates(location: DataFrame) -> DataFrame:
    """Longitude and latitude in degrees for every location with a point."""
    lon, lat, ok = spatial.lon_lat(F.col("loc_geom"))
    return location.where(F.col("loc_geom").isNotNull()).select(
        "location_id",
        F.col("loc_geom.srid").alias("srid"),
        lon.alias("lon"),
        lat.alias("lat"),
        ok.alias("ok"),
    )


GLOBAL_PAGE = "Global"


def region_catalog(area: DataFrame) -> DataFrame:
    """Every area id as a report page with slug and 1-based sorted position; 'Global' is 0.

    The area table is a fixed list of shapes, so ranking it in one window is bounded.
    """
    ids = area.select(F.col("area_id").alias("region")).where(F.col("region").isNotNull()).distinct()
    ranked = ids.select(
        "region",
        slug(F.col("region")).alias("slug"),
        F.row_number().over(Window.orderBy(F.col("region"))).cast("int").alias("position"),
    )
    global_page = area.sparkSession.createDataFrame(
        [(GLOBAL_PAGE, "global", 0)], "region string, slug string, position int"
    )
    return global_page.unionByName(ranked)


def regions_geojson(area: DataFrame) -> DataFrame:
    """All Region shapes as one GeoJSON FeatureCollection, features in area_id order."""
    feats = region_shapes(area).select(
        "area_id",
        F.to_json(
            F.struct(
                F.lit("Feature").alias("type"),
                F.struct(F.col("area_id")).alias("properties"),
                F.struct(
                    F.lit("MultiPolygon").alias("type"),
                    F.transform(
                        "area_geom",
                        lambda poly: F.transform(
                            poly, lambda ring: F.transform(ring, lambda v: F.array(v.getField("x"), v.getField("y")))
                        ),
                    ).alias("coordinates"),
                ).alias("geometry"),
            )
        ).alias("feature"),
    )
    # One row per region of a fixed table, gathered into one document.
    agg = feats.agg(
        F.array_sort(F.collect_list(F.struct("area_id", "feature"))).alias("fs"),
        F.count(F.lit(1)).alias("n_features"),
    )
    return agg.select(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.coalesce(F.array_join(F.transform("fs", lambda f: f.getField("feature")), ","), F.lit("")),
            F.lit("]}"),
        ).alias("geojson"),
        F.col("n_features").cast("bigint").alias("n_features"),
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# queries above return; the tests compare the Spark results with it.
LOCATION_COORDINATES_SQL = """
SELECT location_id,
       loc_geom.srid AS srid,
       CASE WHEN loc_geom.srid IN (4326, 4269) THEN loc_geom.x
            WHEN loc_geom.srid = 3857 THEN degrees(loc_geom.x / 6378137.0) END AS lon,
       CASE WHEN loc_geom.srid IN (4326, 4269) THEN loc_geom.y
            WHEN loc_geom.srid = 3857 THEN degrees(2 * atan(exp(loc_geom.y / 6378137.0)) - pi() / 2) END AS lat,
       coalesce(loc_geom.srid IN (4326, 4269, 3857), false) AS ok
FROM location
WHERE loc_geom IS NOT NULL
"""
