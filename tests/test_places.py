"""Places, report pages and exports, against plain Python over the same tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from kelpline.operators import casts, views
from kelpline.plans import jobs
from kelpline.sources.tables import open_tables


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def last(*values):
    """Sort key with nulls last."""
    return [(v is None, "" if v is None else v) for v in values]


def test_region_catalog(spark, data_dir):
    ids = sorted({r["area_id"] for r in rows(data_dir, "area")}, key=lambda i: i.encode())
    want = {("Global", "global", 0)} | {(i, re.sub(r"\W+", "-", i.lower().strip()), n) for n, i in enumerate(ids, 1)}
    assert {tuple(r) for r in jobs.region_catalog(spark, data_dir).collect()} == want


def test_regions_geojson(spark, data_dir):
    shapes = sorted((r for r in rows(data_dir, "area") if r["area_type"] == "Region" and r["area_geom"] is not None), key=lambda r: r["area_id"].encode())
    features = [{"type": "Feature", "properties": {"area_id": r["area_id"]},
                 "geometry": {"type": "MultiPolygon", "coordinates": [[[[v["x"], v["y"]] for v in ring] for ring in polygon] for polygon in r["area_geom"]]}} for r in shapes]
    [got] = jobs.regions_geojson(spark, data_dir).collect()
    assert json.loads(got.geojson) == {"type": "FeatureCollection", "features": features} and got.n_features == len(features)


def test_locations_by_region(spark, data_dir):
    names = {r["area_id"]: r["description"] for r in rows(data_dir, "area")}
    places = {r["location_id"]: r for r in rows(data_dir, "location")}
    point = lambda r: tuple((r["loc_geom"] or {}).get(k) for k in ("x", "y", "srid"))
    want = [(names.get(r.area_id), r.location_id, places[r.location_id]["description"], *point(places[r.location_id])) for r in jobs.assign_regions(spark, data_dir).collect()]
    got = [tuple(r) for r in jobs.locations_by_region(spark, data_dir).collect()]
    assert Counter(got) == Counter(want)
    assert [r[:2] for r in got] == sorted((r[:2] for r in got), key=lambda r: last(*r))


def test_location_year_counts(spark, data_dir):
    species = views.species_view(open_tables(spark, data_dir)).select("area_id", "location_id", "sample_date").collect()
    want = Counter((r.area_id, r.location_id, r.sample_date and r.sample_date.year) for r in species)
    got = {tuple(r)[:3]: r.n_measurements for r in jobs.location_year_counts(spark, data_dir).collect()}
    assert got == want and want


def test_extent_centre(spark, data_dir):
    points = defaultdict(list)
    for r in jobs.geographic_extent(spark, data_dir).collect():
        points[r.region, r.grouping].append((r.lon, r.lat))
    got = {(r.region, r.grouping): (r.center_lon, r.center_lat) for r in jobs.extent_centre(spark, data_dir).collect()}
    assert got.keys() == points.keys() and points
    for page, found in points.items():
        for value, known in zip(got[page], ([x for x in axis if x is not None] for axis in zip(*found))):
            assert value == (pytest.approx(fmean(known)) if known else None)


def test_exclude_parameters(spark, data_dir):
    staged = casts.stage_cast_files(open_tables(spark, data_dir)["cast_line"])
    columns = ["source_path", "row_no", "col_pos", "col_name", "result_value"]
    everything = Counter(tuple(r) for r in staged.select(*columns).collect())
    kept = Counter({r: n for r, n in everything.items() if r[3] not in ("Scan", "Instrument", "Bottom Depth", "BTM_DEPTH", "CTD_SN")})
    assert Counter(tuple(r) for r in jobs.exclude_parameters(spark, data_dir).collect()) == kept
    assert casts.exclude_parameters(staged, []).count() == sum(everything.values())


def test_preview_ctd(spark, data_dir):
    keys = ["location_id", "sample_date", "study_id", "sample_id", "parameter", "meas_method", "replicate"]
    view = [tuple(r) for r in views.ctd_view(open_tables(spark, data_dir)).select(*keys).collect()]
    order = lambda r: [(v is None, "" if v is None else v.encode() if isinstance(v, str) else v) for v in r]
    assert [tuple(r)[:7] for r in jobs.preview_ctd(spark, data_dir).select(*keys).collect()] == sorted(view, key=order)[:5]


def test_region_inventory_counts_its_reports(spark, sf0001):
    pages = {(r.region, r.grouping): r for r in jobs.region_inventory(spark, sf0001).collect()}
    for name, report in {"n_months": jobs.monthly_counts, "n_locations": jobs.geographic_extent, "n_provider_years": jobs.provider_year_counts}.items():
        sizes = Counter((r.region, r.grouping) for r in report(spark, sf0001).select("region", "grouping").collect())
        assert {page: r[name] for page, r in pages.items() if r[name]} == sizes
    assert {page: r.n_measurements for page, r in pages.items()} == {(r.region, r.grouping): r.n_measurements for r in jobs.region_totals(spark, sf0001).collect()}


def test_publish_all_writes_every_dataset(spark, sf0001):
    t = open_tables(spark, sf0001)
    got = {r.dataset: r.n_rows for r in jobs.publish_all(spark, sf0001).collect()}
    assert got == {"ctd": views.ctd_view(t).count(), "mooring": views.mooring_view(t).count(), "bottle": views.bottle_view(t).count(),
                   "species": views.species_view(t).count(), "summary": jobs.summary_expanded(spark, sf0001).count()}
