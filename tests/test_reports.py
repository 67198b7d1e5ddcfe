"""Inventory reports against DuckDB over the same tables and a brute-force region assignment."""

from __future__ import annotations

import math
import os

import pytest

from helpers import assert_same_rows, rows_of_duck, rows_of_spark
from kelpline.operators import reports
from kelpline.sources.tables import open_tables
from test_views import BOTTLE_SQL, CTD_SQL, MOORING_SQL, _duck_with_regions

SCOPED_SQL = f"""
WITH scoped AS (
    SELECT 'Bottle_' || analyte AS grouping, analyte AS parameter, area_id, location_id, loc_desc, x_coord, y_coord,
           srid, provider, sample_date, upper_depth, depth_units, result, units
    FROM ({BOTTLE_SQL}) WHERE analyte IN ('ChlorophyllA', 'Chlorophyll')
    UNION ALL
    SELECT 'CTD_Chlorophyll', parameter, area_id, location_id, loc_desc, x_coord, y_coord, srid, provider,
           sample_date, upper_depth, depth_units, result, units
    FROM ({CTD_SQL}) WHERE parameter = 'Chlorophyll'
    UNION ALL
    SELECT 'Mooring_Chlorophyll', parameter, area_id, location_id, loc_desc, x_coord, y_coord, srid, provider,
           sample_date, upper_depth, depth_units, result, units
    FROM ({MOORING_SQL}) WHERE parameter = 'Chlorophyll'
), pages AS (
    SELECT area_id AS region, * FROM scoped WHERE area_id IS NOT NULL
    UNION ALL
    SELECT 'Global' AS region, * FROM scoped
)
"""

REPORT_SQL = {
    "region_totals": SCOPED_SQL + """
        , catalog AS (SELECT DISTINCT area_id AS region FROM area UNION ALL SELECT 'Global')
        , groupings AS (SELECT unnest(['Bottle_ChlorophyllA', 'Bottle_Chlorophyll', 'CTD_Chlorophyll',
                                       'Mooring_Chlorophyll']) AS grouping)
        SELECT c.region, g.grouping, count(p.region) AS n_measurements
        FROM catalog c CROSS JOIN groupings g
        LEFT JOIN pages p ON p.region = c.region AND p.grouping = g.grouping
        GROUP BY ALL""",
    "provider_year_counts": SCOPED_SQL + """
        SELECT region, grouping, CASE WHEN region <> 'Global' THEN region END AS area_id, provider, parameter,
               CAST(year(sample_date) AS INTEGER) AS year, count(*) AS n_measurements
        FROM pages GROUP BY ALL""",
    "monthly_counts": SCOPED_SQL + """
        SELECT region, grouping, CAST(date_trunc('month', sample_date) AS DATE) AS month, count(*) AS n_measurements
        FROM pages WHERE sample_date IS NOT NULL GROUP BY ALL""",
    "depth_histogram": SCOPED_SQL + """
        , kept AS (SELECT *, CAST(floor(upper_depth / 5) + 1 AS INTEGER) AS bin FROM pages
                   WHERE upper_depth IS NOT NULL AND depth_units IS NOT NULL AND upper_depth >= 0 AND upper_depth < 350)
        , units AS (SELECT region, grouping, string_agg(DISTINCT depth_units, ', ' ORDER BY depth_units) AS units_seen
                    FROM kept GROUP BY ALL)
        SELECT k.region, k.grouping, k.bin, 5.0 * (k.bin - 1) AS bin_low, 5.0 * k.bin AS bin_high, count(*) AS n,
               u.units_seen
        FROM kept k JOIN units u ON u.region = k.region AND u.grouping = k.grouping
        GROUP BY k.region, k.grouping, k.bin, u.units_seen""",
    "geographic_extent": SCOPED_SQL + """
        SELECT region, grouping, location_id, loc_desc AS description,
               CASE WHEN srid IN (4326, 4269) THEN x_coord WHEN srid = 3857 THEN degrees(x_coord / 6378137.0) END AS lon,
               CASE WHEN srid IN (4326, 4269) THEN y_coord
                    WHEN srid = 3857 THEN degrees(2 * atan(exp(y_coord / 6378137.0)) - pi() / 2) END AS lat,
               count(*) AS record_count
        FROM pages WHERE x_coord IS NOT NULL GROUP BY ALL""",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_expected_sql(spark, data_dir, name):
    t = open_tables(spark, data_dir)
    scoped = reports.scoped_rows(t)
    fn = getattr(reports, name)
    df = fn(scoped, t["area"]) if name == "region_totals" else fn(scoped)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(_duck_with_regions(data_dir), REPORT_SQL[name], cols))


def _signif3(x: float) -> float:
    if x == 0:
        return 0.0
    k = 2 - math.floor(math.log10(abs(x)))
    return round(x * 10**k) / 10**k


def test_monthly_median_matches_expected_sql(spark, data_dir):
    t = open_tables(spark, data_dir)
    got = {
        (r["region"], r["grouping"], r["year"], r["month"]): r
        for r in reports.monthly_median(reports.scoped_rows(t)).collect()
    }
    sql = SCOPED_SQL + """
        SELECT region, grouping, CAST(year(sample_date) AS INTEGER) AS y, CAST(month(sample_date) AS INTEGER) AS m,
               count(*) AS n, quantile_cont(result, 0.5) AS med,
               string_agg(DISTINCT units, ', ' ORDER BY units) AS units, strftime(min(sample_date), '%b') AS abb
        FROM pages WHERE sample_date IS NOT NULL GROUP BY ALL"""
    want = _duck_with_regions(data_dir).execute(sql).fetchall()
    assert len(got) == len(want)
    for region, grouping, y, m, n, med, units, abb in want:
        r = got[(region, grouping, y, m)]
        assert (r["n_measurements"], r["units"], r["month_abb"]) == (n, units, abb)
        if med is None:
            assert r["median"] is None
        else:
            assert r["median"] == pytest.approx(_signif3(med), rel=1e-12)


def test_depth_bins_on_made_up_rows(spark):
    # Made-up scoped rows: bin edges, out-of-range depths and rows without units.
    rows = [(d, "m") for d in (-1.0, 0.0, 5.0, 349.9, 350.0)] + [(7.0, None), (7.5, "ft")]
    scoped = spark.createDataFrame(
        [("CTD_Chlorophyll", "Chlorophyll", "R1", d, u) for d, u in rows],
        "grouping string, parameter string, area_id string, upper_depth double, depth_units string",
    )
    got = sorted(
        (r["region"], r["bin"], r["n"], r["bin_low"], r["bin_high"], r["units_seen"])
        for r in reports.depth_histogram(scoped).collect()
    )
    assert got == [
        ("Global", 1, 1, 0.0, 5.0, "ft, m"), ("Global", 2, 2, 5.0, 10.0, "ft, m"), ("Global", 70, 1, 345.0, 350.0, "ft, m"),
        ("R1", 1, 1, 0.0, 5.0, "ft, m"), ("R1", 2, 2, 5.0, 10.0, "ft, m"), ("R1", 70, 1, 345.0, 350.0, "ft, m"),
    ]


def test_region_totals_zero_for_empty_grouping(spark):
    area = spark.createDataFrame([("R1", "Region"), ("R2", "Basin")], "area_id string, area_type string")
    scoped = spark.createDataFrame(
        [("CTD_Chlorophyll", "R1"), ("CTD_Chlorophyll", None)], "grouping string, area_id string"
    )
    got = {(r["region"], r["grouping"]): r["n_measurements"] for r in reports.region_totals(scoped, area).collect()}
    assert got[("R1", "CTD_Chlorophyll")] == 1 and got[("Global", "CTD_Chlorophyll")] == 2
    assert got[("R2", "CTD_Chlorophyll")] == 0 and got[("R1", "Mooring_Chlorophyll")] == 0
    assert len(got) == 3 * 4
