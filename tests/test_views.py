"""Observation views, region assignment and summaries against independent implementations.

Region assignment is checked against a plain Python even-odd test over the whole location
table; the views and summaries against DuckDB SQL that joins the same tables with that
assignment.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from kelpline.operators import regions, summaries, views
from kelpline.sources.tables import open_tables


def _on_segment(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return (
        cross == 0
        and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"])
        and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"])
    )


def _edges(ring):
    return list(zip(ring, ring[1:] + ring[:1]))


def _odd(px, py, ring):
    inside = False
    for a, b in _edges(ring):
        if (a["y"] > py) != (b["y"] > py):
            if px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                inside = not inside
    return inside


def brute_force_regions(data_dir):
    area = pq.read_table(os.path.join(data_dir, "area.parquet")).to_pylist()
    location = pq.read_table(os.path.join(data_dir, "location.parquet")).to_pylist()
    shapes = [a for a in area if a["area_type"] == "Region" and a["area_geom"] is not None]
    out = []
    for loc in location:
        g = loc["loc_geom"]
        hits = []
        if g is not None and g["x"] is not None and g["y"] is not None:
            for a in shapes:
                for poly in a["area_geom"]:
                    on_edge = any(_on_segment(g["x"], g["y"], p, q) for ring in poly for p, q in _edges(ring))
                    inside = bool(poly) and _odd(g["x"], g["y"], poly[0]) and not any(
                        _odd(g["x"], g["y"], hole) for hole in poly[1:]
                    )
                    if on_edge or inside:
                        hits.append(a["area_id"])
                        break
        out += [(loc["location_id"], h) for h in hits] or [(loc["location_id"], None)]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_assign_regions_matches_brute_force(spark, data_dir):
    t = open_tables(spark, data_dir)
    got = sorted(tuple(r) for r in regions.assign_regions(t["location"], t["area"]).collect())
    want = sorted(brute_force_regions(data_dir))
    assert sorted(got, key=str) == sorted(want, key=str)
    # Every location appears at least once.
    assert {g[0] for g in got} == {w[0] for w in want}


def square(x0, y0, s):
    return [
        {"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s}, {"x": x0, "y": y0 + s},
        {"x": x0, "y": y0},
    ]


def test_region_cases_on_made_up_shapes(spark):
    # Made-up shapes: a concave L, a square with a hole, and a region of two squares.
    ell = [{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 1.0}, {"x": 1.0, "y": 1.0},
           {"x": 1.0, "y": 2.0}, {"x": 0.0, "y": 2.0}, {"x": 0.0, "y": 0.0}]
    areas = [
        ("L", "Region", "concave", [[ell]]),
        ("H", "Region", "holed", [[square(3.0, 0.0, 3.0), square(4.0, 1.0, 1.0)]]),
        ("T", "Region", "two parts", [[square(10.0, 0.0, 1.0)], [square(12.0, 0.0, 1.0)]]),
        ("N", "Region", "no shape", None),
        ("B", "Basin", "not a region", [[square(-100.0, -100.0, 500.0)]]),
        ("E", "Region", "touches L on x=2", [[square(2.0, 0.0, 1.0)]]),
    ]
    area = spark.createDataFrame(
        areas, "area_id string, area_type string, description string, "
        "area_geom array<array<array<struct<x:double,y:double>>>>",
    )
    pts = [
        ("in_L", 0.5, 0.5), ("notch", 1.5, 1.5), ("in_hole", 4.5, 1.5), ("hole_edge", 4.0, 1.5),
        ("part2", 12.5, 0.5), ("between", 11.5, 0.5), ("shared", 2.0, 0.5), ("corner", 2.0, 1.0),
        ("far", 50.0, 50.0),
    ]
    location = spark.createDataFrame(
        [(p, {"x": x, "y": y, "srid": 4326}) for p, x, y in pts] + [("nogeom", None)],
        "location_id string, loc_geom struct<x:double,y:double,srid:int>",
    )
    got = {}
    for r in regions.assign_regions(location, area).collect():
        got.setdefault(r["location_id"], set()).add(r["area_id"])
    assert got == {
        "in_L": {"L"}, "notch": {None}, "in_hole": {None}, "hole_edge": {"H"}, "part2": {"T"},
        "between": {None}, "shared": {"L", "E"}, "corner": {"L", "E"}, "far": {None}, "nogeom": {None},
    }


REGIONS_DDL = "CREATE TABLE located (location_id VARCHAR, area_id VARCHAR)"

CONTEXT_SQL = """
WITH docs AS (
    SELECT study_id, sample_id, string_agg(title, '; ' ORDER BY title) AS sample_doc
    FROM sampdoc GROUP BY ALL
), v AS (SELECT * FROM vocab)
SELECT r.area_id, l.location_id, l.description AS loc_desc, lt.description AS loc_type, l.loc_type AS loc_type_code,
       l.loc_geom.x AS x_coord, l.loc_geom.y AS y_coord, l.loc_geom.srid AS srid, l.coord_sys,
       lm.description AS loc_method, st.contact AS provider, s.study_id, st.full_name AS study_name,
       s.study_loc_id, d.sample_doc, s.sample_date, cs.description AS coll_scheme, s.sample_material,
       s.sample_id, s.description AS sample_desc, s.original_id AS original_sample_id,
       s.upper_depth, s.lower_depth, s.depth_units
FROM sample s
JOIN location l ON l.location_id = s.location_id
JOIN located r ON r.location_id = l.location_id
JOIN study st ON st.study_id = s.study_id
LEFT JOIN v lt ON lt.vocab = 'loctype' AND lt.code = l.loc_type
LEFT JOIN v lm ON lm.vocab = 'locmethod' AND lm.code = s.loc_method
LEFT JOIN v cs ON cs.vocab = 'collscheme' AND cs.code = s.coll_scheme
LEFT JOIN docs d ON d.study_id = s.study_id AND d.sample_id = s.sample_id
WHERE s.study_loc_id IS NOT NULL
"""

QUALIFIERS = """
CASE WHEN m.meas_value.undetected = false AND m.meas_value.estimated = false
          AND m.meas_value.rejected = false AND m.meas_value.greater_than = false THEN NULL
     ELSE concat(CASE WHEN m.meas_value.undetected THEN 'U' ELSE '' END,
                 CASE WHEN m.meas_value.estimated THEN 'J' ELSE '' END,
                 CASE WHEN m.meas_value.rejected THEN 'R' ELSE '' END,
                 CASE WHEN m.meas_value.greater_than THEN '>' ELSE '' END) END
"""

SENSOR_SQL = f"""
WITH ctx AS ({CONTEXT_SQL})
SELECT c.*, m.comments, p.description AS parameter, fm.description AS meas_method, m.replicate,
       m.meas_value.value AS result, m.units,
       CASE WHEN m.meas_value.undetected THEN 'False' ELSE 'True' END AS detected,
       {QUALIFIERS} AS qualifiers, m.validator_flags, m.qa_level, m.data_quality
FROM sampmeas m
JOIN vocab p ON p.vocab = 'sampmeascode' AND p.code = m.samp_measurement
JOIN vocab fm ON fm.vocab = 'fieldmeasmethod' AND fm.code = m.field_meas_method
JOIN ctx c ON c.study_id = m.study_id AND c.sample_id = m.sample_id
WHERE m.reportable AND EXISTS (SELECT 1 FROM vocab WHERE vocab = 'unit' AND code = 'm')
"""

CTD_SQL = f"SELECT * FROM ({SENSOR_SQL}) WHERE loc_type_code IS DISTINCT FROM 'Mooring'"
MOORING_SQL = f"SELECT * FROM ({SENSOR_SQL}) WHERE loc_type_code = 'Mooring'"

BOTTLE_SQL = f"""
WITH ctx AS ({CONTEXT_SQL}),
names AS (
    SELECT doc_id, f.filename AS filename, max(f.original_filename) AS original_filename
    FROM (SELECT doc_id, unnest(files) AS f FROM sampdoc) GROUP BY ALL
)
SELECT c.*, ls.split_type, ls.sample_no, lab.description AS lab, r.lab_pkg, mat.description AS material,
       r.material_analyzed, r.labsample, r.lab_rep, r.method_code, am.description AS method_desc,
       an.chem_class, an.cas_rn, r.analyte, an.description AS analyte_name, r.meas_value.value AS result,
       {QUALIFIERS.replace('m.meas_value', 'r.meas_value')} AS qualifiers, r.lab_flags, r.validator_flags,
       CASE WHEN r.meas_value.undetected THEN 'False' ELSE 'True' END AS detected,
       r.detection_limit, r.quantification_limit, r.reporting_limit, r.units, r.meas_basis, r.fraction,
       r.dilution_factor, r.data_quality, qa.description AS qa_level, r.date_analyzed, r.date_extracted,
       n.original_filename AS doc_file, r.comments
FROM labresult r
JOIN labsample ls ON ls.lab = r.lab AND ls.labsample = r.labsample
JOIN ctx c ON c.study_id = ls.study_id AND c.sample_id = ls.sample_id
JOIN vocab lab ON lab.vocab = 'lab' AND lab.code = r.lab
JOIN vocab an ON an.vocab = 'analyte' AND an.code = r.analyte
JOIN vocab am ON am.vocab = 'analmethod' AND am.code = r.method_code
JOIN vocab mat ON mat.vocab = 'sampmaterial' AND mat.code = r.material_analyzed
LEFT JOIN vocab qa ON qa.vocab = 'qalevel' AND qa.code = r.qa_level
LEFT JOIN names n ON n.doc_id = r.doc_id AND n.filename = r.doc_file
WHERE r.reportable AND EXISTS (SELECT 1 FROM vocab WHERE vocab = 'unit' AND code = 'm')
"""

SPECIES_SQL = f"""
WITH ctx AS ({CONTEXT_SQL})
SELECT c.*, a.taxon_code, tx.description AS species, tx.common_name, sx.description AS sex,
       lf.description AS life_stage, am.description AS parameter, a.replicate, a.abundance AS result,
       a.abund_units AS units, a.abundance_flag AS qualifiers, a.comments
FROM spabund a
JOIN vocab tx ON tx.vocab = 'taxon' AND tx.code = a.taxon_code
JOIN vocab am ON am.vocab = 'abundmeas' AND am.code = a.abundance_measurement
JOIN vocab sx ON sx.vocab = 'sex' AND sx.code = a.sex
JOIN vocab lf ON lf.vocab = 'lifestage' AND lf.code = a.life_stage
JOIN ctx c ON c.study_id = a.study_id AND c.sample_id = a.sample_id
WHERE EXISTS (SELECT 1 FROM vocab WHERE vocab = 'unit' AND code = 'm')
"""


def _duck_with_regions(data_dir):
    con = duck(data_dir)
    con.execute(REGIONS_DDL)
    con.executemany("INSERT INTO located VALUES (?, ?)", brute_force_regions(data_dir))
    return con


VIEW_CASES = {
    "ctd_view": (views.ctd_view, CTD_SQL),
    "mooring_view": (views.mooring_view, MOORING_SQL),
    "bottle_view": (views.bottle_view, BOTTLE_SQL),
    "species_view": (views.species_view, SPECIES_SQL),
}


@pytest.mark.parametrize("name", sorted(VIEW_CASES))
def test_view_matches_expected_sql(spark, data_dir, name):
    build, sql = VIEW_CASES[name]
    df = build(open_tables(spark, data_dir))
    cols = [c for c in df.columns if c != "loc_geom"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(_duck_with_regions(data_dir), sql, cols))


def test_ctd_and_mooring_partition_reportable_readings(spark, data_dir):
    t = open_tables(spark, data_dir)
    both = views.sensor_readings(t).count()
    assert views.ctd_view(t).count() + views.mooring_view(t).count() == both


def test_views_empty_without_metre_unit(spark, data_dir):
    t = dict(open_tables(spark, data_dir))
    t["vocab"] = t["vocab"].where("NOT (vocab = 'unit' AND code = 'm')")
    assert views.ctd_view(t).count() == 0
    assert views.species_view(t).count() == 0


SUMMARY_SQL = f"""
WITH stacked AS (
    SELECT provider, 'Bottle' AS data_type, analyte_name AS parameter, study_id, sample_id, sample_date,
           coll_scheme, result, units FROM ({BOTTLE_SQL})
    UNION ALL
    SELECT provider, 'Species Abundance/Biovolume/Community', parameter || ' - ' || species, study_id,
           sample_id, sample_date, coll_scheme, result, units FROM ({SPECIES_SQL})
    UNION ALL
    SELECT provider, 'CTD', parameter, study_id, sample_id, sample_date, coll_scheme, result, units FROM ({CTD_SQL})
    UNION ALL
    SELECT provider, 'Mooring', parameter, study_id, sample_id, sample_date, coll_scheme, result, units
    FROM ({MOORING_SQL})
)
"""


def test_summary_matches_expected_sql(spark, data_dir):
    df = summaries.summary(open_tables(spark, data_dir))
    sql = SUMMARY_SQL + """
    SELECT provider, data_type, parameter,
           string_agg(DISTINCT CAST(year(sample_date) AS VARCHAR), '; ' ORDER BY CAST(year(sample_date) AS VARCHAR))
               AS years_sampled,
           count(*) AS n_measurements
    FROM stacked GROUP BY ALL
    """
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(_duck_with_regions(data_dir), sql, cols))


def test_summary_expanded_matches_expected_sql(spark, data_dir):
    df = summaries.summary_expanded(open_tables(spark, data_dir))
    sql = SUMMARY_SQL + """
    , links AS (SELECT DISTINCT study_id, sample_id, doc_id FROM sampdoc),
    titles AS (SELECT study_id, sample_id, doc_id, max(title) AS document_title FROM sampdoc GROUP BY ALL),
    files AS (
        SELECT doc_id, string_agg(DISTINCT f.original_filename, '; ' ORDER BY f.original_filename) AS document_files
        FROM (SELECT doc_id, unnest(files) AS f FROM sampdoc) GROUP BY doc_id
    ),
    lineage AS (
        SELECT t.study_id, t.sample_id, t.document_title, f.document_files
        FROM titles t LEFT JOIN files f ON f.doc_id = t.doc_id
    )
    SELECT s.provider, s.data_type, l.document_title, l.document_files,
           string_agg(DISTINCT CAST(year(s.sample_date) AS VARCHAR), '; ' ORDER BY CAST(year(s.sample_date) AS VARCHAR))
               AS years_sampled,
           string_agg(DISTINCT s.coll_scheme, '; ' ORDER BY s.coll_scheme) AS coll_scheme,
           s.parameter,
           string_agg(DISTINCT s.units, '; ' ORDER BY s.units) AS units,
           count(*) AS n_measurements, min(s.result) AS "min", max(s.result) AS "max",
           quantile_cont(s.result, 0.25) AS "25th_percentile", quantile_cont(s.result, 0.5) AS median,
           quantile_cont(s.result, 0.75) AS "75th_percentile"
    FROM stacked s LEFT JOIN lineage l ON l.study_id = s.study_id AND l.sample_id = s.sample_id
    GROUP BY s.provider, s.data_type, s.parameter, l.document_title, l.document_files
    """
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(_duck_with_regions(data_dir), sql, cols))
