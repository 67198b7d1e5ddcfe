"""View rules on a tiny made-up database: location types, reportable flags, lookups, documents."""

from __future__ import annotations

import os
from datetime import datetime

from kelpline.operators import summaries, views

MEAS = "struct<value:double,undetected:boolean,estimated:boolean,rejected:boolean,greater_than:boolean>"


def tiny_tables(spark):
    # Made-up monitoring database: two stations (one without a type), one mooring.
    square = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]]
    area = spark.createDataFrame(
        [("A", "Region", "Region A", square)],
        "area_id string, area_type string, description string, area_geom array<array<array<struct<x:double,y:double>>>>",
    )
    study = spark.createDataFrame([("S", "Study", "Prov One")], "study_id string, full_name string, contact string")
    vocab = spark.createDataFrame(
        [(v, c, d, None, None, None) for v, c, d in [
            ("loctype", "Mooring", "Moored"), ("loctype", "Station", "Fixed"), ("sampmeascode", "CHL", "Chlorophyll"),
            ("fieldmeasmethod", "CTD", "Profile"), ("unit", "m", "meter")]],
        "vocab string, code string, description string, chem_class string, cas_rn string, common_name string",
    )
    location = spark.createDataFrame(
        [("L1", "st", "Station", {"x": 0.5, "y": 0.5, "srid": 4326}, None),
         ("L2", "untyped", None, {"x": 5.0, "y": 5.0, "srid": 4326}, None),
         ("L3", "buoy", "Mooring", {"x": 1.0, "y": 0.5, "srid": 4326}, None)],
        "location_id string, description string, loc_type string, loc_geom struct<x:double,y:double,srid:int>, "
        "coord_sys string",
    )
    when = datetime(2020, 5, 1)
    sample = spark.createDataFrame(
        [("S", f"X{i}", f"C{i}", f"SL{i}", loc, None, when, None, "SW", None, None, 1.0, 1.0, "m")
         for i, loc in enumerate(["L1", "L2", "L3"])] + [("S", "X9", "C9", None, "L1", None, when, None, "SW", None, None, 1.0, 1.0, "m")],
        "study_id string, sample_id string, sampcoll_id string, study_loc_id string, location_id string, "
        "loc_method string, sample_date timestamp_ntz, coll_scheme string, sample_material string, "
        "description string, original_id string, upper_depth double, lower_depth double, depth_units string",
    )
    rows = [
        ("X0", "CHL", (1.0, False, False, False, False), True),
        ("X0", "CHL", (1.0, False, False, False, False), True),  # an exact repeat stays
        ("X1", "CHL", (2.0, True, None, False, False), True),
        ("X2", "CHL", (3.0, False, True, True, True), True),
        ("X0", "CHL", (4.0, False, False, False, False), None),  # null reportable: in no view
        ("X0", "BAD", (5.0, False, False, False, False), True),  # unknown parameter: dropped
        ("X9", "CHL", (6.0, False, False, False, False), True),  # sample without study location: dropped
    ]
    sampmeas = spark.createDataFrame(
        [("S", s, p, "CTD", "1", m, "ug/L", None, "Q1", None, None, r) for s, p, m, r in rows],
        f"study_id string, sample_id string, samp_measurement string, field_meas_method string, replicate string, "
        f"meas_value {MEAS}, units string, validator_flags string, qa_level string, data_quality string, "
        f"comments string, reportable boolean",
    )
    sampdoc = spark.createDataFrame(
        [("S", "X0", 1, "b title", "au", []), ("S", "X0", 2, "a title", None, []), ("S", "X0", 2, "a title", None, [])],
        "study_id string, sample_id string, doc_id bigint, title string, authors string, "
        "files array<struct<filename:string,original_filename:string>>",
    )
    # No lab or species rows: empty tables with the real columns.
    real = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = {n: spark.read.parquet(f"{real}/{n}.parquet").limit(0) for n in ("labresult", "labsample", "spabund")}
    return {"area": area, "study": study, "vocab": vocab, "location": location, "sample": sample,
            "sampmeas": sampmeas, "sampdoc": sampdoc, **empty}


def test_ctd_and_mooring_rules(spark):
    t = tiny_tables(spark)
    ctd = sorted((r["location_id"], r["area_id"], r["result"], r["qualifiers"], r["detected"], r["loc_type"], r["sample_doc"])
                 for r in views.ctd_view(t).collect())
    assert ctd == [
        ("L1", "A", 1.0, None, "True", "Fixed", "a title; a title; b title"),
        ("L1", "A", 1.0, None, "True", "Fixed", "a title; a title; b title"),
        ("L2", None, 2.0, "U", "False", None, None),
    ]
    mooring = [(r["location_id"], r["area_id"], r["qualifiers"]) for r in views.mooring_view(t).collect()]
    assert mooring == [("L3", "A", "JR>")]


def test_summary_counts_and_documents(spark):
    t = tiny_tables(spark)
    s = {(r["data_type"], r["parameter"]): r["n_measurements"] for r in summaries.summary(t).collect()}
    assert s == {("CTD", "Chlorophyll"): 3, ("Mooring", "Chlorophyll"): 1}
    ex = sorted((r["data_type"], r["document_title"] or "", r["n_measurements"]) for r in summaries.summary_expanded(t).collect())
    # The sample with two documents counts once per document; the others once with no document.
    assert ex == [("CTD", "", 1), ("CTD", "a title", 2), ("CTD", "b title", 2), ("Mooring", "", 1)]
