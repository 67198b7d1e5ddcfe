"""Cast ingest on made-up files of all three layouts, plus laws over the whole test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kelpline.operators import casts as C
from kelpline.operators import harmonize as H
from kelpline.sources.tables import open_tables

LINES = "source_path string, row_no int, cells array<string>"

OLD = "/raw/x/Gull Survey-2010_spring Data/GUL1000001_leg1_upcast.csv"
DOWN = "/raw/x/Gull Survey-2020_fall Data/GUL2000001_a_downcast.csv"
UP = "/raw/x/Gull Survey-2021_fall Data/GUL2100001_b_upcast.csv"
OTHER = "/raw/x/Gull Survey-2021_notes/GUL2100001_b_upcast.csv"

# Made-up cast files: names, units and status lines, then data with padding and sentinels.
OLD_NAMES = ["Cruise", "Station", "Cast", "Date", "Time", "Latitude", "Longitude", "Pressure", "Depth",
             " Temperature ", "Chlorophyll", "Cast"]
DOWN_NAMES = ["Cruise", "Station", "Cast", "Date", "Time", "Latitude", "Longitude", "Bottom Depth", "Instrument",
              "Scan", "prDM: Pressure  Digiquartz", "depSM: Depth", "flC: Fluorescence"]
UP_NAMES = ["EXPOCODE", "SECT_ID", "STATION_NO", "CAST_NO", "SAMPNO", "BTLNBR", "DATE", "TIME", "LATITUDE",
            "LONGITUDE", "BTM_DEPTH", "CTD_SN", "NISKIN", "CTDPRS_DBAR", "DEPTH (M)", "VAR15"]


def made_up_lines(spark):
    rows = [
        (OLD, 1, OLD_NAMES),
        (OLD, 2, ["", "", "", "", "", "", "", "dbar", "m", "degC", "ug/L", ""]),
        (OLD, 3, ["", "", "", "", "", "", "", "", "", "ok", "qc", ""]),
        (OLD, 4, ["C1", "P4", "1", "07/01/2020", "12:00:30", "48.1", "-123.1", "5.2", "5", " 8.6\t", "999.99", "x"]),
        (OLD, 5, ["C1", "None", "1", "07/01/2020", "12:01:00", "48.1", "-123.1", "6", "6", "8.5", "1.0", "x"]),
        (OLD, 6, ["C1", "", "1", "07/01/2020", "12:01:00", "48.1", "-123.1", "6", "6", "8.5", "1.0", "x"]),
        (OLD, 7, ["C1", "p4", "1", "07/01/2020", "12:02:00", "NA", "-123.3", "7.25", "NA", "-99.0", "2.0", "y"]),
        (DOWN, 1, DOWN_NAMES),
        (DOWN, 2, ["", "", "", "yyyy-mm-dd", "hh:mm:ss", "deg", "deg", "m", "", "", "db", "m", "ug/l"]),
        (DOWN, 3, ["D1", "P9", "2", "2020-07-01", "12:00:30", "47.5", "-122.5", "40", "SBE", "1", "3.5", "", "2.5"]),
        (DOWN, 4, ["", "", "", "", "", "", "", "", "", "", "", "", ""]),
        (UP, 1, UP_NAMES),
        (UP, 2, ["E1", "1", "P7", "3", "1", "1", "20200701", "1200", "48", "-123", "100", "sn", "1", "10", "9.5", "-99999.9"]),
        (OTHER, 1, UP_NAMES),
    ]
    return spark.createDataFrame(rows, LINES)


def test_find_files_and_layouts(spark):
    files = {r["source_path"]: r for r in C.find_cast_files(made_up_lines(spark)).collect()}
    assert set(files) == {OLD, DOWN, UP}
    assert (files[OLD]["year"], files[OLD]["layout"], files[OLD]["header_lines"], files[OLD]["data_lines"]) == (
        2010, "to2015", 3, 4)
    assert (files[DOWN]["layout"], files[DOWN]["cast_type"]) == ("down2016", "downcast")
    assert files[UP]["layout"] == "up2016"


def test_headers_units_status_and_duplicates(spark):
    h = {(r["source_path"], r["col_pos"]): r for r in C.normalize_cast_headers(made_up_lines(spark)).collect()}
    assert h[(OLD, 10)]["col_name"] == "Temperature" and h[(OLD, 10)]["units"] == "degC"
    assert h[(OLD, 10)]["status"] == "ok"
    assert h[(OLD, 3)]["col_name"] == "Cast" and h[(OLD, 12)]["col_name"] == "Cast_duplicated_0"
    assert h[(DOWN, 3)]["col_name"] == "cast_no" and h[(DOWN, 3)]["status"] is None
    assert h[(UP, 4)]["col_name"] == "CAST_NO" and h[(UP, 4)]["units"] is None  # case-sensitive


def test_clean_lines_drop_blank_and_stationless(spark):
    kept = {(r["source_path"], r["row_no"]) for r in C.clean_cast_lines(made_up_lines(spark)).collect()}
    assert kept == {(OLD, 4), (OLD, 7), (DOWN, 3), (UP, 2)}


def test_stage_counts_and_values(spark):
    staged = C.stage_cast_files(made_up_lines(spark))
    per_file = {r["source_path"]: r["count"] for r in staged.groupBy("source_path").count().collect()}
    # Kept lines x value positions (pressure position to the last header position).
    assert per_file == {OLD: 2 * 5, DOWN: 1 * 3, UP: 1 * 3}
    v = {(r["source_path"], r["row_no"], r["col_pos"]): r for r in staged.collect()}
    assert v[(OLD, 4, 10)]["result_value"] == "8.6" and v[(OLD, 4, 10)]["ctd_status"] == "ok"
    assert v[(DOWN, 3, 12)]["result_value"] is None


def test_drop_missing_values(spark):
    kept = C.drop_missing_values(C.stage_cast_files(made_up_lines(spark)))
    values = {(r["source_path"], r["row_no"], r["col_pos"]) for r in kept.collect()}
    assert (OLD, 4, 11) not in values  # 999.99 on a chlorophyll channel
    assert (OLD, 7, 10) not in values  # -99.0
    assert (OLD, 7, 9) not in values  # NA
    assert (UP, 2, 16) not in values  # -99999.9
    assert (OLD, 4, 12) in values  # text that is not a number stays


def test_times_and_sample_keys(spark):
    lines = made_up_lines(spark)
    times = {(r["source_path"], r["row_no"]): r for r in C.cast_times_standard(lines).collect()}
    assert str(times[(OLD, 4)]["pst_time"]) == "2020-07-01 04:00:30"
    keys = {(r["source_path"], r["row_no"]): r["sample_id"] for r in C.cast_sample_keys(lines).collect()}
    assert keys[(OLD, 4)] == "C1_P4_upcast_20200701040030_5.000_m"
    assert keys[(OLD, 7)] == "C1_p4_upcast_20200701040200_7.250_dbar"
    assert keys[(DOWN, 3)] == "D1_P9_downcast_202007010400_3.500_dbar"
    assert keys[(UP, 2)] == "E1_P7_upcast_20200701040000_9.500_m"


def test_location_keys_and_positions(spark):
    lines = made_up_lines(spark)
    keys = {r["station"]: r["location_key"] for r in C.cast_location_keys(lines, "Inlet").collect()}
    assert keys["P4"] == "Inlet_P4" and keys["p4"] == "Inlet_P4"
    pos = {r["station"]: r for r in C.station_positions(lines).collect()}
    assert pos["p4"]["lat"] is None and pos["p4"]["lon"] == -123.3 and pos["p4"]["n_positions"] == 0


def test_audit_layouts(spark):
    audit = {r["source_path"]: r for r in C.audit_cast_layouts(made_up_lines(spark)).collect()}
    assert set(audit) == set()
    moved = made_up_lines(spark).withColumn(
        "cells", F.when((F.col("source_path") == OLD) & (F.col("row_no") == 1),
                        F.array_insert("cells", 1, F.lit("Extra"))).otherwise(F.col("cells"))
    )
    audit = {r["source_path"]: r for r in C.audit_cast_layouts(moved).collect()}
    assert (audit[OLD]["pressure_pos"], audit[OLD]["depth_pos"]) == (9, 10)


def test_stage_law_on_test_tables(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = open_tables(spark, data)["cast_line"]
    kept = C.clean_lines(lines)
    starts = kept.select("source_path", "row_no", "width", C.by_layout(C.PRESSURE_POS).alias("start"))
    expected = starts.agg(F.sum(F.col("width") - F.col("start") + 1)).collect()[0][0]
    assert C.stage_cast_files(lines).count() == expected


def test_translate_codes_conflicts(spark):
    staged = spark.createDataFrame(
        [("f", 1, 8, "Temp", "degC"), ("f", 1, 9, "Sal", "PSU"), ("f", 1, 10, "Odd", None)],
        "source_path string, row_no int, col_pos int, col_name string, units string",
    )
    # Made-up translation rows: a repeated row and a code with two targets.
    code_map = spark.createDataFrame(
        [("p", "sampmeascode", "Temp", "TEMP"), ("p", "sampmeascode", "Temp", "TEMP"),
         ("p", "sampmeascode", "Sal", "SAL"), ("p", "sampmeascode", "Sal", "SALT"),
         ("p", "unit", "degC", "degC"), ("q", "sampmeascode", "Odd", "ODD")],
        "source string, vocab string, source_code string, code string",
    )
    got = {r["col_pos"]: r for r in H.translate_codes(staged, code_map, "p").collect()}
    assert (got[8]["parameter_code"], got[8]["unit_code"], got[8]["conflict"]) == ("TEMP", "degC", False)
    assert (got[9]["parameter_code"], got[9]["conflict"]) == (None, True)
    assert (got[10]["parameter_code"], got[10]["conflict"]) == (None, False)


def test_read_cast_lines_round_trip(spark, scratch_dir):
    import csv
    import urllib.parse

    from kelpline.sources.cast_files import read_cast_lines

    rows = made_up_lines(spark).collect()
    files = {}
    for r in rows:
        files.setdefault(r["source_path"], []).append((r["row_no"], list(r["cells"])))
    names = {}
    for i, (path, lines) in enumerate(files.items()):
        local = f"{scratch_dir}/file {i}.csv"
        names[f"file {i}.csv"] = path
        with open(local, "w", newline="") as f:
            w = csv.writer(f)
            for _, cells in sorted(lines):
                w.writerow(cells)
    got = read_cast_lines(spark, scratch_dir).collect()
    back = {}
    for r in got:
        name = urllib.parse.unquote(r["source_path"].rsplit("/", 1)[1])
        back.setdefault(names[name], []).append((r["row_no"], list(r["cells"])))
    assert {k: sorted(v) for k, v in back.items()} == {k: sorted(v) for k, v in files.items()}


def test_default_cast_type_and_location_keys(spark):
    df = spark.createDataFrame(
        [("field", "PIER7_spring to autumn.csv", "gull2"), ("lab", "PSP1_x.csv", "PSP1"), ("x", "a", None)],
        "cls string, file string, name string",
    )
    got = df.select(
        C.default_cast_type(F.col("cls")).alias("t"),
        H.location_key(F.col("file"), from_file=True).alias("f"),
        H.location_key(F.col("name"), prefix="HeronCove", upper=True).alias("p"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("downcast", "PIER7", "HeronCove_GULL2"),
        ("upcast", "PSP1", "HeronCove_PSP1"),
        (None, "a", None),
    ]


def test_missing_value_rules_and_categories(spark):
    staged = C.stage_cast_files(made_up_lines(spark))
    # A made-up rule: 9.5 is a missing value on depth channels of this provider.
    rules = spark.createDataFrame([("^DEPTH", "9.5")], "pattern string, sentinel string")
    kept = C.drop_missing_values(staged, rules)
    keys = {(r["source_path"], r["row_no"], r["col_pos"]) for r in kept.collect()}
    default = {(r["source_path"], r["row_no"], r["col_pos"]) for r in C.drop_missing_values(staged).collect()}
    assert keys == default - {(UP, 2, 15)}
    dictionary = spark.createDataFrame([("Temperature", "field"), ("Chlorophyll", "meteorological")],
                                       "col_name string, category string")
    out = C.exclude_categories(staged, dictionary, ["meteorological"])
    assert out.where(F.col("col_name") == "Chlorophyll").count() == 0
    assert out.count() == staged.count() - staged.where(F.col("col_name") == "Chlorophyll").count()
