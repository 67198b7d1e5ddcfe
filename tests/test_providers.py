"""Loading providers' readings, against the same rules applied row by row in plain Python."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kelpline.operators import casts, providers
from kelpline.plans import jobs, storage
from kelpline.sources.tables import open_tables
from kelpline.sources.workbooks import workbook_lines

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
COLUMNS = ["source", "category", "sample_id", "parameter_code", "result", "unit_code", "validator_flags", "rejected"]


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def missing(value: str | None, column: str) -> bool:
    if value in (None, "", "NA", "NULL"):
        return True
    number = float(value) if NUMBER.fullmatch(value) else None
    return number in (-99.0, -99999.9) or (number == 999.99 and bool(re.search("chlorophyll|fluorescence", column, re.I)))


def plain_load(data_dir: str) -> set[tuple]:
    rules = rows(data_dir, "provider_rule")
    fixes = {(r["source"], r["kind"], r["name"]): r["new_value"] for r in rules if r["rule"] == "fix"}
    classes = {(r["source"], r["kind"], r["name"]): r["category"] for r in rules if r["rule"] == "class"}
    listed = {(r["source"], r["name"]): r for r in rules if r["rule"] == "column" and r["kind"] == "*"}
    templates = {(r["source"], r["kind"]): r for r in rules if r["rule"] == "key"}
    codes = defaultdict(set)
    for r in rows(data_dir, "code_map"):
        codes[r["source"], r["vocab"], r["source_code"]].add(r["code"])

    def code(*key):
        return next(iter(codes[key])) if len(codes[key]) == 1 else None

    found = defaultdict(set)
    for r in rows(data_dir, "provider_reading"):
        for kind in ("cruise", "station"):
            while (r["source_filename"], kind, r[kind]) in fixes:
                r[kind] = fixes[r["source_filename"], kind, r[kind]]
                if r[kind] is None:
                    break
            else:
                continue
            break
        else:
            entry = listed.get((r["source"], r["col_name"]))
            key = next((k for k in [(r["source"], r["file_kind"], r["col_name"]), (r["source"], "*", r["col_name"]), (r["source"], r["file_kind"], "*"), (r["source"], "*", "*")] if k in classes), None)
            category = classes.get(key)
            template = templates.get((r["source"], r["file_kind"]))
            if missing(r["result_value"], r["col_name"]) or not entry or not entry["load"] or not category or not template or not NUMBER.fullmatch(r["result_value"]):
                continue
            cast = r["cast_type"] or ("downcast" if category == "field" else "upcast")
            depth = None if r["depth"] is None else str(Decimal(str(r["depth"])).quantize(Decimal("0.001"), ROUND_HALF_UP))
            time = r["sample_time"] and r["sample_time"].strftime("%Y%m%d%H%M%S")[: template["time_digits"]]
            values = r | {"depth": depth, "cast": cast, "updown": {"downcast": "Down", "upcast": "Up"}[cast], "time": time}
            parts = [values[p.strip("<?>")] if p.startswith("<") else p for p in template["parts"] if not (p.endswith("?>") and values[p.strip("<?>")] is None)]
            vocab = {"field": "sampmeascode", "lab": "analyte"}.get(category)
            parameter = entry["code"] or code(r["source"], vocab, r["col_name"])
            if None in parts or parameter is None:
                continue
            units = r["units"] if r["units"] is not None else entry["units"]
            flags = "_".join((r[f] or "").strip() or "#" for f in ("qc", "qf", "qa"))
            found[r["source"], category, "_".join(parts), parameter].add((float(r["result_value"]), code(r["source"], "unit", units), flags, r["passed"] is False))
    return {key + next(iter(values)) for key, values in found.items() if len(values) == 1}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_loaded_readings_equal_plain_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = Counter(tuple(r[c] for c in COLUMNS) for r in jobs.load_provider_readings(spark, data_dir).collect())
    want = plain_load(data_dir)
    assert got == Counter(want) and len(want) > 100


def test_loading_again_changes_nothing(spark, sf0001):
    names = ["unloaded_provider_readings", *(f"loaded_provider_readings_{c}" for c in ("field", "lab", "species"))]
    jobs.load_provider_readings(spark, sf0001)
    before = [storage.latest_version(spark, name) for name in names]
    jobs.load_provider_readings(spark, sf0001)
    assert [storage.latest_version(spark, name) for name in names] == before
    apart = storage.read_latest(spark, names[0])
    assert not apart.isEmpty() and apart.where("reason is null").isEmpty()


def test_fixes_are_followed_to_their_end(spark):
    # A made-up log: a chain of five names, one that ends in a deletion, and two that lead in a circle.
    log = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("y", None), ("p", "q"), ("q", "p")]
    rules = spark.createDataFrame([("fix", "f.csv", "station", old, new) for old, new in log], "rule string, source string, kind string, name string, new_value string")
    names = [*"abcdexyzpq", None]
    readings = spark.createDataFrame([("f.csv", None, n, n) for n in names] + [("g.csv", None, "a", "other file")], "source_filename string, cruise string, station string, was string")
    got = {r.was: r.station for r in providers.correct_identifiers(readings, rules).collect()}
    assert got == {"a": "e", "b": "e", "c": "e", "d": "e", "e": "e", "z": "z", "p": "p", "q": "q", None: None, "other file": "a"}


def test_cast_readings_load_by_kind(spark, sf0001):
    loaded = jobs.load_cast_readings(spark, sf0001)
    assert loaded.groupBy(*providers.KEY).count().where("count > 1").isEmpty()
    codes = {r["code"]: r["category"] for r in rows(sf0001, "provider_rule") if r["rule"] == "column" and r["source"] == "nso" and r["load"] and r["code"]}
    found = {(r.category, r.parameter_code) for r in loaded.select("category", "parameter_code").distinct().collect()}
    assert {category for category, _ in found} == {"field", "lab", "species"}
    assert all(codes[code] == category for category, code in found if category != "field")
    for category in ("field", "lab", "species"):
        stored = storage.read_latest(spark, f"loaded_cast_readings_{category}")
        assert stored.count() == loaded.where(loaded.category == category).count() > 0
    apart = storage.read_latest(spark, "unloaded_cast_readings")
    assert not apart.isEmpty() and apart.where("reason is null").isEmpty()


def test_workbooks_give_lines_like_those_of_text_files(spark, sf001):
    lines = jobs.read_workbooks(spark, sf001)
    assert lines.schema.simpleString() == "struct<source_path:string,row_no:int,cells:array<string>>"
    # Under the names of text files they go through the same staging, header lines included.
    staged = casts.stage_cast_files(lines.withColumn("source_path", F.replace("source_path", F.lit(".xlsx"), F.lit(".csv"))))
    data = lines.where("row_no > 2 and exists(cells, c -> trim(c) != '')")
    assert staged.select("source_path", "row_no").distinct().count() == data.where("trim(cells[1]) not in ('', 'None')").count() > 0
    assert staged.where("col_name = 'depSM: Depth' and units = 'm'").select("source_path").distinct().count() == len(rows(sf001, "cast_workbook"))


def test_workbook_cells(spark):
    # A made-up workbook: the first sheet is the second part, a cell is missing, and text stands in several runs.
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="a" sheetId="9" r:id="r2"/><sheet name="b" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>one</t></si><si><r><t>two </t></r><r><t>runs</t></r></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>0</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData><row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>4.5</v></c></row><row r="4"/><row r="5"><c r="B5" t="inlineStr"><is><t> x </t></is></c></row></sheetData></worksheet>',
    }
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    frame = spark.createDataFrame([("b.xlsx", bytearray(book.getvalue()))], "source_path string, content binary")
    assert [tuple(r) for r in workbook_lines(frame).collect()] == [("b.xlsx", 2, ["two runs", "", "4.5"]), ("b.xlsx", 4, []), ("b.xlsx", 5, ["", " x "])]


def test_flags_and_rejections(spark, sf001):
    source = {r["reading_id"]: r for r in rows(sf001, "provider_reading")}
    for r in jobs.combine_qc_flags(spark, sf001).collect():
        assert r.flags == "_".join("#" if source[r.reading_id][f] is None else source[r.reading_id][f] for f in ("qc", "qf", "qa"))
    rejected = {r.reading_id: r.meas_value.rejected for r in jobs.reject_uncalibrated(spark, sf001).collect()}
    assert rejected == {i: r["passed"] is False for i, r in source.items()}


def test_column_dictionary_keeps_loadable_columns(spark, sf001):
    listed = {r["name"]: r for r in rows(sf001, "provider_rule") if r["rule"] == "column" and r["source"] == "nso"}
    staged = casts.stage_cast_files(open_tables(spark, sf001)["cast_line"]).collect()
    want = Counter((r.source_path, r.row_no, r.col_pos, r.units if r.units is not None else listed[r.col_name]["units"], listed[r.col_name]["category"])
                   for r in staged if r.col_name in listed and listed[r.col_name]["load"])
    got = Counter((r.source_path, r.row_no, r.col_pos, r.units, r.category) for r in jobs.apply_column_dictionary(spark, sf001).collect())
    assert got == want
