"""Spreadsheet cast files: the first sheet of many XLSX workbooks as line rows.

Workbooks lie in a folder, listed with Spark's ``binaryFile`` source, or in a table with their
content. They are parsed inside tasks, one at a time, with the standard library's ``zipfile``
and XML parser. The output has the shape of the text cast files, ``(source_path, row_no, cells)``,
so the rest of the cast ingest applies unchanged. Cells missing from a row read as empty
text, as an empty field of a CSV line would.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kelpline.sources.files import read_bytes

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
LINES_SCHEMA = "source_path string, row_no int, cells array<string>"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def sheet_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """(row number, cells) of the first sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        values: dict[int, str] = {}
        for cell in row.findall("m:c", NS):
            m = _REF.match(cell.get("r", ""))
            col = _column_index(m.group(1)) if m else len(values)
            kind = cell.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
            else:
                v = cell.find("m:v", NS)
                text = "" if v is None or v.text is None else v.text
                if kind == "s" and text:
                    text = strings[int(text)]
            values[col] = text
        width = max(values) + 1 if values else 0
        rows.append((int(row.get("r")), [values.get(i, "") for i in range(width)]))
    return rows


def _lines(path: str, content: bytes) -> pd.DataFrame:
    rows = sheet_rows(content)
    numbers = pd.Series([r[0] for r in rows], dtype="int32")
    return pd.DataFrame({"source_path": [path] * len(rows), "row_no": numbers, "cells": [r[1] for r in rows]})


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            yield _lines(path, read_bytes(path))


def workbook_lines(workbooks: DataFrame) -> DataFrame:
    """Line rows of the first sheet of every workbook of a table (``source_path, content``)."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["source_path"], batch["content"]):
                yield _lines(path, content)

    return workbooks.select("source_path", "content").mapInPandas(parse, LINES_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Line rows of the first sheet of every workbook under ``folder`` matching ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    # Only paths travel to Python; each task opens its workbooks one at a time.
    return files.mapInPandas(_parse, LINES_SCHEMA)
