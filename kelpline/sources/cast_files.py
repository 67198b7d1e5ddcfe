"""Raw crosstab files (CSV) as line rows ``(source_path, row_no, cells)``.

Every file has its own header lines, so files are never read through one shared CSV
header. Spark lists the files (``binaryFile``, paths only); each task opens its files one
at a time and numbers their lines, so a header line is always known by its line number.
Cells are kept exactly as written (no trimming); an empty field is empty text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kelpline.sources.files import read_bytes

LINES_SCHEMA = "source_path string, row_no int, cells array<string>"


def file_lines(content: bytes, encoding: str = "utf-8-sig") -> list[list[str]]:
    """The cells of each line of one CSV file, blank lines included as empty cells."""
    text = content.decode(encoding, errors="replace")
    return [row for row in csv.reader(io.StringIO(text, newline=""))]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            rows = file_lines(read_bytes(path))
            yield pd.DataFrame(
                {
                    "source_path": [path] * len(rows),
                    "row_no": pd.Series(range(1, len(rows) + 1), dtype="int32"),
                    "cells": rows,
                }
            )


def read_cast_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Line rows of every CSV file under ``folder`` whose name matches ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    return files.mapInPandas(_parse, LINES_SCHEMA)
