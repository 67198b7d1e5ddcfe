"""Comparison helpers for tests: DuckDB expected results and order-free row matching."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "area", "study", "vocab", "code_map", "location", "sample", "labsample", "labresult", "sampmeas",
    "spabund", "sampdoc", "cast_line",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only by floating-point rounding (interpolation order)."""
    for row in list(missing.elements()):
        for other in list(extra):
            if extra[other] and _close(row, other):
                missing[row] -= 1
                extra[other] -= 1
                break
    missing += Counter()
    extra += Counter()
    return missing, extra


def assert_same_rows(spark_rows: Counter, ref_rows: Counter):
    missing = ref_rows - spark_rows
    extra = spark_rows - ref_rows
    if missing and extra and sum(missing.values()) < 5000:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
