"""Readers for the normalized monitoring tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder. Reads are lazy;
Spark prunes columns and pushes filters into the scan, so callers select what they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from kelpline.session import configure

# Normalized tables of the monitoring database.
DOMAIN_TABLES = (
    "area",
    "study",
    "vocab",
    "code_map",
    "location",
    "sample",
    "labsample",
    "labresult",
    "sampmeas",
    "spabund",
    "sampdoc",
    "cast_line",
    "provider_reading",
    "provider_rule",
    "profile_file",
    "cast_workbook",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables(Mapping):
    """Lazily opened tables of one data folder, keyed by name."""

    def __init__(self, spark: SparkSession, data_dir: str, names: Iterable[str] = DOMAIN_TABLES):
        configure(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}
        self._shared: dict[str, object] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def shared(self, name: str, build):
        """A value derived from these tables, built once and reused by every caller.

        Views built from one table set share the same derived DataFrames, so a query that
        combines several views plans their common parts once and Spark reuses the shuffles.
        """
        if name not in self._shared:
            self._shared[name] = build()
        return self._shared[name]

    def with_table(self, name: str, rows: DataFrame) -> Tables:
        """These tables with other ``rows`` in one that no shared value is derived from."""
        out = Tables(self.spark, self.data_dir, self._names)
        out._cache, out._shared = self._cache | {name: rows}, self._shared
        return out

    def with_shared(self, name: str, value) -> Tables:
        """These tables with ``value`` as the shared value ``name``, such as a stored copy of it."""
        out = Tables(self.spark, self.data_dir, self._names)
        out._cache, out._shared = self._cache, self._shared | {name: value}
        return out

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
