"""Stored tables and published datasets: round trips, empty data, null partition keys, tags."""

from __future__ import annotations

import os
from threading import Barrier

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from kelpline.operators import merge, views
from kelpline.plans import publish as P
from kelpline.plans import storage
from kelpline.sources import published as PB
from kelpline.sources.tables import open_tables


def test_versions_replace_whole(spark, scratch_dir):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    storage.write_version(a, "t", root=scratch_dir)
    storage.write_version(b, "t", root=scratch_dir)
    assert sorted(storage.read_latest(spark, "t", scratch_dir).collect()) == sorted(b.collect())


def test_uncommitted_version_is_never_read(spark, scratch_dir):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    storage.write_version(a, "t", root=scratch_dir)
    # A write that stops before its manifest row: data without a committed version.
    a.union(a).write.parquet(f"{scratch_dir}/t/99990101T000000000000Z-partial")
    assert storage.read_latest(spark, "t", scratch_dir).count() == 1


def test_empty_and_null_partition_keys_round_trip(spark, scratch_dir):
    schema = "provider string, sample_date timestamp_ntz, v double"
    rows = spark.createDataFrame([(None, None, 1.0), ("A B", None, 2.0)], schema)
    df = P.with_partition_keys(rows)
    storage.write_version(df, "p", root=scratch_dir, partition_by=P.PARTITION_KEYS, summary_metadata=True)
    back = storage.read_latest(spark, "p", scratch_dir)
    got = sorted(((r["provider_key"], r["year"], r["v"]) for r in back.collect()), key=lambda r: r[2])
    assert got == [(None, None, 1.0), ("A_B", None, 2.0)]
    empty = df.limit(0)
    storage.write_version(empty, "e", root=scratch_dir, partition_by=P.PARTITION_KEYS)
    back = storage.read_latest(spark, "e", scratch_dir)
    assert back.count() == 0 and back.columns == df.columns


def test_publish_ctd_and_describe(spark, sf001, scratch_dir):
    t = open_tables(spark, sf001)
    back = P.publish(t, "ctd", scratch_dir)
    assert back.columns == [f.name for f in P.DATASETS["ctd"].schema.fields]
    view = P.with_partition_keys(views.ctd_view(t)).drop("loc_geom")
    cols = [c for c in back.columns if c != "srid"]
    assert_same_rows(rows_of_spark(back, cols), rows_of_spark(view, cols))
    path = P.published_path(spark, "ctd", scratch_dir)
    assert os.path.exists(path.replace("file:", "") + "/_metadata")
    meta = pq.read_metadata(path.replace("file:", "") + "/_metadata")
    assert "provider_key" not in meta.schema.names
    d = PB.describe_dataset(spark, "CTD", scratch_dir).collect()[0]
    assert d["n_rows"] == view.count() and d["n_columns"] == 35
    assert d["columns"][6] == "srid:bigint" and d["columns"][-1] == "year:int"
    assert d["n_files"] >= 1 and d["n_row_groups"] >= d["n_files"]
    assert [x.split("=")[0] for x in d["tags"]] == sorted(
        ["name", "project", "sponsor", "institutions", "contact", "technical_contact", "created"]
    )
    subset = P.read_published_subset(spark, scratch_dir, ["Tidemark_Consulting"], 2000, 2010)
    want = view.where((F.col("provider_key") == "Tidemark_Consulting") & F.col("year").between(2000, 2010))
    assert subset.count() == want.count()


def test_publish_filtered_bottle(spark, sf001, scratch_dir):
    back = P.publish(open_tables(spark, sf001), "bottle", scratch_dir, filtered=True)
    names = {r[0] for r in back.select("analyte_name").distinct().collect()}
    assert names <= set(P.BOTTLE_INDICATORS)
    assert back.where(F.col("loc_geom").isNotNull() & ~F.col("loc_geom").startswith("SRID=")).count() == 0


def test_exports_run_side_by_side_without_cached_rows(spark, sf0001, scratch_dir, monkeypatch):
    together = Barrier(2, timeout=60)  # passed only if both exports have begun

    def publish(t, name, root, **_):
        together.wait()
        return name, views.sample_context(t).storageLevel.useMemory

    monkeypatch.setattr(P, "publish", publish)
    got = P.publish_all(open_tables(spark, sf0001), scratch_dir, datasets=["ctd", "mooring"])
    assert got == {"ctd": ("ctd", False), "mooring": ("mooring", False)}


def test_refresh_rewrites_only_touched_partitions(spark, sf0001, scratch_dir):
    t = open_tables(spark, sf0001)
    first, rest = merge.split_at(t["sampmeas"], "2022-01-01 00:00:00")
    second, third = merge.split_at(rest, "2023-06-01 00:00:00")
    P.publish(t.with_table("sampmeas", first), "ctd", scratch_dir)
    keys = ["provider_key", "year"]
    for load, rows in (("second", second), ("third", third)):
        before = storage.latest_version(spark, "CTD", scratch_dir)
        counts = {tuple(r)[:2]: r["count"] for r in storage.read_version(spark, before).groupBy(*keys).count().collect()}
        changes = P.refresh(t, "ctd", scratch_dir, rows, load).collect()
        view = P.with_partition_keys(views.ctd_view(t.with_table("sampmeas", rows))).groupBy(*keys).count().collect()
        assert {tuple(c) for c in changes} == {(*tuple(r)[:2], counts.get(tuple(r)[:2], 0), counts.get(tuple(r)[:2], 0) + r["count"]) for r in view}
        after = storage.latest_version(spark, "CTD", scratch_dir)
        folders = [{(path, f) for path, fs in storage.partition_folders(spark, e).items() for f in fs} for e in (before, after)]
        assert len(folders[0] & folders[1]) == len(counts) - sum(c.n_before > 0 for c in changes) > 0
        # The same load again changes nothing.
        assert set(P.refresh(t, "ctd", scratch_dir, rows, load).collect()) == set(changes)
        assert storage.latest_version(spark, "CTD", scratch_dir) == after
    whole = P.publish(t, "ctd", f"{scratch_dir}/whole")
    assert_same_rows(rows_of_spark(storage.read_latest(spark, "CTD", scratch_dir), whole.columns), rows_of_spark(whole, whole.columns))
    assert PB.describe_dataset(spark, "CTD", scratch_dir).first().n_rows == whole.count()
