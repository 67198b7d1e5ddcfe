"""Decoded profile files and canonical ordering, on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from kelpline.operators import profiles, views
from kelpline.sources import published


def test_flatten_profiles_keeps_indexes_within_files(spark):
    # Made-up decoded files: both use profile index 0 and station number 1.
    obs = spark.createDataFrame(
        [("a.nc", 0, 1.5), ("a.nc", 0, 2.5), ("b.nc", 0, 9.0), ("b.nc", 7, 3.0)],
        "filename string, obs_index int, depth double",
    )
    profs = spark.createDataFrame([("a.nc", 0, 1), ("b.nc", 0, 1)], "filename string, profile_index int, station_index int")
    stations = spark.createDataFrame([("a.nc", 1, "A1"), ("b.nc", 1, "B1")], "filename string, station_number int, station string")
    attrs = spark.createDataFrame(
        [("a.nc", "title", "cruise A"), ("a.nc", "references", "report"), ("b.nc", "title", "cruise B")],
        "filename string, name string, value string",
    )
    out = profiles.flatten_profiles(obs, profs, stations, attrs)
    got = sorted((r["filename"], r["depth"], r["station"], r["attributes"].get("title"),
                  "references" in r["attributes"]) for r in out.collect())
    assert got == [
        ("a.nc", 1.5, "A1", "cruise A", False),
        ("a.nc", 2.5, "A1", "cruise A", False),
        ("b.nc", 3.0, None, "cruise B", False),
        ("b.nc", 9.0, "B1", "cruise B", False),
    ]
    orphans = profiles.orphan_observations(obs, profs).collect()
    assert [(r["filename"], r["obs_index"]) for r in orphans] == [("b.nc", 7)]


def test_canonical_order_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [("L2", None, "s", "x", "p", "m", "1"), ("L1", "2020-01-02", "s", "x", "p", "m", "1"), (None, None, "s", "x", "p", "m", "1"),
         ("L1", "2020-01-01", "s", "x", "p", "m", "1")],
        "location_id string, sample_date string, study_id string, sample_id string, parameter string, "
        "meas_method string, replicate string",
    ).withColumn("sample_date", F.col("sample_date").cast("timestamp_ntz"))
    got = [(r["location_id"], r["sample_date"] and str(r["sample_date"])[:10]) for r in views.in_canonical_order(df, "ctd").collect()]
    assert got == [("L1", "2020-01-01"), ("L1", "2020-01-02"), ("L2", None), (None, None)]


def test_read_dataset_columns(spark, sf001, scratch_dir):
    from kelpline.plans import publish
    from kelpline.sources.tables import open_tables

    publish.publish(open_tables(spark, sf001), "summary", scratch_dir)
    df = published.read_dataset(spark, "Summary", scratch_dir, ["provider", "median"])
    assert df.columns == ["provider", "median"] and df.count() > 0
