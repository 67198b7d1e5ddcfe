"""Upsert on made-up readings: null keys match, latest time wins, ties and repeats."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from kelpline.operators import merge
from kelpline.plans import storage, stored_readings
from kelpline.sources.tables import open_tables

SCHEMA = (
    "study_id string, sample_id string, samp_measurement string, field_meas_method string, replicate string, "
    "v double, rev_time timestamp_ntz"
)


def test_upsert_rules(spark):
    old, new, newer = datetime(2019, 1, 1), datetime(2021, 1, 1), datetime(2022, 1, 1)
    # Made-up readings: key k1 has a null replicate; k2 is only stored; k3 is only staged.
    target = spark.createDataFrame(
        [("s", "k1", "T", "M", None, 1.0, old), ("s", "k2", "T", "M", "1", 2.0, old), ("s", "k2", "T", "M", "1", 2.0, old)],
        SCHEMA,
    )
    staged = spark.createDataFrame(
        [
            ("s", "k1", "T", "M", None, 5.0, new),
            ("s", "k1", "T", "M", None, 6.0, newer),
            ("s", "k3", "T", "M", "1", 7.0, newer),
            ("s", "k3", "T", "M", "1", 8.0, newer),
            ("s", "k3", "T", "M", "1", 8.0, newer),
        ],
        SCHEMA,
    )
    got = sorted((r["sample_id"], r["v"]) for r in merge.upsert(target, staged).collect())
    # k1: the null replicate matches, the latest staged row wins; k2: kept once; k3: a tie keeps both.
    assert got == [("k1", 6.0), ("k2", 2.0), ("k3", 7.0), ("k3", 8.0)]


def test_hot_key_gives_the_same_answer(spark):
    # Made-up skew: one key holds most staged rows, at many load times.
    rows = [("s", "hot", "T", "M", "1", float(i), datetime(2020, 1, 1, i % 24, i % 60)) for i in range(3000)]
    rows += [("s", f"k{i}", "T", "M", "1", float(i), datetime(2021, 1, 1)) for i in range(50)]
    staged = spark.createDataFrame(rows, SCHEMA).repartition(8)
    target = spark.createDataFrame([], SCHEMA)
    got = merge.upsert(target, staged).collect()
    latest = max(r[6] for r in rows if r[1] == "hot")
    want_hot = sorted(r[5] for r in rows if r[1] == "hot" and r[6] == latest)
    assert sorted(r["v"] for r in got if r["sample_id"] == "hot") == want_hot
    assert len([r for r in got if r["sample_id"] != "hot"]) == 50


def test_small_upsert_leaves_other_buckets_alone(spark, sf0001, scratch_dir):
    readings = open_tables(spark, sf0001)["sampmeas"]
    stored_readings.store(readings, "r", root=scratch_dir)
    before = storage.latest_version(spark, "r", scratch_dir)
    sample = readings.first()
    staged = readings.where((F.col("study_id") == sample.study_id) & (F.col("sample_id") == sample.sample_id))
    staged = staged.withColumn("comments", F.lit("made up")).withColumn("rev_time", F.lit("2030-01-01").cast("timestamp_ntz"))
    for _ in range(2):  # merging the same rows again gives the same table
        stored_readings.upsert(staged, "r", root=scratch_dir)
        folders = [{(path, f) for path, fs in storage.partition_folders(spark, e).items() for f in fs} for e in (before, storage.latest_version(spark, "r", scratch_dir))]
        assert len(folders[0] - folders[1]) == 1 and len(folders[0]) == len(folders[1]) > 10
        got = stored_readings.read(spark, "r", root=scratch_dir)
        assert_same_rows(rows_of_spark(got.distinct(), got.columns), rows_of_spark(merge.upsert(readings, staged), got.columns))
