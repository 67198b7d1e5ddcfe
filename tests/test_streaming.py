"""Streams give the batch result whatever the arrival order, and restarts do not double count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from kelpline.operators import casts
from kelpline.sources.tables import open_tables
from kelpline.streaming.cast_stream import run_cast_stream
from kelpline.streaming.monthly_readings import monthly_counts_stream, run_monthly_readings


def _split_into_files(df, folder, n, seed):
    """Write ``df`` as ``n`` files with rows shuffled across them (arrival order)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * n).cast("int"))
    for i in range(n):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(n)]


def _gather(parts, target):
    import glob
    import shutil

    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(parts):
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{target}/{i:03d}.parquet")


def test_cast_stream_equals_batch_in_any_order(spark, sf001, scratch_dir):
    lines = open_tables(spark, sf001)["cast_line"]
    parts = _split_into_files(lines, f"{scratch_dir}/parts", 5, seed=11)
    landing = f"{scratch_dir}/landing"
    _gather(parts[:3], landing)
    ckpt = f"{scratch_dir}/ckpt"
    first = run_cast_stream(spark, landing, root=f"{scratch_dir}/out", checkpoint=ckpt)
    # Restart with the rest of the files arriving.
    _gather(parts[3:], f"{scratch_dir}/landing_more")
    import glob
    import shutil

    for f in glob.glob(f"{scratch_dir}/landing_more/*.parquet"):
        shutil.copy(f, f"{landing}/late-{os.path.basename(f)}")
    final = run_cast_stream(spark, landing, root=f"{scratch_dir}/out", checkpoint=ckpt)
    batch = casts.stage_cast_files(lines)
    assert first.count() <= final.count()
    assert_same_rows(rows_of_spark(final, casts.STAGED_COLUMNS), rows_of_spark(batch, casts.STAGED_COLUMNS))


def test_monthly_readings_restart_counts_once(spark, sf001, scratch_dir):
    t = open_tables(spark, sf001)
    readings = t["sampmeas"]
    parts = _split_into_files(readings, f"{scratch_dir}/parts", 4, seed=5)
    landing = f"{scratch_dir}/landing"
    _gather(parts[:2], landing)
    ckpt = f"{scratch_dir}/ckpt"
    run_monthly_readings(spark, landing, t["sample"], root=f"{scratch_dir}/out", checkpoint=ckpt)
    run_monthly_readings(spark, landing, t["sample"], root=f"{scratch_dir}/out", checkpoint=ckpt)
    _gather(parts[2:], f"{scratch_dir}/more")
    import glob
    import shutil

    for f in glob.glob(f"{scratch_dir}/more/*.parquet"):
        shutil.copy(f, f"{landing}/late-{os.path.basename(f)}")
    final = run_monthly_readings(spark, landing, t["sample"], root=f"{scratch_dir}/out", checkpoint=ckpt)
    batch = monthly_counts_stream(readings, t["sample"])
    cols = ["samp_measurement", "month", "n_readings"]
    assert_same_rows(rows_of_spark(final, cols), rows_of_spark(batch, cols))


def test_streams_read_a_single_file_among_others(spark, sf0001, scratch_dir):
    t = open_tables(spark, sf0001)
    for name in ("cast_line", "sampmeas"):
        t[name].coalesce(1).write.parquet(f"{scratch_dir}/parts/{name}")
        [file] = [f for f in os.listdir(f"{scratch_dir}/parts/{name}") if f.endswith(".parquet")]
        os.rename(f"{scratch_dir}/parts/{name}/{file}", f"{scratch_dir}/{name}.parquet")
    t["sample"].write.parquet(f"{scratch_dir}/sample.parquet")
    for _ in range(2):  # the second run has nothing new to read
        staged = run_cast_stream(spark, f"{scratch_dir}/cast_line.parquet", root=f"{scratch_dir}/out")
        counts = run_monthly_readings(spark, f"{scratch_dir}/sampmeas.parquet", t["sample"], root=f"{scratch_dir}/out")
    assert_same_rows(rows_of_spark(staged, casts.STAGED_COLUMNS), rows_of_spark(casts.stage_cast_files(t["cast_line"]), casts.STAGED_COLUMNS))
    names = ["samp_measurement", "month", "n_readings"]
    assert_same_rows(rows_of_spark(counts, names), rows_of_spark(monthly_counts_stream(t["sampmeas"], t["sample"]), names))
