"""Sampling gaps, community metrics, display totals, lossless CSV and restartable streams."""

from __future__ import annotations

import math
from datetime import date

from helpers import assert_same_rows, rows_of_spark
from kelpline.operators import casts
from kelpline.operators.coverage import community_metrics, sampling_gaps
from kelpline.plans import jobs, storage
from kelpline.sources.tables import open_tables
from kelpline.streaming.cast_stream import run_cast_stream
from kelpline.streaming.monthly_readings import monthly_counts_stream, run_monthly_readings


def test_gap_lies_between_sampled_months(spark):
    days = ["2010-01-05", "2010-02-28", "2010-02-28", "2010-06-01", None]
    df = spark.createDataFrame([(None, "CTD", "temp", d) for d in days], "area_id string, data_type string, parameter string, sample_date string")
    assert [tuple(r) for r in sampling_gaps(df).collect()] == [(None, "CTD", "temp", date(2010, 3, 1), date(2010, 5, 1), 3)]


def test_community_of_a_sample(spark):
    rows = [("s", "1", "a", 2.0), ("s", "1", "a", 2.0), ("s", "1", "b", 2.0), ("s", "1", "c", -1.0), ("s", "1", "d", float("nan")), ("s", "2", "x", 5.0)]
    df = spark.createDataFrame([(*r[:2], "count", None, r[2], r[3]) for r in rows],
                               "study_id string, sample_id string, abundance_measurement string, abund_units string, taxon_code string, abundance double")
    two, one = sorted(community_metrics(df).collect(), key=lambda r: r.sample_id)
    assert (two.n_taxa, two.total, two.top_taxon) == (2, 4.0, "a")
    assert math.isclose(two.shannon, math.log(2)) and math.isclose(two.evenness, 1)
    assert (one.n_taxa, one.shannon, one.evenness) == (1, 0.0, None)


def test_wide_totals_show_the_same_counts(spark, sf0001):
    long = {(r.region, r.grouping.lower()): f"{r.n_measurements:,}" for r in jobs.region_totals(spark, sf0001).collect()}
    wide = {(r.region, c): v for r in jobs.region_totals_wide(spark, sf0001).collect() for c, v in r.asDict().items() if c != "region"}
    assert wide == long


def test_csv_text_reads_back_unchanged(spark, scratch_dir):
    rows = [(" padded ", 1), ('say "so", twice', 2), ("two\nlines", 3), ("", 4), (None, 5), ("back\\slash", 6)]
    storage.write_version(spark.createDataFrame(rows, "t string, n int"), "texts", root=scratch_dir, fmt="csv")
    assert {(r.t, int(r.n)) for r in storage.read_latest(spark, "texts", scratch_dir).collect()} == set(rows)


def test_streams_resume_with_default_settings(spark, sf0001, scratch_dir):
    t = open_tables(spark, sf0001)
    lines, readings = t["cast_line"].withColumn("h", casts.F.pmod(casts.F.hash("source_path"), casts.F.lit(2))), t["sampmeas"].randomSplit([0.5, 0.5], 1)
    for part in range(2):  # each folder comes to hold several files
        lines.where(f"h = {part}").drop("h").repartition(2).write.mode("append").parquet(f"{scratch_dir}/lines")
        readings[part].repartition(2).write.mode("append").parquet(f"{scratch_dir}/readings")
        # A new application names its checkpoint folder anew; nothing else is carried over.
        spark.sparkContext.setCheckpointDir(f"{scratch_dir}/app{part}")
        staged = run_cast_stream(spark, f"{scratch_dir}/lines", root=f"{scratch_dir}/out")
        counts = run_monthly_readings(spark, f"{scratch_dir}/readings", t["sample"], root=f"{scratch_dir}/out")
    assert_same_rows(rows_of_spark(staged, casts.STAGED_COLUMNS), rows_of_spark(casts.stage_cast_files(t["cast_line"]), casts.STAGED_COLUMNS))
    names = ["samp_measurement", "month", "n_readings"]
    assert_same_rows(rows_of_spark(counts, names), rows_of_spark(monthly_counts_stream(t["sampmeas"], t["sample"]), names))


def test_cast_lines_are_counted_without_sorting(spark, sf0001):
    plan = casts.header_table(open_tables(spark, sf0001)["cast_line"])._jdf.queryExecution().executedPlan().toString()
    by_sorting = plan.count("SortAggregate")
    assert by_sorting == 2 and "LessThanOrEqual(row_no,3)" in plan  # of the header lines alone
