"""Laws the outputs must satisfy on the whole test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kelpline.operators import merge, summaries, views
from kelpline.sources.tables import open_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return open_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_summary_counts_sum_to_view_sizes(tables):
    per_type = {r["data_type"]: r["n"] for r in summaries.summary(tables).groupBy("data_type").agg(
        F.sum("n_measurements").alias("n")).collect()}
    sizes = {
        summaries.BOTTLE: views.bottle_view(tables).count(),
        summaries.SPECIES: views.species_view(tables).count(),
        summaries.CTD: views.ctd_view(tables).count(),
        summaries.MOORING: views.mooring_view(tables).count(),
    }
    assert {k: per_type.get(k, 0) for k in sizes} == sizes


def test_expanded_quartiles_are_ordered(tables):
    bad = summaries.summary_expanded(tables).where(
        (F.col("min") > F.col("25th_percentile"))
        | (F.col("25th_percentile") > F.col("median"))
        | (F.col("median") > F.col("75th_percentile"))
        | (F.col("75th_percentile") > F.col("max"))
    )
    assert bad.count() == 0


def test_upsert_is_idempotent_and_keeps_latest(tables):
    target, staged = merge.split_at(tables["sampmeas"], "2020-01-01 00:00:00")
    once = merge.upsert(target, staged)
    twice = merge.upsert(once, staged)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    key = list(merge.READING_KEY)
    latest = staged.groupBy(*key).agg(F.max("rev_time").alias("t"))
    stale = once.alias("o").join(
        latest.alias("l"), [F.col(f"o.{k}").eqNullSafe(F.col(f"l.{k}")) for k in key], "inner"
    ).where(F.col("o.rev_time") < F.col("l.t"))
    assert stale.count() == 0
    # No exact repeated rows survive.
    assert once.count() == once.distinct().count()


def test_location_inventory_totals_match_views(tables):
    inv = summaries.location_inventory(tables)
    per_type = {r["data_type"]: r["n"] for r in inv.groupBy("data_type").agg(F.sum("n_rows").alias("n")).collect()}
    assert per_type.get(summaries.CTD, 0) == views.ctd_view(tables).count()
    assert per_type.get(summaries.BOTTLE, 0) == views.bottle_view(tables).count()
    assert inv.where(F.col("n_samples") > F.col("n_rows")).count() == 0
    assert inv.where(F.col("first_sample") > F.col("last_sample")).count() == 0
