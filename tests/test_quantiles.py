"""Exact quantiles against numpy, including a hot group and null keys; sketches within bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpline.operators import quantiles
from kelpline.operators.quantiles import approx_quantiles, describe_groups, exact_quantiles


def test_example_from_definition(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("a", None)], "k string, v double")
    row = exact_quantiles(df, ["k"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 3.0, 5.0)


def test_hot_group_and_null_keys_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up values: one group holds most rows, with many repeats; one key is null.
    hot = np.round(rng.normal(10, 3, 20000), 2)
    rows += [("hot", float(v)) for v in hot]
    rows += [("small", float(v)) for v in rng.normal(0, 1, 37)]
    rows += [(None, float(v)) for v in rng.uniform(-5, 5, 101)]
    rows += [("one", 3.5), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    # Once with every group on the in-task path, once with large groups split into bins.
    for small_group, bins in ((100_000, 128), (50, 16)):
        got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, bins=bins, small_group=small_group).collect()}
        assert "empty" not in got
        for key in ("hot", "small", None, "one"):
            values = np.array([v for k, v in rows if k == key and v is not None])
            for name, q in probs.items():
                assert got[key][name] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)


def test_approx_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(2.0, 50000)
    df = spark.createDataFrame([("g", float(v)) for v in values], "k string, v double")
    row = approx_quantiles(df, ["k"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()[0]
    n = len(values)
    assert row["n"] == n
    for name, q in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
        v = row[name]
        assert np.sum(values <= v) >= (q - 0.01) * n
        assert np.sum(values < v) <= (q + 0.01) * n


def test_quantiles_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), ((F.col("id") * 37) % 1001).cast("double").alias("v"))
    a = sorted(exact_quantiles(df.repartition(1), ["k"], "v", {"m": 0.5}).collect())
    b = sorted(exact_quantiles(df.repartition(13), ["k"], "v", {"m": 0.5}, small_group=10).collect())
    assert a == b


def test_approx_result_quantiles_rank_bounds_on_readings(spark, sf001):
    import os

    import pyarrow.parquet as pq

    from kelpline.operators.summaries import approx_result_quantiles
    from kelpline.sources.tables import open_tables

    table = pq.read_table(os.path.join(sf001, "sampmeas.parquet"), columns=["samp_measurement", "meas_value"]).to_pylist()
    values = {}
    for r in table:
        v = (r["meas_value"] or {}).get("value")
        if v is not None:
            values.setdefault(r["samp_measurement"], []).append(v)
    got = approx_result_quantiles(open_tables(spark, sf001)["sampmeas"]).collect()
    for row in got:
        vals = np.array(values.get(row["samp_measurement"], []))
        assert row["n"] == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if len(vals) == 0:
                assert row[name] is None
                continue
            v = row[name]
            assert v in set(vals.tolist())
            assert np.sum(vals <= v) >= (q - 0.01) * len(vals)
            assert np.sum(vals < v) <= (q + 0.01) * len(vals)


def test_small_and_large_groups_are_described_alike(spark):
    rows = [("a", None, 3.0, "m"), ("a", None, 1.0, None), ("a", None, None, "ft"), ("a", None, 1.0, "m"), (None, "b", -0.0, None),
            *[("c", "d", float(k % 7), "m") for k in range(40)], ("e", "e", None, None)]
    df = spark.createDataFrame(rows, "k string, l string, v double, units string")
    want = {("a", None): (4, 1.0, 3.0, "ft; m", 1.0, 2.0), (None, "b"): (1, 0.0, 0.0, None, 0.0, 0.0),
            ("c", "d"): (40, 0.0, 6.0, "m", 3.0, 4.25), ("e", "e"): (1, None, None, None, None, None)}
    for small_group in (100, 10, 0):
        out = describe_groups(df, ["k", "l"], "v", {"p50": 0.5, "p75": 0.75}, {"units": "; "}, small_group)
        got = {(r.k, r.l): (r._n, r._min, r._max, r.units, r.p50, r.p75) for r in out.collect()}
        assert got == want, small_group
        plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]  # as it ran
        moved = plan.count("Exchange hashpartitioning")
        assert small_group < 100 or moved == 1  # rows of small groups are exchanged once


def test_small_groups_are_spread_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ROWS_PER_PARTITION", 100)
    df = spark.range(3000).select((F.col("id") % 1000).cast("string").alias("k"), F.col("id").cast("double").alias("v"), F.lit("m").alias("units"))
    out = describe_groups(df, ["k"], "v", {"p50": 0.5}, {"units": "; "})
    rows = out.withColumn("part", F.spark_partition_id()).collect()
    assert {(r.k, r._n, r._min, r.p50, r._max, r.units) for r in rows} == {(str(k), 3, k, k + 1000, k + 2000, "m") for k in range(1000)}
    assert max(Counter(r.part for r in rows).values()) * 3 < 300  # far from all in one task
