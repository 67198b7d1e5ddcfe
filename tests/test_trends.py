"""Trends of monthly medians against a plain computation."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from statistics import median

import pytest

from kelpline.operators import summaries
from kelpline.operators.trends import parameter_trends
from kelpline.plans import jobs
from kelpline.sources.tables import open_tables

SCHEMA = "data_type string, area_id string, parameter string, units string, sample_date timestamp_ntz, result double"


def plain_trends(rows) -> dict[tuple, tuple]:
    months = defaultdict(list)
    for *group, day, result in rows:
        if None not in (*group, day, result):
            months[tuple(group), day.month, day.year].append(result)
    by_month = defaultdict(dict)
    for (group, month, year), results in months.items():
        by_month[group, month][year] = median(results)
    slopes, size = defaultdict(list), defaultdict(int)
    for (group, _), years in by_month.items():
        size[group] += len(years)
        slopes[group] += [(years[b] - years[a]) / (b - a) for a, b in combinations(sorted(years), 2)]
    return {g: (size[g], len(s), median(s), sum(x > 0 for x in s) - sum(x < 0 for x in s)) for g, s in slopes.items() if s}


def check(frame, rows):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in frame.collect()}
    want = plain_trends(rows)
    assert got.keys() == want.keys() and want
    for group, (months, pairs, trend, score) in want.items():
        assert got[group][:2] == (months, pairs)
        assert got[group][2] == pytest.approx(trend, abs=1e-9)
        assert abs(got[group][3] - score) <= pairs / 50  # medians that differ by rounding alone


def test_example_and_random_rows(spark):
    rows = [("CTD", "A", "t", "m", datetime(y, 1, 5), v) for y, v in ((2001, 1.0), (2002, 2.0), (2004, 4.0))]
    assert [tuple(r)[4:] for r in parameter_trends(spark.createDataFrame(rows, SCHEMA)).collect()] == [(3, 3, 1.0, 3)]
    r = random.Random(4)
    pick = lambda *values: r.choice(values)
    rows = [(pick("CTD", "Bottle"), pick("A", "B", None), "t", pick("m", None), pick(None, *[datetime(2000 + r.randrange(9), r.randrange(1, 5), 3)] * 9), pick(None, *[r.randrange(64) / 4] * 9)) for _ in range(1500)]
    check(parameter_trends(spark.createDataFrame(rows, SCHEMA)), rows)


def test_trends_of_all_views(spark, sf0001):
    views = summaries.stacked_views(open_tables(spark, sf0001)).where("data_type not like 'Species%'")
    columns = ["data_type", "area_id", "parameter", "units", "sample_date", "result"]
    check(jobs.parameter_trends(spark, sf0001), [tuple(r) for r in views.select(*columns).collect()])
