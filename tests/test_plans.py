"""Physical plans: filters reach the scans, no Python or nested loops on fact rows."""

from __future__ import annotations

import contextlib
import io

from kelpline.operators import reports, summaries, views
from kelpline.plans import publish as P
from kelpline.sources.tables import open_tables


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_view_plans_push_filters_and_avoid_nested_loops(spark, sf001):
    t = open_tables(spark, sf001)
    for df in (views.ctd_view(t), views.bottle_view(t), views.species_view(t), reports.scoped_rows(t)):
        plan = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "EvalPython" not in plan  # no Python UDF anywhere in the view plans
    assert "EqualTo(reportable,true)" in plan_text(views.ctd_view(t))


def test_summary_plan_has_no_python(spark, sf001):
    t = open_tables(spark, sf001)
    plan = plan_text(summaries.summary(t))
    assert "EvalPython" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_published_subset_prunes_partitions(spark, sf001, scratch_dir):
    P.publish(open_tables(spark, sf001), "ctd", scratch_dir)
    df = P.read_published_subset(spark, scratch_dir, ["Tidemark_Consulting"], 2005, 2010)
    plan = plan_text(df)
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "provider_key" in filters and "year" in filters
