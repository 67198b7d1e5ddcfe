"""Long-term trends of measured parameters, free of the seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.operators.quantiles import exact_quantiles

GROUP = ("data_type", "area_id", "parameter", "units")


def parameter_trends(rows: DataFrame) -> DataFrame:
    """``GROUP, n_months, n_pairs, trend_per_year, score`` from monthly medians.

    Medians of one calendar month are compared between all years: the trend is the median change
    per year over these pairs, the score the number of rising less that of falling pairs. ``rows``
    also has ``sample_date`` and ``result``; rows without any of these values are left out, and so
    are groups without a pair. Only a month's medians meet in one row, one for each year.
    """
    known = rows.dropna(subset=[*GROUP, "sample_date", "result"])
    months = known.select(*GROUP, F.year("sample_date").alias("year"), F.month("sample_date").alias("month"), "result")
    medians = exact_quantiles(months, [*GROUP, "year", "month"], "result", {"median": 0.5})
    by_month = medians.groupBy(*GROUP, "month").agg(F.array_sort(F.collect_list(F.struct("year", "median"))).alias("m"))

    def slopes(early: F.Column, i: F.Column) -> F.Column:
        later = F.slice("m", i + 2, F.size("m"))
        return F.transform(later, lambda late: (late["median"] - early["median"]) / (late["year"] - early["year"]))

    pairs = by_month.select(*GROUP, F.size("m").alias("n"), F.flatten(F.transform("m", slopes)).alias("slopes"))
    groups = pairs.groupBy(*GROUP).agg(F.sum("n").alias("n_months"), F.array_sort(F.flatten(F.collect_list("slopes"))).alias("s"))
    n = F.size("s")
    middle = (F.element_at("s", F.floor((n + 1) / 2).cast("int")) + F.element_at("s", F.ceil((n + 1) / 2).cast("int"))) / 2
    count = lambda sign: F.size(F.filter("s", sign))
    return groups.where(n > 0).select(
        *GROUP, "n_months", n.cast("long").alias("n_pairs"), middle.alias("trend_per_year"),
        (count(lambda x: x > 0) - count(lambda x: x < 0)).cast("long").alias("score"),
    )
