"""Regional inventory reports: one aggregate per report over all pages and groupings.

A *page* is a region (any area id) or 'Global'. A *grouping* selects one parameter of one
view. Scoped rows are the view rows of a grouping; each is counted on its region's page
and on the Global page, so Global includes rows without a region and every region copy.
Each report is a single grouped aggregate over all pages and groupings together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.functions import spatial
from kelpline.functions.numeric import signif
from kelpline.functions.text import join_sorted
from kelpline.operators import views as V
from kelpline.operators.quantiles import group_summary, join_null_safe, quantiles_from_counts, value_counts
from kelpline.operators.regions import GLOBAL_PAGE, region_catalog


@dataclass(frozen=True)
class Grouping:
    data_type: str
    parameter: str
    view: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.data_type}_{self.parameter}"


# Report groupings: the chlorophyll inventory of lab results, CTD casts and moorings.
GROUPINGS = (
    Grouping("Bottle", "ChlorophyllA", "bottle_view", "analyte"),
    Grouping("Bottle", "Chlorophyll", "bottle_view", "analyte"),
    Grouping("CTD", "Chlorophyll", "ctd_view", "parameter"),
    Grouping("Mooring", "Chlorophyll", "mooring_view", "parameter"),
)

SCOPED_COLUMNS = [
    "area_id", "location_id", "loc_desc", "loc_geom", "provider", "sample_date", "upper_depth",
    "depth_units", "result", "units",
]


def scoped_rows(t: Mapping[str, DataFrame], groupings: Sequence[Grouping] = GROUPINGS) -> DataFrame:
    """View rows of every grouping, labelled with ``grouping`` and ``parameter``.

    CTD and mooring groupings share one sensor join; the bottle view is built once.
    """
    parts = []
    sensor_groupings = [g for g in groupings if g.view in ("ctd_view", "mooring_view")]
    bottle_groupings = [g for g in groupings if g.view == "bottle_view"]
    if sensor_groupings:
        sensor = V.sensor_readings(t)
        is_mooring = F.coalesce(F.col("_loc_type_code") == F.lit(V.MOORING), F.lit(False))
        label = None
        for g in sensor_groupings:
            cond = (is_mooring if g.view == "mooring_view" else ~is_mooring) & (
                F.col(g.column) == F.lit(g.parameter)
            )
            label = F.when(cond, F.lit(g.name)) if label is None else label.when(cond, F.lit(g.name))
        parts.append(sensor.withColumn("grouping", label).where(F.col("grouping").isNotNull()))
    if bottle_groupings:
        bottle = V.bottle_view(t)
        # A row may match several bottle groupings; keep one copy per matching grouping.
        labels = F.array(
            *[F.when(F.col(g.column) == F.lit(g.parameter), F.lit(g.name)) for g in bottle_groupings]
        )
        parts.append(
            bottle.withColumn("grouping", F.explode(F.filter(labels, lambda x: x.isNotNull())))
        )
    params = {g.name: g.parameter for g in groupings}
    param_col = F.create_map(*[F.lit(x) for kv in params.items() for x in kv])[F.col("grouping")]
    out = None
    for p in parts:
        p = p.select("grouping", param_col.alias("parameter"), *SCOPED_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def on_pages(scoped: DataFrame) -> DataFrame:
    """Each scoped row on its region's page and on the Global page (``region`` column)."""
    pages = F.array(F.col("area_id"), F.lit(GLOBAL_PAGE))
    return scoped.withColumn("region", F.explode(pages)).where(F.col("region").isNotNull())


def _grouping_names(groupings: Sequence[Grouping]) -> list[str]:
    return [g.name for g in groupings]


def region_totals(scoped: DataFrame, area: DataFrame, groupings: Sequence[Grouping] = GROUPINGS) -> DataFrame:
    """Row counts per page and grouping, with an explicit 0 where a page has no rows."""
    counts = on_pages(scoped).groupBy("region", "grouping").agg(F.count(F.lit(1)).alias("n"))
    grid = region_catalog(area).select(
        "region", F.explode(F.array(*[F.lit(n) for n in _grouping_names(groupings)])).alias("grouping")
    )
    out = grid.join(counts, on=["region", "grouping"], how="left")
    return out.select("region", "grouping", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_measurements"))


def region_totals_wide(scoped: DataFrame, area: DataFrame, groupings: Sequence[Grouping] = GROUPINGS) -> DataFrame:
    """``region_totals`` for display: a column per grouping, thousands set off by commas."""
    names = _grouping_names(groupings)
    wide = region_totals(scoped, area, groupings).groupBy("region").pivot("grouping", names).agg(F.first("n_measurements"))
    return wide.select("region", *[F.format_number(F.col(n), 0).alias(n.lower()) for n in names])


def provider_year_counts(scoped: DataFrame) -> DataFrame:
    """Rows per page, grouping, provider and sampling year; ordered by year then provider."""
    rows = on_pages(scoped)
    out = rows.groupBy("region", "grouping", "provider", F.year("sample_date").alias("year"), "parameter").agg(
        F.count(F.lit(1)).alias("n_measurements")
    )
    return out.select(
        "region",
        "grouping",
        F.when(F.col("region") != F.lit(GLOBAL_PAGE), F.col("region")).alias("area_id"),
        "provider",
        "parameter",
        "year",
        "n_measurements",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("provider").asc_nulls_last())


def geographic_extent(scoped: DataFrame) -> DataFrame:
    """Sampled locations per page and grouping with position in degrees and row count."""
    lon, lat, _ = spatial.lon_lat(F.col("loc_geom"))
    rows = on_pages(scoped.where(F.col("loc_geom").isNotNull()))
    return rows.groupBy(
        "region", "grouping", "location_id", F.col("loc_desc").alias("description"),
        lon.alias("lon"), lat.alias("lat"),
    ).agg(F.count(F.lit(1)).alias("record_count"))


def extent_centre(extent: DataFrame) -> DataFrame:
    """Plain mean position of the sampled locations per page and grouping."""
    return extent.groupBy("region", "grouping").agg(
        F.avg("lon").alias("center_lon"), F.avg("lat").alias("center_lat")
    )


def monthly_counts(scoped: DataFrame) -> DataFrame:
    """Rows per page, grouping and calendar month (first day); months without rows absent."""
    rows = on_pages(scoped.where(F.col("sample_date").isNotNull()))
    return rows.groupBy(
        "region", "grouping", F.trunc(F.col("sample_date").cast("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_measurements"))


DEPTH_LOW, DEPTH_HIGH, DEPTH_WIDTH = 0.0, 350.0, 5.0  # histogram range and bin width, in depth units


def depth_histogram(scoped: DataFrame) -> DataFrame:
    """Counts by 5-unit bins of upper depth from 0 to 350 per page and grouping.

    Bin b holds 5(b-1) <= depth < 5b; depths are not converted between units, and the
    units seen among the counted rows are listed per page and grouping.
    """
    d = F.col("upper_depth")
    rows = on_pages(
        scoped.where(
            d.isNotNull() & F.col("depth_units").isNotNull() & (d >= DEPTH_LOW) & (d < DEPTH_HIGH)
        )
    ).withColumn("bin", (F.floor((d - F.lit(DEPTH_LOW)) / F.lit(DEPTH_WIDTH)) + 1).cast("int"))
    bins = rows.groupBy("region", "grouping", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("depth_units").alias("_units")
    )
    # Units per page and grouping are the union of the (few) units of its bins.
    units = bins.groupBy("region", "grouping").agg(
        join_sorted(F.array_distinct(F.flatten(F.collect_list("_units"))), ", ").alias("units_seen")
    )
    out = bins.join(units, on=["region", "grouping"], how="inner")
    return out.select(
        "region",
        "grouping",
        "bin",
        (F.lit(DEPTH_LOW) + (F.col("bin") - 1) * F.lit(DEPTH_WIDTH)).alias("bin_low"),
        (F.lit(DEPTH_LOW) + F.col("bin") * F.lit(DEPTH_WIDTH)).alias("bin_high"),
        "n",
        "units_seen",
    )


def monthly_median(scoped: DataFrame) -> DataFrame:
    """Per page, grouping, year and month: rows, exact median to 3 significant digits, units."""
    rows = on_pages(scoped.where(F.col("sample_date").isNotNull())).select(
        "region", "grouping", F.year("sample_date").alias("year"), F.month("sample_date").alias("month"),
        "result", "units",
    )
    keys = ["region", "grouping", "year", "month"]
    per_value = value_counts(rows, keys, "result", units=F.col("units"))
    stats = group_summary(per_value, keys, {"units": ", "})
    med = quantiles_from_counts(per_value, keys, {"_median": 0.5}, sizes=stats)
    out = join_null_safe(stats, med, keys, how="left").withColumnRenamed("_n", "n_measurements")
    return out.select(
        "region",
        "grouping",
        "year",
        "month",
        F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMM").alias("month_abb"),
        "n_measurements",
        signif(F.col("_median"), 3).alias("median"),
        "units",
    )
