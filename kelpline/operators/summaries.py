"""Summaries across the four views, and per-parameter result statistics.

The views are stacked once (lab, species and sensor rows), with the sensor readings joined
a single time and split into CTD and mooring by location type, so the large fact join is
not repeated per data type.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.functions.text import distinct_list
from kelpline.operators import views as V
from kelpline.operators.documents import document_lineage
from kelpline.operators.quantiles import (
    approx_quantiles,
    describe_groups,
    join_null_safe,
    group_summary,
    quantiles_from_counts,
    value_counts,
)

# Data type labels of the stacked views.
BOTTLE = "Bottle"
SPECIES = "Species Abundance/Biovolume/Community"
CTD = "CTD"
MOORING = "Mooring"

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

STACK_COLUMNS = [
    "provider", "data_type", "parameter", "study_id", "sample_id", "sample_date", "coll_scheme",
    "result", "units", "area_id",
]


def stacked_views(t: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of all four views with data type and summary parameter; repeats and region copies kept.

    The parameter is the analyte name for bottle rows, '<parameter> - <species>' for species
    rows (null if either part is null) and the sensor parameter for CTD and mooring rows.
    """
    return reduce(DataFrame.unionByName, _stack(t))


def _stack(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The parts of ``stacked_views``: lab, species and sensor rows."""
    bottle = V.bottle_view(t).select(
        "provider", F.lit(BOTTLE).alias("data_type"), F.col("analyte_name").alias("parameter"),
        *STACK_COLUMNS[3:],
    )
    species = V.species_view(t).select(
        "provider", F.lit(SPECIES).alias("data_type"),
        F.concat(F.col("parameter"), F.lit(" - "), F.col("species")).alias("parameter"),
        *STACK_COLUMNS[3:],
    )
    sensor = V.sensor_readings(t).select(
        "provider",
        F.when(F.coalesce(F.col("_loc_type_code") == F.lit(V.MOORING), F.lit(False)), F.lit(MOORING))
        .otherwise(F.lit(CTD))
        .alias("data_type"),
        "parameter",
        *STACK_COLUMNS[3:],
    )
    return [bottle, species, sensor]


def _year_text(ts: F.Column) -> F.Column:
    return F.lpad(F.year(ts).cast("string"), 4, "0")


def summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per provider, data type and parameter: the years sampled and the row count."""
    return stacked_views(t).groupBy("provider", "data_type", "parameter").agg(
        distinct_list(_year_text(F.col("sample_date"))).alias("years_sampled"),
        F.count(F.lit(1)).alias("n_measurements"),
    ).select("provider", "data_type", "years_sampled", "parameter", "n_measurements")


SUMMARY_EXPANDED_KEYS = ["provider", "data_type", "parameter", "document_title", "document_files"]


def summary_expanded(t: Mapping[str, DataFrame]) -> DataFrame:
    """The summary split by document, with schemes, units, range and exact quartiles.

    Each stacked row is repeated once per distinct document of its sample (or kept once
    with a null document). Rejected and undetected values count at face value; units are
    listed, not converted. Documents are joined before the views are stacked, where the rows
    still lie by sample, and most groups are small, so the rows move once more to their group.
    """
    lineage = document_lineage(t["sampdoc"]).select("study_id", "sample_id", "document_title", "document_files")
    rows = reduce(DataFrame.unionByName, [part.join(lineage, on=["study_id", "sample_id"], how="left") for part in _stack(t)])
    out = describe_groups(
        rows.withColumn("years_sampled", _year_text(F.col("sample_date"))), SUMMARY_EXPANDED_KEYS, "result",
        {"25th_percentile": 0.25, "median": 0.5, "75th_percentile": 0.75},
        {"years_sampled": "; ", "coll_scheme": "; ", "units": "; "},
    ).withColumnsRenamed({"_n": "n_measurements", "_min": "min", "_max": "max"})
    return out.select(
        "provider", "data_type", "document_title", "document_files", "years_sampled", "coll_scheme",
        "parameter", "units", "n_measurements", "min", "max", "25th_percentile", "median",
        "75th_percentile",
    )


def result_stats(sampmeas: DataFrame) -> DataFrame:
    """Count, range and exact quartiles of sensor values per parameter code (all rows)."""
    rows = sampmeas.select("samp_measurement", F.col("meas_value.value").alias("value"))
    per_value = value_counts(rows, ["samp_measurement"], "value")
    stats = group_summary(per_value, ["samp_measurement"])
    q = quantiles_from_counts(per_value, ["samp_measurement"], QUARTILES, sizes=stats)
    return join_null_safe(stats, q, ["samp_measurement"], how="left").select(
        "samp_measurement", F.col("_n").alias("n"), F.col("_min").alias("min"), F.col("_max").alias("max"),
        "p25", "p50", "p75",
    )


def approx_result_quantiles(sampmeas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sensor values per parameter code, from mergeable sketches."""
    rows = sampmeas.select("samp_measurement", F.col("meas_value.value").alias("value"))
    return approx_quantiles(rows, ["samp_measurement"], "value", QUARTILES, accuracy).select(
        "samp_measurement", "n", "p25", "p50", "p75"
    )


def years_sampled_by_study(sample: DataFrame) -> DataFrame:
    """Per study: the distinct years of its dated samples as sorted text, and its sample count."""
    return sample.groupBy("study_id").agg(
        distinct_list(_year_text(F.col("sample_date"))).alias("years_sampled"),
        F.count(F.lit(1)).alias("n_samples"),
    )


def study_list(study: DataFrame) -> DataFrame:
    """Studies with their provider, ordered by provider then study name (nulls last)."""
    return study.select(
        "study_id", F.col("full_name").alias("study_name"), F.col("contact").alias("provider")
    ).orderBy(F.col("provider").asc_nulls_last(), F.col("study_name").asc_nulls_last())


def location_year_counts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Species rows counted by region, location and year (region copies kept)."""
    return (
        V.species_view(t)
        .groupBy("area_id", "location_id", F.year("sample_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_measurements"))
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# queries above return; the tests compare the Spark results with it.
STUDY_LIST_SQL = """
SELECT study_id, full_name AS study_name, contact AS provider
FROM study
ORDER BY provider NULLS LAST, study_name NULLS LAST
"""

YEARS_SAMPLED_BY_STUDY_SQL = """
SELECT study_id,
       string_agg(DISTINCT lpad(CAST(year(sample_date) AS VARCHAR), 4, '0'), '; '
                  ORDER BY lpad(CAST(year(sample_date) AS VARCHAR), 4, '0')) AS years_sampled,
       count(*) AS n_samples
FROM sample
GROUP BY study_id
"""

RESULT_STATS_SQL = """
SELECT samp_measurement,
       count(*) AS n,
       min(v) AS min,
       max(v) AS max,
       quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75
FROM (SELECT samp_measurement, meas_value.value AS v FROM sampmeas)
GROUP BY samp_measurement
"""


def location_inventory(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per location, region and data type: rows, distinct samples and the sampled period.

    Counts come from the stacked views, so a location on a shared region edge is listed once
    per region, as in the views.
    """
    rows = stacked_views_with_place(t)
    return rows.groupBy("location_id", "area_id", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("study_id", "sample_id").alias("n_samples"),
        F.min("sample_date").alias("first_sample"),
        F.max("sample_date").alias("last_sample"),
    )


def stacked_views_with_place(t: Mapping[str, DataFrame]) -> DataFrame:
    """Stacked view rows with their location and region (for per-place inventories)."""
    cols = ["location_id", "area_id", "study_id", "sample_id", "sample_date"]
    bottle = V.bottle_view(t).select(F.lit(BOTTLE).alias("data_type"), *cols)
    species = V.species_view(t).select(F.lit(SPECIES).alias("data_type"), *cols)
    sensor = V.sensor_readings(t).select(
        F.when(F.coalesce(F.col("_loc_type_code") == F.lit(V.MOORING), F.lit(False)), F.lit(MOORING))
        .otherwise(F.lit(CTD))
        .alias("data_type"),
        *cols,
    )
    return bottle.unionByName(species).unionByName(sensor)
