"""Gaps in the sampling record, and metrics of sampled plankton communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampling_gaps(rows: DataFrame) -> DataFrame:
    """Runs of months without a row between two sampled months of a region, type and parameter.

    ``rows`` has ``area_id, data_type, parameter, sample_date``; undated rows don't count, and
    null regions and parameters are groups of their own. Months are made distinct first, so a
    group's window holds at most one row for each month of the record.
    """
    group = ["area_id", "data_type", "parameter"]
    month = F.trunc(F.col("sample_date").cast("date"), "month").alias("month")
    months = rows.where("sample_date is not null").select(*group, month).distinct()
    months = months.withColumn("next", F.lead("month").over(Window.partitionBy(*group).orderBy("month")))
    return months.withColumn("n_months", (F.months_between("next", "month") - 1).cast("int")).where("n_months > 0").select(
        *group, F.add_months("month", 1).alias("gap_start"), F.add_months("next", -1).alias("gap_end"), "n_months"
    )


def community_metrics(spabund: DataFrame) -> DataFrame:
    """Taxa, total abundance, Shannon diversity and evenness per sample, measurement and units.

    Repeated rows count once; rows without a finite abundance above zero are left out.
    """
    sample = ["study_id", "sample_id", "abundance_measurement", "abund_units"]
    present = spabund.distinct().where("abundance > 0 and abundance < double('infinity')")
    taxa = present.groupBy(*sample, "taxon_code").agg(F.sum("abundance").alias("a"))
    out = taxa.groupBy(*sample).agg(
        F.count("*").alias("n_taxa"),
        F.sum("a").alias("total"),
        F.sum(F.col("a") * F.ln("a")).alias("a_ln_a"),
        F.min_by("taxon_code", F.struct(-F.col("a"), "taxon_code")).alias("top_taxon"),
    )
    # -sum(p ln p) with p = a / total
    several = F.col("n_taxa") > 1
    shannon = F.when(several, F.ln("total") - F.col("a_ln_a") / F.col("total")).otherwise(0.0)
    return out.select(*sample, "n_taxa", "total", shannon.alias("shannon"),
                      F.when(several, shannon / F.ln("n_taxa")).alias("evenness"), "top_taxon")
