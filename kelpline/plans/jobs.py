"""Runnable jobs: each takes a Spark session and the folder of monitoring tables.

A job opens the tables it needs, composes operators and returns the result DataFrame.
Jobs that store or publish something write under the session's output folder
(``spark.kelpline.output.dir``, else beside ``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.functions import measurement as M
from kelpline.operators import casts as C
from kelpline.operators import coverage as CV
from kelpline.operators import documents as D
from kelpline.operators import harmonize as H
from kelpline.operators import merge as MG
from kelpline.operators import profiles as PF
from kelpline.operators import providers as PR
from kelpline.operators import quality as Q
from kelpline.operators import regions as R
from kelpline.operators import reports as RP
from kelpline.operators import summaries as S
from kelpline.operators import trends as TR
from kelpline.operators import views as V
from kelpline.plans import publish as P
from kelpline.plans import storage, stored_readings
from kelpline.session import checkpoint_dir, output_dir
from kelpline.sources import published as PB
from kelpline.sources.tables import open_tables, table_path
from kelpline.sources.workbooks import workbook_lines
from kelpline.streaming.cast_stream import run_cast_stream
from kelpline.streaming.monthly_readings import run_monthly_readings

# --- observation views, stored whole -------------------------------------------------


def ctd_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(V.ctd_view(open_tables(spark, data_dir)), "ctd_view")


def mooring_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(V.mooring_view(open_tables(spark, data_dir)), "mooring_view")


def bottle_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(V.bottle_view(open_tables(spark, data_dir)), "bottle_view")


def species_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(V.species_view(open_tables(spark, data_dir)), "species_view")


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return R.assign_regions(t["location"], t["area"])


def location_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_coordinates(open_tables(spark, data_dir)["location"])


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sample_documents(open_tables(spark, data_dir)["sampdoc"])


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.document_lineage(open_tables(spark, data_dir)["sampdoc"])


def result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return D.result_files(t["labresult"], t["sampdoc"])


def unpack_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.unpack_measurement(open_tables(spark, data_dir)["sampmeas"])


# --- summaries and statistics --------------------------------------------------------


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(S.summary(open_tables(spark, data_dir)), "summary")


def summary_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(S.summary_expanded(open_tables(spark, data_dir)), "summary_expanded")


def result_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.result_stats(open_tables(spark, data_dir)["sampmeas"])


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_result_quantiles(open_tables(spark, data_dir)["sampmeas"])


def years_sampled_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.years_sampled_by_study(open_tables(spark, data_dir)["sample"])


def study_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.study_list(open_tables(spark, data_dir)["study"])


def location_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.location_inventory(open_tables(spark, data_dir))


def location_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.location_year_counts(open_tables(spark, data_dir))


# --- regional inventory reports ------------------------------------------------------


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_catalog(open_tables(spark, data_dir)["area"])


def locations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return R.locations_by_region(t["location"], t["area"])


def regions_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regions_geojson(open_tables(spark, data_dir)["area"])


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return RP.region_totals(RP.scoped_rows(t), t["area"])


def region_totals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return RP.region_totals_wide(RP.scoped_rows(t), t["area"])


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.sampling_gaps(S.stacked_views(open_tables(spark, data_dir)))


def parameter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.parameter_trends(S.stacked_views(open_tables(spark, data_dir)).where(F.col("data_type") != S.SPECIES))


def community_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.community_metrics(open_tables(spark, data_dir)["spabund"])


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the decoded profile files with their profile, station and attributes."""
    files = open_tables(spark, data_dir)["profile_file"]
    profiles = files.select("filename", F.posexplode("profiles").alias("profile_index", "p"))
    stations = files.select("filename", F.posexplode("stations").alias("station_number", "s"))
    return PF.flatten_profiles(
        files.select("filename", F.inline("observations")),
        profiles.select("filename", "profile_index", "p.*"),
        stations.select("filename", "station_number", "s.*"),
        files.select("filename", F.inline("attributes")),
    )


def provider_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.provider_year_counts(RP.scoped_rows(open_tables(spark, data_dir)))


def geographic_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.geographic_extent(RP.scoped_rows(open_tables(spark, data_dir)))


def extent_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.extent_centre(RP.geographic_extent(RP.scoped_rows(open_tables(spark, data_dir))))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_counts(RP.scoped_rows(open_tables(spark, data_dir)))


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.depth_histogram(RP.scoped_rows(open_tables(spark, data_dir)))


def monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_median(RP.scoped_rows(open_tables(spark, data_dir)))


def region_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every report page at once and store each report as a table.

    The scoped rows are written once and all six reports read that table, so the view
    joins run a single time. Returns one row per page and grouping with the size of each
    of its reports.
    """
    t = open_tables(spark, data_dir)
    scoped = storage.materialize(RP.scoped_rows(t), "inventory_scoped_rows")
    extent = storage.materialize(RP.geographic_extent(scoped), "inventory_geographic_extent")
    reports = {
        "totals": storage.materialize(RP.region_totals(scoped, t["area"]), "inventory_region_totals"),
        "provider_years": storage.materialize(RP.provider_year_counts(scoped), "inventory_provider_year_counts"),
        "locations": extent,
        "centres": storage.materialize(RP.extent_centre(extent), "inventory_extent_centre"),
        "months": storage.materialize(RP.monthly_counts(scoped), "inventory_monthly_counts"),
        "depth_bins": storage.materialize(RP.depth_histogram(scoped), "inventory_depth_histogram"),
        "month_medians": storage.materialize(RP.monthly_median(scoped), "inventory_monthly_median"),
    }
    out = reports["totals"]
    for name in ("provider_years", "locations", "months", "depth_bins", "month_medians"):
        sizes = reports[name].groupBy("region", "grouping").agg(F.count(F.lit(1)).alias(f"n_{name}"))
        out = out.join(sizes, ["region", "grouping"], "left").withColumn(
            f"n_{name}", F.coalesce(F.col(f"n_{name}"), F.lit(0))
        )
    centres = reports["centres"]
    return out.join(centres, ["region", "grouping"], "left")


# --- cast file ingest ----------------------------------------------------------------


def _cast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["cast_line"]


def find_cast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.find_cast_files(_cast_lines(spark, data_dir))


def cast_file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_file_provenance(_cast_lines(spark, data_dir))


def normalize_cast_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_cast_headers(_cast_lines(spark, data_dir))


def clean_cast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_cast_lines(_cast_lines(spark, data_dir))


def audit_cast_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.audit_cast_layouts(_cast_lines(spark, data_dir))


def stage_cast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all cast files into the long staged table, replaced whole; the layout audit is
    stored beside it so misplaced columns are reported with every run."""
    lines = _cast_lines(spark, data_dir)
    storage.materialize(C.audit_cast_layouts(lines), "cast_layout_audit")
    return storage.materialize(C.stage_cast_files(lines), "staged_casts")


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_missing_values(C.stage_cast_files(_cast_lines(spark, data_dir)))


def exclude_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = C.stage_cast_files(_cast_lines(spark, data_dir))
    return C.exclude_parameters(staged).select("source_path", "row_no", "col_pos", "col_name", "result_value")


def cast_times_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_times_standard(_cast_lines(spark, data_dir))


def cast_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_sample_keys(_cast_lines(spark, data_dir))


def cast_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_location_keys(_cast_lines(spark, data_dir))


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.station_positions(_cast_lines(spark, data_dir))


def translate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return H.translate_codes(C.stage_cast_files(t["cast_line"]), t["code_map"], source="nso")


def stream_cast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cast_stream(spark, table_path(data_dir, "cast_line"))


def stream_monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return run_monthly_readings(spark, table_path(data_dir, "sampmeas"), t["sample"])


def apply_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged cast values kept by the provider's column dictionary, with missing units filled in."""
    t = open_tables(spark, data_dir)
    staged = C.stage_cast_files(t["cast_line"])
    listed = t["provider_rule"].where("rule = 'column' and source = 'nso'")
    dictionary = listed.select(F.col("name").alias("col_name"), "category", "load", "units")
    return H.apply_column_dictionary(staged, dictionary)


# --- loading providers' readings -----------------------------------------------------


def correct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers' readings with the logged fixes of cruise and station names."""
    t = open_tables(spark, data_dir)
    return PR.correct_identifiers(t["provider_reading"], t["provider_rule"])


def classify_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers' readings labelled field, lab or species by the providers' lists."""
    t = open_tables(spark, data_dir)
    return PR.classify(t["provider_reading"], t["provider_rule"]).select("reading_id", "source", "file_kind", "col_name", "category")


def provider_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural sample ids of providers' readings, from the corrected names."""
    t = open_tables(spark, data_dir)
    rows = PR.classify(PR.correct_identifiers(t["provider_reading"], t["provider_rule"]), t["provider_rule"])
    return PR.with_sample_ids(rows, t["provider_rule"]).select("reading_id", "source", "file_kind", "sample_id")


def combine_qc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quality flags of providers' readings as one text."""
    rows = open_tables(spark, data_dir)["provider_reading"].select("reading_id", "qc", "qf", "qa")
    return H.combine_qc_flags(rows, "qc", "qf", "qa")


def reject_uncalibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers' readings as measurements, rejected where they failed calibration."""
    rows = PR.with_results(open_tables(spark, data_dir)["provider_reading"])
    rows = rows.withColumn("meas_value", M.parse_qualifiers(F.col("result"), F.lit("")))
    return H.reject_uncalibrated(rows, F.col("passed")).select("reading_id", "passed", "meas_value")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the first sheets of all spreadsheet cast files."""
    return workbook_lines(open_tables(spark, data_dir)["cast_workbook"])


def _load(prepared: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """Store readings with a ``reason`` apart and all others by category, each table only if it changes."""
    checkpoint_dir(prepared.sparkSession)
    prepared = prepared.checkpoint()
    storage.materialize_changes(prepared.where("reason is not null").select(*keep, "reason"), f"unloaded_{name}")
    loaded = prepared.where("reason is null").select(*PR.KEY, *PR.VALUES).distinct()
    tables = [storage.materialize_changes(loaded.where(F.col("category") == c), f"loaded_{name}_{c}") for c in ("field", "lab", "species")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def load_provider_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, clean, classify, translate, key and flag providers' readings, and store them.

    Field, lab and species readings go into tables of their own. Those that can't be loaded are kept
    in ``unloaded_provider_readings`` with the reason. Loading the same readings again changes nothing.
    """
    t = open_tables(spark, data_dir)
    prepared = PR.prepared_readings(t["provider_reading"], t["provider_rule"], t["code_map"])
    return _load(prepared, "provider_readings", ["reading_id", *PR.KEY])


def load_cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cast lines to loaded readings: stage, drop missing values and housekeeping channels,
    classify and translate by the column dictionary, key and store.

    Field, lab and species readings go into tables of their own, those that can't be loaded into
    ``unloaded_cast_readings`` with the reason. A file saved twice gives each reading once.
    """
    t = open_tables(spark, data_dir)
    lines = t["cast_line"]
    heads = C.header_table(lines)
    kept = C.with_sample_keys(C.with_times(C.clean_lines(lines, heads)))
    staged = C.stage_lines(kept, C.normalize_cast_headers(lines, heads), also=["sample_id"])
    staged = C.exclude_parameters(C.drop_missing_values(staged)).withColumn("source", F.lit("nso"))
    listed = PR.with_dictionary(staged, t["provider_rule"]).withColumn("category", F.col("listed_category"))
    readings = PR.with_results(PR.with_codes(listed, t["code_map"]))
    readings = readings.withColumn("validator_flags", F.col("ctd_status")).withColumn("rejected", F.lit(False))
    return _load(PR.with_reasons(readings), "cast_readings", ["source_path", "row_no", "col_pos", *PR.KEY])


def translation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return H.translation_report(t["code_map"], t["vocab"], source="nso")


def to_base_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return H.lab_base_units(t["labresult"], t["vocab"])


def parse_lab_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.parse_lab_qualifiers(open_tables(spark, data_dir)["labresult"])


UPSERT_CUTOFF = "2020-01-01 00:00:00"


def upsert_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings loaded before the cutoff, then merge later ones into their buckets."""
    readings = open_tables(spark, data_dir)["sampmeas"]
    target, staged = MG.split_at(readings, UPSERT_CUTOFF)
    stored_readings.store(target, "sensor_readings")
    stored_readings.upsert(staged, "sensor_readings")
    return stored_readings.read(spark, "sensor_readings")


# --- load checks ---------------------------------------------------------------------


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.find_orphans(open_tables(spark, data_dir))


def audit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_join(open_tables(spark, data_dir))


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_keys(open_tables(spark, data_dir))


def late_loaded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return Q.late_loaded_readings(t["sampmeas"], t["sample"])


def audit_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_required_values(open_tables(spark, data_dir))


# --- publishing ----------------------------------------------------------------------


def _publish_root(spark: SparkSession) -> str:
    return f"{output_dir(spark)}/published"


def publish_ctd(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish(open_tables(spark, data_dir), "ctd", _publish_root(spark))


def refresh_published_ctd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CTD readings loaded before the cutoff, then bring the dataset up to date with later ones.

    Returns the partitions that gained rows. Those without new rows keep their files.
    """
    t = open_tables(spark, data_dir)
    stored, loaded = MG.split_at(t["sampmeas"], UPSERT_CUTOFF)
    P.publish(t.with_table("sampmeas", stored), "ctd", _publish_root(spark))
    return P.refresh(t, "ctd", _publish_root(spark), loaded, f"from_{UPSERT_CUTOFF[:10]}")


def publish_mooring(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish(open_tables(spark, data_dir), "mooring", _publish_root(spark))


def publish_bottle(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish(open_tables(spark, data_dir), "bottle", _publish_root(spark))


def publish_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish(open_tables(spark, data_dir), "species", _publish_root(spark))


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish(open_tables(spark, data_dir), "summary", _publish_root(spark))


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five datasets; returns one row per dataset with its row count."""
    out = P.publish_all(open_tables(spark, data_dir), _publish_root(spark))
    rows = None
    for name, df in out.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def read_published_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CTD, then read the years 2010 to 2020 of every provider back by partition."""
    published = publish_ctd(spark, data_dir)
    # Provider keys are few (one per provider), so listing them on the driver is bounded.
    keys = [r["provider_key"] for r in published.select("provider_key").distinct().collect()]
    return P.read_published_subset(spark, _publish_root(spark), [k for k in keys if k], 2010, 2020)


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_ctd(spark, data_dir)
    return PB.describe_dataset(spark, P.DATASETS["ctd"].name, _publish_root(spark))


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short summary written as CSV with a header and read back as text."""
    df = S.summary(open_tables(spark, data_dir))
    storage.write_version(df, "summary_csv", fmt="csv")
    entry = storage.latest_version(spark, "summary_csv")
    return (
        spark.read.options(**storage.CSV_READ_OPTIONS)
        .schema("provider string, data_type string, years_sampled string, parameter string, n_measurements string")
        .csv(entry["path"])
    )


def preview_ctd(spark: SparkSession, data_dir: str) -> DataFrame:
    view = V.ctd_view(open_tables(spark, data_dir))
    return P.preview(view, P.CTD_ORDER, 5).select(
        "location_id", "sample_date", "study_id", "sample_id", "parameter", "meas_method", "replicate",
        "result", "units",
    )
