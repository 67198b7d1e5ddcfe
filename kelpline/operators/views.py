"""The four observation views: CTD, mooring, bottle (lab) and species.

Each view is one row per fact row (repeats kept) per Region its station lies in, with the
place, study, sample, documents and decoded vocabulary codes attached.

Plan shape, chosen for scale:

* Everything that depends only on the sample (place, region, study, documents, place
  vocabularies) is built once as the *sample context*, keyed by (study_id, sample_id).
  Region assignment runs on locations, never on facts.
* Fact rows are filtered (reportable) and decoded against the small vocabularies first,
  so unknown codes are dropped before the one large shuffle join with the context.
* Vocabulary lookups are plain joins; the planner broadcasts them because the vocabulary
  table is small, and adaptive execution re-plans or splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.functions import measurement as M
from kelpline.functions.spatial import ewkt_point
from kelpline.operators.documents import resolve_file_names, sample_documents
from kelpline.operators.regions import locate

SAMPLE_KEY = ["study_id", "sample_id"]
MOORING = "Mooring"  # location type code of moored instruments (exact, case-sensitive)
GUARD_UNIT = "m"  # the views need the metre row of the unit vocabulary

PLACE_COLUMNS = [
    "area_id", "location_id", "loc_desc", "loc_type", "loc_geom", "x_coord", "y_coord", "srid",
    "coord_sys", "loc_method", "provider", "study_id", "study_name",
]

CTD_COLUMNS = PLACE_COLUMNS + [
    "study_loc_id", "sample_doc", "sample_date", "coll_scheme", "sample_material", "sample_id",
    "sample_desc", "upper_depth", "lower_depth", "depth_units", "comments", "parameter",
    "meas_method", "replicate", "result", "units", "detected", "qualifiers", "validator_flags",
    "qa_level", "data_quality",
]

BOTTLE_COLUMNS = PLACE_COLUMNS + [
    "sample_doc", "sample_date", "coll_scheme", "sample_material", "sample_id", "sample_desc",
    "original_sample_id", "upper_depth", "lower_depth", "depth_units", "split_type", "sample_no",
    "lab", "lab_pkg", "material", "material_analyzed", "labsample", "lab_rep", "method_code",
    "method_desc", "chem_class", "cas_rn", "analyte", "analyte_name", "result", "qualifiers",
    "lab_flags", "validator_flags", "detected", "detection_limit", "quantification_limit",
    "reporting_limit", "units", "meas_basis", "fraction", "dilution_factor", "data_quality",
    "qa_level", "date_analyzed", "date_extracted", "doc_file", "comments",
]

SPECIES_COLUMNS = PLACE_COLUMNS + [
    "study_loc_id", "sample_doc", "sample_date", "coll_scheme", "sample_material", "sample_id",
    "sample_desc", "upper_depth", "lower_depth", "depth_units", "taxon_code", "species",
    "common_name", "sex", "life_stage", "parameter", "replicate", "result", "units", "qualifiers",
    "comments",
]


def lookup(vocab: DataFrame, name: str, key: str, **fields: str) -> DataFrame:
    """Entries of vocabulary ``name`` as (key, field...) with ``code`` renamed to ``key``.

    ``fields`` maps output names to vocabulary columns, e.g. ``loc_type="description"``.
    """
    return vocab.where(F.col("vocab") == F.lit(name)).select(
        F.col("code").alias(key), *[F.col(src).alias(dst) for dst, src in fields.items()]
    )


def decode(df: DataFrame, vocab: DataFrame, name: str, key: str, required: bool, **fields: str) -> DataFrame:
    """Attach vocabulary fields for the code in ``key``.

    Required lookups drop rows whose code is unknown or null; optional ones give null.
    """
    return df.join(lookup(vocab, name, key, **fields), on=key, how="inner" if required else "left")


def has_unit(vocab: DataFrame, code: str = GUARD_UNIT) -> bool:
    """Whether the unit vocabulary holds ``code`` (one small action on a fixed table)."""
    return bool(vocab.where((F.col("vocab") == "unit") & (F.col("code") == code)).limit(1).count())


def _shared(t: Mapping[str, DataFrame], name: str, build):
    shared = getattr(t, "shared", None)
    return shared(name, build) if shared is not None else build()


def sample_context(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sample-level columns of every view: place, region, study, sample and documents.

    One row per sample with a study location, per Region of its station. Also carries the
    raw location type code as ``_loc_type_code`` for the CTD and mooring split. Built once
    per table set and shared by the views.
    """
    return _shared(t, "sample_context", lambda: _build_context(t))


def _build_context(t: Mapping[str, DataFrame]) -> DataFrame:
    vocab = t["vocab"]
    located = locate(
        t["location"].select("location_id", "description", "loc_type", "loc_geom", "coord_sys"),
        t["area"],
    ).select(
        "location_id",
        "area_id",
        F.col("description").alias("loc_desc"),
        F.col("loc_type").alias("_loc_type_code"),
        "loc_geom",
        F.col("loc_geom.x").alias("x_coord"),
        F.col("loc_geom.y").alias("y_coord"),
        F.col("loc_geom.srid").alias("srid"),
        "coord_sys",
    )
    located = decode(located, vocab, "loctype", "_loc_type_code", False, loc_type="description")
    study = t["study"].select(
        "study_id", F.col("contact").alias("provider"), F.col("full_name").alias("study_name")
    )
    sample = t["sample"].where(F.col("study_loc_id").isNotNull()).select(
        "study_id", "sample_id", "study_loc_id", "location_id", F.col("loc_method").alias("_loc_method"),
        "sample_date", F.col("coll_scheme").alias("_coll_scheme"), "sample_material",
        F.col("description").alias("sample_desc"), F.col("original_id").alias("original_sample_id"),
        "upper_depth", "lower_depth", "depth_units",
    )
    ctx = sample.join(located, on="location_id", how="inner").join(study, on="study_id", how="inner")
    ctx = decode(ctx, vocab, "locmethod", "_loc_method", False, loc_method="description")
    ctx = decode(ctx, vocab, "collscheme", "_coll_scheme", False, coll_scheme="description")
    docs = sample_documents(t["sampdoc"]).select(*SAMPLE_KEY, "sample_doc")
    ctx = ctx.join(docs, on=SAMPLE_KEY, how="left")
    return ctx.drop("_loc_method", "_coll_scheme")


def _guard(df: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    ok = _shared(t, "has_metre_unit", lambda: has_unit(t["vocab"]))
    return df if ok else df.where(F.lit(False))


def sensor_readings(t: Mapping[str, DataFrame]) -> DataFrame:
    """Reportable field sensor readings joined to their sample context (CTD and mooring together)."""
    vocab = t["vocab"]
    facts = t["sampmeas"].where(F.col("reportable") == F.lit(True)).select(
        *SAMPLE_KEY, "samp_measurement", "field_meas_method", "replicate", "meas_value", "units",
        "validator_flags", "qa_level", "data_quality", "comments",
    )
    facts = decode(facts, vocab, "sampmeascode", "samp_measurement", True, parameter="description")
    facts = decode(facts, vocab, "fieldmeasmethod", "field_meas_method", True, meas_method="description")
    facts = facts.select(
        *SAMPLE_KEY, "comments", "parameter", "meas_method", "replicate",
        M.result(F.col("meas_value")).alias("result"), "units",
        M.detected(F.col("meas_value")).alias("detected"),
        M.qualifiers(F.col("meas_value")).alias("qualifiers"),
        "validator_flags", "qa_level", "data_quality",
    )
    joined = facts.join(sample_context(t), on=SAMPLE_KEY, how="inner")
    return _guard(joined, t)


def _is_mooring() -> F.Column:
    return F.coalesce(F.col("_loc_type_code") == F.lit(MOORING), F.lit(False))


def ctd_view(t: Mapping[str, DataFrame]) -> DataFrame:
    """Reportable sensor readings at locations not typed 'Mooring' (null type included)."""
    return sensor_readings(t).where(~_is_mooring()).select(*CTD_COLUMNS)


def mooring_view(t: Mapping[str, DataFrame]) -> DataFrame:
    """Reportable sensor readings at locations typed exactly 'Mooring'."""
    return sensor_readings(t).where(_is_mooring()).select(*CTD_COLUMNS)


def bottle_view(t: Mapping[str, DataFrame]) -> DataFrame:
    """Reportable lab results with sample, place, region, study, lab, analyte, method and files."""
    vocab = t["vocab"]
    facts = t["labresult"].where(F.col("reportable") == F.lit(True))
    facts = decode(facts, vocab, "lab", "lab", True, _lab_name="description")
    facts = decode(
        facts, vocab, "analyte", "analyte", True,
        analyte_name="description", chem_class="chem_class", cas_rn="cas_rn",
    )
    facts = decode(facts, vocab, "analmethod", "method_code", True, method_desc="description")
    facts = decode(facts, vocab, "sampmaterial", "material_analyzed", True, material="description")
    facts = decode(facts, vocab, "qalevel", "qa_level", False, _qa_desc="description")
    facts = resolve_file_names(facts, t["sampdoc"], out_col="_doc_original")
    facts = facts.select(
        "lab", "labsample", "_lab_name", "lab_pkg", "material", "material_analyzed", "lab_rep",
        "method_code", "method_desc", "chem_class", "cas_rn", "analyte", "analyte_name",
        M.result(F.col("meas_value")).alias("result"),
        M.qualifiers(F.col("meas_value")).alias("qualifiers"),
        "lab_flags", "validator_flags",
        M.detected(F.col("meas_value")).alias("detected"),
        "detection_limit", "quantification_limit", "reporting_limit", "units", "meas_basis",
        "fraction", "dilution_factor", "data_quality", F.col("_qa_desc").alias("qa_level"),
        "date_analyzed", "date_extracted", F.col("_doc_original").alias("doc_file"), "comments",
    )
    labsample = t["labsample"].select("lab", "labsample", *SAMPLE_KEY, "sample_no", "split_type")
    facts = facts.join(labsample, on=["lab", "labsample"], how="inner")
    joined = facts.join(sample_context(t), on=SAMPLE_KEY, how="inner")
    joined = joined.withColumn("lab", F.col("_lab_name"))
    return _guard(joined, t).select(*BOTTLE_COLUMNS)


def species_view(t: Mapping[str, DataFrame]) -> DataFrame:
    """Species abundance, biovolume and community rows with taxon, sex and life stage."""
    vocab = t["vocab"]
    facts = t["spabund"]
    facts = decode(facts, vocab, "taxon", "taxon_code", True, species="description", common_name="common_name")
    facts = decode(facts, vocab, "abundmeas", "abundance_measurement", True, parameter="description")
    facts = decode(facts, vocab, "sex", "sex", True, _sex="description")
    facts = decode(facts, vocab, "lifestage", "life_stage", True, _life="description")
    facts = facts.select(
        *SAMPLE_KEY, "taxon_code", "species", "common_name", F.col("_sex").alias("sex"),
        F.col("_life").alias("life_stage"), "parameter", "replicate",
        F.col("abundance").alias("result"), F.col("abund_units").alias("units"),
        F.col("abundance_flag").alias("qualifiers"), "comments",
    )
    joined = facts.join(sample_context(t), on=SAMPLE_KEY, how="inner")
    return _guard(joined, t).select(*SPECIES_COLUMNS)


def with_ewkt_geometry(view: DataFrame) -> DataFrame:
    """Replace the point struct by its extended WKT text (the bottle dataset's form)."""
    return view.withColumn("loc_geom", ewkt_point(F.col("loc_geom")))


def unpack_measurement(sampmeas: DataFrame) -> DataFrame:
    """Each reading's result, detected text and qualifier letters, repeats kept."""
    m = F.col("meas_value")
    return sampmeas.select(
        "study_id", "sample_id", "samp_measurement", "replicate",
        M.result(m).alias("result"), M.detected(m).alias("detected"), M.qualifiers(m).alias("qualifiers"),
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what
# ``unpack_measurement`` returns; the tests compare the Spark result with it.
UNPACK_MEASUREMENT_SQL = """
SELECT study_id, sample_id, samp_measurement, replicate,
       meas_value.value AS result,
       CASE WHEN meas_value.undetected THEN 'False' ELSE 'True' END AS detected,
       CASE WHEN meas_value.undetected = false AND meas_value.estimated = false
                 AND meas_value.rejected = false AND meas_value.greater_than = false THEN NULL
            ELSE concat(CASE WHEN meas_value.undetected THEN 'U' ELSE '' END,
                        CASE WHEN meas_value.estimated THEN 'J' ELSE '' END,
                        CASE WHEN meas_value.rejected THEN 'R' ELSE '' END,
                        CASE WHEN meas_value.greater_than THEN '>' ELSE '' END) END AS qualifiers
FROM sampmeas
"""


# Canonical row order of each view and summary (ascending, nulls last).
CANONICAL_ORDER = {
    "bottle": (
        "location_id", "sample_date", "sample_material", "upper_depth", "lower_depth", "sample_id",
        "sample_no", "lab", "labsample", "method_code", "chem_class", "analyte", "meas_basis", "fraction",
    ),
    "ctd": ("location_id", "sample_date", "study_id", "sample_id", "parameter", "meas_method", "replicate"),
    "mooring": ("location_id", "sample_date", "study_id", "sample_id", "parameter", "meas_method", "replicate"),
    "species": ("location_id", "sample_date", "study_id", "sample_id", "parameter", "replicate"),
    "summary": ("provider", "data_type", "parameter"),
    "summary_expanded": ("provider", "data_type", "document_title", "parameter"),
}


def canonical_order(dataset: str, columns: list[str] | None = None) -> list[F.Column]:
    """Sort expressions of a dataset's canonical order, restricted to ``columns`` if given."""
    keys = [k for k in CANONICAL_ORDER[dataset] if columns is None or k in columns]
    return [F.col(k).asc_nulls_last() for k in keys]


def in_canonical_order(df: DataFrame, dataset: str) -> DataFrame:
    """``df`` globally sorted in the dataset's canonical order (a range shuffle)."""
    return df.orderBy(*canonical_order(dataset, df.columns))
