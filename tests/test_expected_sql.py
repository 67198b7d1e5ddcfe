"""Queries whose result SQL can state: Spark result equals DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from kelpline.operators import casts, documents, harmonize, quality, regions, summaries, views
from kelpline.sources.tables import open_tables

CASES = {
    "study_list": (lambda t: summaries.study_list(t["study"]), summaries.STUDY_LIST_SQL),
    "years_sampled_by_study": (
        lambda t: summaries.years_sampled_by_study(t["sample"]),
        summaries.YEARS_SAMPLED_BY_STUDY_SQL,
    ),
    "result_stats": (lambda t: summaries.result_stats(t["sampmeas"]), summaries.RESULT_STATS_SQL),
    "sample_documents": (lambda t: documents.sample_documents(t["sampdoc"]), documents.SAMPLE_DOCUMENTS_SQL),
    "document_lineage": (lambda t: documents.document_lineage(t["sampdoc"]), documents.DOCUMENT_LINEAGE_SQL),
    "result_files": (lambda t: documents.result_files(t["labresult"], t["sampdoc"]), documents.RESULT_FILES_SQL),
    "location_coordinates": (
        lambda t: regions.location_coordinates(t["location"]),
        regions.LOCATION_COORDINATES_SQL,
    ),
    "unpack_measurement": (lambda t: views.unpack_measurement(t["sampmeas"]), views.UNPACK_MEASUREMENT_SQL),
    "cast_file_provenance": (
        lambda t: casts.cast_file_provenance(t["cast_line"]),
        casts.CAST_FILE_PROVENANCE_SQL,
    ),
    "find_cast_files": (lambda t: casts.find_cast_files(t["cast_line"]), casts.FIND_CAST_FILES_SQL),
    "translation_report": (
        lambda t: harmonize.translation_report(t["code_map"], t["vocab"], "nso"),
        harmonize.TRANSLATION_REPORT_SQL,
    ),
    "to_base_units": (lambda t: harmonize.lab_base_units(t["labresult"], t["vocab"]), harmonize.TO_BASE_UNITS_SQL),
    "parse_lab_qualifiers": (
        lambda t: harmonize.parse_lab_qualifiers(t["labresult"]),
        harmonize.PARSE_LAB_QUALIFIERS_SQL,
    ),
    "find_orphans": (lambda t: quality.find_orphans(t), quality.FIND_ORPHANS_SQL),
    "audit_required_values": (lambda t: quality.audit_required_values(t), quality.AUDIT_REQUIRED_VALUES_SQL),
    "audit_join": (lambda t: quality.audit_join(t), quality.AUDIT_JOIN_SQL),
    "audit_keys": (lambda t: quality.audit_keys(t), quality.AUDIT_KEYS_SQL),
    "late_loaded_readings": (
        lambda t: quality.late_loaded_readings(t["sampmeas"], t["sample"]),
        quality.LATE_LOADED_READINGS_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue("sf001") if folder == "sf001" else request.getfixturevalue("odd_dir")
    build, sql = CASES[name]
    df = build(open_tables(spark, data_dir))
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(data_dir), sql, cols))
