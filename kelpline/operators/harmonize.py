"""Harmonizing provider data: code translations, units, flags, keys and load rules.

Provider differences are rule tables (DataFrames), not code paths: translations come from
``code_map``, unit conversions from the unit vocabulary, and corrections or dictionaries
from small tables the data team maintains. All lookups are joins that the planner
broadcasts while the rule tables are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpline.functions import measurement as M
from kelpline.functions.text import combine_flags

REPORT_COLUMNS = [
    "source", "vocab", "source_code", "code", "description", "chem_class", "cas_rn", "common_name",
    "dimension", "addend1", "factor", "addend2",
]


def translation_report(code_map: DataFrame, vocab: DataFrame, source: str) -> DataFrame:
    """One provider's translations with the vocabulary entry each points to.

    Translations whose target is missing from the vocabulary are left out; repeated
    translation rows stay repeated. Ordered by vocabulary, source code and code.
    """
    rows = code_map.where(F.col("source") == F.lit(source)).select("source", "vocab", "source_code", "code")
    entries = vocab.drop("rev_time", "rev_user")
    return (
        rows.join(entries, on=["vocab", "code"], how="inner")
        .select(*REPORT_COLUMNS)
        .orderBy("vocab", "source_code", "code")
    )


def _translations(code_map: DataFrame, source: str, vocab_name: str) -> DataFrame:
    """Per source code of one vocabulary: its single target, or null with a conflict flag."""
    rows = code_map.where((F.col("source") == F.lit(source)) & (F.col("vocab") == F.lit(vocab_name)))
    per_code = rows.select("source_code", "code").distinct().groupBy("source_code").agg(
        F.count(F.lit(1)).alias("_n"), F.max("code").alias("_code")
    )
    return per_code.select(
        "source_code",
        F.when(F.col("_n") == 1, F.col("_code")).alias("target"),
        (F.col("_n") > 1).alias("conflict"),
    )


def translate_codes(
    staged: DataFrame, code_map: DataFrame, source: str = "nso"
) -> DataFrame:
    """Replace a provider's parameter names and units by vocabulary codes.

    Exact matching; no match gives null; a source code with several different targets
    gives null and ``conflict`` true.
    """
    params = _translations(code_map, source, "sampmeascode").select(
        F.col("source_code").alias("col_name"), F.col("target").alias("parameter_code"), F.col("conflict").alias("_pc")
    )
    units = _translations(code_map, source, "unit").select(
        F.col("source_code").alias("units"), F.col("target").alias("unit_code"), F.col("conflict").alias("_uc")
    )
    out = staged.join(params, on="col_name", how="left").join(units, on="units", how="left")
    return out.select(
        "source_path",
        "row_no",
        "col_pos",
        "parameter_code",
        "unit_code",
        (F.coalesce(F.col("_pc"), F.lit(False)) | F.coalesce(F.col("_uc"), F.lit(False))).alias("conflict"),
    )


def base_units(vocab: DataFrame) -> DataFrame:
    """Unit vocabulary rows with the single base unit of their dimension (null if 0 or 2+)."""
    units = vocab.where(F.col("vocab") == "unit").select("code", "dimension", "addend1", "factor", "addend2")
    is_base = (F.col("factor") == 1) & (F.col("addend1") == 0) & (F.col("addend2") == 0)
    bases = units.where(is_base).groupBy("dimension").agg(
        F.count(F.lit(1)).alias("_n"), F.max("code").alias("_base")
    ).select("dimension", F.when(F.col("_n") == 1, F.col("_base")).alias("base_unit"))
    return units.join(bases, on="dimension", how="left")


def to_base_units(df: DataFrame, vocab: DataFrame, value: Column, units_col: str = "units") -> DataFrame:
    """Add ``base_value`` = (value + addend1) * factor + addend2 and ``base_unit``.

    Units match the unit vocabulary exactly. Unknown units, null values or a dimension
    without exactly one base unit give nulls.
    """
    conv = base_units(vocab).select(
        F.col("code").alias("_unit"), "addend1", "factor", "addend2", "base_unit"
    )
    out = df.withColumn("_value", value).join(conv, on=F.col(units_col) == F.col("_unit"), how="left")
    ok = F.col("base_unit").isNotNull() & F.col("_value").isNotNull()
    base = (F.col("_value") + F.col("addend1")) * F.col("factor") + F.col("addend2")
    return out.withColumn("base_value", F.when(ok, base)).withColumn(
        "base_unit", F.when(ok, F.col("base_unit"))
    ).drop("_unit", "addend1", "factor", "addend2")


def lab_base_units(labresult: DataFrame, vocab: DataFrame) -> DataFrame:
    out = to_base_units(labresult, vocab, F.col("meas_value.value"))
    return out.select("lab", "labsample", "analyte", F.col("_value").alias("value"), "units", "base_value", "base_unit")


def parse_lab_qualifiers(labresult: DataFrame) -> DataFrame:
    """Rebuild each lab result's flags from its raw qualifier text."""
    return labresult.select(
        "lab", "labsample", "analyte", "lab_flags",
        M.parse_qualifiers(F.col("meas_value.value"), F.col("lab_flags")).alias("meas_value"),
    )


def reject_uncalibrated(df: DataFrame, passed: Column) -> DataFrame:
    """Keep every reading; where calibration failed (``passed`` false), flag it rejected."""
    return df.withColumn("meas_value", M.with_rejected(F.col("meas_value"), passed == F.lit(False)))


def combine_qc_flags(df: DataFrame, qc: str, qf: str, qa: str, out: str = "flags") -> DataFrame:
    """Add one '<QC>_<QF>_<QA>' flag text, '#' standing for a missing flag."""
    return df.withColumn(out, combine_flags(F.col(qc), F.col(qf), F.col(qa)))


def apply_column_dictionary(staged: DataFrame, dictionary: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Attach category, load flag and missing units by column name; keep loadable rows.

    ``dictionary`` has ``col_name, category, load, units``. Staged units win; the
    dictionary fills them only where missing. Unlisted columns are dropped unless
    ``keep_unlisted``, so that an unexpected column is never loaded silently.
    """
    d = dictionary.select(
        F.col("col_name").alias("_name"), "category", F.col("load").alias("_load"), F.col("units").alias("_units")
    )
    out = staged.join(d, on=F.col("col_name") == F.col("_name"), how="left")
    out = out.withColumn("units", F.coalesce(F.col("units"), F.col("_units")))
    listed = F.col("_name").isNotNull()
    keep = F.coalesce(F.col("_load"), F.lit(False)) | (~listed & F.lit(keep_unlisted))
    return out.where(keep).withColumn("load", F.coalesce(F.col("_load"), F.lit(keep_unlisted))).drop(
        "_name", "_load", "_units"
    )


def location_key(name: Column, prefix: str | None = None, upper: bool = False, from_file: bool = False) -> Column:
    """A provider's location key.

    ``from_file`` takes the part of a file name before the first '_' (a station name that
    leads the file name); otherwise the name is used, optionally upper-cased, and joined to
    ``prefix`` with '_'. Examples: 'PIER7_spring to autumn.csv' from a file gives
    'PIER7'; 'gull2' with prefix 'HeronCove' and upper case gives 'HeronCove_GULL2'.
    """
    key = F.substring_index(name, "_", 1) if from_file else name
    if upper:
        key = F.upper(key)
    return F.concat(F.lit(prefix + "_"), key) if prefix else key


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# queries above return for provider 'nso'; the tests compare the Spark results with it.
TRANSLATION_REPORT_SQL = """
SELECT c.source, c.vocab, c.source_code, c.code, v.description, v.chem_class, v.cas_rn,
       v.common_name, v.dimension, v.addend1, v.factor, v.addend2
FROM code_map c
JOIN vocab v ON v.vocab = c.vocab AND v.code = c.code
WHERE c.source = 'nso'
ORDER BY c.vocab, c.source_code, c.code
"""

TO_BASE_UNITS_SQL = """
WITH units AS (
    SELECT code, dimension, addend1, factor, addend2 FROM vocab WHERE vocab = 'unit'
), bases AS (
    SELECT dimension, CASE WHEN count(*) = 1 THEN max(code) END AS base_unit
    FROM units WHERE factor = 1 AND addend1 = 0 AND addend2 = 0
    GROUP BY dimension
), conv AS (
    SELECT u.*, b.base_unit FROM units u LEFT JOIN bases b ON b.dimension = u.dimension
)
SELECT r.lab, r.labsample, r.analyte, r.meas_value.value AS value, r.units,
       CASE WHEN c.base_unit IS NOT NULL AND r.meas_value.value IS NOT NULL
            THEN (r.meas_value.value + c.addend1) * c.factor + c.addend2 END AS base_value,
       CASE WHEN c.base_unit IS NOT NULL AND r.meas_value.value IS NOT NULL THEN c.base_unit END AS base_unit
FROM labresult r
LEFT JOIN conv c ON c.code = r.units
"""

PARSE_LAB_QUALIFIERS_SQL = """
SELECT lab, labsample, analyte, lab_flags,
       struct_pack(
           value := meas_value.value,
           undetected := coalesce(contains(lab_flags, '<MDL'), false),
           estimated := coalesce(contains(lab_flags, 'J'), false),
           rejected := coalesce(regexp_matches(lab_flags, 'R([^D]|D[^L]|D$|$)'), false),
           greater_than := coalesce(contains(lab_flags, 'E'), false)
       ) AS meas_value
FROM labresult
"""
