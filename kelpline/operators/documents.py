"""Documents linked to samples: per-sample titles, document lineage and lab result files.

All three aggregate before they are joined to facts, so joining them never multiplies
fact rows by files or link repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.functions.text import all_list, distinct_list

SAMPLE_KEY = ["study_id", "sample_id"]


def sample_documents(sampdoc: DataFrame) -> DataFrame:
    """Per sample: its documents' titles (and authors) joined by '; ', repeats kept, sorted.

    Null when every title is null. Titles are compared exactly, without trimming.
    """
    return sampdoc.groupBy(*SAMPLE_KEY).agg(
        all_list(F.col("title")).alias("sample_doc"),
        all_list(F.col("authors")).alias("authors"),
    )


def document_files(sampdoc: DataFrame) -> DataFrame:
    """Per document: distinct (filename, original_filename) pairs over all its link rows."""
    files = sampdoc.select("doc_id", F.explode("files").alias("f")).select(
        "doc_id", F.col("f.filename").alias("filename"), F.col("f.original_filename").alias("original_filename")
    )
    return files.distinct()


def document_lineage(sampdoc: DataFrame) -> DataFrame:
    """One row per distinct (study_id, sample_id, doc_id) with title and sorted distinct file names."""
    links = sampdoc.groupBy(*SAMPLE_KEY, "doc_id").agg(F.max("title").alias("document_title"))
    per_doc = (
        sampdoc.select("doc_id", F.explode("files").alias("f"))
        .groupBy("doc_id")
        .agg(distinct_list(F.col("f.original_filename")).alias("document_files"))
    )
    return links.join(per_doc, on="doc_id", how="left").select(
        *SAMPLE_KEY, "doc_id", "document_title", "document_files"
    )


def resolve_file_names(df: DataFrame, sampdoc: DataFrame, out_col: str = "original_filename") -> DataFrame:
    """Add the original upload name of each row's (doc_id, doc_file); null when unknown.

    A file listed under several link rows of one document counts once.
    """
    names = (
        document_files(sampdoc)
        .groupBy("doc_id", "filename")
        .agg(F.max("original_filename").alias(out_col))
        .withColumnRenamed("doc_id", "_doc_id")
    )
    joined = df.join(
        names,
        on=(df["doc_id"] == names["_doc_id"]) & (df["doc_file"] == names["filename"]),
        how="left",
    )
    return joined.drop("_doc_id", "filename")


def result_files(labresult: DataFrame, sampdoc: DataFrame) -> DataFrame:
    """Lab results that name a document file, with the file's original name."""
    rows = labresult.where(F.col("doc_id").isNotNull() & F.col("doc_file").isNotNull()).select(
        "lab", "labsample", "analyte", "doc_id", "doc_file"
    )
    return resolve_file_names(rows, sampdoc).select(
        "lab", "labsample", "analyte", "doc_id", "doc_file", "original_filename"
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# queries above return; the tests compare the Spark results with it.
SAMPLE_DOCUMENTS_SQL = """
SELECT study_id, sample_id,
       string_agg(title, '; ' ORDER BY title) AS sample_doc,
       string_agg(authors, '; ' ORDER BY authors) AS authors
FROM sampdoc
GROUP BY study_id, sample_id
"""

DOCUMENT_LINEAGE_SQL = """
WITH links AS (
    SELECT study_id, sample_id, doc_id, max(title) AS document_title
    FROM sampdoc GROUP BY study_id, sample_id, doc_id
), files AS (
    SELECT doc_id, string_agg(DISTINCT f.original_filename, '; ' ORDER BY f.original_filename) AS document_files
    FROM (SELECT doc_id, unnest(files) AS f FROM sampdoc)
    GROUP BY doc_id
)
SELECT l.study_id, l.sample_id, l.doc_id, l.document_title, f.document_files
FROM links l LEFT JOIN files f ON f.doc_id = l.doc_id
"""

RESULT_FILES_SQL = """
WITH names AS (
    SELECT doc_id, f.filename AS filename, max(f.original_filename) AS original_filename
    FROM (SELECT doc_id, unnest(files) AS f FROM sampdoc)
    GROUP BY doc_id, f.filename
)
SELECT r.lab, r.labsample, r.analyte, r.doc_id, r.doc_file, n.original_filename
FROM labresult r
LEFT JOIN names n ON n.doc_id = r.doc_id AND n.filename = r.doc_file
WHERE r.doc_id IS NOT NULL AND r.doc_file IS NOT NULL
"""
