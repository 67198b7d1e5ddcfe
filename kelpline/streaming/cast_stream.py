"""Continuous staging of cast files whose lines arrive over time, in any order.

Each micro-batch lands its new lines in a ``landed`` table and stages exactly the data
lines that became stageable in that batch: lines that arrived now in a file whose header
lines are all present, plus earlier lines of files whose header completed now. Every data
line is therefore staged once, in the batch where it and its full header first coexist,
and the union of all batches equals the batch ingest of the whole table.

Batches are committed through a manifest: a batch's landed and staged rows are appended
under a partition of their own (its attempt id), and one manifest row is appended after
both have committed. A batch replayed after a failure finds its manifest row and is
skipped, or, if it never committed, is written again as a new attempt; readers only take
the attempts named in the manifest. Landed lines are also partitioned by a hash bucket of
their file, so a batch reads back only the buckets of the files it touches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.operators import casts as C
from kelpline.session import configure, output_dir, stream_name
from kelpline.sources.files import stream_path

LINE_SCHEMA = "source_path string, row_no int, cells array<string>"
LANDED_SCHEMA = LINE_SCHEMA + ", bucket int"
BUCKETS = 64  # landed lines are partitioned by a hash of their file, so a batch reads only its files' buckets
MANIFEST_SCHEMA = "batch_id long, landed string, staged string"  # attempt ids of the batch's writes


def _manifest(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/_batches")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no batch committed yet


def _committed(spark: SparkSession, base: str, column: str, before: int | None = None) -> DataFrame | None:
    """Rows of the committed attempts in table ``column`` ('landed' or 'staged')."""
    manifest = _manifest(spark, base)
    if manifest is None:
        return None
    if before is not None:
        manifest = manifest.where(F.col("batch_id") < before)
    attempts = manifest.select(F.col(column).alias("attempt")).distinct()
    if attempts.isEmpty():
        return None
    schema = (LANDED_SCHEMA if column == "landed" else C.staged_schema()) + ", attempt string"
    table = spark.read.schema(schema).parquet(f"{base}/{column}")
    return table.join(attempts, "attempt", "left_semi").drop("attempt")


def _bucket(path: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def _complete_headers(lines: DataFrame) -> DataFrame:
    """Files (with their cast file info) whose header lines are all present in ``lines``."""
    files = C.find_cast_files(lines).where(F.col("layout").isNotNull())
    heads = lines.join(files.select("source_path", "header_lines"), "source_path").where(
        F.col("row_no") <= F.col("header_lines")
    )
    have = heads.groupBy("source_path", "header_lines").agg(F.countDistinct("row_no").alias("_n"))
    return have.where(F.col("_n") == F.col("header_lines")).select("source_path")


def stage_batch(new_lines: DataFrame, landed_before: DataFrame | None) -> DataFrame:
    """Staged rows that become available with ``new_lines`` given the lines landed before."""
    touched = new_lines.select("source_path").distinct()
    if landed_before is None:
        before = new_lines.limit(0)
    else:
        # Only the buckets of this batch's files are read (partition pruning); the few
        # bucket numbers come from the batch itself.
        buckets = [r[0] for r in new_lines.select(_bucket(F.col("source_path"))).distinct().collect()]
        candidates = landed_before.where(F.col("bucket").isin(buckets)).select("source_path", "row_no", "cells")
        before = candidates.join(touched, "source_path", "left_semi")
    present = before.unionByName(new_lines)
    complete_now = _complete_headers(present)
    complete_before = _complete_headers(before).withColumn("_was_complete", F.lit(True))
    lines = present.join(complete_now, "source_path", "left_semi")
    staged = C.stage_cast_files(lines)
    arrived = new_lines.select("source_path", "row_no").withColumn("_new", F.lit(True)).dropDuplicates(
        ["source_path", "row_no"]
    )
    staged = staged.join(arrived, ["source_path", "row_no"], "left").join(complete_before, "source_path", "left")
    keep = F.coalesce(F.col("_new"), F.lit(False)) | ~F.coalesce(F.col("_was_complete"), F.lit(False))
    return staged.where(keep).select(*C.STAGED_COLUMNS)


def run_cast_stream(
    spark: SparkSession,
    lines_dir: str,
    table: str = "staged_cast_stream",
    file_pattern: str = "*.parquet",
    root: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stage every line file available now; return all staged rows committed so far.

    Lines are the Parquet files in ``lines_dir`` whose names match ``file_pattern``, or the one
    file that ``lines_dir`` names. By default the stream's checkpoint lies beside the table it fills, so that a new application resumes.
    """
    configure(spark)
    table = stream_name(table, lines_dir, file_pattern)
    base = f"{(root or output_dir(spark)).rstrip('/')}/{table}"
    source = stream_path(spark, lines_dir)
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        manifest = _manifest(spark, base)
        if manifest is not None and manifest.where(F.col("batch_id") == batch_id).limit(1).count():
            return  # committed before a restart
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        lines = batch.select("source_path", "row_no", "cells").withColumn("bucket", _bucket(F.col("source_path")))
        # One file per touched bucket and batch.
        lines.repartition("bucket").withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
            "bucket", "attempt"
        ).parquet(
            f"{base}/landed"
        )
        landed = spark.read.schema(LANDED_SCHEMA + ", attempt string").parquet(f"{base}/landed")
        new_lines = landed.where(F.col("attempt") == attempt).select("source_path", "row_no", "cells")
        before = _committed(spark, base, "landed", before=batch_id)
        staged = stage_batch(new_lines, before).withColumn("attempt", F.lit(attempt))
        staged.write.mode("append").partitionBy("attempt").parquet(f"{base}/staged")
        spark.createDataFrame([(batch_id, attempt, attempt)], MANIFEST_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(f"{base}/_batches")

    location = checkpoint or f"{base}/_checkpoint"
    query = (
        stream.writeStream.option("checkpointLocation", location)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    staged = _committed(spark, base, "staged")
    if staged is None:
        return spark.createDataFrame([], C.staged_schema())
    return staged.select(*C.STAGED_COLUMNS)
