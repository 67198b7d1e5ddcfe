"""Monthly reading counts kept current as sensor readings arrive, late ones included.

Readings stream in from a folder of Parquet files in any order. Each is joined to the
static sample table for its sample date, and a streaming aggregate keeps one count per
(parameter, month). There is no watermark on purpose: a reading loaded years after its
sample was taken must still count, and the state stays small (parameters x months). The
aggregate's state and the source offsets live in the checkpoint, so a restart resumes
where it stopped without counting a file twice. Each micro-batch publishes the complete
table as a new version (see ``plans.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.plans import storage
from kelpline.session import configure, stream_name
from kelpline.sources.files import stream_path


def monthly_counts_stream(readings: DataFrame, sample: DataFrame) -> DataFrame:
    """Streaming (samp_measurement, month) counts of readings with a dated, known sample."""
    samples = sample.where(F.col("sample_date").isNotNull()).select(
        "study_id", "sample_id", F.trunc(F.col("sample_date").cast("date"), "month").alias("month")
    )
    joined = readings.select("study_id", "sample_id", "samp_measurement").join(
        samples, on=["study_id", "sample_id"], how="inner"
    )
    return joined.groupBy("samp_measurement", "month").agg(F.count(F.lit(1)).alias("n_readings"))


def run_monthly_readings(
    spark: SparkSession,
    readings_dir: str,
    sample: DataFrame,
    file_pattern: str = "*.parquet",
    table: str = "monthly_readings",
    root: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Process every reading file available now, then return the current counts table.

    Readings are the Parquet files in ``readings_dir`` whose names match ``file_pattern``, or the
    one file that ``readings_dir`` names.

    The same ``checkpoint`` folder must be given on every run of one job; by default it is
    beside the counts table, so that a new application resumes.
    """
    configure(spark)
    table = stream_name(table, readings_dir, file_pattern)
    source = stream_path(spark, readings_dir)
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(source).schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    counts = monthly_counts_stream(stream, sample)
    location = checkpoint or f"{storage.table_root(spark, table, root)}/_checkpoint"

    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch, table, root=root)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", location)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_latest(spark, table, root)
