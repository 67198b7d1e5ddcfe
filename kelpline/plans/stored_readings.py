"""The stored sensor readings, kept in buckets of their samples so that a merge touches few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.operators import merge
from kelpline.plans import storage

BUCKETS = 32


def _bucketed(readings: DataFrame, buckets: int) -> DataFrame:
    return readings.withColumn("bucket", F.pmod(F.xxhash64("study_id", "sample_id"), F.lit(buckets)).cast("int"))


def store(readings: DataFrame, name: str, *, root: str | None = None, buckets: int = BUCKETS) -> None:
    """Store ``readings`` as the whole table ``name``. The more readings, the more ``buckets`` pay off."""
    storage.write_version(_bucketed(readings, buckets), name, root=root, partition_by=["bucket"], tags={"buckets": buckets})


def upsert(staged: DataFrame, name: str, *, root: str | None = None) -> None:
    """Merge ``staged`` into the stored table by the key of readings (see ``operators.merge``).

    Only the buckets that staged readings fall into are read, shuffled and written anew. The new
    version appears at once when all of them are written.
    """
    spark = staged.sparkSession
    entry = storage.latest_version(spark, name, root)
    tags = storage.read_tags(spark, entry["path"])
    staged = _bucketed(staged, int(tags["buckets"]))
    touched = [tuple(r) for r in staged.select("bucket").distinct().collect()]  # at most one row for each bucket
    if touched:
        stored = storage.read_partitions(spark, entry, touched)
        merged = merge.upsert(stored, staged, ("bucket", *merge.READING_KEY))
        storage.write_version(merged, name, root=root, partition_by=["bucket"], tags=tags, replaces=entry)


def read(spark: SparkSession, name: str, *, root: str | None = None) -> DataFrame:
    return storage.read_latest(spark, name, root).drop("bucket")
