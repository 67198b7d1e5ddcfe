"""Spark session settings the library relies on, and the shared folders it writes to.

Everything here reads the running session first. A setting is only filled in when the
session leaves it unset, which happens in local runs and tests; on a cluster the
operator names the shared folders (``spark.checkpoint.dir`` and, optionally,
``spark.kelpline.output.dir``).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: zoneless timestamps are printed and
# truncated in UTC, and the planner may re-plan joins and split skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.kelpline.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs for correct results."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    In local mode an unset folder is replaced by a fresh temporary one; on a cluster an
    unset folder is an error, since a machine-local folder would not survive executor loss.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="kelpline-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for stored tables and published datasets."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark) and not (
        spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    ):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} to a shared folder before writing tables")
    root = checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder carries a per-application subfolder; tables go beside it.
    return root.rsplit("/", 1)[0] + "/kelpline-tables"


def run_id() -> str:
    """A sortable, unique name for one run's output version."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet in the shared checkpoint folder and return it read back.

    Later steps start from these files; text that repeats takes little room in them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stream_name(table: str, source_dir: str, pattern: str) -> str:
    """Name of a stream's output and checkpoint, tied to its input.

    Offsets and state in a checkpoint belong to one source; a job reading another folder
    gets its own checkpoint and table instead of mixing the two.
    """
    digest = hashlib.sha1(f"{source_dir.rstrip('/')}|{pattern}".encode()).hexdigest()[:12]
    return f"{table}-{digest}"
