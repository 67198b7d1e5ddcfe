"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: when executors are lost, later steps read it again instead
of computing it anew.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kelpline.session import checkpoint_dir, shuffle_partitions


_made: list[tuple[str, str | None]] = []  # folders of this process's intermediate tables, and names they go by


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Queries run inside remove their shuffle files as they end.

    Otherwise these stay until the driver happens to collect its garbage, and those of several steps take disk at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back."""
    path = new_folder(df.sparkSession, name)
    _made.append((path, None))
    with brief_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """The intermediate tables made while this is entered, to be removed once their results are written."""

    def __init__(self):
        self.tables: list[tuple[str, str | None]] = []

    def __enter__(self):
        self.first = len(_made)

    def __exit__(self, *failure):
        self.tables += _made[self.first :]
        del _made[self.first :]

    def remove(self, spark: SparkSession, read_by: DataFrame) -> None:
        """Remove the tables, unless ``read_by`` still reads any of them."""
        files = read_by.inputFiles()
        folders = {path.rsplit("/", 1)[1] for path, _ in self.tables}
        if any(folders.intersection(file.split("/")) for file in files):
            return
        for path, table in self.tables:
            if table:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.tables.clear()


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows reach Python a few MB at a time: long values would fill the worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


def batches(df: DataFrame, function, schema: str, megabytes: int = 2) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``megabytes`` MB, however long single rows are."""
    import pyarrow as pa

    most = megabytes << 20

    def run(parts):
        held, size = [], 0
        for part in parts:
            at, step = 0, max(1, min(part.num_rows, int(part.num_rows * most / max(part.get_total_buffer_size(), 1))))
            while at < part.num_rows:
                piece = part.slice(at, step)
                at += step
                held.append(piece)
                size += piece.nbytes
                if size >= most:
                    yield from function(pa.Table.from_batches(held)).to_batches()
                    held, size = [], 0
        if held:
            yield from function(pa.Table.from_batches(held)).to_batches()

    return df.mapInArrow(run, schema)


class Grouped:
    """A table in buckets of ``key`` that is written in one or more steps.

    Grouping or joining its rows by ``key`` moves only the other side, or nothing if that is grouped too.
    """

    def __init__(self, spark: SparkSession, key: str, name: str, compression: str = "uncompressed"):
        self.spark, self.key, self.compression = spark, key, compression
        self.table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
        self.buckets, self.path = shuffle_partitions(spark), new_folder(spark, name)
        _made.append((self.path, self.table))

    def add(self, df: DataFrame) -> DataFrame:
        """Write the rows of ``df``, which may come from rows written before, and return all rows read back."""
        with brief_shuffles(self.spark):
            (df.repartition(self.buckets, self.key).write.mode("append").option("path", self.path).option("compression", self.compression)
             .bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.table))
        return self.spark.table(self.table)


def grouped(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` in buckets of ``key`` and return it read back."""
    return Grouped(df.sparkSession, key, name).add(df)
