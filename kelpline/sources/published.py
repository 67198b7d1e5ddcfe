"""Reading and describing published datasets.

``describe_dataset`` reports what a consumer sees: rows, columns with Spark type names,
data files, Parquet row groups and the recorded tags. Row groups are read from the file
footers by a Pandas UDF over the file list, so no file is opened on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.plans import storage
from kelpline.sources.files import open_input


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        counts = []
        for path in batch["path"]:
            # Only the footer is read.
            with open_input(path) as f:
                counts.append(pq.ParquetFile(f).metadata.num_row_groups)
        yield pd.DataFrame({"path": batch["path"], "row_groups": pd.Series(counts, dtype="int64")})


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Paths of the Parquet data files below ``paths`` (hidden sidecars and summaries excluded)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(list(paths))
        .select("path")
    )
    return files


def describe_dataset(spark: SparkSession, name: str, root: str) -> DataFrame:
    """One row: n_rows, n_columns, 'name:type' columns, n_files, n_row_groups and sorted tags."""
    entry = storage.latest_version(spark, name, root)
    df = storage.read_version(spark, entry)
    columns = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    tags = [f"{k}={v}" for k, v in sorted(storage.read_tags(spark, entry["path"]).items())]
    layers = entry["layers"] or {entry["path"]: [""]}
    files = data_files(spark, *[f"{path}/{folder}" for path, folders in layers.items() for folder in folders])
    groups = files.mapInPandas(_row_groups, "path string, row_groups long").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("row_groups"), F.lit(0)).alias("n_row_groups")
    )
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    meta = spark.createDataFrame(
        [(len(columns), columns, tags)], "n_columns int, columns array<string>, tags array<string>"
    )
    # Three one-row frames side by side: zip them through a constant key.
    key = F.lit(1).alias("_k")
    out = rows.select(key, "*").join(meta.select(key, "*"), "_k").join(groups.select(key, "*"), "_k")
    return out.select(
        F.col("n_rows").cast("bigint"),
        "n_columns",
        "columns",
        F.col("n_files").cast("bigint"),
        F.col("n_row_groups").cast("bigint"),
        "tags",
    )


def read_dataset(
    spark: SparkSession, name: str, root: str, columns: list[str] | None = None
) -> DataFrame:
    """The newest published version of dataset ``name`` under ``root``, whole or by column.

    Reads use the stored schema, so an empty dataset still has its columns; filters on
    ``provider_key`` and ``year`` prune partition folders.
    """
    df = storage.read_latest(spark, name, root)
    return df.select(*columns) if columns else df
