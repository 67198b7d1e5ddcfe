"""Versioned tables: replace a stored table whole without ever exposing a partial one.

A table lives under ``<root>/<name>/``. Each write goes to a new version folder
``<root>/<name>/<run_id>/``; only after its data has committed is a row appended to the
table's manifest ``<root>/<name>/_versions``. Readers open the newest version in the
manifest, so an interrupted write is never seen and a rerun simply adds a newer version.
Nothing is deleted: earlier versions stay until an operator removes them.

A version may take partitions from earlier ones: its manifest row then lists the partition
folders by the version that wrote them (``layers``). Replacing a few partitions so writes these
alone, and all others keep their files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelpline.session import output_dir, run_id

MANIFEST = "_versions"
MAX_RECORDS_PER_FILE = 5_000_000  # keeps data files at a few hundred megabytes
TAGS = "_tags"
# Text reads back as written: white space at its ends stays, and empty text differs from null,
# which is an empty field.
CSV_OPTIONS = {
    "header": True, "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Empty fields are read as this mark, which stands for null; quoted empty text isn't.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_dir(spark)).rstrip('/')}/{name}"


def _manifest_schema() -> str:
    return (
        "run_id string, path string, format string, schema_json string, partition_by array<string>, "
        "layers map<string, array<string>>, loads array<string>"
    )


def write_version(
    df: DataFrame,
    name: str,
    *,
    root: str | None = None,
    partition_by: Sequence[str] = (),
    tags: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    summary_metadata: bool = False,
    sort_within: Sequence[str] = (),
    replaces: Mapping | None = None,
    loads: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new version of table ``name`` and publish it; returns its path.

    With ``replaces``, the manifest entry of an earlier version, only the partitions that occur in
    ``df`` are replaced and the others taken over. ``loads`` names the loads that the version holds.
    """
    spark = df.sparkSession
    base = table_root(spark, name, root)
    run = run_id()
    path = f"{base}/{run}"
    if tags:
        rows = [(k, str(v)) for k, v in sorted(tags.items())]
        spark.createDataFrame(rows, "key string, value string").coalesce(1).write.mode("errorifexists").json(
            f"{path}/{TAGS}"
        )
    out = df
    if partition_by:
        # Group rows of a partition value into few writer tasks; adaptive execution splits
        # a skewed value (a provider holding a large share of rows) across several tasks.
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        # Files sorted in the dataset's order (within each writer task; no global sort).
        out = out.sortWithinPartitions(
            *[F.col(c).asc() for c in partition_by],  # as the writer asks; else it sorts again
            *[F.col(c).asc_nulls_last() for c in sort_within],
        )
    writer = out.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
        if summary_metadata:
            writer = writer.option("parquet.summary.metadata.level", "ALL")
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).option("nullValue", "").csv(path)
    else:
        writer.format(fmt).save(path)
    layers = None
    if replaces:
        written = partition_folders(spark, {"path": path, "schema_json": df.schema.json(), "partition_by": partition_by})
        new = {folder for folders in written.values() for folder in folders}
        kept = {p: [f for f in folders if f not in new] for p, folders in partition_folders(spark, replaces).items()}
        layers = {p: folders for p, folders in (kept | written).items() if folders}
    manifest = spark.createDataFrame(
        [(run, path, fmt, df.schema.json(), list(partition_by), layers, list(loads))], _manifest_schema()
    )
    manifest.coalesce(1).write.mode("append").json(f"{base}/{MANIFEST}")
    return path


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> dict:
    """Manifest entry of the newest committed version of ``name``."""
    base = table_root(spark, name, root)
    entries = spark.read.schema(_manifest_schema()).json(f"{base}/{MANIFEST}")
    row = entries.orderBy(F.col("run_id").desc()).limit(1).first()
    if row is None:
        raise FileNotFoundError(f"no committed version of {name} under {base}")
    return row.asDict()


def partition_folders(spark: SparkSession, entry: Mapping) -> dict[str, list[str]]:
    """A version's partition folders, by the path of the version that wrote them."""
    if entry.get("layers"):
        return dict(entry["layers"])
    schema, depth = StructType.fromJson(json.loads(entry["schema_json"])), len(entry["partition_by"])
    files = spark.read.schema(schema).parquet(entry["path"]).inputFiles()  # one listing, no file is opened
    return {entry["path"]: sorted({"/".join(unquote(f).split("/")[-depth - 1 : -1]) for f in files if not f.rsplit("/", 1)[1].startswith("_")})}


def _folder_values(folder: str) -> tuple[str | None, ...]:
    """Partition values, as text, from a folder name such as 'a=x/b=2010'."""
    values = [unquote(part.split("=", 1)[1]) for part in folder.split("/")]
    return tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values)


def read_partitions(spark: SparkSession, entry: Mapping, wanted: Iterable[tuple]) -> DataFrame:
    """The rows of a version in the partitions with the ``wanted`` values; no other file is read."""
    wanted = {tuple(None if v is None else str(v) for v in values) for values in wanted}
    layers = {p: [f for f in folders if _folder_values(f) in wanted] for p, folders in partition_folders(spark, entry).items()}
    return _read_layers(spark, StructType.fromJson(json.loads(entry["schema_json"])), layers)


def _read_layers(spark: SparkSession, schema: StructType, layers: Mapping[str, Sequence[str]]) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for path, folders in layers.items():
        if folders:
            out = out.union(spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).select(*schema.fieldNames()))
    return out


def read_version(spark: SparkSession, entry: Mapping) -> DataFrame:
    schema = StructType.fromJson(json.loads(entry["schema_json"]))
    fmt = entry["format"]
    if entry.get("layers"):
        return _read_layers(spark, schema, entry["layers"])
    if fmt == "csv":
        return spark.read.options(**CSV_READ_OPTIONS).csv(entry["path"])
    # The stored schema makes an empty version readable and keeps partition column types.
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(entry["path"])
    else:
        df = reader.format(fmt).load(entry["path"])
    return df.select(*schema.fieldNames())


def read_latest(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    return read_version(spark, latest_version(spark, name, root))


def materialize(df: DataFrame, name: str, *, root: str | None = None, **kwargs) -> DataFrame:
    """Store ``df`` as the new whole version of table ``name`` and return it read back."""
    path = write_version(df, name, root=root, **kwargs)
    entry = {"path": path, "format": kwargs.get("fmt", "parquet"), "schema_json": df.schema.json()}
    return read_version(df.sparkSession, entry)


def read_tags(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        rows = spark.read.schema("key string, value string").json(f"{path}/{TAGS}").collect()
    except Exception:  # a version written without tags
        return {}
    return {r["key"]: r["value"] for r in rows}


def content_digest(df: DataFrame) -> str:
    """A text that is the same for the same rows in any order, repeats counted."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(str(x) for x in df.agg(F.count(F.lit(1)), *sums).first()) + "-" + df.schema.simpleString()


def materialize_changes(df: DataFrame, name: str, *, root: str | None = None) -> DataFrame:
    """Like ``materialize``, but a stored table that holds the same rows already is left as it is.

    ``df`` is computed twice if there are changes, so it should come from stored rows.
    """
    spark, digest = df.sparkSession, content_digest(df)
    try:
        entry = latest_version(spark, name, root)
        if read_tags(spark, entry["path"]).get("content") == digest:
            return read_version(spark, entry)
    except (FileNotFoundError, AnalysisException):
        pass  # not stored yet
    return materialize(df, name, root=root, tags={"content": digest})
