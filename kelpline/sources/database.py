"""Reading a table or query result from the monitoring database over JDBC.

The read is split on a numeric or date column into ``num_partitions`` ranges that
executors fetch in parallel, each in batches of ``fetch_size`` rows, so no single
connection or task carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    *,
    split_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 50_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table name, or a ``SELECT`` wrapped as a subquery, read in parallel batches."""
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) AS source_query"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a split column needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
