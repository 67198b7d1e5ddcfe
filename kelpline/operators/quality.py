"""Load checks: orphans, join audits, duplicate keys and missing required values.

Checks aggregate first and join counts, never raw rows, so a hot key costs one partial
aggregate instead of a skewed join, and no check multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpline.functions.text import null_safe_key


@dataclass(frozen=True)
class Link:
    child: str
    parent: str
    keys: tuple[str, ...]


# The fact hierarchy: child table, parent table and the key they share.
FACT_LINKS = (
    Link("sampmeas", "sample", ("study_id", "sample_id")),
    Link("spabund", "sample", ("study_id", "sample_id")),
    Link("labsample", "sample", ("study_id", "sample_id")),
    Link("labresult", "labsample", ("lab", "labsample")),
)
PLACE_LINK = Link("sample", "location", ("location_id",))

# Natural keys of the loaded tables (null equals null).
NATURAL_KEYS = {
    "sampmeas": ("study_id", "sample_id", "samp_measurement", "field_meas_method", "replicate"),
    "sample": ("study_id", "sample_id"),
    "labsample": ("lab", "labsample"),
    "location": ("location_id",),
}

# Columns a load requires per table.
REQUIRED_COLUMNS = {
    "sampmeas": ("study_id", "sample_id", "samp_measurement", "field_meas_method", "meas_value", "reportable"),
    "labresult": ("lab", "labsample", "analyte", "method_code", "material_analyzed", "meas_value", "reportable"),
    "spabund": ("study_id", "sample_id", "taxon_code", "abundance_measurement", "sex", "life_stage"),
    "sample": ("study_id", "sample_id", "study_loc_id", "location_id"),
    "location": ("location_id", "loc_geom"),
}


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def _key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def find_orphans(t: Mapping[str, DataFrame], links: Sequence[Link] = FACT_LINKS) -> DataFrame:
    """Child key values with no parent row (a null key part counts as orphaned)."""
    out = None
    for link in links:
        keys = list(link.keys)
        counts = _key_counts(t[link.child], keys, "n_rows")
        parents = t[link.parent].select(*keys).distinct()
        orphans = counts.join(parents, on=keys, how="left_anti")
        part = orphans.select(
            F.lit(link.child).alias("child"),
            F.lit(link.parent).alias("parent"),
            F.col(keys[0]).cast("string").alias("key1"),
            (F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")).alias("key2"),
            "n_rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_join(t: Mapping[str, DataFrame], links: Sequence[Link] = (*FACT_LINKS, PLACE_LINK)) -> DataFrame:
    """Per link: child rows, null keys, rows an inner join would drop, duplicate parent keys
    and the row count of the left join."""
    out = None
    for link in links:
        keys = list(link.keys)
        child = _key_counts(t[link.child], keys, "_cc")
        parent = _key_counts(t[link.parent].where(~_any_null(keys)), keys, "_pc")
        # A full join of the two count tables sees every child key and every parent key.
        joined = child.join(parent, on=keys, how="full")
        has_child = F.col("_cc").isNotNull()
        matched = F.col("_pc").isNotNull()
        stats = joined.agg(
            F.sum("_cc").alias("child_rows"),
            F.sum(F.when(has_child & _any_null(keys), F.col("_cc")).otherwise(0)).alias("null_key_rows"),
            F.sum(F.when(has_child & ~matched, F.col("_cc")).otherwise(0)).alias("unmatched_rows"),
            F.count(F.when(F.col("_pc") > 1, 1)).alias("dup_parent_keys"),
            F.sum(F.when(has_child, F.col("_cc") * F.coalesce(F.col("_pc"), F.lit(1)))).alias("joined_rows"),
        )
        part = stats.select(
            F.lit(link.child).alias("child"),
            F.lit(link.parent).alias("parent"),
            F.coalesce(F.col("child_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.coalesce(F.col("unmatched_rows"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
            F.col("dup_parent_keys").cast("bigint").alias("dup_parent_keys"),
            F.coalesce(F.col("joined_rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_keys(t: Mapping[str, DataFrame], keys_by_table: Mapping[str, Sequence[str]] = NATURAL_KEYS) -> DataFrame:
    """Natural key values held by two or more rows, with how many distinct rows share them."""
    out = None
    for table, keys in keys_by_table.items():
        df = t[table]
        # Only rows whose key repeats are compared whole; equal ones are combined before the
        # exchange, so a hot key stays small.
        repeated = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).count().where("count > 1").drop("count")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        full = F.struct(*[F.col(c) for c in df.columns])
        per_row = df.join(repeated, same, "left_semi").groupBy(*keys, full.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(*keys).agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        ).where(F.col("n_rows") > 1)
        part = per_key.select(
            F.lit(table).alias("table_name"),
            null_safe_key(*[F.col(k) for k in keys]).alias("key"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_required_values(
    t: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Missing (null) values per required column, with the table's row count; one scan per table."""
    out = None
    for table, columns in required.items():
        counts = t[table].agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"m_{i}") for i, c in enumerate(columns)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("n_missing"))
                    for i, c in enumerate(columns)
                ]
            )
        )
        part = counts.select(F.lit(table).alias("table_name"), rows.alias("r"), "n_rows").select(
            "table_name",
            F.col("r.column_name").alias("column_name"),
            F.col("r.n_missing").cast("bigint").alias("n_missing"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _orphans_sql(link: Link) -> str:
    k = link.keys
    key2 = f"c.{k[1]}" if len(k) > 1 else "NULL"
    match = " AND ".join(f"p.{c} = c.{c}" for c in k)
    return (
        f"SELECT '{link.child}' AS child, '{link.parent}' AS parent, CAST(c.{k[0]} AS VARCHAR) AS key1, "
        f"CAST({key2} AS VARCHAR) AS key2, count(*) AS n_rows FROM {link.child} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {link.parent} p WHERE {match}) GROUP BY ALL"
    )


def _required_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS n_missing, count(*) AS n_rows FROM {table}"
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# checks above return; the tests compare the Spark results with it.
FIND_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans_sql(link) for link in FACT_LINKS)
AUDIT_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    _required_sql(table, column) for table, columns in REQUIRED_COLUMNS.items() for column in columns
)


def _audit_join_sql(link: Link) -> str:
    k = link.keys
    any_null = " OR ".join(f"c.{c} IS NULL" for c in k)
    match = " AND ".join(f"p.{c} = c.{c}" for c in k)
    parent_not_null = " AND ".join(f"{c} IS NOT NULL" for c in k)
    cols = ", ".join(k)
    return (
        f"SELECT '{link.child}' AS child, '{link.parent}' AS parent, "
        f"(SELECT count(*) FROM {link.child}) AS child_rows, "
        f"(SELECT count(*) FROM {link.child} c WHERE {any_null}) AS null_key_rows, "
        f"(SELECT count(*) FROM {link.child} c WHERE NOT EXISTS (SELECT 1 FROM {link.parent} p WHERE {match})) "
        f"AS unmatched_rows, "
        f"(SELECT count(*) FROM (SELECT {cols} FROM {link.parent} WHERE {parent_not_null} "
        f"GROUP BY {cols} HAVING count(*) > 1)) AS dup_parent_keys, "
        f"(SELECT count(*) FROM {link.child} c LEFT JOIN {link.parent} p ON {match}) AS joined_rows"
    )


def _audit_keys_sql(table: str, keys: Sequence[str]) -> str:
    key = " || '|' || ".join(f"coalesce(CAST(t.{k} AS VARCHAR), '∅')" for k in keys)
    group = ", ".join(f"t.{k}" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, {key} AS key, count(*) AS n_rows, count(DISTINCT t) AS n_distinct "
        f"FROM {table} t GROUP BY {group} HAVING count(*) > 1"
    )


AUDIT_JOIN_SQL = "\nUNION ALL\n".join(_audit_join_sql(link) for link in (*FACT_LINKS, PLACE_LINK))
AUDIT_KEYS_SQL = "\nUNION ALL\n".join(_audit_keys_sql(table, keys) for table, keys in NATURAL_KEYS.items())


LATE_DAYS = 365  # a reading loaded more than a year after its sample was taken counts as late


def late_loaded_readings(sampmeas: DataFrame, sample: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per study and load year: readings, and readings loaded more than ``late_days`` after
    their sample date (these change past reports when they arrive).

    Readings whose sample is unknown or undated are counted in ``undated``.
    """
    samples = sample.select("study_id", "sample_id", "sample_date")
    rows = sampmeas.select("study_id", "sample_id", "rev_time").join(samples, ["study_id", "sample_id"], "left")
    lag = F.datediff(F.col("rev_time").cast("date"), F.col("sample_date").cast("date"))
    return rows.groupBy("study_id", F.year("rev_time").alias("load_year")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(lag > late_days, 1)).alias("n_late"),
        F.count(F.when(lag.isNull(), 1)).alias("undated"),
        F.max(lag).alias("max_lag_days"),
    )


# Expected-result SQL (DuckDB) for ``late_loaded_readings`` with the default threshold.
LATE_LOADED_READINGS_SQL = f"""
SELECT m.study_id, CAST(year(m.rev_time) AS INTEGER) AS load_year, count(*) AS n_readings,
       count(*) FILTER (WHERE date_diff('day', CAST(s.sample_date AS DATE), CAST(m.rev_time AS DATE)) > {LATE_DAYS})
           AS n_late,
       count(*) FILTER (WHERE s.sample_date IS NULL) AS undated,
       max(date_diff('day', CAST(s.sample_date AS DATE), CAST(m.rev_time AS DATE))) AS max_lag_days
FROM sampmeas m
LEFT JOIN (SELECT DISTINCT study_id, sample_id, sample_date FROM sample) s
       ON s.study_id = m.study_id AND s.sample_id = m.sample_id
GROUP BY ALL
"""
