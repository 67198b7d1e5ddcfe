"""CTD cast files: selection, per-file headers, cleaning, unpivoting and derived keys.

Raw crosstab files arrive as lines: ``(source_path, row_no, cells)``. Every file carries
its own header lines, so names, units and status are taken per file and attached to that
file's data lines through one join on ``source_path`` with a small per-file table. Values
are then unpivoted with ``posexplode``-style array expressions; no per-row Python runs.

Three layouts are known (positions are 1-based in the raw file):

========  ============  ================  =========  ========  ===============
layout    header lines  station column    pressure   depth     first value
========  ============  ================  =========  ========  ===============
to2015    3             Station           8          9         8
down2016  2             Station           11         12        11
up2016    1             STATION_NO        14         15        14
========  ============  ================  =========  ========  ===============
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpline.functions.numeric import fixed3, to_number
from kelpline.functions.text import strip, strip_to_null

TO2015, DOWN2016, UP2016 = "to2015", "down2016", "up2016"

HEADER_LINES = {TO2015: 3, DOWN2016: 2, UP2016: 1}
STATION_NAME = {TO2015: "Station", DOWN2016: "Station", UP2016: "STATION_NO"}
CRUISE_NAME = {TO2015: "Cruise", DOWN2016: "Cruise", UP2016: "EXPOCODE"}
CAST_NAME = {TO2015: "Cast", DOWN2016: "Cast", UP2016: "CAST_NO"}
DATE_NAME = {TO2015: "Date", DOWN2016: "Date", UP2016: "DATE"}
TIME_NAME = {TO2015: "Time", DOWN2016: "Time", UP2016: "TIME"}
# Java date-time patterns of the date and time cells, joined by one space.
DATETIME_FORMAT = {TO2015: "MM/dd/yyyy HH:mm:ss", DOWN2016: "yyyy-MM-dd HH:mm:ss", UP2016: "yyyyMMdd HHmm"}
PRESSURE_POS = {TO2015: 8, DOWN2016: 11, UP2016: 14}
DEPTH_POS = {TO2015: 9, DOWN2016: 12, UP2016: 15}
# Header names of the pressure and depth channels per layout (inner double spaces are real).
PRESSURE_NAMES = {
    TO2015: ["Pressure"],
    DOWN2016: ["prDM: Pressure  Digiquartz", "prdM: Pressure  Strain Gauge"],
    UP2016: ["CTDPRS_DBAR"],
}
DEPTH_NAMES = {TO2015: ["Depth"], DOWN2016: ["depSM: Depth"], UP2016: ["DEPTH (M)"]}
LATITUDE_NAMES = ["Latitude", "LATITUDE"]
LONGITUDE_NAMES = ["Longitude", "LONGITUDE"]

STANDARD_OFFSET_HOURS = 8  # Pacific Standard Time is UTC-8 all year (no daylight saving)

# Housekeeping channels left out of staged values by default.
HOUSEKEEPING = ("Scan", "Instrument", "Bottom Depth", "BTM_DEPTH", "CTD_SN")

# Text that marks a missing value, and numeric missing-value sentinels.
MISSING_TEXT = ("", "NA", "NULL")
MISSING_NUMBERS = (-99.0, -99999.9)
PIGMENT_SENTINEL = 999.99  # missing value of chlorophyll and fluorescence channels
PIGMENT_PATTERN = "(?i)chlorophyll|fluorescence"


def by_layout(values: dict, layout: Column | None = None) -> Column:
    """A column that takes ``values[layout]`` for each row's layout."""
    layout = F.col("layout") if layout is None else layout
    expr = None
    for key, val in values.items():
        lit = F.array(*[F.lit(v) for v in val]) if isinstance(val, list) else F.lit(val)
        expr = F.when(layout == key, lit) if expr is None else expr.when(layout == key, lit)
    return expr


def default_cast_type(measurement_class: Column) -> Column:
    """Cast type of readings whose file does not say: field readings are downcasts and
    discrete (lab and species) samples upcasts."""
    return F.when(measurement_class == "field", F.lit("downcast")).when(
        measurement_class.isin("lab", "species"), F.lit("upcast")
    )


def cast_type_of(filename: Column) -> Column:
    low = F.lower(filename)
    return (
        F.when(low.contains("downcast"), F.lit("downcast"))
        .when(low.contains("upcast"), F.lit("upcast"))
        .otherwise(F.lit("N/A"))
    )


def _split_path(path: Column) -> tuple[Column, Column]:
    filename = F.regexp_extract(path, r"([^/]*)$", 1)
    folder = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    return folder, filename


def file_table(cast_line: DataFrame) -> DataFrame:
    """One row per raw file, from counts over its lines and from its header lines.

    Holds the path parts, line count, the first three lines (the only possible header
    lines) and the survey year, cast type, layout and header and data line counts of the
    file. Every file-level question is answered from this table. Lines are counted by hash;
    only the first three lines of each file are read for their cells.
    """
    first = F.col("row_no")
    files = cast_line.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(first <= 1, 1)).alias("_le1"),
        F.count(F.when(first <= 2, 1)).alias("_le2"),
        F.count(F.when(first <= 3, 1)).alias("_le3"),
    )
    heads = cast_line.where(first <= 3).groupBy("source_path").agg(
        F.max(F.when(first == 1, F.col("cells"))).alias("raw_names"),
        F.max(F.when(first == 2, F.col("cells"))).alias("line2"),
        F.max(F.when(first == 3, F.col("cells"))).alias("line3"),
    )
    files = files.join(heads, "source_path", "left")
    folder, filename = _split_path(F.col("source_path"))
    files = files.withColumn("folder", folder).withColumn("source_filename", filename)
    selected = F.col("folder").endswith("Data") & (
        F.col("source_filename").endswith("downcast.csv") | F.col("source_filename").endswith("upcast.csv")
    )
    year = F.regexp_extract(F.col("folder"), r"^[^-]*-([^_]*)_", 1).try_cast("int")
    ctype = cast_type_of(F.col("source_filename"))
    layout = (
        F.when(year <= 2015, F.lit(TO2015))
        .when(year.isNotNull() & (ctype == "downcast"), F.lit(DOWN2016))
        .when(year.isNotNull() & (ctype == "upcast"), F.lit(UP2016))
    )
    files = (
        files.withColumn("selected", selected)
        .withColumn("year", year)
        .withColumn("cast_type", ctype)
        .withColumn("layout", layout)
        .withColumn("header_lines", by_layout(HEADER_LINES).cast("int"))
    )
    in_header = F.when(F.col("header_lines") == 1, F.col("_le1")).when(F.col("header_lines") == 2, F.col("_le2")).when(
        F.col("header_lines") == 3, F.col("_le3")
    )
    return files.withColumn("data_lines", F.col("lines") - F.coalesce(in_header, F.lit(0))).drop(
        "_le1", "_le2", "_le3"
    )


def cast_file_provenance(cast_line: DataFrame) -> DataFrame:
    """Every raw file with its file name, cast type and line count."""
    return file_table(cast_line).select("source_path", "source_filename", "cast_type", "lines")


def find_cast_files(cast_line: DataFrame) -> DataFrame:
    """Cast files among raw files: folder ends 'Data', name ends 'downcast.csv' or 'upcast.csv'.

    Adds the survey year (between the first '-' and the next '_' of the folder name), cast
    type, layout and the number of header and data lines.
    """
    return file_table(cast_line).where("selected").select(
        "source_path", "folder", "source_filename", "year", "cast_type", "layout", "header_lines", "data_lines"
    )


def header_table(cast_line: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per selected file: its layout and its header lines as arrays of stripped cells.

    ``names`` are first-line cells stripped; ``units`` and ``status`` come from lines 2 and
    3 where the layout has them (empty cells become null). ``files`` is a ``file_table``.
    """
    files = files if files is not None else file_table(cast_line)
    out = files.where(F.col("selected") & F.col("layout").isNotNull() & F.col("raw_names").isNotNull())
    out = out.select("source_path", "source_filename", "cast_type", "layout", "header_lines", "raw_names",
                     "line2", "line3")
    out = out.withColumn("names", F.transform("raw_names", strip))
    out = out.withColumn(
        "units",
        F.when(F.col("layout").isin(TO2015, DOWN2016), F.transform("line2", strip_to_null)),
    ).withColumn("status", F.when(F.col("layout") == TO2015, F.transform("line3", strip_to_null)))
    return out.drop("line2", "line3")


def _first_position(names: Column, candidates: Column) -> Column:
    """First 1-based position in ``names`` holding any of ``candidates``; null if none."""
    hits = F.filter(
        F.transform(names, lambda n, i: F.when(F.array_contains(candidates, n), i + 1)),
        lambda p: p.isNotNull(),
    )
    return F.when(F.size(hits) > 0, F.array_min(hits)).cast("int")


def normalize_cast_headers(cast_line: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Per cast file and header position: raw name, cleaned name, units and status.

    Cleaned names are stripped; from 2016 'Cast' becomes 'cast_no'. A raw name repeated in
    one file gets '_duplicated_0', '_duplicated_1', ... on its later occurrences.
    """
    heads = heads if heads is not None else header_table(cast_line)
    cols = heads.select(
        "source_path",
        "layout",
        F.posexplode("raw_names").alias("p", "raw_name"),
        "units",
        "status",
    ).withColumn("col_pos", (F.col("p") + 1).cast("int"))
    name = strip(F.col("raw_name"))
    name = F.when(F.col("layout").isin(DOWN2016, UP2016), F.replace(name, F.lit("Cast"), F.lit("cast_no"))).otherwise(
        name
    )
    occurrence = F.row_number().over(Window.partitionBy("source_path", "raw_name").orderBy("col_pos"))
    cols = cols.withColumn("_k", occurrence)
    col_name = F.when(F.col("_k") > 1, F.concat(name, F.lit("_duplicated_"), (F.col("_k") - 2).cast("string"))).otherwise(
        name
    )
    return cols.select(
        "source_path",
        "col_pos",
        "raw_name",
        col_name.alias("col_name"),
        F.try_element_at("units", F.col("col_pos")).alias("units"),
        F.try_element_at("status", F.col("col_pos")).alias("status"),
    )


def _file_columns(heads: DataFrame) -> DataFrame:
    """Per-file positions of the identifying columns, from the stripped first-line names."""
    names = F.col("names")
    return heads.select(
        "source_path",
        "source_filename",
        "cast_type",
        "layout",
        "header_lines",
        _first_position(names, F.array(by_layout(STATION_NAME))).alias("station_pos"),
        _first_position(names, F.array(by_layout(CRUISE_NAME))).alias("cruise_pos"),
        _first_position(names, F.array(by_layout(CAST_NAME))).alias("cast_pos"),
        _first_position(names, F.array(by_layout(DATE_NAME))).alias("date_pos"),
        _first_position(names, F.array(by_layout(TIME_NAME))).alias("time_pos"),
        _first_position(names, F.array(*[F.lit(n) for n in LATITUDE_NAMES])).alias("lat_pos"),
        _first_position(names, F.array(*[F.lit(n) for n in LONGITUDE_NAMES])).alias("lon_pos"),
        F.size("raw_names").alias("width"),
    )


def clean_lines(cast_line: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Kept data lines of cast files with per-file column positions attached.

    Cells are stripped (empty becomes null); from 2016 all-empty lines are dropped; lines
    whose station is null or exactly 'None' are dropped.
    """
    heads = heads if heads is not None else header_table(cast_line)
    info = _file_columns(heads)
    lines = cast_line.join(info, on="source_path", how="inner").where(F.col("row_no") > F.col("header_lines"))
    lines = lines.withColumn("cells", F.transform("cells", strip_to_null))
    blank = F.forall("cells", lambda c: c.isNull())
    lines = lines.where(~(F.col("layout").isin(DOWN2016, UP2016) & blank))
    station = F.try_element_at("cells", F.col("station_pos"))
    lines = lines.withColumn("station", station)
    return lines.where(F.col("station").isNotNull() & (F.col("station") != F.lit("None")))


def clean_cast_lines(cast_line: DataFrame) -> DataFrame:
    return clean_lines(cast_line).select("source_path", "row_no", "station", "cells")


STAGED_COLUMNS = [
    "source_path", "source_filename", "cast_type", "layout", "row_no", "station", "col_pos",
    "col_name", "units", "ctd_status", "result_value",
]


def stage_lines(lines: DataFrame, headers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Unpivot kept lines into one row per value position, with that position's header.

    Value positions run from the layout's pressure position to the last header position.
    ``headers`` is the output of ``normalize_cast_headers`` (one row per file and position),
    gathered per file into arrays so the unpivoted rows need no further join. Columns of
    ``lines`` named in ``also`` are kept with every value.
    """
    per_file = headers.groupBy("source_path").agg(
        F.array_sort(F.collect_list(F.struct("col_pos", "col_name", "units", "status"))).alias("_cols")
    )
    staged = lines.join(per_file, on="source_path", how="inner")
    start = by_layout(PRESSURE_POS)
    staged = staged.withColumn(
        "_vals",
        F.filter(F.col("_cols"), lambda c: c.getField("col_pos") >= start),
    ).select(
        "source_path", "source_filename", "cast_type", "layout", "row_no", "station", "cells", *also,
        F.explode("_vals").alias("_c"),
    )
    return staged.select(
        "source_path",
        "source_filename",
        "cast_type",
        "layout",
        "row_no",
        "station",
        F.col("_c.col_pos").alias("col_pos"),
        F.col("_c.col_name").alias("col_name"),
        F.col("_c.units").alias("units"),
        F.col("_c.status").alias("ctd_status"),
        F.try_element_at("cells", F.col("_c.col_pos")).alias("result_value"),
        *also,
    )


def stage_cast_files(cast_line: DataFrame) -> DataFrame:
    """Whole cast ingest: per-file headers, cleaned lines, unpivoted into one long table."""
    heads = header_table(cast_line)
    return stage_lines(clean_lines(cast_line, heads), normalize_cast_headers(cast_line, heads)).select(
        *STAGED_COLUMNS
    )


def audit_cast_layouts(cast_line: DataFrame) -> DataFrame:
    """Cast files whose pressure or depth column is missing or not at the layout's position."""
    heads = header_table(cast_line)
    names = F.col("names")
    pressure = _first_position(names, by_layout(PRESSURE_NAMES))
    depth = _first_position(names, by_layout(DEPTH_NAMES))
    out = heads.select("source_path", "layout", pressure.alias("pressure_pos"), depth.alias("depth_pos"))
    ok = (F.col("pressure_pos") == by_layout(PRESSURE_POS)) & (F.col("depth_pos") == by_layout(DEPTH_POS))
    return out.where(~F.coalesce(ok, F.lit(False)))


def drop_missing_values(staged: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Drop staged values that are missing: null, '', 'NA', 'NULL', -99, -99999.9, and
    999.99 on chlorophyll and fluorescence channels. Other text is kept.

    ``rules`` adds provider or parameter sentinels: rows ``(pattern, sentinel)`` drop a
    value equal to ``sentinel`` when its column name matches the regular expression
    ``pattern``. Patterns are matched against the distinct column names, so that values
    meet the sentinels by an equi-join.
    """
    v = F.col("result_value")
    num = to_number(v)
    missing = (
        v.isNull()
        | v.isin(*MISSING_TEXT)
        | F.coalesce(num.isin(*MISSING_NUMBERS), F.lit(False))
        | F.coalesce((num == F.lit(PIGMENT_SENTINEL)) & F.col("col_name").rlike(PIGMENT_PATTERN), F.lit(False))
    )
    kept = staged.where(~missing)
    if rules is None:
        return kept
    extra = rules.select(F.col("pattern").alias("_pattern"), F.col("sentinel").cast("double").alias("_sentinel"))
    names = staged.select(F.col("col_name").alias("_name")).distinct()
    sentinels = names.join(extra, on=F.regexp_like("_name", "_pattern")).select("_name", "_sentinel")
    return kept.join(sentinels, on=(F.col("col_name") == F.col("_name")) & (num == F.col("_sentinel")), how="left_anti")


def exclude_categories(staged: DataFrame, dictionary: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Drop staged values whose column the dictionary files under one of ``categories``
    (for example all meteorological channels of a provider)."""
    names = dictionary.where(F.col("category").isin(*list(categories))).select(
        F.col("col_name").alias("_name")
    )
    return staged.join(names, on=F.col("col_name") == F.col("_name"), how="left_anti")


def exclude_parameters(staged: DataFrame, names: Sequence[str] = HOUSEKEEPING) -> DataFrame:
    """Drop staged values of the named columns (exact names); an empty list keeps all."""
    out = staged
    if names:
        out = staged.where(~F.coalesce(F.col("col_name").isin(*list(names)), F.lit(False)))
    return out


def _cell(pos_col: str) -> Column:
    return F.try_element_at("cells", F.col(pos_col))


def with_times(lines: DataFrame) -> DataFrame:
    """Add ``utc_time`` from the date and time cells and ``pst_time`` at fixed UTC-8."""
    text = F.concat_ws(" ", _cell("date_pos"), _cell("time_pos"))
    parsed = None
    for layout, fmt in DATETIME_FORMAT.items():
        p = F.try_to_timestamp(text, F.lit(fmt))
        parsed = F.when(F.col("layout") == layout, p) if parsed is None else parsed.when(F.col("layout") == layout, p)
    both = _cell("date_pos").isNotNull() & _cell("time_pos").isNotNull()
    utc = F.when(both, parsed).cast("timestamp_ntz")
    return lines.withColumn("utc_time", utc).withColumn(
        "pst_time", F.col("utc_time") - F.expr(f"INTERVAL {STANDARD_OFFSET_HOURS} HOURS")
    )


def cast_times_standard(cast_line: DataFrame) -> DataFrame:
    """Each kept line's UTC time and the same instant in Pacific Standard Time (UTC-8)."""
    return with_times(clean_lines(cast_line)).select("source_path", "row_no", "utc_time", "pst_time")


def with_sample_keys(lines: DataFrame) -> DataFrame:
    """Add the natural sample id cruise_station_casttype_time_depth_unit to timed lines.

    Time prints to the second for upcasts and to the minute for downcasts. Depth is the
    depth cell read as a number, else the pressure cell, with three decimals and unit 'm'
    or 'dbar'. Any missing part makes the id null.
    """
    depth = to_number(F.try_element_at("cells", by_layout(DEPTH_POS)))
    pressure = to_number(F.try_element_at("cells", by_layout(PRESSURE_POS)))
    level = F.coalesce(depth, pressure)
    unit = F.when(depth.isNotNull(), F.lit("m")).when(pressure.isNotNull(), F.lit("dbar"))
    stamp = (
        F.when(F.col("cast_type") == "upcast", F.date_format("pst_time", "yyyyMMddHHmmss"))
        .when(F.col("cast_type") == "downcast", F.date_format("pst_time", "yyyyMMddHHmm"))
    )
    key = F.concat_ws(
        "_", _cell("cruise_pos"), F.col("station"), F.col("cast_type"), stamp, fixed3(level), unit
    )
    parts = [_cell("cruise_pos"), F.col("station"), stamp, fixed3(level), unit]
    complete = None
    for p in parts:
        complete = p.isNotNull() if complete is None else (complete & p.isNotNull())
    return lines.withColumn("sample_id", F.when(complete, key))


def cast_sample_keys(cast_line: DataFrame) -> DataFrame:
    return with_sample_keys(with_times(clean_lines(cast_line))).select("source_path", "row_no", "sample_id")


def cast_location_keys(cast_line: DataFrame, prefix: str = "Cruise") -> DataFrame:
    """Provider location key per distinct station: prefix + '_' + upper-cased station."""
    lines = clean_lines(cast_line)
    return lines.groupBy("station").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "station", F.concat(F.lit(prefix + "_"), F.upper("station")).alias("location_key"), "n_lines"
    )


def station_positions(cast_line: DataFrame) -> DataFrame:
    """Mean observed latitude and longitude per station, and lines with both readable."""
    lines = clean_lines(cast_line)
    lat = to_number(_cell("lat_pos"))
    lon = to_number(_cell("lon_pos"))
    return lines.groupBy("station").agg(
        F.avg(lat).alias("lat"),
        F.avg(lon).alias("lon"),
        F.count(F.when(lat.isNotNull() & lon.isNotNull(), 1)).alias("n_positions"),
    )


def staged_schema() -> str:
    """DDL of the staged table."""
    return (
        "source_path string, source_filename string, cast_type string, layout string, row_no int, "
        "station string, col_pos int, col_name string, units string, ctd_status string, result_value string"
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the
# file queries above return; the tests compare the Spark results with it.
CAST_FILE_PROVENANCE_SQL = """
SELECT source_path,
       regexp_extract(source_path, '([^/]*)$', 1) AS source_filename,
       CASE WHEN lower(regexp_extract(source_path, '([^/]*)$', 1)) LIKE '%downcast%' THEN 'downcast'
            WHEN lower(regexp_extract(source_path, '([^/]*)$', 1)) LIKE '%upcast%' THEN 'upcast'
            ELSE 'N/A' END AS cast_type,
       count(*) AS lines
FROM cast_line
GROUP BY source_path
"""

FIND_CAST_FILES_SQL = """
WITH f AS (
    SELECT source_path, row_no,
           regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS folder,
           regexp_extract(source_path, '([^/]*)$', 1) AS source_filename
    FROM cast_line
), s AS (
    SELECT *,
           TRY_CAST(regexp_extract(folder, '^[^-]*-([^_]*)_', 1) AS INTEGER) AS year,
           CASE WHEN lower(source_filename) LIKE '%downcast%' THEN 'downcast'
                WHEN lower(source_filename) LIKE '%upcast%' THEN 'upcast' ELSE 'N/A' END AS cast_type
    FROM f
    WHERE suffix(folder, 'Data') AND (suffix(source_filename, 'downcast.csv') OR suffix(source_filename, 'upcast.csv'))
), l AS (
    SELECT *,
           CASE WHEN year <= 2015 THEN 'to2015'
                WHEN year IS NOT NULL AND cast_type = 'downcast' THEN 'down2016'
                WHEN year IS NOT NULL AND cast_type = 'upcast' THEN 'up2016' END AS layout
    FROM s
)
SELECT source_path, folder, source_filename, year, cast_type, layout,
       CAST(CASE layout WHEN 'to2015' THEN 3 WHEN 'down2016' THEN 2 WHEN 'up2016' THEN 1 END AS INTEGER) AS header_lines,
       count(*) FILTER (WHERE row_no > CASE layout WHEN 'to2015' THEN 3 WHEN 'down2016' THEN 2 WHEN 'up2016' THEN 1 END) AS data_lines
FROM l
GROUP BY ALL
"""
