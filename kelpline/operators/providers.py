"""Loading readings that providers deliver as long rows: one row for each value.

What differs between providers is data: a table of rules holds the log of identifier fixes, the
lists of field, lab and species parameters, the column dictionaries and the templates of sample
ids. Every rule is looked up by equi-join; rule tables are small, so Spark sends them to the
readings and these stay where they are. Only the last step, finding readings that disagree,
brings the rows of one key together, reduced to two values per task.

Readings have ``source``, ``col_name``, ``result_value`` and ``units``; functions name what else
they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpline.functions.measurement import is_rejected
from kelpline.functions.numeric import fixed3, to_number
from kelpline.functions.text import combine_flags, strip_to_null
from kelpline.operators.casts import default_cast_type, drop_missing_values

ANY = "*"  # a rule's file kind or column name that stands for all
PARAMETER_VOCAB = {"field": "sampmeascode", "lab": "analyte"}  # vocabulary of a category's parameter names
KEY = ("source", "category", "sample_id", "parameter_code")
VALUES = ("result", "unit_code", "validator_flags", "rejected")


def settled_fixes(rules: DataFrame) -> DataFrame:
    """``source_filename, kind, name, final``: what each logged name has become in the end.

    A new name may be logged as an old one itself; such chains are followed to their end, twice as
    far in every round. ``final`` is null where rows were deleted. Names that lead in a circle have
    no end and are left out.
    """
    log = rules.where("rule = 'fix'").select(F.col("source").alias("source_filename"), "kind", "name", F.col("new_value").alias("final")).distinct()
    for _ in range(max(log.count(), 1).bit_length()):
        after = log.select("source_filename", "kind", F.col("name").alias("final"), F.col("final").alias("_next"), F.lit(True).alias("_more"))
        joined = log.join(after, ["source_filename", "kind", "final"], "left")
        if joined.where("_more").isEmpty():
            return log
        log = joined.select("source_filename", "kind", "name", F.when(F.col("_more"), F.col("_next")).otherwise(F.col("final")).alias("final"))
    circles = log.select("source_filename", "kind", F.col("name").alias("final"))
    return log.join(circles, ["source_filename", "kind", "final"], "left_anti")


def correct_identifiers(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings with their file's logged fixes of cruise and station names; deleted rows are gone."""
    fixes = settled_fixes(rules)
    out = readings
    for kind in ("cruise", "station"):
        log = fixes.where(F.col("kind") == kind).select("source_filename", F.col("name").alias(kind), F.col("final").alias("_final"), F.lit(True).alias("_logged"))
        out = out.join(log, ["source_filename", kind], "left").where("_logged is null or _final is not null")
        out = out.withColumn(kind, F.coalesce("_final", kind)).drop("_final", "_logged")
    return out.select(*readings.columns)


def classify(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``category``: field, lab or species, by source, ``file_kind`` and column name.

    A rule for the column in files of this kind comes first, then one for the column in any file,
    for all columns of this kind of file, and for all columns. Without any rule it is null.
    """
    lists = rules.where("rule = 'class'")
    tries = [(F.col("file_kind"), F.col("col_name")), (F.lit(ANY), F.col("col_name")), (F.col("file_kind"), F.lit(ANY)), (F.lit(ANY), F.lit(ANY))]
    out = readings
    for k, (kind, name) in enumerate(tries):
        one = lists.select(F.col("source").alias("_source"), F.col("kind").alias("_kind"), F.col("name").alias("_name"), F.struct("category").alias(f"_rule{k}")).distinct()
        out = out.join(one, (F.col("source") == F.col("_source")) & (kind == F.col("_kind")) & (name == F.col("_name")), "left").drop("_source", "_kind", "_name")
    found = F.coalesce(*[F.col(f"_rule{k}") for k in range(len(tries))])
    return out.withColumn("category", found["category"]).select(*readings.columns, "category")


def with_dictionary(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add what the column dictionary says: ``load`` (false if a column isn't listed), ``listed_category``,
    ``listed_units`` and ``listed_code``."""
    listed = rules.where(f"rule = 'column' and kind = '{ANY}'").select(
        "source", F.col("name").alias("col_name"), F.col("load").alias("_load"), F.col("category").alias("listed_category"),
        F.col("units").alias("listed_units"), F.col("code").alias("listed_code"),
    )
    return readings.join(listed, ["source", "col_name"], "left").withColumn("load", F.coalesce("_load", F.lit(False))).drop("_load")


def _codes(code_map: DataFrame) -> DataFrame:
    """The code of each provider's name in a vocabulary; names with several codes have none."""
    found = code_map.groupBy("source", "vocab", "source_code").agg(F.min("code").alias("code"), F.max("code").alias("_last"))
    return found.where("code = _last").drop("_last")


def with_codes(readings: DataFrame, code_map: DataFrame) -> DataFrame:
    """Add ``parameter_code`` and ``unit_code`` to classified readings with their dictionary entries.

    The dictionary's own code comes first; else names are translated exactly as written, a field
    parameter as a sensor channel and a lab parameter as an analyte. The dictionary's units stand in
    for missing ones.
    """
    codes = _codes(code_map)
    vocab = F.create_map(*[F.lit(x) for pair in PARAMETER_VOCAB.items() for x in pair])
    names = codes.select("source", F.col("vocab").alias("_vocab"), F.col("source_code").alias("col_name"), F.col("code").alias("_code"))
    units = codes.where("vocab = 'unit'").select("source", F.col("source_code").alias("_units"), F.col("code").alias("unit_code"))
    out = readings.withColumn("_vocab", F.try_element_at(vocab, "category")).withColumn("_units", F.coalesce("units", "listed_units"))
    out = out.join(names, ["source", "_vocab", "col_name"], "left").join(units, ["source", "_units"], "left")
    return out.withColumn("parameter_code", F.coalesce("listed_code", "_code")).drop("_vocab", "_code", "_units")


def with_sample_ids(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``sample_id``, built by the template for the source and ``file_kind``.

    A template is a list of literal texts and of the placeholders ``<cruise>``, ``<station>``,
    ``<sample_no>``, ``<depth>`` (three decimals), ``<cast>``, ``<updown>`` (Down or Up) and
    ``<time>`` (as many digits as the rule says). Parts are joined by '_'. One that ends in ``?>``
    is left out if missing; any other missing part, or no template, makes the id null. Readings that
    don't name their cast type take that of their ``category``.
    """
    templates = rules.where("rule = 'key'").select("source", F.col("kind").alias("file_kind"), "parts", "time_digits")
    cast = F.coalesce("cast_type", default_cast_type(F.col("category")))
    values = {
        "cruise": F.col("cruise"), "station": F.col("station"), "sample_no": F.col("sample_no"), "depth": fixed3(F.col("depth")), "cast": cast,
        "updown": F.when(cast == "downcast", "Down").when(cast == "upcast", "Up"),
        "time": F.substring(F.date_format("sample_time", "yyyyMMddHHmmss"), F.lit(1), F.col("time_digits")),
    }
    known = F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value.cast("string"))])

    def part(p: Column) -> Column:
        return F.when(p.rlike("^<.*>$"), F.try_element_at(known, F.regexp_extract(p, r"^<(.*?)\??>$", 1))).otherwise(p)

    present = F.filter("parts", lambda p: ~p.endswith("?>") | part(p).isNotNull())
    texts = F.transform(present, part)
    sample_id = F.when(F.forall(texts, lambda t: t.isNotNull()), F.array_join(texts, "_"))
    return readings.join(templates, ["source", "file_kind"], "left").withColumn("sample_id", sample_id).drop("parts", "time_digits")


def with_results(readings: DataFrame) -> DataFrame:
    """Add ``result``, the value as a finite number, else null."""
    number = to_number(F.col("result_value"))
    return readings.withColumn("result", F.when(F.abs(number) < float("inf"), number))


def with_reasons(readings: DataFrame) -> DataFrame:
    """Add ``reason``: why a reading can't be loaded, null if it can.

    Readings of one key (``KEY``) must agree in all ``VALUES``; if they don't, none of them loads.
    """
    single = (
        F.when(~F.col("load"), "column not loaded").when(F.col("category").isNull(), "no category").when(F.col("sample_id").isNull(), "no sample id")
        .when(F.col("parameter_code").isNull(), "no single parameter code").when(F.col("result").isNull(), "no number")
    )
    out = readings.withColumn("reason", single)
    values = F.struct(*VALUES)
    groups = out.where("reason is null").groupBy(*KEY).agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    disagree = groups.where(~F.col("_least").eqNullSafe(F.col("_most"))).select(*KEY, F.lit(True).alias("_disagree"))
    return out.join(disagree, list(KEY), "left").withColumn("reason", F.coalesce("reason", F.when(F.col("_disagree"), "readings disagree"))).drop("_disagree")


def prepared_readings(readings: DataFrame, rules: DataFrame, code_map: DataFrame) -> DataFrame:
    """Providers' staged readings as they are loaded: ``KEY`` and ``VALUES``, with the reason of those that can't be.

    Deleted rows and missing results are left out altogether.
    """
    out = drop_missing_values(correct_identifiers(readings, rules))
    out = with_codes(with_dictionary(classify(out, rules), rules), code_map)
    flags = combine_flags(*[strip_to_null(F.col(flag)) for flag in ("qc", "qf", "qa")])
    out = with_results(with_sample_ids(out, rules)).withColumn("validator_flags", flags).withColumn("rejected", is_rejected(F.col("passed")))
    return with_reasons(out)
