"""Removal of lines that many documents share, with DataFrame operations only.

Each document's distinct line keys go, as 128-bit hashes, to ranges sorted by hash, document
and position, where a key's first occurrences are counted in passing. Documents get back
bitmaps of the lines to drop, not text; runs of 63 lines without a dropped one take no room.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import stored
from kelpline.sources.tables import read_table

_BLANK = " \t\n\x0b\x0c\r"
_BITS = 63


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    plain = F.length(text) == F.octet_length(text)  # without other letters, lower() is the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shared_lines(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``row, word, bits``: the lines to drop of each row, as bits of 63-line words."""
    keys = F.transform(F.split(ascii_lower(F.col("text")), "\n", -1), lambda x: F.btrim(x, F.lit(_BLANK)))
    lines = documents.select("row", F.posexplode(keys).alias("position", "key")).where("key != ''")
    hashed = lines.select("row", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    # A key counts once a document: at its first line there.
    first = hashed.groupBy("h1", "h2", "row").agg(F.min("position").alias("position"))
    ordered = first.repartitionByRange("h1", "h2", "row", "position").sortWithinPartitions("h1", "h2", "row", "position")
    # Stored, so that the join below meets plain rows on both sides and can split a hot key.
    common = stored(ordered.groupBy("h1", "h2").count().where(F.col("count") >= least_documents).select("h1", "h2"), "common-lines")
    word = F.floor(F.col("position") / _BITS).cast("int")
    return hashed.join(common, ["h1", "h2"]).groupBy("row", word.alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, position % {_BITS})")).alias("bits"))


def drop_shared_lines(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """Drop, everywhere, lines whose key occurs in at least ``least_documents`` documents.

    A key is the line without white space at its ends, in lower case (A to Z); empty keys never
    count. All columns stay, with the kept lines as ``text``; ``n_lines`` and ``n_dropped`` are
    added. A null text is one empty line. Rows that repeat a ``doc_id`` are documents of their own.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    held = stored(documents.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"], F.lit(0).alias("_")).alias("document"),
                                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                                   F.monotonically_increasing_id().alias("row")), "line-documents")
    bitmaps = shared_lines(held, least_documents).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drop"))
    marked = held.join(bitmaps, "row", "left").withColumn("lines", F.split("text", "\n", -1))
    kept = F.expr(f"filter(lines, (x, i) -> (shiftright(coalesce(drop[cast(i div {_BITS} as int)], 0L), cast(i % {_BITS} as int)) & 1L) = 0)")
    marked = marked.withColumn("kept", F.when(F.col("drop").isNull(), F.col("lines")).otherwise(kept))
    return marked.select(
        *[F.array_join("kept", "\n").alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in columns],
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; kept texts are reported by digest."""
    out = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
