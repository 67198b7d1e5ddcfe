"""Prepare a document corpus for training: from raw documents to packed sequences.

Each stage takes what the one before kept, written as Parquet and read again, so that lost
executors cost no more than the running stage. All stages but the last return the columns of
the documents; rows that repeat a document are treated alike. A stage's intermediate tables are
removed when the next one starts on its written result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.decontamination import find_items
from kelpline.llm.lines import drop_shared_lines
from kelpline.llm.near_duplicates import near_duplicates
from kelpline.llm.packing import pack, pieces
from kelpline.llm.quality import judge_quality
from kelpline.llm.store import Scratch, stored
from kelpline.llm.tokens import tokenizer_file
from kelpline.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_scratch = Scratch()


def _tidy(stage: Stage) -> Stage:
    """``stage``, removing first what earlier stages have left."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _scratch.remove(spark, read_by=docs)
        with _scratch:
            return stage(spark, docs, sf_dir)

    return run


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for those whose number is in ``gone``."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _document(docs: DataFrame, *but: str) -> Column:
    """All columns of ``docs`` as one, so that no name of theirs can clash."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in but]).alias("document")


@_tidy
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules and read like their language."""
    content = ["doc_id", "lang", "text"]  # the verdict depends on these alone
    keys = [F.xxhash64(F.lit(seed), *content).alias(f"h{seed}") for seed in (1, 2)]
    rejected = judge_quality(docs.select(*content, *keys)).where("not kept").select("h1", "h2").distinct()
    return docs.select(*keys, _document(docs)).join(rejected, ["h1", "h2"], "left_anti").select("document.*")


@_tidy
def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_shared_lines(docs.select("text", _document(docs, "text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new[c] if c in new else F.col("document").getField(c) for c in docs.columns]).toDF(*docs.columns)


@_tidy
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest number."""
    return _without(docs, near_duplicates(docs).where("not kept"))


@_tidy
def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, find_items(docs, read_table(spark, sf_dir, "benchmark")))


@_tidy
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts, placed into sequences of at most 4096."""
    return pack(stored(pieces(docs, tokenizer_file(), with_ids=True), "pieces"))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
