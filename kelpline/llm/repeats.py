"""Which of many texts' fingerprints occur in an earlier document, or in several.

Texts are kept in blocks of a few MB. A block sends each distinct fingerprint once, with the
least document that has it there, to the task for its range; what comes back are two bits: is
that document the first of all, and do several documents have the fingerprint. So a passage that
a third of all documents share meets in one place once per block, not once per document.

Steps build on each other: a step's fingerprints may depend on the answers to earlier ones.
Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import batches, grouped, stored

_KEYS = "bucket int, block long, step int, n int, keys binary, docs binary, several binary"
_ANSWERS = "block long, bucket int, step int, n int, first binary, several binary"
_LAST = np.iinfo(np.int64).max


def planes(values: np.ndarray) -> bytes:
    """Bytes by significance: sorted or similar numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Answers:
    """Answers for the fingerprints of one step in one block."""

    def __init__(self, keys: np.ndarray, owner: np.ndarray, docs: np.ndarray):
        """``keys`` with the text (``owner``) of each; ``docs`` has the texts' document numbers."""
        doc = docs[owner]
        order = np.argsort(keys, kind="stable")
        ordered, by_key = keys[order], doc[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        begin = np.flatnonzero(new)
        self.keys = ordered[begin]
        self.least = np.minimum.reduceat(by_key, begin) if len(begin) else by_key
        self.several = (np.maximum.reduceat(by_key, begin) if len(begin) else by_key) > self.least
        self.which = np.empty(len(keys), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.doc = doc

    def rows(self, block: int, step: int, bits: int) -> pa.Table:
        bucket = (self.keys >> np.uint64(64 - bits)).astype(np.int64)
        cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, int)
        ends = np.append(cut[1:], len(bucket))
        parts = [slice(a, b) for a, b in zip(cut.tolist(), ends.tolist())]
        return pa.table({
            "bucket": pa.array(bucket[cut], pa.int32()), "block": pa.array([block] * len(cut), pa.int64()),
            "step": pa.array([step] * len(cut), pa.int32()), "n": pa.array(ends - cut if len(cut) else cut, pa.int32()),
            "keys": pa.array([planes(self.keys[p]) for p in parts], pa.binary()),
            "docs": pa.array([planes(self.least[p]) for p in parts], pa.binary()),
            "several": pa.array([np.packbits(self.several[p]).tobytes() for p in parts], pa.binary())})

    def read(self, rows: list[dict]) -> None:
        """Take in the answers; afterwards ``earlier`` and ``several`` are known per entry."""
        rows = sorted(rows, key=lambda r: r["bucket"])
        bits = {c: np.concatenate([np.unpackbits(np.frombuffer(r[c], np.uint8), count=r["n"]) for r in rows]).astype(bool)
                if rows else np.zeros(0, bool) for c in ("first", "several")}
        self.earlier = ~bits["first"][self.which] | (self.least[self.which] < self.doc)
        self.several = bits["several"][self.which]


def _meet(table: pa.Table) -> pa.Table:
    """Merge the blocks' sorted lists of one range of fingerprints."""
    size = table["n"].to_numpy()
    keys = np.concatenate([from_planes(x, np.uint64) for x in table["keys"].to_pylist()])
    docs = np.concatenate([from_planes(x, np.int64) for x in table["docs"].to_pylist()])
    several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table["several"].to_pylist(), size)])
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    begin = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    first, shared = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[order] = np.minimum.reduceat(docs[order], begin)[group] == docs[order]
    shared[order] = ((np.diff(np.append(begin, len(keys))) > 1) | (np.maximum.reduceat(several[order], begin) > 0))[group]
    stop = np.cumsum(size)
    pack = lambda bits: pa.array([np.packbits(bits[b - n : b]).tobytes() for b, n in zip(stop, size)], pa.binary())
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": table["step"], "n": table["n"], "first": pack(first), "several": pack(shared)})


class Block:
    """Texts of one block, with the answers of the steps before."""

    def __init__(self, content: bytes, answers: list[dict], number: int = 0):
        self.number = number
        self.table = pa.ipc.open_stream(content).read_all()
        self.texts = self.table["text"]
        self.docs = self.table["doc_id"].fill_null(_LAST).to_numpy()
        self.rows = answers

    def ask(self, step: int, keys: np.ndarray, owner: np.ndarray) -> Answers:
        out = Answers(keys, owner, self.docs)
        own = [r for r in self.rows if r["step"] == step]
        if own or not len(keys):
            out.read(own)
        return out


def blocks(documents: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``block, content``: ``doc_id``, ``text`` and other columns of documents, compressed by the block."""
    from pyspark import TaskContext

    seq = [0]

    def pack(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        with pa.ipc.new_stream(sink, table.schema, options=options) as out:
            out.write_table(table.combine_chunks())
        seq[0] += 1
        return pa.table({"block": pa.array([(TaskContext.get().partitionId() << 32) + seq[0]], pa.int64()), "content": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *also)
    return grouped(batches(texts, pack, "block long, content binary", megabytes=2), "block", "text-blocks")


def ranges(held: DataFrame) -> int:
    """Into how many ranges, as a power of two, to deal the fingerprints of ``blocks``."""
    return max(6, (held.count() // 4).bit_length())


def visit(held: DataFrame, answers: DataFrame, function: Callable[[Block], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every block of ``held``, given the rows of ``answers`` for it."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = right.to_pylist()
        return pa.concat_tables([function(Block(content, rows, number)) for number, content in zip(left["block"].to_pylist(), left["content"].to_pylist())])

    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def ask(held: DataFrame, answers: DataFrame, number: int, step: Callable[[Block], Answers], bits: int) -> DataFrame:
    """Answers for one step's fingerprints in all blocks, stored."""
    keys = visit(held, answers, lambda block: step(block).rows(block.number, number, bits), _KEYS)
    return stored(keys.groupBy("bucket").applyInArrow(_meet, _ANSWERS), "answers")


def no_answers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _ANSWERS)


def settle(documents: DataFrame, steps: Sequence[Callable[[Block], Answers]], finish: Callable[[Block], pa.Table], schema: str) -> DataFrame:
    """Ask each step's fingerprints in turn, then ``finish`` every block with all answers."""
    held = blocks(documents)
    bits = ranges(held)
    answers = no_answers(documents.sparkSession)
    for number, step in enumerate(steps):
        answers = answers.unionByName(ask(held, answers, number, step, bits))
    return visit(held, answers, finish, schema)


def covered(start: np.ndarray, size: int | np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a stretch of ``size`` places from one of ``start``."""
    edges = np.bincount(start, minlength=length + 1) - np.bincount(start + size, minlength=length + 1)[: length + 1]
    return np.cumsum(edges[:length]) > 0
