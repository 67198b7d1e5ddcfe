"""Removal of repeated byte strings across documents.

Suffixes are told apart by their first 50 bytes. Each block of texts is a shard with its own
sorted list of suffixes, and the shards' lists are merged by range, not sorted anew. Two earlier
steps leave few suffixes to merge. First, texts are cut where their content says so, and pieces
that an earlier document has whole are settled at once. Then every open suffix is looked up by
its least 24-byte string: suffixes whose string occurs in one document only have no equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.repeats import Answers, Block, covered, settle
from kelpline.llm.texts import byte_prefix, flat_bytes, mix
from kelpline.sources.tables import read_table

LENGTH = 50
CUT_LENGTH, CUT_BITS = 16, 6  # pieces of 64 bytes on average
ANCHOR = 24
_SPREAD = np.uint64(0x9FB21C651E98DF25)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


class _Suffixes:
    """The fingerprints of one block, step by step."""

    def __init__(self, block: Block, length: int):
        self.block, self.length = block, length
        self.data, self.offsets = flat_bytes(block.texts)
        self.prefix = byte_prefix(self.data)
        n = len(self.data)
        self.open = np.zeros(n, bool)  # suffixes with at least ``length`` bytes, not settled yet
        size = np.diff(self.offsets) - self.length + 1
        full = size > 0
        if full.any():
            self.open = covered(self.offsets[:-1][full], size[full], n)

    def text_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, place, "right") - 1

    def pieces(self) -> Answers:
        n = len(self.data)
        cut = np.zeros(n + 1, bool)
        cut[: max(n - CUT_LENGTH + 1, 0)] = (self.prefix.windows(CUT_LENGTH) * _SPREAD) >> np.uint64(64 - CUT_BITS) == 0
        cut[self.offsets] = True
        begin = np.flatnonzero(cut[:n])
        begin = begin[self.open[begin]]
        # A piece reaches to the next cut and on over what its last suffix compares.
        place = np.flatnonzero(cut)
        end = place[np.searchsorted(place, begin, "right")]
        owner = self.text_of(begin)
        self.begin, self.size = begin, end - begin
        keys = mix(self.prefix.span(begin, np.minimum(end + self.length - 1, self.offsets[1:][owner])))
        return self.block.ask(0, keys, owner)

    def anchors(self) -> Answers:
        answer = self.pieces()
        self.gone = np.zeros(len(self.data), bool)
        if answer.earlier.any():
            self.gone = covered(self.begin[answer.earlier], self.size[answer.earlier], len(self.data)) & self.open
        self.open &= ~self.gone
        place = np.flatnonzero(self.open)
        least = sliding_least(self.prefix.windows(ANCHOR) * _SPREAD, self.length - ANCHOR + 1)
        value = least[place] if len(place) else np.zeros(0, np.uint64)
        new = np.ones(len(place), bool)
        new[1:] = (value[1:] != value[:-1]) | (place[1:] != place[:-1] + 1)
        self.place, self.run = place, np.cumsum(new) - 1
        return self.block.ask(1, mix(value[new]), self.text_of(place[new]))

    def suffixes(self) -> Answers:
        several = self.anchors().several
        self.place = self.place[several[self.run]] if len(self.place) else self.place
        return self.block.ask(2, mix(self.prefix.span(self.place, self.place + self.length)), self.text_of(self.place))

    def kept(self) -> pa.Table:
        answer = self.suffixes()
        self.gone[self.place[answer.earlier]] = True
        n = len(self.data)
        gone = covered(np.flatnonzero(self.gone), self.length, n)
        sums = np.append(0, np.cumsum(gone, dtype=np.int64))
        removed = sums[self.offsets[1:]] - sums[self.offsets[:-1]]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        starts = gone.copy()
        starts[1:] &= ~gone[:-1] | edge[1:n]
        sums = np.append(0, np.cumsum(starts, dtype=np.int64))
        offsets = (self.offsets - np.append(0, np.cumsum(removed))).astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[~gone])])
        return pa.table({"doc_id": self.block.table["doc_id"], "content": text, "n_bytes": np.diff(self.offsets),
                         "n_removed": removed, "n_spans": sums[self.offsets[1:]] - sums[self.offsets[:-1]]})


def drop_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, content, n_bytes, n_removed, n_spans``: texts without strings of earlier ones.

    A byte (UTF-8) goes if ``length`` bytes around it also stand in a document with a smaller
    number, whether or not they are kept there; ``content`` has the others, in which characters
    may be cut. A null text is an empty one; a null number counts as the largest; rows with
    equal numbers don't affect each other.
    """
    if length <= ANCHOR:
        raise ValueError(f"strings need more than {ANCHOR} bytes")
    return settle(
        documents,
        [lambda b: _Suffixes(b, length).pieces(), lambda b: _Suffixes(b, length).anchors(), lambda b: _Suffixes(b, length).suffixes()],
        lambda b: _Suffixes(b, length).kept(), "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")


def string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-byte strings that an earlier document has; what is kept is reported by digest."""
    out = drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
