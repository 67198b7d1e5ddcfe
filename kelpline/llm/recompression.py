"""Removal of repeated passages of words, found by recompression.

Recompression renames a sequence in rounds: first runs of one word, then, round by round, pairs
whose left and right members fall into opposite halves of the names. A name is a fingerprint of
what it stands for, so all documents use the same ones. Within equal passages the names agree
but for the edges, where neighbours outside have a say; each symbol therefore keeps the stretch
of words that decided it. A window whose inner symbols all occur in several documents may be
a repeat and is then compared whole; one with a symbol of a single document can't be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.repeats import Answers, Block, covered, settle
from kelpline.llm.texts import Prefix, Words, mix
from kelpline.sources.tables import read_table

WINDOW = 50
ROUNDS = 6
_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def recompress(code: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds``, and the stretch of words that decided each.

    ``first`` has the texts' first words. A stretch that reaches out of its text (by one word)
    marks a symbol at the text's edge.
    """
    n = len(code)
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    begin = np.ones(n, bool)
    begin[1:] = (code[1:] != code[:-1]) | edge[1:n]
    at = np.flatnonzero(begin)
    stop = np.append(at[1:], n)
    name = np.where(stop - at > 1, mix(code[at] + (stop - at).astype(np.uint64) * _RIGHT), code[at])
    low, high = at - 1, stop + 1  # what ends a run is the word beside it
    opens, closes = edge[at], edge[stop]
    for k in range(rounds):
        left = (mix(name + np.uint64((k + 1) * int(_LEFT) % 2**64)) >> np.uint64(63)).astype(bool)
        pair = np.zeros(len(name), bool)
        pair[:-1] = left[:-1] & ~left[1:] & ~closes[:-1]
        second = np.zeros(len(name), bool)
        second[1:] = pair[:-1]
        # A single symbol owes its state to the neighbour with which it made no pair.
        after, before = high.copy(), low.copy()
        after[:-1] = np.where(closes[:-1], high[:-1], high[1:])
        before[1:] = np.where(opens[1:], low[1:], low[:-1])
        single = ~pair & ~second
        high = np.where(single & left, np.maximum(high, after), high)
        low = np.where(single & ~left, np.minimum(low, before), low)
        to = np.flatnonzero(pair)
        name = name.copy()
        name[to] = mix(name[to] * _LEFT + mix(name[to + 1] + _RIGHT))
        high[to] = np.maximum(high[to], high[to + 1])
        low[to] = np.minimum(low[to], low[to + 1])
        closes = closes.copy()
        closes[to] = closes[to + 1]
        keep = ~second
        name, low, high, opens, closes = name[keep], low[keep], high[keep], opens[keep], closes[keep]
    return name, low, high


class _Passages:
    """The fingerprints of one block, step by step."""

    def __init__(self, block: Block, window: int):
        self.block, self.window = block, window
        self.words = Words(block.texts)
        self.owner = self.words.text_of_word()

    def symbols(self) -> Answers:
        if not len(self.owner):
            return self.block.ask(0, np.zeros(0, np.uint64), self.owner)
        name, self.low, self.high = recompress(self.words.code, self.words.first)
        inner = self.high - self.low <= self.window
        name, self.low, self.high = name[inner], self.low[inner], self.high[inner]
        return self.block.ask(0, name, self.owner[np.clip((self.low + self.high) // 2, 0, len(self.owner) - 1)])

    def windows(self) -> Answers:
        n = len(self.owner)
        alone = ~self.symbols().several
        possible = np.zeros(n, bool)
        start = np.arange(max(n - self.window + 1, 0))
        possible[: len(start)] = start + self.window <= self.words.first[1:][self.owner[: len(start)]]
        if alone.any():
            # Windows that hold the whole stretch behind a symbol of one document.
            begin = np.maximum(self.high[alone] - self.window, 0)
            size = self.low[alone] + 1 - begin
            possible &= ~covered(begin[size > 0], size[size > 0], n)
        self.start = np.flatnonzero(possible)
        keys = mix(Prefix(self.words.code).span(self.start, self.start + self.window))
        return self.block.ask(1, keys, self.owner[self.start])

    def kept(self) -> pa.Table:
        words, n = self.words, len(self.owner)
        gone = covered(self.start[self.windows_answer.earlier], self.window, n)
        counts = np.bincount(self.owner[gone], minlength=len(words.first) - 1)
        start, end, owner = words.start[~gone], words.end[~gone], self.owner[~gone]
        # Each kept word is copied with one place after it: a space, or nothing at a text's end.
        last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
        size = end - start + ~last
        stop = np.cumsum(size)
        source = np.repeat(start - (stop - size), size) + np.arange(stop[-1] if len(stop) else 0)
        text = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
        text[stop[~last] - 1] = 32
        offsets = np.append(0, np.cumsum(np.bincount(owner, size, len(words.first) - 1))).astype(np.int32)
        return pa.table({"doc_id": self.block.table["doc_id"], "text": pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)),
                         "n_words": np.diff(words.first), "n_removed": counts.astype(np.int64)})


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without passages of earlier documents.

    A word goes if a window of ``window`` words around it also stands in a document with a
    smaller number, whether or not it is kept there. Kept words are joined by one space. A null
    text has no words; a null number counts as the largest; rows with equal numbers don't
    affect each other.
    """
    def finish(block: Block) -> pa.Table:
        passages = _Passages(block, window)
        passages.windows_answer = passages.windows()
        return passages.kept()

    return settle(documents, [lambda b: _Passages(b, window).symbols(), lambda b: _Passages(b, window).windows()], finish,
                  "doc_id long, text string, n_words long, n_removed long")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-word passages that an earlier document has; kept texts are reported by digest."""
    out = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
