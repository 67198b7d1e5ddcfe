"""Packing documents into training sequences of a fixed length.

Pieces are placed online by best fit with a bounded number of open sequences: each piece goes
to the open sequence with the least free room that holds it. Open sequences are kept by free
room, with one bit per amount of room that occurs, so the search is a shift of one number. Over
the bound, the fullest sequence closes first.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import batches, small_batches, stored
from kelpline.llm.tokens import encoder, forget_encoders, tokenizer_file
from kelpline.sources.tables import read_table

PIECES_PER_TASK = 20_000


class OpenSequences:
    """Open sequences of ``size`` tokens, at most ``most`` of them."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms = 0  # bit r is set if a sequence with r free tokens is open
        self.open = self.begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms &= ~(1 << room)
            self.open -= 1
        else:
            room, number = self.size, self.begun
            self.begun += 1
        left = room - length
        if left:
            self.by_room[left].append(number)
            self.rooms |= 1 << left
            self.open += 1
            if self.open > self.most:
                fullest = (self.rooms & -self.rooms).bit_length() - 1
                self.by_room[fullest].pop()
                self.open -= 1
                if not self.by_room[fullest]:
                    self.rooms &= ~(1 << fullest)
        return number, self.size - room


def pieces(documents: DataFrame, tokenizer: str, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """Cut texts, as ids closed by the end id, into pieces of at most ``size`` ids.

    Only texts with more ids are cut. A null text is an empty one and gives the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(table: pa.Table) -> pa.Table:
        ids, offsets = encoder(tokenizer).encode(table["text"])
        count = -(-np.diff(offsets) // size)
        row = np.repeat(np.arange(len(count)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = offsets[:-1][row] + piece * size
        end = np.minimum(begin + size, offsets[1:][row])
        view = memoryview(ids.astype("<u4").view(np.uint8))
        sums = [zlib.crc32(view[a:b]) for a, b in zip((begin * 4).tolist(), (end * 4).tolist())]
        columns = {
            "doc_id": table["doc_id"].combine_chunks().take(pa.array(row)), "piece": piece.astype(np.int32),
            "start": piece * size, "length": end - begin, "ids_crc32": np.array(sums, np.int64),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32), ids.astype(np.int32))
        return pa.table(columns)

    return batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), cut, schema)


def pack(pieces: DataFrame, size: int = 4096, most_open: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Tasks pack ``PIECES_PER_TASK`` pieces each, in no order by length, and number their
    sequences apart. No rows give no sequences.
    """
    from pyspark import TaskContext

    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def run(parts):
        forget_encoders()  # the words that this worker knows take more room than its pieces
        open_sequences = OpenSequences(size, most_open)
        base = TaskContext.get().partitionId() << 40
        for part in parts:
            placed = np.array([open_sequences.place(n) for n in part.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])], [*part.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return small_batches(pieces.repartition(tasks)).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(stored(pieces(read_table(spark, data_dir, "documents"), tokenizer_file()), "pieces"))
