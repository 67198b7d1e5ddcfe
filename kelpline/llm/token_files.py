"""Token files: whole texts as token ids, packed into 64-bit words.

Each word holds a selector in its upper 4 bits and as many ids as fit the other 60: twelve of
5 bits down to three of 20. An id too wide for that is escaped: it gets
a word of its own, as do up to two ids left over at the end of a block. Ids
run on over the documents of a file row in blocks of 512; a row keeps the word at which each
block begins, so that any block can be decoded alone, and all of them at once.

Rows of the files (Parquet), in ascending order of ``doc_id``:
``part int, seq int, doc_ids binary, lengths binary (int64 each), blocks binary (uint32 each),
words binary (uint64 each)``.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpline.llm.store import batches, new_folder
from kelpline.llm.tokens import encoder, tokenizer_file
from kelpline.sources.tables import read_table

BLOCK = 512
# Ids per word and bits per id, by selector; the last one is the escape.
COUNTS = np.array([12, 8, 6, 5, 4, 3, 1])
BITS = np.array([5, 7, 10, 12, 15, 20, 60])

FILE_SCHEMA = "part int, seq int, doc_ids binary, lengths binary, blocks binary, words binary"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words for ``ids``, and the first word of each block of 512 ids."""
    n = len(ids)
    choice = np.full(n, len(COUNTS) - 1, np.uint8)
    left = np.tile(np.arange(BLOCK, 0, -1, dtype=np.int16), n // BLOCK + 1)[:n]
    left[n - n % BLOCK :] = np.arange(n % BLOCK, 0, -1)
    for k in range(len(COUNTS) - 2, -1, -1):
        fits = ids < (1 << BITS[k])
        run = fits.copy()
        for step in range(1, COUNTS[k]):
            run[: max(n - step, 0)] &= fits[step:]
        choice[run & (left >= COUNTS[k])] = k
    starts = np.zeros(n, bool)
    at = np.arange(0, n, BLOCK)
    stop = np.minimum(at + BLOCK, n)
    while len(at):  # one word of every block at a time
        starts[at] = True
        at = at + COUNTS[choice[at]]
        keep = at < stop
        at, stop = at[keep], stop[keep]
    start = np.flatnonzero(starts)
    selector = choice[start]
    words = selector.astype(np.uint64) << np.uint64(60)
    for k in range(len(COUNTS)):
        own = np.flatnonzero(selector == k)
        first, held = start[own], words[own]
        for place in range(COUNTS[k]):
            held |= ids[first + place].astype(np.uint64) << np.uint64(place * BITS[k])
        words[own] = held
    return words, np.searchsorted(start, np.arange(0, n, BLOCK)).astype(np.uint32)


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """All ids held by ``words``, which may be those of any run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    count = COUNTS[selector]
    stop = np.cumsum(count)
    out = np.zeros(int(stop[-1]) if len(stop) else 0, np.uint32)
    for k in range(len(COUNTS)):
        own = np.flatnonzero(selector == k)
        mask = np.uint64((1 << int(BITS[k])) - 1)
        for place in range(COUNTS[k]):
            out[stop[own] - count[own] + place] = (words[own] >> np.uint64(place * BITS[k])) & mask
    return out


def write_token_files(documents: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close it with the end id, and write the files to ``path``.

    A null text is an empty one. Rows with equal keys stay apart and stand side by side; a null
    key counts as the lowest number. No rows give files without rows.
    """
    from pyspark import TaskContext

    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    lowest = -(2**63)
    ordered = (
        documents.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    seq = [0]

    def encode(table: pa.Table) -> pa.Table:
        ids, offsets = encoder(tokenizer).encode(table["text"])
        words, blocks = pack_ids(ids)
        seq[0] += 1
        row = {
            "part": [TaskContext.get().partitionId()], "seq": [seq[0]],
            "doc_ids": [table["doc_id"].to_numpy().astype(np.int64).tobytes()],
            "lengths": [np.diff(offsets).astype(np.int64).tobytes()],
            "blocks": [blocks.tobytes()], "words": [words.tobytes()],
        }
        return pa.table(row, pa.schema([("part", pa.int32()), ("seq", pa.int32())] + [(c, pa.binary()) for c in ("doc_ids", "lengths", "blocks", "words")]))

    batches(ordered, encode, FILE_SCHEMA, megabytes=4).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before; the sum is of unsigned 32-bit
    little-endian ids.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    schema = "part int, seq int, doc_id long, start long, n_tokens long, ids_crc32 long"

    def decode(parts):
        for part in parts:
            for row in part.to_pylist():
                length = np.frombuffer(row["lengths"], np.int64)
                stop = np.cumsum(length)
                ids = unpack_ids(np.frombuffer(row["words"], np.uint64))
                view = memoryview(ids.astype("<u4").view(np.uint8))
                ends = (stop * 4).tolist()
                n = len(length)
                columns = {
                    "part": np.full(n, row["part"], np.int32), "seq": np.full(n, row["seq"], np.int32),
                    "doc_id": np.frombuffer(row["doc_ids"], np.int64), "start": stop - length, "n_tokens": length,
                    "ids_crc32": np.array([zlib.crc32(view[a:b]) for a, b in zip([0, *ends], ends)], np.int64),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.append(0, stop).astype(np.int32), ids.astype(np.int32))
                yield from pa.table(columns).to_batches()

    documents = rows.mapInArrow(decode, schema + ", ids array<int>" * with_ids)
    # One row per written row of the file (a few MB of text each) gives where each begins.
    held = rows.select("part", "seq", "lengths").mapInArrow(_totals, "part int, seq int, n long")
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    whole = held.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    begin = held.select("part", "seq", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("seq_start")).join(whole, "part")
    kept = ["n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return documents.join(begin, ["part", "seq"]).select(
        F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id"),
        (F.col("start") + F.col("seq_start") + F.col("part_start")).alias("start"), *kept)


def _totals(parts):
    for part in parts:
        n = [int(np.frombuffer(x, np.int64).sum()) for x in part.column("lengths").to_pylist()]
        yield pa.record_batch({"part": part.column("part"), "seq": part.column("seq"), "n": pa.array(n, pa.int64())})


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report each document as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return read_token_files(spark, path)
