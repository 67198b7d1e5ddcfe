"""Finding test items inside training documents.

An item counts as found in a document that contains 80 % of its five-word shingles. Items are
partitioned by size; each has as its signature its shingles of least hash, as many as one more
than the share a document may lack at the partition's largest size. A document that contains
the item therefore has at least one shingle of the signature, so no match is missed. Documents
that meet a signature are checked against the item's whole set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import batches
from kelpline.llm.texts import Words, distinct_by_text
from kelpline.sources.tables import read_table

SHINGLE = 5
CONTAINED = 80  # percent
ITEMS_PER_BLOCK = 20_000


class ItemIndex:
    """Signatures and full shingle sets of a bounded block of items, for one shingle size."""

    def __init__(self, items: np.ndarray, codes: np.ndarray, owner: np.ndarray):
        """``codes`` are the distinct shingles of each item, sorted by ``owner``."""
        self.items = items
        self.count = np.bincount(owner, minlength=len(items))
        order = np.lexsort((owner, codes))
        self.codes, self.owner = codes[order], owner[order]
        # Size partitions double: 1, 2, 3-4, 5-8, ...
        upper = 1 << np.ceil(np.log2(np.maximum(self.count, 1))).astype(int)
        length = upper * (100 - CONTAINED) // 100 + 1
        rank = np.arange(len(owner)) - (np.cumsum(self.count) - self.count)[owner]
        self.signature = np.unique(codes[rank < length[owner]])

    def search(self, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and number of shared shingles of every match among texts' shingles."""
        nothing = np.zeros(0, np.int64)
        if not len(self.signature) or not len(codes):
            return nothing, nothing, nothing
        at = np.minimum(np.searchsorted(self.signature, codes), len(self.signature) - 1)
        candidates = np.zeros(int(owner.max()) + 1, bool)
        candidates[owner[self.signature[at] == codes]] = True
        own = candidates[owner]
        codes, owner = distinct_by_text(codes[own], owner[own])
        low, high = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, "right")
        hits = high - low
        entry = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        pair, shared = np.unique(np.repeat(owner, hits) * len(self.items) + self.owner[entry], return_counts=True)
        text, item = pair // len(self.items), pair % len(self.items)
        found = 100 * shared >= CONTAINED * self.count[item]
        return text[found], item[found], shared[found]


def item_indexes(items: pa.Table) -> list[tuple[int, ItemIndex]]:
    """Indexes by shingle size: items shorter than five words are matched as a whole."""
    words = Words(items["text"], lower=True)
    count = np.diff(words.first)
    out = []
    for size in range(1, SHINGLE + 1):
        codes, owner = distinct_by_text(*words.shingles(size))
        own = (count[owner] >= SHINGLE) if size == SHINGLE else (count[owner] == size)
        if own.any():
            out.append((size, ItemIndex(items["item_id"].to_numpy(), codes[own], owner[own])))
    return out


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_shared, n_item``: every item found in every document.

    Words are compared in lower case (A to Z). Empty and null texts match nothing. Items go out
    to the tasks in blocks of ``ITEMS_PER_BLOCK``, so any number of them can be searched for.
    Repeated rows on either side give repeated matches.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, -(-items.count() // ITEMS_PER_BLOCK)))))
    schema = "doc_id long, item_id long, n_shared long, n_item long"
    found = spark.createDataFrame([], schema)
    for block in sorted(r.block for r in items.select("block").distinct().collect()):
        own = items.where(F.col("block") == block).orderBy("item_id").toArrow()
        if own["item_id"].null_count:
            raise ValueError("a test item without item_id can't be reported")
        shared = spark.sparkContext.broadcast(item_indexes(own))

        def search(table: pa.Table, shared=shared) -> pa.Table:
            words = Words(table["text"], lower=True)
            ids = table["doc_id"].combine_chunks()
            parts = []
            for size, index in shared.value:
                codes, owner = words.shingles(size)
                full = np.diff(words.first)[owner] >= size
                text, item, n = index.search(codes[full], owner[full])
                parts.append(pa.table({"doc_id": ids.take(pa.array(text)), "item_id": pa.array(index.items[item], pa.int64()),
                                       "n_shared": pa.array(n, pa.int64()), "n_item": pa.array(index.count[item], pa.int64())}))
            return pa.concat_tables(parts) if parts else pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "n_shared", "n_item")]).empty_table()

        found = found.unionByName(batches(documents, search, schema))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
