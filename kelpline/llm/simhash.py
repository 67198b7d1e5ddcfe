"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints meet where they agree on a part of their bits. If two differ in at most ``radius``
bits, one of ``radius + 1`` parts is equal in both, so nothing is overlooked. Where too many meet,
they are dealt out again by parts of the bits that are left. After a few such steps so few bits
are free that a group can't be large, however the fingerprints are spread.

Inside a group, fingerprints are stored by bit planes, 64 of them to a word, and one fingerprint
is compared with 64 at a time: differing bits go into carry-save counters, and words in which all
distances have passed the radius are left behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.components import components, linked
from kelpline.llm.store import batches, stored
from kelpline.llm.texts import LOWER, Words
from kelpline.sources.tables import read_table

SEED = 42
CROWD = 1 << 14  # fingerprints that are compared as one group; larger groups are split by further bits
AT_ONCE = 1 << 16  # shingles hashed, or words of 64 distances counted, in one go
_ALL = np.uint64(2**64 - 1)


def _spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words in lower case, each followed by one space, and where each starts."""
    size = words.end - words.start
    start = np.append(0, np.cumsum(size + 1))
    source = np.repeat(words.start - start[:-1], size + 1) + np.arange(start[-1])
    out = LOWER[words.data[np.minimum(source, len(words.data) - 1)]] if len(size) else words.data[:0]
    out[start[1:] - 1] = 32
    return out.tobytes(), start


def text_fingerprints(texts: pa.ChunkedArray, size: int) -> np.ndarray:
    """SimHash of each text over its runs of ``size`` words, repeats included.

    A text with fewer words counts as one run; one without words has fingerprint 0.
    """
    words = Words(texts)
    data, start = _spaced(words)
    first, last = words.first[:-1], words.first[1:]
    runs = np.where(last > first, np.maximum(last - first - size + 1, 1), 0)
    edge = np.append(0, np.cumsum(runs))
    owner = np.repeat(np.arange(len(runs)), runs)
    begin = first[owner] + np.arange(edge[-1]) - edge[owner]
    stop = start[np.minimum(begin + size, last[owner])] - 1
    begin = start[begin]
    count = np.zeros((len(runs), 64), np.int64)
    for at in range(0, edge[-1], AT_ONCE):
        part = slice(at, at + AT_ONCE)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(begin[part].tolist(), stop[part].tolist())), np.uint64, len(begin[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        text, begins = np.unique(owner[part], return_index=True)
        count[text] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    return np.packbits(2 * count > runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, code``: the fingerprint of every document as a signed number."""
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"doc_id": table["doc_id"], "code": text_fingerprints(table["text"], size).view(np.int64)})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return batches(texts, run, "doc_id long, code long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``k`` has bit ``k`` of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little").transpose(2, 0, 1)).view(np.uint64)[:, :, 0]


def close_pairs(values: np.ndarray, end: np.ndarray, radius: int):
    """Yield arrays of places ``i < j < end[i]`` whose values differ in at most ``radius`` bits."""
    planes = bit_planes(values)
    place = np.arange(len(values))
    words = np.where(end > place + 1, (end - 1) // 64 - (place + 1) // 64 + 1, 0)
    edge = np.append(0, np.cumsum(words))
    # Counters start so high that they run over when a distance passes the radius.
    digits = radius.bit_length()
    start = [_ALL if ((1 << digits) - 1 - radius) >> k & 1 else np.uint64(0) for k in range(digits)]
    for at in range(0, edge[-1], AT_ONCE):
        task = np.arange(at, min(at + AT_ONCE, edge[-1]))
        row = np.searchsorted(edge, task, side="right") - 1
        word = (row + 1) // 64 + task - edge[row]
        low = np.maximum(row + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(end[row] - 64 * word, 64).astype(np.uint64)
        far = ~((_ALL << low) & (_ALL >> (np.uint64(64) - high)))
        counters = [np.full(len(row), c) for c in start]
        for k in range(64):
            carry = planes[k, word] ^ (np.uint64(0) - (values[row] >> np.uint64(k) & np.uint64(1)))
            for d, digit in enumerate(counters):
                counters[d], carry = digit ^ carry, digit & carry
            far |= carry
            if k % 8 == 7:
                near = far != _ALL
                row, word, far, counters = row[near], word[near], far[near], [c[near] for c in counters]
        which, bit = np.nonzero(np.unpackbits(~far.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[which], 64 * word[which] + bit


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all rows of ``prints`` (``id``, distinct ``code``) within ``radius`` bits."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("path", "ascending"), ("key", "ascending")])
        path, key, ids, code = (table[c].to_numpy() for c in ("path", "key", "id", "code"))
        begin = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (key[1:] != key[:-1])))
        size = np.diff(np.append(begin, len(key)))
        first = linked(len(ids), close_pairs(code.view(np.uint64), np.repeat(begin + size, size), radius))
        other = first != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[first[other]]})

    links, fixed = None, 0
    total = prints.count()
    # ``turned`` has the bits that a group agrees on in front.
    rows = prints.select("id", "code", F.col("code").alias("turned"), F.lit(0).cast("long").alias("path"))
    while True:
        free = 64 - fixed
        width = max(free // (radius + 1), 1)
        rest = F.col("turned").bitwiseAND(F.lit(-1 if free == 64 else (1 << free) - 1))
        turns = [F.when(F.lit(s == 0), rest).otherwise(F.shiftleft(rest, s).bitwiseOR(F.shiftrightunsigned(rest, free - s)).bitwiseAND(F.lit(-1 if free == 64 else (1 << free) - 1)))
                 for s in range(0, min(width * (radius + 1), free), width)]
        head = F.col("turned") - rest
        dealt = F.posexplode(F.array(*[head.bitwiseOR(turn) for turn in turns])).alias("part", "turned")
        rows = rows.select("id", "code", (F.col("path") * (radius + 1)).alias("path"), dealt).withColumn("path", F.col("path") + F.col("part")).drop("part")
        fixed += width
        rows = rows.withColumn("key", F.shiftrightunsigned("turned", 64 - fixed))
        crowded = stored(rows.groupBy("path", "key").agg(F.count("*").alias("size")).where(F.col("size") > CROWD).select("path", "key"), "crowded-keys")
        last = crowded.isEmpty()
        settled = rows if last else rows.join(crowded, ["path", "key"], "left_anti")
        bins = max(1, total * len(turns) // 50_000)
        found = settled.withColumn("bin", F.pmod(F.xxhash64("path", "key"), F.lit(bins))).groupBy("bin").applyInArrow(compare, "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        rows = stored(rows.join(crowded, ["path", "key"], "left_semi").drop("key"), "crowded-prints")
        total = rows.count()


def simhash_groups(documents: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of documents with similar fingerprints.

    A fingerprint is made of the runs of ``words`` words (lower case, A to Z) of the whole text,
    repeats included, and written as 16 hexadecimal digits. Fingerprints are linked if at most
    ``radius`` bits differ. ``component_id`` is the least ``doc_id`` that links lead to. Null and
    empty texts have fingerprint 0 and are linked like any other. A null number is kept, with a
    null component. Rows that repeat a number are each fingerprinted; other columns are ignored.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(prints.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    labels = components(close_links(distinct, radius))
    named = distinct.join(labels, "id", "left").select("code", F.coalesce("component", "id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("found")).alias("component_id")
    return prints.join(named, "code", "left").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), component)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word runs differ in at most three bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), words=3)
