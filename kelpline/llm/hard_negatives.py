"""Hard negatives: vectors of another label that score a little below an anchor's positives.

All vectors are sorted by label and along a Hilbert curve and written as Parquet rows of up to a few
thousand vectors each. Beside its vectors such a block has the least and greatest value of every
dimension. From these, interval arithmetic gives the lowest and highest score that an anchor can have
with anything in the block, so that only blocks that may hold a wanted score are read for it.

Anchors are searched for in parts, blocks in bins; a task compares one part with one bin. Positives
come first, then the windows below their scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelpline.llm.store import stored
from kelpline.llm.vectors import matrix, usable, whole
from kelpline.session import shuffle_partitions

BLOCK = 4096  # vectors in a block
BLOCKS = 4  # blocks in a bin
ANCHORS = 4096  # anchors in a part, about
BITS = 2  # of every component, for the place on the curve
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_BLOCK = "block long, label long, low array<long>, high array<long>, ids array<long>, vectors binary"
_ANCHOR = "anchor_id long, label long, vector array<long>, home long"
_WINDOW = "array<struct<positive_id: long, positive_score: long, least: long, most: long>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def hilbert_keys(vectors: np.ndarray, span: int) -> list[bytes]:
    """Places on a Hilbert curve through the cube from ``-span`` to ``span``, as sortable bytes."""
    n, dimensions = vectors.shape
    top = (1 << BITS) - 1
    x = np.clip((vectors + span) * (top + 1) // (2 * span + 1), 0, top).astype(np.uint8).T.copy()
    # Turn and mirror the axes as the curve does, from the largest cells to the smallest.
    for level in range(BITS - 1, 0, -1):
        inner = np.uint8((1 << level) - 1)
        for d in range(dimensions):
            upper = (x[d] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[d]) & inner).astype(np.uint8)
            x[0] ^= np.where(upper, inner, swapped)
            x[d] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(n, np.uint8)
    for level in range(BITS - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= turn
    bits = np.concatenate([x >> level & 1 for level in range(BITS - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(bits.T, axis=1)]


def _block(number: int, label: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids)  # of equal scores the first is then that with the least number
    return pa.record_batch({"block": pa.array([number], pa.int64()), "label": pa.array([label], pa.int64()),
                            "low": pa.array([vectors.min(0)], pa.list_(pa.int64())), "high": pa.array([vectors.max(0)], pa.list_(pa.int64())),
                            "ids": pa.array([ids[order]], pa.list_(pa.int64())), "vectors": pa.array([vectors[order].astype(np.int32).tobytes()], pa.binary())})


def candidate_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of ``rows`` (``vec_id, label, vector``), each with one label, in order of the curve."""
    spark = rows.sparkSession
    span = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0

    def place(parts):
        for part in parts:
            yield part.append_column("place", pa.array(hilbert_keys(matrix(pa.chunked_array([part["vector"]]), dimensions), span), pa.binary()))

    def cut(parts):
        from pyspark import TaskContext

        number, held, label = TaskContext.get().partitionId() << 32, [], None
        for part in parts:
            labels, ids = part["label"].to_numpy(), part["vec_id"].to_numpy()
            vectors = matrix(pa.chunked_array([part["vector"]]), dimensions)
            edges = np.flatnonzero(np.diff(labels)) + 1
            for at, end in zip([0, *edges], [*edges, len(ids)]):
                while at < end:
                    size = sum(len(i) for i, _ in held)
                    if held and (labels[at] != label or size == BLOCK):
                        yield _block(number, label, *map(np.concatenate, zip(*held)))
                        number, held, size = number + 1, [], 0
                    stop, label = min(end, at + BLOCK - size), labels[at]
                    held.append((ids[at:stop], vectors[at:stop]))
                    at = stop
        if held:
            yield _block(number, label, *map(np.concatenate, zip(*held)))

    placed = rows.mapInArrow(place, "vec_id long, label long, vector array<long>, place binary")
    order = ["label", "place", "vec_id"]
    ranged = placed.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    return stored(ranged.select("vec_id", "label", "vector").mapInArrow(cut, _BLOCK), "candidate-blocks")


def _vectors(data: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, dimensions).astype(np.float64)


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each vector with anything between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _anchors(blocks: DataFrame, every: int, positives: int, dimensions: int) -> DataFrame:
    """Anchors with a window for their positives: no lower than what their own block offers."""
    def run(parts):
        for part in parts:
            for row in part.to_pylist():
                ids, vectors = np.array(row["ids"]), _vectors(row["vectors"], dimensions)
                own = np.flatnonzero(ids % every == 0)
                if not len(own):
                    continue
                least = np.full(len(own), _LEAST)
                if len(ids) > positives:
                    scores = vectors[own] @ vectors.T
                    scores[np.arange(len(own)), own] = -np.inf
                    least = np.partition(scores, -positives, axis=1)[:, -positives].astype(np.int64)
                windows = [[{"positive_id": None, "positive_score": None, "least": x, "most": _MOST}] for x in least.tolist()]
                yield pa.record_batch({"anchor_id": ids[own], "label": pa.array([row["label"]] * len(own), pa.int64()), "vector": pa.array(list(vectors[own].astype(np.int64)), pa.list_(pa.int64())),
                                       "home": pa.array([row["block"]] * len(own), pa.int64()),
                                       "windows": pa.array(windows, pa.list_(pa.struct({"positive_id": pa.int64(), "positive_score": pa.int64(), "least": pa.int64(), "most": pa.int64()})))})

    return blocks.mapInArrow(run, f"{_ANCHOR}, windows {_WINDOW}")


class _Part:
    """Anchors of a part and their windows as arrays, padded with windows that nothing fits."""

    def __init__(self, table: pa.Table, dimensions: int):
        self.ids, self.labels = table["anchor_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = matrix(table["vector"], dimensions).astype(np.float64)
        self.windows = table["windows"].to_pylist()
        width = max((len(w) for w in self.windows), default=0)
        self.least, self.most = np.full((len(self.ids), width), np.inf), np.full((len(self.ids), width), -np.inf)
        for i, windows in enumerate(self.windows):
            for k, w in enumerate(windows):
                self.least[i, k], self.most[i, k] = w["least"], w["most"]

    def wants(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray, same: bool) -> np.ndarray:
        """Which anchors (rows) may find a wanted score in which blocks (columns)."""
        lowest, highest = _bounds(self.vectors, low.astype(np.float64), high.astype(np.float64))
        fits = np.zeros(lowest.shape, bool)
        for k in range(self.least.shape[1]):
            fits |= (highest >= self.least[:, k, None]) & (lowest <= self.most[:, k, None])
        return fits & ((self.labels[:, None] == labels) == same)


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same: bool, count: int, dimensions: int) -> DataFrame:
    """Per anchor and window the best ``count`` vectors of the ``same`` or of other labels.

    ``anchors`` has a ``part``. Higher scores come first, of equal ones the smaller number.
    """
    number = lambda table, name: np.stack(table[name].to_numpy()).astype(np.int64)
    zones = blocks.select("block", "label", "low", "high")
    parts = anchors.select(F.col("part").alias("part")).distinct()
    sections = -(-zones.count() // ANCHORS)  # zone maps are small; a section of them is looked at with a part of the anchors
    section = F.pmod(F.xxhash64("block"), F.lit(max(sections, 1))).cast("int").alias("section")
    every_section = F.explode(F.sequence(F.lit(0), F.lit(max(sections, 1) - 1))).alias("section")

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = np.zeros(0, np.int64)
        if left.num_rows and right.num_rows:
            wants = _Part(right, dimensions).wants(number(left, "low"), number(left, "high"), left["label"].to_numpy(), same)
            wanted = left["block"].to_numpy()[wants.any(0)]
        return pa.table({"block": wanted, "part": pa.array([left["part"][0].as_py()] * len(wanted) if len(wanted) else [], pa.int32())})

    # Every part of the anchors meets every section of the zone maps.
    listed = zones.select("*", section).join(parts.select("part", every_section), "section")
    asked = anchors.select("*", every_section)
    reads = listed.groupBy("part", "section").cogroup(asked.groupBy("part", "section")).applyInArrow(choose, "block long, part int")

    bins = -(-blocks.count() // BLOCKS)
    reads = stored(reads.withColumn("bin", F.pmod(F.xxhash64("block"), F.lit(max(bins, 1))).cast("int")), "blocks-to-read")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            part = _Part(right, dimensions)
            for block in left.to_pylist():
                labels = np.array([block["label"]])
                rows = np.flatnonzero(part.wants(np.array([block["low"]]), np.array([block["high"]]), labels, same)[:, 0])
                ids, vectors = np.array(block["ids"]), _vectors(block["vectors"], dimensions)
                for at in range(0, len(rows), 512):
                    some = rows[at : at + 512]
                    scores = part.vectors[some] @ vectors.T
                    scores[part.ids[some, None] == ids] = np.nan  # an anchor isn't its own partner
                    for k in range(part.least.shape[1]):
                        fit = np.where((scores >= part.least[some, k, None]) & (scores <= part.most[some, k, None]), scores, -np.inf)
                        for _ in range(min(count, len(ids))):
                            best = fit.argmax(1)
                            value = fit[np.arange(len(some)), best]
                            found = np.flatnonzero(value > -np.inf)
                            if not len(found):
                                break
                            out.append((some[found], np.full(len(found), k), ids[best[found]], value[found].astype(np.int64)))
                            fit[np.arange(len(some)), best] = -np.inf
        if not out:
            return pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")]).empty_table()
        row, k, ids, scores = map(np.concatenate, zip(*out))
        window = [part.windows[i][j] for i, j in zip(row.tolist(), k.tolist())]
        return pa.table({"anchor_id": part.ids[row], "positive_id": pa.array([w["positive_id"] for w in window], pa.int64()),
                         "positive_score": pa.array([w["positive_score"] for w in window], pa.int64()), "vec_id": ids, "score": scores})

    content = blocks.join(reads, "block").select("part", "bin", "label", "low", "high", "ids", "vectors")
    sent = anchors.join(reads.select(F.col("part").alias("part"), F.col("bin").alias("bin")).distinct(), "part")
    found = content.groupBy("part", "bin").cogroup(sent.groupBy("part", "bin")).applyInArrow(compare, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   dimensions: int = 64, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``; an anchor's positives are the
    ``positives`` best other rows of its label. For each of them the best ``negatives`` rows of other
    labels are returned whose score lies within ``percent`` of the positive's; a positive without any
    has no row. A score is the inner product, each component x taken as floor(``scale`` * x); of equal
    scores the smaller ``vec_id`` comes first.

    Rows without number or label, and vectors that don't have exactly ``dimensions`` finite components,
    take no part. Of rows that repeat a number one counts, the least by label and vector.
    """
    rows = embeddings.where(usable("embedding", dimensions) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole("embedding", scale).alias("vector")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    blocks = candidate_blocks(rows, dimensions)
    anchors = stored(_anchors(blocks, every, positives, dimensions), "anchors")
    # Neighbours on the curve stay together, so that a part needs few blocks.
    tasks = shuffle_partitions(embeddings.sparkSession)
    parts = max(1, -(-anchors.count() // ANCHORS))
    part = F.least(F.floor(F.shiftright("home", 32) * parts / tasks), F.lit(parts - 1)).cast("int").alias("part")
    anchors = anchors.select("*", part)

    found = stored(best_in_windows(anchors, blocks, True, positives, dimensions), "positives")
    low, high = percent
    window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(F.col("score") * low / F.lit(100).cast("decimal(3,0)")).cast("long").alias("least"), F.floor(F.col("score") * high / F.lit(100).cast("decimal(3,0)")).cast("long").alias("most"))
    windows = found.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    wanted = stored(anchors.drop("windows").join(windows, "anchor_id"), "anchor-windows")
    out = best_in_windows(wanted, blocks, False, negatives, dimensions)
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
