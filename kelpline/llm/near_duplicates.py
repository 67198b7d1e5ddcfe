"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A signature has 256 buckets. Each keeps the least shingle hash that falls into it as 16 bits:
the number of leading zeros and the ten bits after the first one. Bands of buckets, narrower for
a lower similarity, bring candidates together. Documents with equal sets are one candidate,
whatever their number.

In a group of candidates not all pairs are looked at. First every member is checked against the
group's centre, the one that shares most bands with others, which joins nearly all of a group
of edited copies. Groups with one centre then count as one. Members outside the centre's component
are compared with the rest in bounded parts: by signature, to see whose full sets are needed at all,
and then by these sets, the most similar pairs first, skipping those that are joined by then.
No step makes a row for each pair of a group.
"""

from __future__ import annotations

from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.components import components, linked
from kelpline.llm.repeats import Block, blocks
from kelpline.llm.store import stored
from kelpline.llm.texts import Words, distinct_by_text, mix
from kelpline.sources.tables import read_table

BUCKETS = 256
MANTISSA = 10
MISSED = 1e-4  # chance, at most, that the bands or a look at some buckets overlook a pair just at the threshold
PART = 1024  # members of a group in one part; a task compares one part with another
PART_SHINGLES = 1_000_000  # in all full sets of a part, about

_SETS = "doc_id long, block long, place int, n_shingles long, h1 long, h2 long, registers binary"


def registers(codes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Signatures of distinct shingles: per text 256 numbers, 0 for an empty bucket."""
    out = np.zeros((texts, BUCKETS), np.uint16)
    if len(codes):
        codes = mix(codes ^ np.uint64(0x5851F42D4C957F2D))
        slot = owner * BUCKETS + (codes >> np.uint64(56)).astype(np.int64)
        rest = (codes << np.uint64(8)) | np.uint64(255)
        order = np.argsort(slot, kind="stable")
        begin = np.flatnonzero(np.append(True, slot[order][1:] != slot[order][:-1]))
        least = np.minimum.reduceat(rest[order], begin)
        zeros = 63 - np.floor(np.log2((least >> np.uint64(11)).astype(np.float64) + 0.5)).astype(np.int64) - 11
        shifted = least << np.minimum(zeros + 1, 63).astype(np.uint64)
        out.reshape(-1)[slot[order][begin]] = ((np.minimum(zeros, 62) + 1) << MANTISSA) | (shifted >> np.uint64(64 - MANTISSA)).astype(np.int64)
    return out


def band_width(percent: int) -> int:
    """Buckets in a band: the most, up to eight, with which pairs of the wanted similarity still meet."""
    def apart(width: int) -> float:
        full, rest = divmod(BUCKETS, width)
        return (1 - (percent / 100) ** width) ** full * (1 - (percent / 100) ** rest if rest else 1)

    return max((width for width in range(1, 9) if apart(width) <= MISSED), default=1)


@lru_cache(maxsize=1 << 18)
def least_equal(percent: int, used: int, union: int) -> int:
    """How many of ``used`` filled buckets are equal, at least, in a pair of the wanted similarity.

    Each filled bucket shows one shingle of the ``union`` of both sets, and no shingle twice. So the
    fewer shingles share a bucket, the more surely the buckets tell the similarity: for short texts
    they show nearly all of the sets.
    """
    union = max(union, used)
    common = -(-percent * union // 100)
    equal = np.arange(max(0, used - union + common), min(used, common) + 1)
    ways = lambda n, k: lgamma(n + 1) - _log_factorial(k) - _log_factorial(n - k)
    chance = np.exp(ways(common, equal) + ways(union - common, used - equal) - ways(union, np.array([used])))
    return int(equal[min(np.searchsorted(np.cumsum(chance), MISSED, side="right"), len(equal) - 1)])


def _log_factorial(n: np.ndarray) -> np.ndarray:
    return np.array([lgamma(x + 1) for x in n.tolist()])


def similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows' signatures may belong to sets of the wanted similarity, and the estimates.

    Equal registers of different shingles are expected once in 2 ** MANTISSA and taken off the estimate.
    """
    used = ((a | b) > 0).sum(1)
    equal = ((a == b) & (b > 0)).sum(1)
    # At the threshold, sets of these sizes have so many shingles together; rounded up in steps of about 6 %.
    union = (size_a + size_b) * 100 / (100 + percent)
    union = np.ceil(1.06 ** np.ceil(np.log(np.maximum(union, 1)) / np.log(1.06))).astype(np.int64)
    pairs, which = np.unique(used << 32 | np.minimum(union, 64 * BUCKETS), return_inverse=True)
    least = np.array([least_equal(percent, x >> 32, x & 0xFFFFFFFF) for x in pairs.tolist()], np.int64)[which]
    possible = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    chance = 2.0**-MANTISSA
    return (equal >= least) & possible, (equal / np.maximum(used, 1) - chance) / (1 - chance)


def _bands(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes of signatures and which of them hold any shingle."""
    values = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS).astype(np.uint64)
    return band_hashes(values, width)


def band_hashes(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, filled = [], []
    for k, at in enumerate(range(0, BUCKETS, width)):
        h = np.full(len(values), k + 1, np.uint64)
        for column in range(at, min(at + width, BUCKETS)):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + values[:, column].astype(np.uint64))
        hashes.append(h)
        filled.append((values[:, at : at + width] > 0).any(1))
    return np.stack(hashes, 1), np.stack(filled, 1)


def shingle_sets(held: DataFrame, words: int) -> DataFrame:
    """Size, fingerprint and signature of each document's shingle set, from text blocks."""
    def run(parts):
        for part in parts:
            for number, content in zip(part.column("block").to_pylist(), part.column("content").to_pylist()):
                block = Block(content, [])
                texts = Words(block.texts, lower=True)
                n = len(texts.first) - 1
                codes, owner = distinct_by_text(*texts.shingles(words))
                total = [np.append(np.uint64(0), np.cumsum(mix(codes ^ np.uint64(seed)), dtype=np.uint64)) for seed in (1, 2)]
                edge = np.searchsorted(owner, np.arange(n + 1))
                sums = [(t[edge[1:]] - t[edge[:-1]]).view(np.int64) for t in total]
                signature = registers(codes, owner, n)
                yield pa.record_batch({"doc_id": block.table["doc_id"].combine_chunks(), "block": pa.array([number] * n, pa.int64()), "place": np.arange(n, dtype=np.int32),
                                       "n_shingles": np.diff(edge), "h1": sums[0], "h2": sums[1], "registers": pa.array([x.tobytes() for x in signature], pa.binary())})

    return held.mapInArrow(run, _SETS)


def candidate_groups(sets: DataFrame, width: int) -> DataFrame:
    """``key, id, size``: bands that several sets have in common."""
    def run(parts):
        for part in parts:
            table = pa.Table.from_batches([part])
            hashes, filled = _bands(table, width)
            row = np.nonzero(filled)[0]
            yield pa.record_batch({"key": hashes[filled].view(np.int64), "id": table["id"].combine_chunks().take(pa.array(row))})

    rows = sets.select("id", "registers").mapInArrow(run, "key long, id long")
    common = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(common, "key")


def reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full sets share enough of their union."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets reach the similarity."""
    def run(parts):
        for part in parts:
            keep = [reaches(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(part.column("x").to_pylist(), part.column("y").to_pylist())]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(full.select(F.col("id").alias("a"), F.col("codes").alias("x")), "a").join(full.select(F.col("id").alias("b"), F.col("codes").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _full_sets(held: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``id, codes``: whole shingle sets of the rows of ``wanted`` (``block, place, id``)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, sets = [], []
        if left.num_rows and right.num_rows:
            right = right.sort_by("place")
            block = Block(left["content"][0].as_py(), [])
            codes, owner = distinct_by_text(*Words(block.texts.take(right["place"]), lower=True).shingles(words))
            edge = np.searchsorted(owner, np.arange(right.num_rows + 1))
            ids, sets = right["id"].to_pylist(), [codes[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])]
        return pa.table({"id": pa.array(ids, pa.int64()), "codes": pa.array(sets, pa.binary())})

    return held.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(run, "id long, codes binary")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose signatures leave the similarity possible."""
    def run(parts):
        for part in parts:
            x, y = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in "xy")
            near, _ = similar(x, y, part["m"].to_numpy(), part["n"].to_numpy(), percent)
            yield part.select(["a", "b"]).filter(pa.array(near))

    side = lambda end, registers, size: sets.select(F.col("id").alias(end), F.col("registers").alias(registers), F.col("n_shingles").alias(size))
    return pairs.join(side("a", "x", "m"), "a").join(side("b", "y", "n"), "b").select("a", "b", "x", "y", "m", "n").mapInArrow(run, "a long, b long")


def _parts(stars: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Parts of groups to compare: ``centre, i, j, outer, id, component``.

    ``stars`` has the members of each centre's group but for the centre. Those outside its component
    (``outer``, in part ``i``) are to be compared with all others (in part ``j``).
    """
    component = F.coalesce("component", "id")
    rows = stars.join(labels, "id", "left").join(sets.select("id", "n_shingles"), "id").select("centre", "id", component.alias("component"), "n_shingles")
    main = stars.select(F.col("centre").alias("id")).distinct().join(labels, "id", "left").select(F.col("id").alias("centre"), component.alias("main"))
    outside = F.col("component") != F.col("main")
    parts = lambda among: F.ceil(F.greatest(F.count(F.when(among, 1)) / PART, F.sum(F.when(among, F.col("n_shingles"))) / PART_SHINGLES)).cast("int")
    open_groups = rows.join(main, "centre").groupBy("centre", "main").agg(parts(outside).alias("outs"), parts(F.lit(True)).alias("alls"), F.count("*").alias("size"))
    members = rows.join(open_groups.where("outs > 0 and size > 1"), "centre")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outer = members.where(outside).select("centre", own("outs").alias("i"), every("alls").alias("j"), F.lit(True).alias("outer"), "id", "component")
    inner = members.select("centre", every("outs").alias("i"), own("alls").alias("j"), F.lit(False).alias("outer"), "id", "component")
    return outer.unionByName(inner)


class _Meeting:
    """Rows of several parts that meet, and which pairs of them may be similar."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("centre", "ascending"), ("i", "ascending"), ("j", "ascending"), ("outer", "descending")])
        self.ids, self.component = self.table["id"].to_numpy(), self.table["component"].to_numpy()

    def candidates(self, values: np.ndarray, size: np.ndarray, percent: int):
        """Yield places and estimates of pairs between outer and other members."""
        centre, i, j, outer = (self.table[c].to_numpy() for c in ("centre", "i", "j", "outer"))
        begin = np.flatnonzero(np.append(True, (centre[1:] != centre[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
        end = np.append(begin[1:], len(centre))
        middle = begin + np.add.reduceat(outer.astype(np.int64), begin)  # the outer members come first
        pairs, held = [], 0
        for a, m, z in zip(begin.tolist(), middle.tolist(), end.tolist()):
            for at in range(a, m, 64):
                x, y = np.nonzero(self.component[at : min(at + 64, m), None] != self.component[None, m:z])
                pairs.append((x + at, y + m))
                held += len(x)
                if held > 50_000:
                    yield self._near(*map(np.concatenate, zip(*pairs)), values, size, percent)
                    pairs, held = [], 0
        if held:
            yield self._near(*map(np.concatenate, zip(*pairs)), values, size, percent)

    @staticmethod
    def _near(x, y, values, size, percent):
        for buckets in (BUCKETS // 4, BUCKETS):  # a quarter of them rules most pairs of long texts out
            near, estimate = similar(values[x, :buckets], values[y, :buckets], size[x], size[y], percent)
            x, y, estimate = x[near], y[near], estimate[near]
        return x, y, estimate


def _remaining_links(held: DataFrame, parts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of ``parts`` that are in different components so far."""
    place = ["centre", "i", "j"]

    def look(table: pa.Table) -> pa.Table:
        meeting = _Meeting(table)
        values = np.frombuffer(b"".join(meeting.table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
        needed = np.zeros(table.num_rows, bool)
        for x, y, _ in meeting.candidates(values, meeting.table["n_shingles"].to_numpy(), percent):
            needed[x] = needed[y] = True
        return meeting.table.select([*place, "outer", "id", "component"]).filter(pa.array(needed))

    def check(table: pa.Table) -> pa.Table:
        meeting = _Meeting(table)
        full = [np.frombuffer(codes, np.uint64) for codes in meeting.table["codes"].to_pylist()]
        size = np.array([len(codes) for codes in full])
        values = registers(np.concatenate(full), np.repeat(np.arange(len(full)), size), len(full))
        _, first, which = np.unique(meeting.component, return_index=True, return_inverse=True)
        label, links = first[which], []  # a place for each component
        for x, y, estimate in meeting.candidates(values, size, percent):
            order = np.argsort(-estimate, kind="stable")
            x, y = x[order], y[order]
            for at in range(0, len(x), 256):
                some = slice(at, at + 256)
                apart = label[x[some]] != label[y[some]]
                true = [(a, b) for a, b in zip(x[some][apart].tolist(), y[some][apart].tolist()) if reaches(full[a], full[b], percent)]
                if true:
                    a, b = np.array(true).T
                    label = linked(len(label), [(label[a], label[b])])[label]
                    links += true
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": meeting.ids[a], "b": meeting.ids[b]})

    def binned(rows: DataFrame, size: int) -> DataFrame:
        """Whole parts in bins of about ``size`` rows."""
        return rows.withColumn("bin", F.pmod(F.xxhash64(*place), F.lit(rows.count() // size + 1)))

    columns = "centre long, i int, j int, outer boolean, id long, component long"
    looked = binned(parts, 4 * PART).join(sets.select("id", "n_shingles", "registers"), "id").groupBy("bin").applyInArrow(look, columns)
    needed = stored(looked, "parts-to-check")
    full = _full_sets(held, sets.join(needed.select("id").distinct(), "id", "left_semi").select("block", "place", "id"), words)
    return binned(needed, PART).join(full, "id").groupBy("bin").applyInArrow(check, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of similar documents.

    Documents are linked if their sets of ``words``-word shingles (lower case, A to Z) share at
    least ``percent`` of their union. A document with fewer words has its whole sequence as its
    one shingle; one without words or text has none and is linked with nothing. ``component_id``
    is the least ``doc_id`` that links lead to. Rows that repeat a number with the same text give
    equal rows; a null number is kept apart, with a null component.
    """
    held = blocks(documents)
    sets = stored(shingle_sets(held, words), "shingle-sets")
    same = ["n_shingles", "h1", "h2"]
    first = F.min_by(F.struct("block", "place", "registers"), F.struct("doc_id", "block", "place"))
    distinct = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), first.alias("at")).select("id", *same, "at.*"), "distinct-sets")

    groups = stored(candidate_groups(distinct, band_width(percent)), "candidate-groups")
    weight = groups.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = stored(groups.join(weight, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre")), "centres")
    stars = stored(groups.join(centres, "key").where("id != centre").select("centre", "id").distinct(), "stars")

    likely = stored(_likely(stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), distinct, percent), "likely-pairs")
    ends = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = stored(_full_sets(held, distinct.join(ends, "id", "left_semi").select("block", "place", "id"), words), "full-sets")
    links = stored(confirm(likely, full, percent), "links")
    parts = stored(_parts(stars, components(links), distinct), "parts")
    labels = components(links.union(_remaining_links(held, parts, distinct, words, percent)))

    named = distinct.join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("found"))
    out = sets.drop("block", "place", "registers").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
