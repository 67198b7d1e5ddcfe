"""Quality rules for documents: repetition and length limits, and a perplexity band.

The language model is a Kneser-Ney model of word pairs with three discounts, counted over all
texts: a word is judged given the one before it. A pair counts once for each different word that
it follows, not each time it occurs, so copies of a text don't make it look more predictable than
others. Texts whose perplexity lies outside their language's band are rejected: above it they are
not prose of that language, below it they repeat themselves.

The model grows with the corpus and is never in one place. It is kept as arrays sorted by the
hash of a pair or word, one per range of hashes; each block of texts gets its own entries.
Pairs and words are counted in several parts, one after the other, so that only one part's
shuffle takes disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.repeats import Block, blocks, from_planes, no_answers, planes, ranges, visit
from kelpline.llm.store import Grouped, stored
from kelpline.llm.texts import Words, byte_prefix, mix
from kelpline.sources.tables import read_table

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

# Leading bits of hashes that tell words apart, pairs within one range, and words before one pair; chance collisions hardly move a count.
_WORD_BITS, _PAIR_BITS, _BEFORE_BITS = 48, 34, 20
PARTS = 4
_RUNS = "bucket int, block long, keys binary"
_PAIRS = "bucket int, block long, keys binary, times binary"
_WORDS = "bucket int, block long, keys binary, follows binary, times binary, once binary, twice binary, more binary"
_NUMBERS = ("follows", "times", "once", "twice", "more")
_TALLY = ("n1", "n2", "n3", "n4", "different", "total")


def language(column: Column) -> Column:
    """Two-letter language codes as they are; anything else counts as one more language."""
    return F.when(column.rlike("^[a-z]{2}$"), column).otherwise(F.lit(""))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, a place of each, and which of them stands at every place."""
    keys, which = np.unique(values, return_inverse=True)
    place = np.zeros(len(keys), np.int64)
    place[which] = np.arange(len(which))
    return keys, place, which


def _leading(values: np.ndarray, bits: int) -> np.ndarray:
    return values & ~np.uint64((1 << (64 - bits)) - 1)


def _before(words: Words, values: np.ndarray) -> np.ndarray:
    """The value of the word before each word; a text's first word follows 0."""
    before = np.zeros_like(values)
    before[1:] = values[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return before


def pairs(words: Words, bits: int) -> np.ndarray:
    """Fingerprints of each word with the one before it."""
    return _leading(mix(_before(words, words.code) * np.uint64(0x9E3779B97F4A7C15) + words.code), _PAIR_BITS + bits)


def vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, which of them each word is, and which the one before it is."""
    keys, which = np.unique(np.append(_leading(words.code, _WORD_BITS), np.uint64(0)), return_inverse=True)
    return keys, which[:-1], _before(words, which[:-1])  # the start of a text, 0, is the first key


def by_range(block: Block, bits: int, keys: np.ndarray, **numbers: np.ndarray) -> pa.Table:
    """Sorted ``keys`` and their numbers, one row for each range of keys."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    parts = [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return pa.table({"bucket": pa.array(bucket[edges[:-1]], pa.int32()), "block": pa.array([block.number] * len(parts), pa.int64()),
                     **{c: pa.array([planes(x[p]) for p in parts], pa.binary()) for c, x in {"keys": keys, **numbers}.items()}})


def in_part(keys: np.ndarray, part: int) -> np.ndarray:
    """Places of the keys that lie in one of ``PARTS`` equal parts of all hashes."""
    return np.flatnonzero((keys >> np.uint64(32)) * np.uint64(PARTS) >> np.uint64(32) == part)


def list_runs(block: Block, bits: int, part: int) -> pa.Table:
    """The runs of three words of a block whose last two are in one of ``PARTS`` parts of all pairs.

    A run's key is the fingerprint of these two, followed by some bits of the word before them.
    """
    words = Words(block.texts)
    keys = pairs(words, bits)
    mine = in_part(keys, part)
    before = _before(words, _before(words, words.code))[mine]
    return by_range(block, bits, np.unique(keys[mine] | _leading(before, _BEFORE_BITS) >> np.uint64(_PAIR_BITS + bits)))


def count_pairs(table: pa.Table, bits: int) -> pa.Table:
    """Count each pair of one range once for each different word before it, in whichever block."""
    blocks_runs = [from_planes(x, np.uint64) for x in table["keys"].to_pylist()]
    counts = np.zeros(sum(map(len, blocks_runs)), bool)
    counts[distinct(np.concatenate(blocks_runs))[1]] = True  # one block of those that have a run
    keys, times = [], []
    for runs, new in zip(blocks_runs, np.split(counts, np.cumsum([len(r) for r in blocks_runs])[:-1])):
        ends = _leading(runs, _PAIR_BITS + bits)
        begin = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        keys.append(planes(ends[begin]))
        times.append(planes(np.add.reduceat(new, begin, dtype=np.int64)))
    return add_up(table.select(["bucket", "block"]).append_column("keys", pa.array(keys, pa.binary())).append_column("times", pa.array(times, pa.binary())))


def add_up(table: pa.Table) -> pa.Table:
    """Add the blocks' numbers for one range of keys; the first row also tells how the first numbers spread.

    One block of those that have a key is told so by the last bit of its first number.
    """
    keys = [from_planes(x, np.uint64) for x in table["keys"].to_pylist()]
    stop = np.cumsum([len(k) for k in keys])[:-1]
    _, index, which = distinct(np.concatenate(keys))
    sums = {}
    for name in table.column_names[3:]:
        sums[name] = np.zeros(len(index), np.int64)
        np.add.at(sums[name], which, np.concatenate([from_planes(x, np.int64) for x in table[name].to_pylist()]))
    first = next(iter(sums))
    tally = [*((sums[first] == k).sum() for k in (1, 2, 3, 4)), (sums[first] > 0).sum(), sums[first].sum()]
    out = {c: x[which] for c, x in sums.items()}
    out[first] = out[first] << 1
    out[first][index] |= 1
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     **{c: pa.array([planes(x) for x in np.split(v, stop)], pa.binary()) for c, v in out.items()},
                     **{c: pa.array([int(n), *[0] * len(stop)], pa.int64()) for c, n in zip(_TALLY, tally)}})


def _numbers(rows: list[dict], name: str) -> np.ndarray:
    """One number of all keys of a block, in the order of the keys."""
    parts = [from_planes(r[name], np.int64) for r in sorted(rows, key=lambda r: r["bucket"])]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def count_words(block: Block, bits: int, part: int) -> pa.Table:
    """Numbers of a block's words in one of ``PARTS`` parts, from the pairs that the block answers for.

    ``follows``: different words before it. ``times``: the counts of the pairs that it begins.
    ``once``, ``twice``, ``more``: how many pairs it begins, by their count.
    """
    words = Words(block.texts)
    at = distinct(pairs(words, bits))[1]  # a word that ends each pair
    keys, word, context = vocabulary(words)
    times = _numbers(block.rows, "times")
    mine = (times & 1 > 0) & (times > 1)
    at, times = at[mine], times[mine] >> 1
    here = in_part(keys, part)
    count = lambda place: np.bincount(place, minlength=len(keys))[here]
    return by_range(block, bits, keys[here], follows=count(word[at]), times=np.bincount(context[at], times, len(keys)).astype(np.int64)[here],
                    once=count(context[at[times == 1]]), twice=count(context[at[times == 2]]), more=count(context[at[times > 2]]))


def discounts(tally: dict[str, int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n = [tally[f"n{k}"] for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    steps = [k - (k + 1) * y * more / less if less else k / 2 for k, less, more in zip((1, 2, 3), n, n[1:])]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(steps, 1))])


def kneser_ney(follows: np.ndarray, tally: dict[str, int]) -> np.ndarray:
    """Probability of words by how many different words they follow."""
    discount = discounts(tally)
    held_back = discount[1:] @ [tally["n1"], tally["n2"], tally["different"] - tally["n1"] - tally["n2"]]
    return (np.maximum(follows - discount[np.minimum(follows, 3)], 0) + held_back / tally["different"]) / tally["total"]


def word_bits(block: Block, words: Words, bits: int, of_pairs: dict[str, int], of_words: dict[str, int]) -> np.ndarray:
    """Bits of each word of a block given the word before it."""
    which = np.unique(pairs(words, bits), return_inverse=True)[1]
    _, word, context = vocabulary(words)
    about_pairs, about_words = ([r for r in block.rows if (r["follows"] is None) == of] for of in (True, False))
    number = lambda name: _numbers(about_words, name)
    discount = discounts(of_pairs)
    alone = kneser_ney(number("follows") >> 1, of_words)
    total = number("times")
    held_back = np.where(total > 0, discount[1] * number("once") + discount[2] * number("twice") + discount[3] * number("more"), 1.0)
    total = np.maximum(total, 1)
    times = (_numbers(about_pairs, "times") >> 1)[which]
    return -np.log2((np.maximum(times - discount[np.minimum(times, 3)], 0) + held_back[context] * alone[word]) / total[context])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, dtype=np.int64, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_twice(code: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in their text, and which are not the first of these."""
    code = code + mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(code, kind="stable")  # equal entries keep their order
    same = code[order][1:] == code[order][:-1]
    later, twice = np.zeros(len(code), bool), np.zeros(len(code), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure(words: Words) -> dict[str, np.ndarray]:
    """The rule figures of each text."""
    data, offsets = words.data, words.offsets
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    # Words of neighbouring texts may touch, which keeps the sum above zero as it should.
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:] |= data == 10
    line = np.flatnonzero(cut[:-1])
    end = np.append(line[1:], len(data)) if len(line) else line
    end = end - (data[end - 1] == 10)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, line)
    line, end = line[filled], end[filled]
    owner = np.searchsorted(offsets, line, "right") - 1
    code = byte_prefix(data).span(line, end) + (end - line).astype(np.uint64)
    again = np.bincount(owner[_seen_twice(code, owner)[1]], minlength=len(offsets) - 1)

    repeated = np.zeros(len(words.code) + 1, np.int32)
    if len(words.code):
        grams, whose = words.shingles(WINDOW)
        full = np.diff(words.first)[whose] >= WINDOW
        grams, whose = grams[full], whose[full]
        count = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
        start = words.first[:-1][whose] + np.arange(len(whose)) - (np.cumsum(count) - count)[whose]
        start = start[_seen_twice(grams, whose)[0]]
        np.add.at(repeated, start, 1)
        np.add.at(repeated, start + WINDOW, -1)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(is_symbol[data], offsets),
        "n_dup_lines": again,
        "n_repeat_words": _per_text(np.cumsum(repeated[:-1]) > 0, words.first),
    }


def judged(block: Block, bits: int, of_pairs: dict[str, int], of_words: dict[str, int]) -> pa.Table:
    """The rule figures and ``bits``, the mean bits a word, of a block's texts."""
    words = Words(block.texts)
    mean = np.zeros(len(block.texts))
    if len(words.code):
        mean = np.bincount(words.text_of_word(), word_bits(block, words, bits, of_pairs, of_words), len(mean)) / np.maximum(np.diff(words.first), 1)
    columns = {c: block.table[c] for c in block.table.column_names if c != "text"}
    return pa.table(columns | measure(words) | {"bits": mean})


def _summed(counts: DataFrame, schema: str, add: Callable[[pa.Table], pa.Table] = add_up) -> DataFrame:
    """The blocks' numbers added up by range, and how they spread; numbers that ``schema`` lacks are null."""
    names = [c.split()[0] for c in schema.split(", ")[3:]]
    out = "block long, bucket int, " + ", ".join([*(f"{c} binary" for c in names), *(f"{c} long" for c in _TALLY)])
    sums = counts.groupBy("bucket").applyInArrow(add, out)
    return sums.select("block", "bucket", *[F.col(c) if c in names else F.lit(None).cast("binary").alias(c) for c in _NUMBERS], *_TALLY)


def _spread(sums: DataFrame) -> dict[str, int]:
    return {c: n or 0 for c, n in sums.agg(*[F.sum(c).alias(c) for c in _TALLY]).first().asDict().items()}


def score(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the rule figures and ``bits``, by a model of all texts."""
    also = [c for c in documents.columns if c not in ("doc_id", "text")]
    held = blocks(documents, also)
    bits = ranges(held)
    no_rows = no_answers(documents.sparkSession)
    # Both later steps need the pairs' numbers by block: they are moved there once, a part at a time.
    numbers = Grouped(documents.sparkSession, "block", "word-numbers", "zstd")
    for part in range(PARTS):
        runs = visit(held, no_rows, lambda block, part=part: list_runs(block, bits, part), _RUNS)
        of_pairs = numbers.add(_summed(runs, _PAIRS, lambda table: count_pairs(table, bits)))
    pair_tally = _spread(of_pairs)
    known = of_pairs.where("follows IS NULL").select("block", "bucket", "times")
    for part in range(PARTS):
        both = numbers.add(_summed(visit(held, known, lambda block, part=part: count_words(block, bits, part), _WORDS), _WORDS))
    word_tally = _spread(both.where("follows IS NOT NULL"))
    kept = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in also)
    return visit(held, both.select("block", "bucket", *_NUMBERS), lambda block: judged(block, bits, pair_tally, word_tally),
                 f"doc_id long{kept}, {', '.join(f'{m} long' for m in METRICS)}, bits double")


def judge_quality(documents: DataFrame, spread: float = 3.0, short: float = 5.0, least: float = 0.2) -> DataFrame:
    """The columns of ``documents`` but ``text``, the rule figures, ``bits``, ``base_failed`` and ``kept``.

    ``documents`` has ``doc_id, lang, text`` and any others; those named like a result are dropped.
    Rejected by rule: fewer than 20 words, or over 30 % of the words in runs of eight that occur
    twice. Of the rest, texts more than ``spread`` times the quartile distance (at least ``least``
    bits) outside their language's quartiles are rejected. Means over few words vary more, so the
    distance widens by ``short`` over the root of the number of words. A null text is an empty one
    and fails the rules.
    """
    results = {*METRICS, "bits", "base_failed", "kept", "q"}
    documents = documents.select(*[c for c in documents.columns if c not in results]).withColumn("lang", language(F.col("lang")))
    scored = stored(score(documents), "quality-scores")
    scored = scored.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    # Copies count once, so that a large group of them doesn't narrow the band.
    different = scored.where("not base_failed").select("lang", "n_words", "word_chars", "bits").distinct()
    band = different.groupBy("lang").agg(F.percentile_approx("bits", [0.25, 0.75], 10_000).alias("q"))
    allowed = spread * (1 + short / F.sqrt(F.greatest("n_words", F.lit(1)))) * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(least))
    inside = F.col("bits").between(F.col("q")[0] - allowed, F.col("q")[1] + allowed)
    # A language is one of at most 677, so the bands fit any task.
    return scored.join(F.broadcast(band), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("q")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and verdict for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge_quality(documents).select("doc_id", *METRICS, "base_failed", "kept", F.pow(F.lit(2.0), "bits").alias("perplexity"))
