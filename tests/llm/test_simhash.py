"""Similar fingerprints against comparison of all pairs, over small made-up texts and numbers."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from kelpline.llm import simhash
from kelpline.llm.components import linked

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], radius: int) -> dict[int, int]:
    found = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= radius and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(3)
    base = [[f"w{r.randrange(500)}" for _ in range(300)] for _ in range(4)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "two\x0bWords", 6: "É é É"}
    for i in range(7, 90):  # texts edited step by step
        own = base[i % 4]
        own[r.randrange(300)] = f"w{r.randrange(500)}"
        texts[i] = r.choice(["  ", "\n", " "]).join(own)
    texts[90] = "long " * 200_000 + "tail"
    rows = [(i, t, "x", i) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code string, id long").repartition(3)
    codes = {i: plain_fingerprint(t, 3) for i, t in texts.items()}
    want = {(i, f"{codes[i]:016x}", component) for i, component in plain_components(codes, 3).items()}
    assert {tuple(row) for row in simhash.simhash_groups(documents, words=3).collect()} == want
    assert len({component for _, _, component in want}) < 70


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_pairs_equal_those_of_all_pairs(radius):
    r = np.random.default_rng(radius)
    values = np.sort(r.integers(0, 2**64, 300, dtype=np.uint64))
    values[1::2] = values[::2] ^ (np.uint64(1) << r.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(7) << r.integers(0, 60, 150).astype(np.uint64))
    end = np.repeat([5, 6, 150, 300], [5, 1, 144, 150])
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(values, end, radius) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, end[i]) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_crowded_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    r = random.Random(5)
    codes = {i: 0xABCD << 48 | r.getrandbits(9) << 20 for i in range(80)} | {100 + i: r.getrandbits(64) for i in range(80)}
    codes = {i: c for c, i in {c: i for i, c in codes.items()}.items()}
    rows = [(i, int(np.uint64(c).view(np.int64))) for i, c in codes.items()]
    links = simhash.close_links(spark.createDataFrame(rows, "id long, code long"), 2)
    a, b = zip(*[(x.a, x.b) for x in links.collect()])
    place = {i: k for k, i in enumerate(sorted(codes))}
    label = linked(len(place), [(np.array([place[x] for x in a]), np.array([place[x] for x in b]))])
    want = plain_components(codes, 2)
    assert {i: sorted(codes)[label[k]] for i, k in place.items()} == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).count() == 0


def test_null_and_repeated_numbers(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c"), (None, None)]
    got = sorted((str(x.doc_id), x.component_id) for x in simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("7", 7), ("7", 7), ("9", 7), ("None", None), ("None", None)]
