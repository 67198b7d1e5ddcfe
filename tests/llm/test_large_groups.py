"""One large group of edited copies, and strings that simple polynomial hashes can't tell apart."""

from __future__ import annotations

import random

import pytest

from kelpline.llm import near_duplicates, quality, recompression


def shingles(text: str, size: int) -> set:
    w = text.split()
    return {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}


@pytest.mark.parametrize("part", [16, 1024])
def test_group_of_copies_around_the_threshold_equals_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    r = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for i in range(260):  # most are edited from the first text, some from the one before
        own = list(base) if i % 3 else texts[-1].split() if texts else list(base)
        for _ in range(r.choice([1, 2, 3, 4])):
            own[r.randrange(120)] = f"e{r.randrange(10**6)}"
        texts.append(" ".join(own))
    sets = [shingles(t, 3) for t in texts]
    label = list(range(len(texts)))
    links = [(a, b) for a in label for b in label[:a] if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert 2 < len(set(label)) < 250
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(frame, 3, 85).collect()}
    assert got == dict(enumerate(label))


def test_strings_with_equal_polynomials_stay_apart(spark):
    # Equal for every base modulo 2 ** 64: letters by the parity of the ones in their place.
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    filler = " ".join(f"w{k}" for k in range(50))
    frame = spark.createDataFrame([(1, one), (2, other), (3, f"{filler} {one}"), (4, f"x {filler[3:]} {other}"), (5, f"{one}\n{other}\n{one}")], "doc_id long, text string")
    near = {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(frame.where("doc_id < 3")).collect()}
    assert near == {1: 1, 2: 2}
    removed = {x.doc_id: x.n_removed for x in recompression.drop_repeated_passages(frame).collect()}
    assert removed == dict.fromkeys(range(1, 6), 0)
    rules = {x.doc_id: x.n_dup_lines for x in quality.judge_quality(frame.selectExpr("*", "'en' as lang")).collect()}
    assert rules == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}
