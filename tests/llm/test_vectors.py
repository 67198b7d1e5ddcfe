"""Clusters and hard negatives of vectors against plain computations over small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kelpline.llm import clusters, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, rank string"


def usable(v, dimensions):
    return v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)


def made_up_rows(dimensions: int, n: int, grain: int) -> list[tuple]:
    """Vectors on a coarse grid, so that ties are common, with copies and unusable ones."""
    r = np.random.default_rng(dimensions + n)
    rows = [(i, [float(x) / grain for x in r.integers(-grain, grain + 1, dimensions)], int(r.integers(0, 3)), "a", "b") for i in range(n)]
    rows += [(n + i, rows[i % min(n, 7)][1], rows[i % min(n, 5)][2], None, "b") for i in range(40)]
    bad = [None, [], [0.5] * (dimensions - 1), [None] * dimensions, [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1)]
    return rows + [(n + 100 + i, v, 1, "a", "b") for i, v in enumerate(bad)]


def plain_clusters(rows, k, rounds, dimensions):
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows if usable(v, dimensions)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for i, (_, n) in assign().items():
            groups.setdefault(n, []).append(kept[i])
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    last = assign()
    inertia = {n: sum(d for d, m in last.values() if m == n) for n in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in last.items()}


@pytest.mark.parametrize("dimensions, n, k", [(3, 120, 12), (16, 60, 8), (5, 2, 50)])
def test_clusters_equal_plain_ones(spark, dimensions, n, k):
    rows = made_up_rows(dimensions, n, 4)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = clusters.centroid_clusters(frame, clusters=k, rounds=3, dimensions=dimensions).collect()
    assert {tuple(r) for r in got} == plain_clusters(rows, k, 3, dimensions)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None, 2, "", "")], SCHEMA)
    assert clusters.centroid_clusters(frame).count() == 0
    assert hard_negatives.hard_negatives(frame).count() == 0


def plain_negatives(rows, every, dimensions):
    kept = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows if usable(v, dimensions) and label is not None}
    out = set()
    for a in (i for i in kept if i % every == 0):
        ranked = sorted((-sum(x * y for x, y in zip(kept[a][0], v)), i) for i, (v, _) in kept.items() if i != a)
        for score, p in [(-s, i) for s, i in ranked if kept[i][1] == kept[a][1]][:5]:
            fits = [(-s, i) for s, i in ranked if kept[i][1] != kept[a][1] and 50 * score <= -100 * s <= 95 * score][:3]
            out |= {(a, p, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 16])
def test_negatives_equal_plain_ones(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rows = made_up_rows(6, 300, 5) + [(1000, [0.5] * 6, None, "", "")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), every=7, dimensions=6).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 7, 6)
    assert len(got) > 200


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([[a, b, c] for a in range(4) for b in range(4) for c in range(4)]) * 2 - 3
    keys = hard_negatives.hilbert_keys(grid, 3)
    assert len(set(keys)) == 64
    path = grid[np.argsort(np.array(keys, object))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 2).all()
