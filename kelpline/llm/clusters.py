"""Clusters of vectors around centroids, the nearest one found by the threshold algorithm.

For each dimension the centroids' values are kept as a sorted list. From a vector's own value the
lists are walked outward, nearest values first, and each centroid that turns up has its whole
distance computed. No other centroid can be nearer than the sum of the squared gaps reached in all
lists; once that sum is larger than the least distance found, the search for the vector ends.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import batches, stored
from kelpline.llm.vectors import matrix, usable, whole
from kelpline.sources.tables import read_table

ROWS = 1024  # vectors searched at once
_FAR = np.int64(1) << 31  # gap beyond the end of a list
_OUT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and its squared distance; of equally near ones the first."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    edge = np.full((1, dimensions), 0)
    listed = np.concatenate([edge - _FAR, np.take_along_axis(centroids, order, 0), edge + _FAR])
    number = np.concatenate([edge, order, edge])
    each = np.arange(dimensions)

    left = np.arange(len(vectors))  # vectors that are still searched
    above = np.stack([np.searchsorted(listed[:, d], vectors[:, d]) for d in each], 1) if len(vectors) else np.zeros((0, dimensions), int)
    below = above - 1
    seen = np.zeros((len(vectors), k), bool)
    best, least = np.full(len(vectors), k), np.full(len(vectors), np.iinfo(np.int64).max)
    for _ in range(k):
        x = vectors[left]
        down, up = x - listed[below, each], listed[above, each] - x
        lower = down <= up
        found = np.zeros((len(left), k), bool)
        found[np.arange(len(left))[:, None], number[np.where(lower, below, above), each]] = True
        row, c = np.nonzero(found & ~seen[left])
        seen[left[row], c] = True
        distance = np.full((len(left), k), np.iinfo(np.int64).max)
        distance[row, c] = np.square(x[row] - centroids[c]).sum(1)
        first = distance.argmin(1)
        value = distance[np.arange(len(left)), first]
        nearer = (value < least[left]) | ((value == least[left]) & (first < best[left]))
        best[left[nearer]], least[left[nearer]] = first[nearer], value[nearer]
        open_ = np.square(np.where(lower, down, up)).sum(1) <= least[left]
        left = left[open_]
        if not len(left):
            break
        below, above = (below - lower)[open_], (above + ~lower)[open_]
    return best, least


def _assign(table: pa.Table, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = matrix(table["vector"], centroids.shape[1])
    parts = [nearest(vectors[at : at + ROWS], centroids) for at in range(0, len(vectors), ROWS)]
    return vectors, *(np.concatenate(p) for p in zip(*parts))


def _sums(held: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, dimension, total, size`` over all vectors, added up in each task first."""
    k, dimensions = centroids.shape

    def run(parts):
        total, size = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for part in parts:
            if part.num_rows:
                vectors, cluster, _ = _assign(pa.Table.from_batches([part]), centroids)
                np.add.at(total, cluster, vectors)
                size += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(size)
        yield pa.record_batch({"cluster": pa.array(np.repeat(used, dimensions), pa.int32()), "dimension": pa.array(np.tile(np.arange(dimensions), len(used)), pa.int32()),
                               "total": total[used].ravel(), "size": np.repeat(size[used], dimensions)})

    parts = held.select("vector").mapInArrow(run, "cluster int, dimension int, total long, size long")
    return parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))


def centroid_clusters(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per usable vector.

    Usable are vectors of exactly ``dimensions`` components, none null, infinite or not a number;
    others are left out. A component x counts as floor(``scale`` * x). The first centroids are the
    vectors with the least SHA-256 of ``seed:vec_id``, fewer if there are fewer vectors; one without
    a number comes last. In each round every vector goes to its nearest centroid (squared Euclidean
    distance, of equal ones the first), and each centroid that has any moves to their mean, rounded
    down. Rows that repeat a vector each count. Only centroids and their sums pass the driver.
    """
    spark = embeddings.sparkSession
    held = stored(embeddings.where(usable("embedding", dimensions)).select(F.col("vec_id").cast("long").alias("vec_id"), whole("embedding", scale).alias("vector")), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = held.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not starts:
        return spark.createDataFrame([], _OUT)
    centroids = np.array([r.vector for r in starts], np.int64)
    for _ in range(rounds):
        for r in _sums(held, centroids).collect():  # one row for each component of a centroid
            centroids[r.cluster, r.dimension] = r.total // r["size"]

    def run(table: pa.Table) -> pa.Table:
        _, cluster, distance = _assign(table, centroids)
        return pa.table({"vec_id": table["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    assigned = stored(batches(held, run, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, n in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return centroid_clusters(read_table(spark, data_dir, "embeddings"))
