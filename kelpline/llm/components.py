"""Connected components of links: of a whole table as Spark jobs, and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpline.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for the ends of ``links`` (``a, b``): the least id reachable.

    Each round links every id's larger neighbours to its least one, then its smaller neighbours,
    until only stars are left. The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        after = stored(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v"))).distinct(), "links")
        # Done when every id has one link and it leads to an id without a smaller neighbour.
        pointed = after.select(F.col("v").alias("u")).distinct()
        if after.join(pointed, "u", "left_semi").isEmpty():
            break
        edges = after
    stars = after.groupBy("u").agg(F.min("v").alias("component"))
    return stars.select(F.col("u").alias("id"), "component").union(stars.select(F.col("component").alias("id"), "component").distinct())


def linked(size: int, pairs) -> np.ndarray:
    """For each of ``size`` places the first place that ``pairs`` link it to."""
    label = np.arange(size)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label
