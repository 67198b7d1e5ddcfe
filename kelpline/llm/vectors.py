"""Embeddings as whole numbers, so that distances and products are exact in every order of adding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 20  # with at most this in every component, sums over thousands of components stay exact


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, none of them null, infinite or not a number."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(x) == dimensions) & finite, F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of numbers; components beyond ``LARGEST`` are an error."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    if len(values) and max(-int(values.min()), int(values.max())) > LARGEST:
        raise ValueError(f"a scaled vector component is larger than {LARGEST}")
    return values.astype(np.int64, copy=False)
