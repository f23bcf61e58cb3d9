"""Checks and conversions shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def has_direction(vector: str) -> Column:
    """Whether a vector has a finite number in every place, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def vector_column(rows: np.ndarray) -> pa.Array:
    """Rows of numbers as a list column of 32-bit numbers."""
    places = np.arange(0, rows.size + 1, rows.shape[1] or 1, dtype=np.int32)[:len(rows) + 1]
    return pa.ListArray.from_arrays(pa.array(places), pa.array(rows.astype(np.float32).ravel()))
