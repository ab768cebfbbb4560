"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding and its length of the vectors that have a direction.

    Left out are vectors that are null, empty, zero, or hold a null or non-finite
    component, and rows with a null vec_id. Only vectors of one length can be compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length")
    ).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def unit(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
