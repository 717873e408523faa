"""Helpers for embedding tables with a ``vec_id`` column and an ``embedding`` array column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import as_contiguous_array


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for finite, non-zero vectors with a non-null id.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return vectors.withColumn("dimension", F.size("embedding"))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of vectors with the same dimension to a float64 matrix."""
    return (
        as_contiguous_array(column)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1)
    )


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors."""
    vectors = to_matrix(column)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
