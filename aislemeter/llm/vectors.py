"""Shared helpers for embedding operators."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite_vector(vector: Column | str) -> Column:
    """Check that all elements are finite. False or null if `vector` is null or contains a null, NaN or infinity."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `dim`. Null vectors become all zeros."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lists), max(dim, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dim]
