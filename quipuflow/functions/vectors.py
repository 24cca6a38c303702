"""Vector operations on Spark arrays, and conversion to and from NumPy matrices on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from quipuflow.functions.numbers import is_finite


def is_valid_vector(vector: Column) -> Column:
    """Check whether a vector is non-empty and contains only finite numbers. The result is never null."""
    return coalesce((size(vector) > 0) & forall(vector, is_finite), lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length vectors in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def cosine(left: Column, right: Column) -> Column:
    """Compute cosine similarity. Return 0 if either vector is all zeros, or null if their dimensions differ."""
    norm_product = sqrt(dot(left, left)) * sqrt(dot(right, right))
    similarity = coalesce(try_divide(dot(left, right), norm_product), lit(0.0))
    return when(size(left) == size(right), similarity)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(
    matrix: np.ndarray, is_null: pa.BooleanArray | None = None
) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1), mask=is_null)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows. Direct subtraction gives exactly 0 for equal rows."""
    distances = np.zeros((len(left), len(right)))
    for left_col, right_col in zip(left.T, np.ascontiguousarray(right.T)):
        diffs = left_col[:, None] - right_col
        distances += np.square(diffs, out=diffs)
    return distances
