"""Helpers for vectors stored as Spark arrays, Arrow lists and NumPy matrix rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits memory per task, since intermediate arrays are many times larger than the input vectors.
COMPONENTS_PER_BATCH = 2**20


def vec_id() -> Column:
    """Return the ``vec_id`` column cast to long."""
    return F.col("vec_id").cast("long").alias("vec_id")


def is_finite(vector: Column) -> Column:
    """Check that ``vector`` is non-null and has no null, infinite or NaN component."""
    # Spark sorts NaN above infinity, so it fails this comparison too.
    return F.forall(vector, lambda value: F.abs(value) < float("inf")).eqNullSafe(True)


def inner_product(left: Column, right: Column) -> Column:
    """Compute the inner product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), len(vectors[0]))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rows_per_batch(dimension: int) -> int:
    """Return the batch size for vectors of the given ``dimension``."""
    return max(COMPONENTS_PER_BATCH // max(dimension, 1), 1)


def split_by_dimension(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield bounded sub-batches grouped by the dimension of ``column``, treating null as empty."""
    dimensions = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        row_idx = np.flatnonzero(dimensions == dimension)
        batch_size = rows_per_batch(dimension)
        for start in range(0, len(row_idx), batch_size):
            yield batch.take(row_idx[start : start + batch_size])
