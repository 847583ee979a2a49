"""NumPy helpers for task-local computation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a matrix of doubles with one row per record."""
    return np.array(
        [table[name].to_numpy(zero_copy_only=False) for name in columns], dtype=float
    ).T


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of `left` and `right`.

    Terms are accumulated one axis at a time, as in the Spark expressions, so the results are bit-identical.
    """
    distances = np.zeros((len(left), len(right)), dtype=left.dtype)
    for axis in range(left.shape[1]):
        diff = left[:, axis, None] - right[:, axis]
        distances += np.square(diff, out=diff)
    return distances
