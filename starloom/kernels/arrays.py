"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. All lists must have the same length."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_cols, matrix.ravel())
