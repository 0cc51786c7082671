"""Vectorised conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert a column of equal-length numeric lists to an array whose rows have the given shape."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, *shape)


def to_lists(matrix: np.ndarray, null_rows: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of a matrix to a list column. NaN becomes a null element."""
    num_rows, num_cols = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * num_cols, pa.int32())
    values = pa.array(matrix.ravel(), from_pandas=True)
    mask = None if null_rows is None else pa.array(null_rows)
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def owners(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Return `batch` with the given columns appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
