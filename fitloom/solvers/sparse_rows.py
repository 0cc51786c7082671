"""Sparse matrices in compressed sparse row (CSR) format."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class SparseRows(NamedTuple):
    """A CSR matrix. Row `i` is stored in the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, columns: pa.Array, values: pa.Array) -> SparseRows:
        """Build a matrix from two aligned Arrow list arrays. A null list becomes a row of zeros."""
        offsets = np.r_[0, np.cumsum(columns.value_lengths().fill_null(0))]
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def owners(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return np.bincount(
            self.owners(), self.values * vector[self.columns], len(self.offsets) - 1
        )

    def only(self, mask: np.ndarray) -> SparseRows:
        """Filter the stored values by `mask`, preserving the number of rows."""
        return SparseRows(
            np.r_[0, np.cumsum(mask)][self.offsets],
            self.columns[mask],
            self.values[mask],
        )

    def without_repeats(self) -> SparseRows:
        """Return an equivalent matrix with duplicate (row, column) entries summed."""
        keys, inverse_indices = np.unique(
            self.owners() << 32 | self.columns, return_inverse=True
        )
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << 32)
        return SparseRows(
            offsets,
            keys & 2**32 - 1,
            np.bincount(inverse_indices, self.values, len(keys)),
        )

    def dense(self, rows: np.ndarray, num_cols: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        value_indices = (self.offsets[rows + 1] - np.cumsum(lengths))[
            row_indices
        ] + np.arange(len(row_indices))
        matrix = np.zeros((len(rows), num_cols))
        matrix[row_indices, self.columns[value_indices]] = self.values[value_indices]
        return matrix
