"""Double-double arrays (about 32 significant digits) and Gram matrices computed at that precision.

In a double-precision sum of squares, one row of very large values can use all 16 digits, so the other
rows are lost to rounding. Doubling the precision preserves them and keeps sums over 32-bit integers exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np

_MAX_SLICES = 8
_MAX_PRODUCTS = 2**21


class DoubleDouble:
    """Array storing each number as the unevaluated sum of two doubles (Dekker, 1971). `high` is the nearest double."""

    def __init__(self, high: np.ndarray, low: np.ndarray | None = None):
        self.high = np.asarray(high, float)
        self.low = np.zeros_like(self.high) if low is None else low

    @classmethod
    def sum_of(cls, a: np.ndarray, b: np.ndarray) -> DoubleDouble:
        """Return the exact sum of two arrays of doubles, using the TwoSum algorithm."""
        total = a + b
        b_virtual = total - a
        return cls(total, (a - (total - b_virtual)) + (b - b_virtual))

    @classmethod
    def concatenate(cls, arrays: Sequence[DoubleDouble]) -> DoubleDouble:
        """Concatenate arrays along the first axis."""
        return cls(
            np.concatenate([array.high for array in arrays]),
            np.concatenate([array.low for array in arrays]),
        )

    def __len__(self) -> int:
        return len(self.high)

    def __getitem__(self, index) -> DoubleDouble:
        return DoubleDouble(self.high[index], self.low[index])

    def __setitem__(self, index, value: DoubleDouble) -> None:
        self.high[index], self.low[index] = value.high, value.low

    def __neg__(self) -> DoubleDouble:
        return DoubleDouble(-self.high, -self.low)

    def __add__(self, other: DoubleDouble | np.ndarray) -> DoubleDouble:
        other = _as_double_double(other)
        high_sum = DoubleDouble.sum_of(self.high, other.high)
        return DoubleDouble.sum_of(high_sum.high, high_sum.low + (self.low + other.low))

    def __sub__(self, other: DoubleDouble | np.ndarray) -> DoubleDouble:
        return self + -_as_double_double(other)

    def __mul__(self, other: DoubleDouble | np.ndarray) -> DoubleDouble:
        other = _as_double_double(other)
        (a, b), (c, d), product = (
            _split_high_low(self.high),
            _split_high_low(other.high),
            self.high * other.high,
        )
        rounding_error = a * c - product + a * d + b * c + b * d
        return DoubleDouble.sum_of(
            product, rounding_error + (self.high * other.low + self.low * other.high)
        )

    def __matmul__(self, other: DoubleDouble) -> DoubleDouble:
        return (self[..., :, None, :] * other.transposed()[..., None, :, :]).total()

    def reciprocal(self, where: np.ndarray) -> DoubleDouble:
        """Return the reciprocal of each element selected by the `where` mask, and 0 elsewhere."""
        estimate = np.divide(1.0, self.high, out=np.zeros_like(self.high), where=where)
        return (-(self * estimate) + 1.0) * estimate + estimate

    def transposed(self) -> DoubleDouble:
        """Return the array with its last two axes swapped."""
        return DoubleDouble(self.high.mT, self.low.mT)

    def total(self) -> DoubleDouble:
        """Return the sum along the last axis."""
        return sum((self[..., i] for i in range(1, self.high.shape[-1])), self[..., 0])


def weighted_gram_products(values: np.ndarray, weights: np.ndarray) -> DoubleDouble:
    """Return the upper triangle of Z'WZ for each vector of integer row weights in `weights`.

    Z is `values` with a column of ones prepended.
    """
    slices, nonzero_mask = _error_free_split(
        values, np.zeros(1, int), int(weights.sum(axis=1).max())
    )
    return _sum_slice_products(
        np.stack([(slices * weight) @ slices.T for weight in weights]), nonzero_mask
    )


def segmented_gram_products(values: np.ndarray, starts: np.ndarray) -> DoubleDouble:
    """Return the upper triangle of Z'Z for each segment of rows, given the segment offsets in `starts`."""
    slices, nonzero_mask = _error_free_split(values, starts, len(values))
    segments = (
        slices[:, start:end] for start, end in pairwise([*starts.tolist(), len(values)])
    )
    batches = batched(segments, max(1, _MAX_PRODUCTS // nonzero_mask.size**2))
    return DoubleDouble.concatenate(
        [
            _sum_slice_products(np.array([seg @ seg.T for seg in batch]), nonzero_mask)
            for batch in batches
        ]
    )


def _error_free_split(
    values: np.ndarray, starts: np.ndarray, total_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each column into slices with few enough bits that their matrix product is exact (Ozaki et al., 2012).

    Returns the nonzero slices, one per row, and a (slice, column) mask identifying them.
    """
    bits = (53 - total_weight.bit_length()) // 2
    lengths = np.diff(starts, append=len(values))
    remainder = np.vstack([np.ones(len(values)), np.ascontiguousarray(values.T)])
    slices = []
    while remainder.any() and len(slices) < _MAX_SLICES:
        _, exponents = np.frexp(np.maximum.reduceat(np.abs(remainder), starts, axis=1))
        unit = np.repeat(
            np.ldexp(1.0, np.maximum(exponents - bits, -1022)), lengths, axis=1
        )
        slices.append(np.trunc(remainder / unit) * unit)
        remainder -= slices[-1]
    nonzero_mask = np.array([part.any(axis=1) for part in slices])
    return (
        np.vstack([part[row_mask] for part, row_mask in zip(slices, nonzero_mask)]),
        nonzero_mask,
    )


def _sum_slice_products(products: np.ndarray, nonzero_mask: np.ndarray) -> DoubleDouble:
    """Sum the products of all slices for each pair of columns."""
    slice_index = np.where(
        nonzero_mask, nonzero_mask.cumsum().reshape(nonzero_mask.shape), 0
    ).T
    i, j = np.triu_indices(len(slice_index))
    terms = np.pad(products, ((0, 0), (1, 0), (1, 0)))[
        :, slice_index[i, :, None], slice_index[j, None, :]
    ]
    return DoubleDouble(terms.reshape(len(products), len(i), -1)).total()


def _as_double_double(value: DoubleDouble | np.ndarray | float) -> DoubleDouble:
    return value if isinstance(value, DoubleDouble) else DoubleDouble(value)


def _split_high_low(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = values * (2.0**27 + 1)
    high = scaled - (scaled - values)
    return high, values - high
