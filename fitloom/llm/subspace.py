"""Leading eigenvectors by Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

The solver is matrix-free: it only needs products with a narrow block of vectors, each of which
takes one pass over the data. Each iteration damps the unwanted part of the spectrum with a Chebyshev
polynomial of the matrix, re-orthonormalises the block with QR, and extracts the best approximate
eigenvectors with a Rayleigh-Ritz step. This repeats until the residuals are within tolerance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Residuals and eigenvalues below this fraction of the largest eigenvalue are indistinguishable from rounding error.
NOISE_FLOOR = 1e-13

_EPSILON = float(np.finfo(float).eps)
_MAX_DEGREE = 12
# Maximum amplification of any direction relative to a wanted one. Beyond this, QR cannot separate them.
_MAX_IMBALANCE = 1e10
# Widen the block if the gain per pass over the unwanted spectrum, as a natural logarithm, falls below this.
_MIN_GAIN = 0.3

_log = logging.getLogger(__name__)


class Eigenpairs(NamedTuple):
    """Descending `values`, unit `vectors` as columns, and the norm of `matrix @ vector - value * vector` per pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    multiply: Multiply, dimension: int, k: int, seed: int = 0, max_cycles: int = 200
) -> Eigenpairs:
    """Return the `k` largest eigenpairs of a positive semi-definite matrix, or all of them if it has fewer.

    A pair has converged once its residual is within rounding error, relative to its own eigenvalue if
    possible and otherwise to the largest. Unconverged pairs are never returned.
    """
    k, rng = min(k, dimension), np.random.default_rng(seed)
    block = rng.standard_normal((dimension, min(dimension, max(2 * k, k + 8))))
    lower, upper, max_error = math.inf, 0.0, math.inf
    for cycle in range(max_cycles):
        ritz, image = rayleigh_ritz(multiply, np.linalg.qr(block).Q)
        noise = NOISE_FLOOR * ritz.values[0] + np.finfo(float).tiny
        tolerances = np.where(
            ritz.values > noise,
            16 * _EPSILON * math.sqrt(dimension) * ritz.values,
            noise,
        )
        scaled_errors = (ritz.residuals / tolerances)[:k]
        has_stalled = (
            scaled_errors.max() > max_error / 2 and ritz.residuals[:k].max() <= noise
        )
        max_error = scaled_errors.max()
        _log.info(
            "cycle %d: %d vectors, largest residual %.3g",
            cycle,
            len(ritz.values),
            ritz.residuals[:k].max(),
        )
        if max_error <= 1 or has_stalled:
            return Eigenpairs(ritz.values[:k], ritz.vectors[:, :k], ritz.residuals[:k])

        # No Ritz value exceeds its eigenvalue, so no wanted eigenvalue is below `upper`. If `lower` is too high, the
        # filter amplifies the components below it into the last few vectors, and the next cycle reduces the bound.
        upper = max(
            upper,
            ritz.values[-1 - (len(ritz.values) - k) // 8],
            _EPSILON * ritz.values[0],
        )
        lower = max(
            0.0,
            min(lower, ritz.values[-1] - 2 * ritz.residuals[-1], upper * (1 - 1e-6)),
        )
        n_locked = int(np.argmax(scaled_errors > 1))
        gain_at_zero, max_gain, gain = (
            _gain(value, lower, upper)
            for value in (0, ritz.values[n_locked], ritz.values[k - 1])
        )
        target_degree = math.log(10 * max_error) / max(gain, _MIN_GAIN)
        degree_limit = math.log(_MAX_IMBALANCE) / max(
            max_gain - gain, gain_at_zero - gain, _MIN_GAIN
        )
        is_too_narrow = gain < _MIN_GAIN
        degree = max(
            1,
            min(
                math.ceil(target_degree),
                int(degree_limit),
                _MAX_DEGREE // 2 if is_too_narrow else _MAX_DEGREE,
            ),
        )

        locked = ritz.vectors[:, :n_locked]
        filtered = chebyshev_filter(
            multiply,
            ritz.vectors[:, n_locked:],
            image[:, n_locked:],
            lower,
            upper,
            degree,
            locked,
        )
        block = np.hstack([locked, filtered])
        if is_too_narrow and cycle:
            new_vectors = rng.standard_normal(
                (dimension, min(len(ritz.values), dimension - len(ritz.values)))
            )
            block, upper = np.hstack([block, new_vectors]), 0.0
    raise ArithmeticError(
        f"{k} eigenvectors could not be certified in {max_cycles} cycles"
    )


def rayleigh_ritz(
    multiply: Multiply, basis: np.ndarray
) -> tuple[Eigenpairs, np.ndarray]:
    """Return the Ritz pairs for an orthonormal `basis`, and the product of the matrix with the Ritz vectors."""
    image = multiply(basis)
    values, rotation = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    image = image @ rotation[:, ::-1]
    return (
        Eigenpairs(values, vectors, np.linalg.norm(image - vectors * values, axis=0)),
        image,
    )


def chebyshev_filter(
    multiply: Multiply,
    block: np.ndarray,
    image: np.ndarray,
    lower: float,
    upper: float,
    degree: int,
    locked: np.ndarray,
) -> np.ndarray:
    """Filter `block` with the Chebyshev polynomial that is bounded by 1 on `[lower, upper]` and grows fastest outside.

    `image` is the precomputed product of the matrix and `block`, which saves the first pass. The converged
    vectors in `locked` are projected out, and each output column is scaled independently.
    """
    centre = (upper + lower) / 2
    radius = (upper - lower) / 2

    def shift_and_deflate(vectors: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = block
    current = shift_and_deflate(block, image)
    for _ in range(degree - 1):
        scale = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * shift_and_deflate(current, multiply(current)) - previous,
        )
    return current


def _gain(value: float, lower: float, upper: float) -> float:
    """Return the log amplification factor per filter degree for an eigenvalue."""
    return math.acosh(max(1.0, abs(2 * value - upper - lower) / (upper - lower)))
