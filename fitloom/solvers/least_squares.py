"""Least squares on extended-precision Gram matrices, vectorised across groups.

Each Gram matrix is Z'Z, where a row of Z holds 1, the features and the label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fitloom.solvers.extended import DoubleDouble

# Collinearity tolerance, relative to the column norms. A smaller residual comes only from rounding
# the input to doubles. Accumulating the sums adds no error of that size, regardless of row count.
_INPUT_NOISE = 1e-14


class LeastSquaresFit(NamedTuple):
    """Regression statistics per group and term. Undefined values are NaN."""

    coef: np.ndarray
    std_err: np.ndarray
    r2: np.ndarray
    rank: np.ndarray


class NormalEquationsSolution(NamedTuple):
    """Minimum-norm coefficients, diagonal of the pseudo-inverse, residual sum of squares and rank."""

    coef: np.ndarray
    inverse_diagonal: np.ndarray
    residual_squares: np.ndarray
    rank: np.ndarray


def solve_least_squares(
    gram: DoubleDouble, intercept: bool = True, exact_fit_rtol: float = 0.0
) -> LeastSquaresFit:
    """Regress the label on the features, returning the minimum-norm solution if rank deficient.

    The residual sum of squares is treated as 0 if it is within input noise, or below `exact_fit_rtol` times
    the sum of squared labels. Without an intercept, `r2` is uncentred.
    """
    with np.errstate(all="ignore"):
        num_rows = gram.high[:, 0, 0]
        label_sum_sq = gram.high[:, -1, -1]
        fit = solve_normal_equations(gram if intercept else gram[:, 1:, 1:])
        rss = np.where(
            fit.residual_squares < exact_fit_rtol * label_sum_sq,
            0.0,
            fit.residual_squares,
        )
        tss = (
            num_rows * compute_covariances(gram).high[:, -1, -1]
            if intercept
            else label_sum_sq
        )
        error_variance = np.where(
            num_rows > fit.rank, rss / (num_rows - fit.rank), np.nan
        )
        std_err = np.sqrt(error_variance[:, None] * fit.inverse_diagonal)
        return LeastSquaresFit(
            fit.coef, std_err, np.where(tss > 0, 1 - rss / tss, np.nan), fit.rank
        )


def compute_covariances(gram: DoubleDouble) -> DoubleDouble:
    """Compute the population covariance matrices of the features and label. Constant columns get exactly 0."""
    moments = gram * gram[:, :1, :1].reciprocal(where=True)
    cov = moments[:, 1:, 1:] - moments[:, 1:, :1] * moments[:, :1, 1:]
    has_variance = _diagonal(cov) > _INPUT_NOISE**2 * _diagonal(moments)[:, 1:]
    return cov * (has_variance[:, :, None] & has_variance[:, None, :])


def solve_normal_equations(gram: DoubleDouble) -> NormalEquationsSolution:
    """Solve the normal equations for each symmetric matrix. The last row and column correspond to the label."""
    swept, independent = _sweep(gram, gram.high.shape[1] - 1)
    rss = np.where(
        _is_linearly_independent(swept, independent, gram, -1),
        swept.high[:, -1, -1],
        0.0,
    )
    independent = independent[:, :-1]
    pivot_rows = swept[:, :-1, :] * independent[:, :, None]
    coef = pivot_rows[:, :, -1:]
    inverse = -pivot_rows[:, :, :-1] * independent[:, None, :]

    deficient = ~independent.all(axis=1)
    if deficient.any():
        projector = _row_space_projector(
            pivot_rows[deficient, :, :-1], independent[deficient]
        )
        coef[deficient], inverse[deficient] = (
            projector @ coef[deficient],
            projector @ inverse[deficient] @ projector,
        )
    return NormalEquationsSolution(
        coef.high[:, :, 0],
        np.maximum(_diagonal(inverse), 0),
        rss,
        independent.sum(axis=1),
    )


def orthonormal_combinations(gram: DoubleDouble) -> list[np.ndarray]:
    """Return weights that combine the terms of one Gram matrix into an orthonormal basis of their span.

    Each term is orthogonalised against the preceding ones. The label's row and column (the last) are excluded.
    """
    gram, num_terms, combinations = gram[None], len(gram) - 1, []
    for col in range(num_terms):
        with np.errstate(all="ignore"):
            swept, independent = _sweep(gram, col)
        if _is_linearly_independent(swept, independent, gram, col)[0]:
            weights = np.eye(num_terms)[col] - np.where(
                independent[0, :-1], swept.high[0, :-1, col], 0.0
            )
            combinations.append(weights / np.sqrt(swept.high[0, col, col]))
    return combinations


def _sweep(matrix: DoubleDouble, num_cols: int) -> tuple[DoubleDouble, np.ndarray]:
    """Sweep the first `num_cols` columns, skipping any that are collinear with earlier ones (Goodnight, 1979).

    The swept block holds the negated inverse, and its rows hold the regression coefficients of the other columns.
    """
    swept = matrix
    independent = np.zeros(matrix.high.shape[:2], bool)
    for col in range(num_cols):
        independent[:, col] = is_pivot = _is_linearly_independent(
            swept, independent, matrix, col
        )
        pivot_column = swept[:, :, col]
        inverse_pivot = swept[:, col, col].reciprocal(where=is_pivot)
        scaled = pivot_column * inverse_pivot[:, None]
        swept = swept - scaled[:, :, None] * pivot_column[:, None, :]
        swept[is_pivot, col, :] = swept[is_pivot, :, col] = scaled[is_pivot]
        swept[is_pivot, col, col] = -inverse_pivot[is_pivot]
    return swept, independent


def _is_linearly_independent(
    swept: DoubleDouble, independent: np.ndarray, original: DoubleDouble, col: int
) -> np.ndarray:
    """Check whether the residual of column `col`, regressed on the swept columns, exceeds input noise."""
    norms = np.sqrt(_diagonal(original))
    error_scale = norms[:, col] + np.sum(
        np.abs(swept.high[:, :, col]) * norms * independent, axis=1
    )
    return swept.high[:, col, col] > (_INPUT_NOISE * error_scale) ** 2


def _row_space_projector(
    coefficients: DoubleDouble, independent: np.ndarray
) -> DoubleDouble:
    """Build the projector that removes a solution's null-space component, leaving the minimum-norm solution."""
    identity = np.eye(independent.shape[1])
    null_space = (coefficients - identity) * ~independent[:, None, :]
    neg_inverse, _ = _sweep(
        null_space.transposed() @ null_space + identity * independent[:, None, :],
        len(identity),
    )
    projector = null_space @ neg_inverse @ null_space.transposed() + identity
    # Project twice to remove the cancellation error left by the first projection.
    return projector @ projector


def _diagonal(matrices: DoubleDouble) -> np.ndarray:
    return np.diagonal(matrices.high, axis1=1, axis2=2)
