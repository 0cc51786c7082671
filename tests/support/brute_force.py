"""Slow, in-memory reference implementations that share no code with the library."""

import math
from fractions import Fraction
from types import SimpleNamespace

import numpy as np


def all_finite(values):
    return all(value is not None and math.isfinite(value) for value in values)


def usable(rows, *columns):
    return [row for row in rows if all_finite(row[name] for name in columns)]


def filter_valid_vectors(rows, column, dim):
    return [
        row
        for row in rows
        if row[column] is not None
        and len(row[column]) == dim
        and all_finite(row[column])
    ]


def build_design_matrix(rows, features):
    return np.array([[1.0, *(row[name] for name in features)] for row in rows]).reshape(
        -1, len(features) + 1
    )


def score(row, features, coef):
    values = [row[name] for name in features]
    return (
        float(np.dot([1.0, *values], coef))
        if coef is not None and all_finite(values)
        else None
    )


def nulls_last_key(*values):
    return [(value is None, value or 0) for value in values]


def fit_least_squares(rows, label, features, exact_fit_rtol=0, intercept=True):
    """Compute the minimum-norm least-squares solution and its statistics using exact rational arithmetic."""
    x = np.array(
        [
            [1] * intercept + [_to_rational(row[name]) for name in features]
            for row in rows
        ],
        object,
    )
    y = np.array([_to_rational(row[label]) for row in rows], object)
    inverse, rank = _pseudo_inverse(x.T @ x)
    coef = inverse @ (x.T @ y)
    rss, dof = y @ y - coef @ (x.T @ y), len(rows) - rank
    rss = 0 if rss < Fraction(exact_fit_rtol) * (y @ y) else rss
    tss = y @ y - Fraction(sum(y)) ** 2 / len(rows)
    fit = SimpleNamespace(
        coef=[float(c) for c in coef], rank=rank, df=dof, num_rows=len(rows)
    )
    fit.r2 = float(1 - rss / tss) if tss else None
    fit.std_err = [
        math.sqrt(rss * variance / dof) if dof else None
        for variance in inverse.diagonal()
    ]
    fit.t_stats = [
        c / std_err if std_err else None for c, std_err in zip(fit.coef, fit.std_err)
    ]
    return fit


def p_values(fit):
    return [None if t is None else student_t_p_value(t, fit.df) for t in fit.t_stats]


def student_t_p_value(t, dof):
    """Compute the two-sided p-value using Simpson's rule with the substitution t = sqrt(dof) * tan(angle)."""
    start = math.atan(abs(t) / math.sqrt(dof))
    angles, step = np.linspace(
        start, min(math.pi / 2, start + 40 / math.sqrt(dof)), 20_001, retstep=True
    )
    integrand = np.cos(angles) ** (dof - 1)
    area = (
        step
        / 3
        * (
            integrand[0]
            + 4 * integrand[1::2].sum()
            + 2 * integrand[2:-1:2].sum()
            + integrand[-1]
        )
    )
    return (
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def robust_covariance(x, y):
    """Return the least-squares coefficients and their heteroskedasticity-robust (HC0) covariance."""
    x_pinv = np.linalg.pinv(x)
    influence = x_pinv * (y - x @ (x_pinv @ y))
    return x_pinv @ y, influence @ influence.T


def fit_logistic(x, y):
    """Fit a maximum-likelihood logistic regression using damped Newton steps in an orthonormal column basis."""
    basis, r_factor = np.linalg.qr(x)

    def log_likelihood(weights):
        return -np.logaddexp(0, np.where(y == 1, -1, 1) * (basis @ weights)).sum()

    weights = np.zeros(x.shape[1])
    for _ in range(300):
        p = sigmoid(basis @ weights)
        q = sigmoid(-basis @ weights)
        fisher_info = (basis.T * (p * q)) @ basis
        step = np.linalg.solve(fisher_info, basis.T @ np.where(y == 1, q, -p))
        while log_likelihood(weights + step) < log_likelihood(weights) - 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-11 * max(1, np.abs(weights).max()):
            break
    r_inverse = np.linalg.inv(r_factor)
    return SimpleNamespace(
        coef=(r_inverse @ weights).tolist(),
        std_err=np.sqrt(
            np.diag(r_inverse @ np.linalg.inv(fisher_info) @ r_inverse.T)
        ).tolist(),
        log_likelihood=log_likelihood(weights),
    )


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def elastic_net(features, y, lambda_value, alpha=0.5, binary=False):
    """Fit by proximal gradient descent on unaggregated rows and return coefficients on the original scale."""
    mean = features.mean(axis=0)
    std = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    x = np.column_stack([np.ones(len(y)), (features - mean) / std])
    penalties = np.r_[0, np.ones(len(mean))] * lambda_value
    step_size = 1 / (
        np.linalg.norm(x, 2) ** 2 / len(y) / (4 if binary else 1) + lambda_value
    )
    weights = np.zeros(x.shape[1]) if binary else np.linalg.lstsq(x, y)[0]
    for _ in range(200_000):
        fitted = sigmoid(x @ weights) if binary else x @ weights
        updated = weights - step_size * (
            x.T @ (fitted - y) / len(y) + (1 - alpha) * penalties * weights
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * alpha * penalties, 0
        )
        if np.abs(weights - prev_weights).max() < 1e-14 * max(1, np.abs(weights).max()):
            break
    slopes = weights[1:] / std
    return np.r_[weights[0] - slopes @ mean, slopes].tolist()


def _to_rational(value):
    return value if isinstance(value, int) else Fraction(value)


def _pseudo_inverse(symmetric):
    """Return the pseudo-inverse B (B'AB)^-1 B' and rank of symmetric A, where B is a basis for A's column space."""
    basis = _row_reduce(symmetric).T
    rank = basis.shape[1]
    projected = basis.T @ symmetric @ basis
    return (
        basis
        @ _row_reduce(np.hstack([projected, np.eye(rank, dtype=object)]))[:, rank:]
        @ basis.T,
        rank,
    )


def _row_reduce(matrix):
    rows, rank = matrix * Fraction(1), 0
    for col_idx in range(rows.shape[1]):
        pivots = [
            row_idx for row_idx in range(rank, len(rows)) if rows[row_idx, col_idx]
        ]
        if pivots:
            rows[[rank, pivots[0]]] = rows[[pivots[0], rank]]
            pivot_row = rows[rank] / rows[rank, col_idx]
            rows = rows - np.outer(rows[:, col_idx], pivot_row)
            rows[rank], rank = pivot_row, rank + 1
    return rows[:rank]
