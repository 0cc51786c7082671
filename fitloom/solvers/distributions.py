"""Two-sided p-values for the normal and Student t distributions. NaN inputs propagate to the output."""

from __future__ import annotations

import math

import numpy as np

# At or above this many degrees of freedom, the normal approximation is more accurate than the continued fraction.
_LARGE_DF = 100_000
_MAX_TERMS = 2_000


def normal_two_sided_p_value(z: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return np.vectorize(math.erfc, otypes=[float])(np.abs(z) / math.sqrt(2))


def student_two_sided_p_value(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of `t` under the Student t distribution with `dof` degrees of freedom."""
    t, dof = np.broadcast_arrays(np.asarray(t, float), np.asarray(dof, float))
    p_values = np.where(t == 0, 1.0, np.nan)
    is_valid = (np.abs(t) > 0) & (dof > 0)
    is_large_dof = is_valid & (dof >= _LARGE_DF)
    is_small_dof = is_valid & (dof < _LARGE_DF)
    p_values[is_large_dof] = _p_value_by_normal_approximation(
        t[is_large_dof] ** 2, dof[is_large_dof]
    )
    p_values[is_small_dof] = _p_value_by_incomplete_beta(
        t[is_small_dof] ** 2, dof[is_small_dof]
    )
    return p_values


def _p_value_by_normal_approximation(
    t_squared: np.ndarray, dof: np.ndarray
) -> np.ndarray:
    """Evaluate the leading terms of the expansion in Hill, "Student's t-distribution", CACM 1970."""
    z = np.sqrt((dof - 0.5) * np.log1p(t_squared / dof))
    return normal_two_sided_p_value(z + (z**3 + 3 * z) / (48 * (dof - 0.5) ** 2))


def _p_value_by_incomplete_beta(t_squared: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Evaluate the regularised incomplete beta function I(dof / (dof + t_squared); dof / 2, 1 / 2).

    Uses the symmetry relation wherever it makes the continued fraction converge faster.
    """
    x_direct = dof / (dof + t_squared)
    x_complement = t_squared / (dof + t_squared)
    use_direct = x_direct < (dof + 2) / (dof + 5)
    x = np.where(use_direct, x_direct, x_complement)
    a = np.where(use_direct, dof / 2, 0.5)
    b = np.where(use_direct, 0.5, dof / 2)

    fraction = np.ones_like(x)
    lentz_c = np.ones_like(x)
    lentz_d = np.zeros_like(x)
    for term in range(1, _MAX_TERMS):
        m = term // 2
        factor = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        numerator = factor * x / ((a + term - 1) * (a + term))
        lentz_c = 1 + numerator / lentz_c
        lentz_d = 1 / (1 + numerator * lentz_d)
        fraction *= lentz_c * lentz_d
        if term % 2 and np.all(np.abs(lentz_c * lentz_d - 1) < 1e-14):
            break

    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    prefactor = np.sqrt(x_complement) * np.exp(
        -dof / 2 * np.log1p(t_squared / dof) - log_beta
    )
    tail = prefactor / (a * fraction)
    return np.where(use_direct, tail, 1 - tail)
