"""The elastic-net penalty and solvers for penalised quadratic problems."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fitloom.solvers.covariance import reciprocal
from fitloom.solvers.extended import DoubleDouble
from fitloom.solvers.least_squares import compute_covariances, solve_normal_equations

_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Penalty:
    """Elastic-net penalty `lambda_value * (alpha * sum|w| + (1 - alpha) * sum(w**2) / 2)` on standardised weights w.

    If `standardize` is False, the penalty applies to the coefficients of the unscaled features.

    `max_sweeps` and `tolerance` are the stopping criteria for coordinate descent (Friedman, Hastie and
    Tibshirani, 2010). It usually stops earlier, as soon as the current sign pattern yields the exact minimum.
    """

    lambda_value: float
    alpha: float = 0.5
    standardize: bool = True
    max_sweeps: int = 10_000
    tolerance: float = 1e-6

    def __post_init__(self):
        if self.lambda_value < 0 or not 0 <= self.alpha <= 1:
            raise ValueError(
                "lambda_value must not be negative, and alpha must be from 0 to 1"
            )

    @property
    def l1(self) -> float:
        """L1 regularisation strength, applied to the sum of absolute weights."""
        return self.lambda_value * self.alpha

    @property
    def l2(self) -> float:
        """L2 regularisation strength, applied to half the sum of squared weights."""
        return self.lambda_value * (1 - self.alpha)

    def cost(self, slopes: np.ndarray, std_devs: np.ndarray) -> np.ndarray:
        """Compute the penalty for each row of `slopes`, given the feature standard deviations."""
        weights = slopes * self._units(std_devs)
        return np.sum(self.l1 * np.abs(weights) + self.l2 * weights**2 / 2, axis=-1)

    def minimise(
        self, gram: np.ndarray, target: np.ndarray, std_devs: np.ndarray
    ) -> np.ndarray:
        """Return the slopes b that minimise `b @ gram @ b / 2 - target @ b + cost(b, std_devs)`."""
        inverse_scale = reciprocal(self._units(std_devs))
        hessian = gram * np.outer(inverse_scale, inverse_scale) + self.l2 * np.eye(
            len(target)
        )
        return self._descend(hessian, target * inverse_scale) * inverse_scale

    def _units(self, std_devs: np.ndarray) -> np.ndarray:
        return std_devs if self.standardize else np.sign(std_devs)

    def _descend(self, hessian: np.ndarray, target: np.ndarray) -> np.ndarray:
        if self.l1 == 0:
            return np.linalg.lstsq(hessian, target, rcond=_RANK_TOLERANCE)[0]
        weights = np.zeros(len(target))
        for _ in range(self.max_sweeps):
            prev_weights = weights.copy()
            for i in np.flatnonzero(np.diagonal(hessian) > 0):
                partial_residual = (
                    target[i] - hessian[i] @ weights + hessian[i, i] * weights[i]
                )
                weights[i] = (
                    partial_residual - np.clip(partial_residual, -self.l1, self.l1)
                ) / hessian[i, i]
            exact_solution = self._minimum_with_signs(hessian, target, np.sign(weights))
            if exact_solution is not None:
                return exact_solution
            if np.max(np.abs(weights - prev_weights)) <= self.tolerance:
                break
        return weights

    def _minimum_with_signs(
        self, hessian: np.ndarray, target: np.ndarray, signs: np.ndarray
    ) -> np.ndarray | None:
        """Solve for the weights with this sign pattern, or return None if they violate the KKT conditions."""
        active = signs != 0
        weights = np.zeros(len(target))
        weights[active] = np.linalg.lstsq(
            hessian[np.ix_(active, active)],
            (target - self.l1 * signs)[active],
            rcond=_RANK_TOLERANCE,
        )[0]
        residual = target - hessian @ weights
        satisfies_kkt = np.where(
            active, np.isclose(residual, self.l1 * signs), np.abs(residual) <= self.l1
        )
        return (
            weights
            if satisfies_kkt.all() and np.array_equal(np.sign(weights), signs)
            else None
        )


def solve_penalised_least_squares(gram: DoubleDouble, penalty: Penalty) -> np.ndarray:
    """Return the intercept and slopes that minimise RSS / 2n plus the penalty for each Gram matrix.

    Coefficients are NaN for groups whose sums have overflowed.
    """
    with np.errstate(all="ignore"):
        mean = gram.high[:, 0, 1:] / gram.high[:, :1, 0]
        cov = compute_covariances(gram)
        std_devs = np.sqrt(np.diagonal(cov.high, axis1=1, axis2=2)[:, :-1])
        if penalty.lambda_value:
            slopes = np.full(std_devs.shape, np.nan)
            for i in np.flatnonzero(np.isfinite(cov.high).all(axis=(1, 2))):
                slopes[i] = penalty.minimise(
                    cov.high[i, :-1, :-1], cov.high[i, :-1, -1], std_devs[i]
                )
        else:
            # Without regularisation the equations may be ill-conditioned, so solve them in extended precision.
            scale = np.pad(reciprocal(std_devs), ((0, 0), (0, 1)), constant_values=1.0)
            slopes = (
                solve_normal_equations(cov * scale[:, :, None] * scale[:, None, :]).coef
                * scale[:, :-1]
            )
        return np.column_stack(
            [mean[:, -1] - np.sum(slopes * mean[:, :-1], axis=1), slopes]
        )
