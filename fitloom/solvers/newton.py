"""Newton's method for logistic regression, vectorised across groups.

The solver accesses data only through `likelihood_sums`, whose results are additive across partitions.
The same algorithm therefore works whether a group fits in one task or is distributed over a cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fitloom.solvers.covariance import (
    deviations,
    generalised_inverse,
    preconditioning_basis,
    zero_noise_directions,
)
from fitloom.solvers.penalised import Penalty

# A relative decrease in the objective below this is floating-point noise, not an overshoot.
_OBJECTIVE_TOLERANCE = 1e-10
# A group has converged when the RMS change in its log-odds is below `_TOLERANCE`,
# or below `_STALLED_TOLERANCE` once rounding error stops the step size from shrinking.
_TOLERANCE, _STALLED_TOLERANCE = 1e-12, 1e-8
# An outlier's loss decays exponentially, so 1/e of the slope remains after each Newton step.
_SHORT_STEP_SLOPE = 0.3
_NEGLIGIBLE_SLOPE = 1e-9
_MAX_DOUBLINGS_PER_STEP, _MAX_DOUBLINGS = 6, 24


class TrialPoint(NamedTuple):
    """Per-group parameters of the log-odds `coef[0] + coef[1:] @ (x - centre)`, and a mask of groups to evaluate.

    If `basis` is given, x is the feature vector multiplied by the group's basis matrix.
    """

    centre: np.ndarray
    coef: np.ndarray
    active: np.ndarray
    basis: np.ndarray | None = None


class LogisticFit(NamedTuple):
    """Fit statistics per group, with the intercept first. Row counts are sums of weights."""

    coef: np.ndarray
    std_err: np.ndarray
    log_likelihood: np.ndarray
    num_rows: np.ndarray
    num_positive: np.ndarray
    num_iterations: np.ndarray
    converged: np.ndarray


def likelihood_sums(cases: np.ndarray, trial: TrialPoint) -> np.ndarray:
    """Compute each group's log-likelihood, gradient and flattened information matrix.

    Each row of `cases` holds the group index, weight, fraction of positive labels, and features.
    """
    num_groups, num_terms = trial.coef.shape
    if not trial.active.all():
        cases = cases[trial.active[cases[:, 0].astype(int)]]
    group = cases[:, 0].astype(int) if num_groups > 1 else np.zeros(1, int)
    weight, label, features = cases[:, 1], cases[:, 2], cases.T[3:]
    if trial.basis is not None:
        features = sum(
            trial.basis[group, i].T * feature for i, feature in enumerate(features)
        )
    terms = np.ones((num_terms, len(cases)))
    np.subtract(features, trial.centre.T[:, group], out=terms[1:])

    log_odds = np.einsum("ij,ij->j", terms, trial.coef.T[:, group])
    error_odds = np.exp(-np.abs(log_odds))
    error_prob = error_odds / (1 + error_odds)
    error_rate = np.where(log_odds >= 0, 1 - label, label)
    log_likelihood = -weight * (np.log1p(error_odds) + error_rate * np.abs(log_odds))
    residual = weight * np.where(
        log_odds >= 0, error_prob - error_rate, error_rate - error_prob
    )
    weighted_terms = terms * (weight * error_prob * (1 - error_prob))

    if num_groups == 1:
        return np.r_[
            log_likelihood.sum(), terms @ residual, (weighted_terms @ terms.T).ravel()
        ][None]
    sums = [np.bincount(group, log_likelihood, num_groups)]
    for factor in (residual, *weighted_terms):
        sums += [np.bincount(group, factor * term, num_groups) for term in terms]
    return np.column_stack(sums)


def maximise_likelihood(
    evaluate: Callable[[TrialPoint], np.ndarray],
    num_groups: int,
    num_features: int,
    max_iterations: int,
    penalty: Penalty | None = None,
    intercept: bool = True,
) -> LogisticFit:
    """Fit every group, using `evaluate` to compute `likelihood_sums` over all of its rows.

    `evaluate` is called once for initialisation and once per iteration. If a step significantly
    undershoots the maximum along its direction, a line search makes a few more calls to try doubling it.
    """
    origin = TrialPoint(
        np.zeros((num_groups, num_features)),
        np.zeros((num_groups, num_features + 1)),
        np.ones(num_groups, bool),
    )
    origin_sums = evaluate(origin)
    basis = (
        None
        if penalty
        else _compute_basis_if_collinear(origin_sums, origin, evaluate, intercept)
    )
    if basis is not None:
        origin_sums = evaluate(origin._replace(basis=basis))
    state = _LineSearchState(
        _QuadraticApproximation.of(origin_sums, num_features), penalty, intercept, basis
    )
    for _ in range(max_iterations):
        sums = evaluate(
            TrialPoint(state.centre, state.coef + state.step, state.active, basis)
        )
        state.respond(sums if penalty else state.lengthen(sums, evaluate))
        if not state.active.any():
            break
    return state.result()


def _compute_basis_if_collinear(
    origin_sums: np.ndarray,
    origin: TrialPoint,
    evaluate: Callable[[TrialPoint], np.ndarray],
    intercept: bool,
) -> np.ndarray | None:
    """Return a preconditioning basis if the features appear collinear (one outlier can cause this), else None."""
    num_features = origin.centre.shape[1]
    approx = _QuadraticApproximation.of(origin_sums, num_features, intercept)
    basis = preconditioning_basis(approx.shift, approx.cov)
    if basis is None:
        return None
    centred = origin._replace(
        centre=np.einsum("gi,gij->gj", approx.shift, basis), basis=basis
    )
    return zero_noise_directions(
        basis,
        approx.shift,
        approx.cov,
        _QuadraticApproximation.of(evaluate(centred), num_features, intercept).cov,
    )


class _LineSearchState:
    """Tracks each group's best coefficients so far and its current trial step."""

    def __init__(
        self,
        origin_approx: _QuadraticApproximation,
        penalty: Penalty | None,
        intercept: bool,
        basis: np.ndarray | None,
    ):
        # Every probability is 0.5 at the origin, so counts and means can be recovered from the sums.
        self.num_rows = 4 * origin_approx.curvature
        self.num_positive = (
            origin_approx.level_pull * origin_approx.curvature + self.num_rows / 2
        )
        self.centre = origin_approx.shift * intercept
        self.penalty = penalty
        self.intercept = intercept
        self.basis = basis
        num_groups, num_features = self.centre.shape
        self.coef, self.step, self.variance, self.gradient = np.zeros(
            (4, num_groups, num_features + 1)
        )
        if intercept:
            self.coef[:, 0] = np.log(
                (self.num_positive + 0.5) / (self.num_rows - self.num_positive + 0.5)
            )
        self.scale = np.zeros((num_groups, num_features))
        self.objective, self.log_likelihood = np.full((2, num_groups), -np.inf)
        self.step_size = np.full(num_groups, np.inf)
        self.num_iterations, self.doublings, self.rank, self.top_rank = np.zeros(
            (4, num_groups), np.int32
        )
        self.active = np.ones(num_groups, bool)

    def lengthen(
        self, sums: np.ndarray, evaluate: Callable[[TrialPoint], np.ndarray]
    ) -> np.ndarray:
        """Double steps that undershoot while the directional derivative stays positive. Return the updated sums."""
        initial_slope = np.sum(self.gradient * self.step, axis=1)
        undershot = (
            self.active
            & (initial_slope > _NEGLIGIBLE_SLOPE)
            & (self._slope(sums) > _SHORT_STEP_SLOPE * initial_slope)
        )
        for _ in range(_MAX_DOUBLINGS_PER_STEP):
            # A likelihood above 0.5 implies perfect separation, so no maximum exists.
            undershot &= (self.doublings < _MAX_DOUBLINGS) & (sums[:, 0] < np.log(0.5))
            if not undershot.any():
                break
            self.doublings += undershot
            trial_sums = evaluate(
                TrialPoint(
                    self.centre, self.coef + 2 * self.step, undershot, self.basis
                )
            )
            undershot &= self._slope(trial_sums) > 0
            self.step[undershot] *= 2
            sums[undershot] = trial_sums[undershot]
        return sums

    def respond(self, sums: np.ndarray) -> None:
        """Accept steps that do not decrease the objective and compute the next ones. Halve rejected steps."""
        trial_coef = self.coef + self.step
        objective = sums[:, 0]
        if self.penalty:
            objective = objective - self.num_rows * self.penalty.cost(
                trial_coef[:, 1:], self.scale
            )
        accepted = self.active & (
            objective >= self.objective * (1 + _OBJECTIVE_TOLERANCE)
        )
        self.num_iterations += self.active
        self.step[self.active & ~accepted] /= 2
        self.gradient[~accepted] = 0.0
        self.coef[accepted] = trial_coef[accepted]
        self.objective[accepted], self.log_likelihood[accepted] = (
            objective[accepted],
            sums[accepted, 0],
        )
        self._plan_steps(
            accepted,
            _QuadraticApproximation.of(
                sums[accepted], self.centre.shape[1], self.intercept
            ),
        )

    def result(self) -> LogisticFit:
        """Return the fit on the original feature scale, applying the final step for converged groups.

        A group whose information matrix lost rank during optimisation has no maximum.
        """
        converged = ~self.active & ((self.rank == self.top_rank) | bool(self.penalty))
        coef = np.where(converged[:, None], self.coef + self.step, self.coef)
        coef[:, 0] -= np.sum(coef[:, 1:] * self.centre, axis=1)
        if self.basis is not None:
            coef[:, 1:] = np.einsum("gij,gj->gi", self.basis, coef[:, 1:])
        counts = (self.num_rows, self.num_positive, self.num_iterations)
        first_term = int(not self.intercept)
        return LogisticFit(
            coef[:, first_term:],
            np.sqrt(self.variance[:, first_term:]),
            self.log_likelihood,
            *counts,
            converged,
        )

    def _slope(self, sums: np.ndarray) -> np.ndarray:
        """Return the log-likelihood's directional derivative along each step, using the gradient in `sums`."""
        return np.sum(sums[:, 1 : self.step.shape[1] + 1] * self.step, axis=1)

    def _plan_steps(self, groups: np.ndarray, approx: _QuadraticApproximation) -> None:
        # Recentre to keep the equations well conditioned when there are large means or outliers.
        slopes = self.coef[groups, 1:]
        num_rows = self.num_rows[groups]
        centre = self.centre[groups] + approx.shift
        self.centre[groups] = centre
        self.coef[groups, 0] += np.sum(slopes * approx.shift, axis=1)

        inverse, self.rank[groups] = generalised_inverse(centre, approx.cov)
        self.top_rank = np.maximum(self.top_rank, self.rank)
        slope_cov = (
            inverse
            if self.basis is None
            else self.basis[groups] @ inverse @ self.basis[groups].mT
        )
        variances = np.column_stack(
            [
                1 + _quadratic_form(inverse, centre),
                np.diagonal(slope_cov, axis1=1, axis2=2),
            ]
        )
        self.variance[groups] = variances / approx.curvature[:, None]

        if self.penalty:
            # While all slopes are 0, rows are weighted equally, so `cov` is the feature covariance.
            if self.num_iterations.max() == 1:
                self.scale[groups] = deviations(centre, approx.cov)
            slope_step = approx.penalised_change(
                slopes, self.scale[groups], num_rows, self.penalty
            )
        else:
            slope_step = np.einsum("gij,gj->gi", inverse, approx.slope_pull)
        self.step[groups] = np.column_stack([approx.level_pull, slope_step])
        self.gradient[groups] = (
            np.column_stack([approx.level_pull, approx.slope_pull])
            * approx.curvature[:, None]
        )

        step_size = np.sqrt(
            approx.level_pull**2 + np.abs(_quadratic_form(approx.cov, slope_step))
        )
        self.active[groups] = step_size >= np.where(
            step_size < self.step_size[groups], _TOLERANCE, _STALLED_TOLERANCE
        )
        self.step_size[groups] = step_size


class _QuadraticApproximation(NamedTuple):
    """Quadratic model of the log-likelihood at a trial point, normalised by `curvature` and recentred by `shift`.

    Recentring decorrelates the intercept and slopes so they can be updated separately. `level_pull` and
    `slope_pull` are their gradients. If no intercept is fitted, the centre and intercept stay at 0.
    """

    curvature: np.ndarray
    shift: np.ndarray
    cov: np.ndarray
    level_pull: np.ndarray
    slope_pull: np.ndarray

    @classmethod
    def of(
        cls, sums: np.ndarray, num_features: int, intercept: bool = True
    ) -> _QuadraticApproximation:
        curvature = np.maximum(sums[:, num_features + 2], 1e-300)
        gradient = sums[:, 1 : num_features + 2] / curvature[:, None]
        information = (sums[:, num_features + 2 :] / curvature[:, None]).reshape(
            -1, num_features + 1, num_features + 1
        )
        shift = information[:, 0, 1:] * intercept
        cov = information[:, 1:, 1:] - shift[:, :, None] * shift[:, None, :]
        return cls(
            curvature,
            shift,
            cov,
            gradient[:, 0] * intercept,
            gradient[:, 1:] - shift * gradient[:, :1],
        )

    def penalised_change(
        self,
        slopes: np.ndarray,
        scale: np.ndarray,
        num_rows: np.ndarray,
        penalty: Penalty,
    ) -> np.ndarray:
        slope_step = -slopes
        for i, mean_curvature in enumerate(self.curvature / num_rows):
            target = self.cov[i] @ slopes[i] + self.slope_pull[i]
            slope_step[i] += penalty.minimise(
                mean_curvature * self.cov[i], mean_curvature * target, scale[i]
            )
        return slope_step


def _quadratic_form(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("gi,gij,gj->g", vectors, matrices, vectors)
