"""Fit a linear or logistic model from aggregated gradients, for dense or sparse features.

Each iteration makes one pass over the cached training data and collects one value per feature.
Centring and scaling are applied implicitly during each iteration, which preserves sparsity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.formula import Formula
from fitloom.solvers.covariance import reciprocal
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty

NO_PENALTY = Penalty(0.0)

# A standard deviation below this fraction of the mean is floating-point noise on a constant column.
_CONSTANT_FEATURE_TOLERANCE = 1e-14


class Loss(NamedTuple):
    """A loss function. `of(scores, labels)` returns the total loss and its gradient with respect to the scores.

    `baseline(mean label)` returns the optimal constant score and the curvature of the loss at that score.
    """

    of: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]
    baseline: Callable[[float], tuple[float, float]]


class SummaryStats(NamedTuple):
    """Row count, means and population standard deviations. Arrays hold the label first, then the features."""

    num_rows: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def around(
        cls,
        num_rows: int,
        approx_means: np.ndarray,
        diff_sums: np.ndarray,
        squared_diff_sums: np.ndarray,
    ) -> SummaryStats:
        """Compute numerically stable statistics from summed differences and squared differences from `approx_means`."""
        corrections = diff_sums / num_rows
        stddevs = np.sqrt(np.maximum(squared_diff_sums / num_rows - corrections**2, 0))
        means = approx_means + corrections
        return cls(
            num_rows,
            means,
            np.where(
                stddevs <= _CONSTANT_FEATURE_TOLERANCE * np.abs(means), 0.0, stddevs
            ),
        )


class TrainingData(Protocol):
    """Labelled rows that are cached on the executors."""

    def spread(self) -> SummaryStats:
        """Compute summary statistics for the label and features."""

    def loss_sums(
        self, loss: Loss, centre: np.ndarray, bias: float, weights: np.ndarray
    ) -> np.ndarray:
        """Return the total loss, then its bias and weight gradients, for scores `bias + (x - centre) @ weights`."""


class GradientFit(NamedTuple):
    """A fitted model on the original feature scale. `loss` is the mean training loss, excluding the penalty."""

    intercept: float
    slopes: np.ndarray
    loss: float
    num_rounds: int
    converged: bool


def fit_by_gradients(
    training_data: TrainingData,
    stats: SummaryStats,
    loss: Loss,
    penalty: Penalty,
    optimiser: Optimiser,
    fit_intercept: bool = True,
    start_from: GradientFit | None = None,
) -> GradientFit:
    """Minimise the mean loss plus the penalty. The intercept is unpenalised, and constant features get zero weight.

    Start from the optimal constant model, or warm-start from `start_from`, a fit on the same training data.
    """
    centre, stddevs = stats.means[1:], stats.deviations[1:]
    if not fit_intercept:
        centre, stddevs = np.zeros_like(centre), np.hypot(centre, stddevs)
    bias, curvature = loss.baseline(stats.means[0])

    # Precondition so that the objective has the same initial curvature along every coordinate.
    penalty_factors = np.r_[0, stddevs if penalty.standardize else np.sign(stddevs)]
    scale = reciprocal(
        np.sqrt(
            curvature * np.r_[fit_intercept, stddevs] ** 2
            + penalty.l2 * penalty_factors**2
        )
    )
    l1, l2, mean_loss = (
        penalty.l1 * penalty_factors * scale,
        penalty.l2 * (penalty_factors * scale) ** 2,
        math.nan,
    )

    def evaluate_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        nonlocal mean_loss
        coef = point * scale
        means = (
            training_data.loss_sums(loss, centre, coef[0], coef[1:]) / stats.num_rows
        )
        mean_loss = float(means[0])
        return mean_loss + l2 @ point**2 / 2, means[1:] * scale + l2 * point

    weights = start_from.slopes if start_from else np.zeros(len(centre))
    initial_point = np.r_[
        start_from.intercept + centre @ weights if start_from else bias, weights
    ] * reciprocal(scale)
    result = optimiser.minimise(
        evaluate_objective,
        initial_point,
        l1,
        stats.deviations[0] / math.sqrt(curvature) or 1.0,
    )
    coef = result.point * scale + 0.0
    return GradientFit(
        float(coef[0] - centre @ coef[1:]),
        coef[1:],
        mean_loss,
        result.num_rounds,
        result.converged,
    )


class DenseTrainingData(VectorBlocks):
    """Dense `TrainingData` holding the label and features of valid rows. Use as a context manager."""

    def __init__(self, valid_df: DataFrame, formula: Formula):
        super().__init__(
            valid_df,
            expr(formula.vector_sql(before=[formula.label])),
            formula.width + 1,
        )

    def spread(self) -> SummaryStats:
        """Compute summary statistics for the label and features in two passes."""
        num_rows, *sums = self.total(
            lambda block: np.r_[len(block), block.sum(axis=0)], 1 + self.width
        )
        if not num_rows:
            return SummaryStats(0, *np.zeros((2, self.width)))
        means = np.array(sums) / num_rows
        centred_sums = self.total(
            lambda block: np.array(
                [((block - means) ** n).sum(axis=0) for n in (1, 2)]
            ),
            2,
            self.width,
        )
        return SummaryStats.around(int(num_rows), means, *centred_sums)

    def loss_sums(
        self, loss: Loss, centre: np.ndarray, bias: float, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the total loss and its gradient in one pass."""

        def compute_block_sums(block: np.ndarray) -> np.ndarray:
            centred = block[:, 1:] - centre
            total_loss, derivatives = loss.of(bias + centred @ weights, block[:, 0])
            return np.r_[total_loss, derivatives.sum(), derivatives @ centred]

        return self.total(compute_block_sums, 1 + self.width)


def _half_squared_errors(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    errors = scores - labels
    return errors @ errors / 2, errors


def _negative_log_likelihood(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    signs = 1 - 2 * labels
    losses = np.logaddexp(0, signs * scores)
    return losses.sum(), -signs * np.expm1(-losses)


def _log_odds_baseline(share: float) -> tuple[float, float]:
    share = min(max(share, 1e-9), 1 - 1e-9)
    return math.log(share / (1 - share)), share * (1 - share)


SQUARED = Loss(_half_squared_errors, lambda mean: (mean, 1.0))
LOGISTIC = Loss(_negative_log_likelihood, _log_odds_baseline)
