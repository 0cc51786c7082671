"""Minimise a smooth convex function plus an L1 penalty using only function values and gradients.

Every evaluation is a pass over the data, so both methods keep the number of evaluations low. They
store a fixed number of vectors and never a matrix, so they scale to models with very many features.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

# Returns the value and gradient of the smooth part of the objective.
ObjectiveFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]
# Yields the best point so far and its optimality residual after each evaluation.
Iterates = Iterator[tuple[np.ndarray, float]]

_HISTORY_SIZE = 20
# A relative residual this small that does not improve for this many rounds is limited by rounding error.
_NEAR_SHARE, _STALLED_ROUNDS = 1e-7, 50

_log = logging.getLogger(__name__)


class OptimisationResult(NamedTuple):
    """The final point, the number of evaluations, and whether the optimiser converged."""

    point: np.ndarray
    num_rounds: int
    converged: bool


@dataclass(frozen=True)
class Optimiser:
    """Gradient-based optimiser. `method` is "lbfgs" or "fista", and a round is one pass over the data.

    It converges once no component of the penalised gradient exceeds `tolerance`, relative to the problem
    scale. L-BFGS needs fewer rounds when features are correlated; FISTA stores a tenth as many vectors.
    """

    method: str = "lbfgs"
    max_rounds: int = 10_000
    tolerance: float = 1e-10

    def __post_init__(self):
        if self.method not in OPTIMISERS or self.max_rounds < 1:
            raise ValueError(
                f"an optimiser needs a method out of {sorted(OPTIMISERS)}, and at least one round"
            )

    def minimise(
        self,
        evaluate: ObjectiveFunction,
        start: np.ndarray,
        l1: np.ndarray,
        scale: float = 1.0,
    ) -> OptimisationResult:
        """Minimise `evaluate(x)[0] + l1 @ abs(x)`. Coordinates should be scaled so that curvature is near 1."""
        best_residual, best_round = math.inf, 0
        iterates = islice(OPTIMISERS[self.method](evaluate, start, l1), self.max_rounds)
        for num_rounds, (point, residual) in enumerate(iterates, 1):
            _log.info(
                "%s, round %d: steepest slope %.3g", self.method, num_rounds, residual
            )
            if not math.isfinite(residual):
                raise ArithmeticError(
                    "the loss has overflowed; rescale the label or the features"
                )
            if residual < best_residual:
                best_residual, best_round = residual, num_rounds
            patience = max(_STALLED_ROUNDS, best_round // 5)
            has_stalled = (
                residual <= _NEAR_SHARE * scale and num_rounds - best_round >= patience
            )
            if residual <= self.tolerance * scale or has_stalled:
                return OptimisationResult(point, num_rounds, True)
        _log.warning(
            "%s did not converge in %d rounds; its steepest slope is %.3g",
            self.method,
            num_rounds,
            residual,
        )
        return OptimisationResult(point, num_rounds, False)


def lbfgs(evaluate: ObjectiveFunction, point: np.ndarray, l1: np.ndarray) -> Iterates:
    """Run limited-memory BFGS. With an L1 penalty, no step crosses zero, as in OWL-QN (Andrew and Gao, 2007)."""
    (loss, gradient), history = evaluate(point), deque(maxlen=_HISTORY_SIZE)
    while True:
        pseudo_gradient = np.where(
            point != 0, gradient + l1 * np.sign(point), _soft_threshold(gradient, l1)
        )
        orthant = np.sign(np.where(point != 0, point, -pseudo_gradient))
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        while True:
            yield point, np.abs(pseudo_gradient).max()
            trial = np.where(
                (l1 > 0) & ((point + direction) * orthant <= 0), 0.0, point + direction
            )
            (trial_loss, trial_gradient), step = evaluate(trial), trial - point
            loss_delta = trial_loss - loss
            if abs(loss_delta) < 1e-9 * abs(loss):
                # Rounding error dominates a loss difference this small, so estimate it from the gradients.
                loss_delta = (gradient + trial_gradient) @ step / 2
            if loss_delta + l1 @ (np.abs(trial) - np.abs(point)) <= min(
                0.0, 1e-4 * pseudo_gradient @ step
            ):
                break
            direction /= 3

        gradient_delta = np.where(step != 0, trial_gradient - gradient, 0.0)
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        else:
            history.clear()
        point = trial
        loss = trial_loss
        gradient = trial_gradient


def fista(evaluate: ObjectiveFunction, point: np.ndarray, l1: np.ndarray) -> Iterates:
    """Run accelerated proximal gradient descent (Beck and Teboulle, 2009), resetting momentum on ascent steps.

    The step size is estimated from the change in gradient between rounds, so it needs no extra pass over the data.
    """
    lookahead, (_, gradient), curvature, momentum = point, evaluate(point), 1.0, 1.0
    while True:
        next_point = _soft_threshold(lookahead - gradient / curvature, l1 / curvature)
        yield next_point, curvature * np.abs(lookahead - next_point).max()
        if (lookahead - next_point) @ (next_point - point) > 0:
            momentum = 1.0
        next_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        trial = next_point + (momentum - 1) / next_momentum * (next_point - point)

        _, trial_gradient = evaluate(trial)
        step = trial - lookahead
        gradient_delta = trial_gradient - gradient
        if step @ gradient_delta > curvature * (step @ step):
            curvature = max(1.5 * curvature, step @ gradient_delta / (step @ step))
        else:
            point = next_point
            lookahead = trial
            gradient = trial_gradient
            momentum = next_momentum


OPTIMISERS = {"lbfgs": lbfgs, "fista": fista}


def _soft_threshold(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    return values - np.clip(values, -by, by)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        result += (alphas.pop() - gradient_delta @ result / curvature) * step
    return result
