"""Fit a sparse model with a working set method that keeps inactive features on the executors.

Under an L1 penalty, a zero weight is optimal unless the magnitude of its loss gradient exceeds the
penalty (the KKT condition). The optimiser runs on a working set of features while Spark computes the
gradient for all others. Violators are added to the set until none remain, at which point the fit is
optimal over all features (Tibshirani et al., 2012). The data collected to the driver scales with the
size of the model rather than the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, sqrt, var_pop

from fitloom.operators.gradient_fit import GradientFit, Loss, fit_by_gradients
from fitloom.operators.sparse import SparseCases, Vocabulary, find_hash_indices
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.solvers.sparse_rows import SparseRows

# The working set grows by at most this many features, or its current size if larger. Up to this size, nothing is screened.
_STEP = 2**16
# Features scoring above this fraction of the L1 penalty are added along with the violators, which often saves a refit.
_NEAR_THRESHOLD_RATIO = 0.75


class WorkingSet:
    """A solver over `SparseFormula.cases` rows and a materialised table of their `features`. Use as a context manager.

    `vocabulary` and `spread` describe the current working set. `selective` means that every penalty has an
    L1 component. Otherwise every feature gets a weight, so all are in the working set from the start.
    """

    def __init__(self, cases_df: DataFrame, features: DataFrame, selective: bool):
        self.num_features = features.count()
        use_screening = selective and self.num_features > _STEP
        self.vocabulary = (
            Vocabulary.empty_for(features)
            if use_screening
            else Vocabulary.of(features)[0]
        )
        self._hashed = self.vocabulary.hash_cases(cases_df)
        self._held = ExitStack()

    def __enter__(self) -> WorkingSet:
        with ExitStack() as on_failure:
            on_failure.push(self)
            if not self._is_whole:
                self._hashed.persist()
            self._hold(self.vocabulary)
            on_failure.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._held.close()
        self._hashed.unpersist()

    def fit(
        self,
        loss: Loss,
        penalty: Penalty,
        optimiser: Optimiser,
        start_from: GradientFit | None,
    ) -> GradientFit:
        """Optimise over all features, starting from the intercept-only model or from `start_from`, the latest fit.

        The slopes align with `vocabulary`, and all others are 0. Refits share the optimiser's iteration budget.
        """
        intercept, _ = loss.baseline(self.spread.means[0])
        fit = start_from or GradientFit(
            intercept, np.zeros(len(self.vocabulary.hashes)), np.nan, 0, False
        )
        new_hashes = self._joining(loss, penalty, fit)
        num_iterations = 0
        while True:
            if len(new_hashes):
                previous_hashes = self.vocabulary.hashes
                slopes = np.r_[fit.slopes, 0.0]
                self._hold(self.vocabulary.extended(new_hashes))
                fit = fit._replace(
                    slopes=slopes[
                        find_hash_indices(previous_hashes, self.vocabulary.hashes)
                    ]
                )
            capped_optimiser = replace(
                optimiser, max_rounds=optimiser.max_rounds - num_iterations
            )
            fit = fit_by_gradients(
                self._cases,
                self.spread,
                loss,
                penalty,
                capped_optimiser,
                start_from=fit,
            )
            new_hashes = self._joining(loss, penalty, fit)
            num_iterations = num_iterations + fit.num_rounds
            if not len(new_hashes) or num_iterations == optimiser.max_rounds:
                return fit._replace(
                    num_rounds=num_iterations,
                    converged=fit.converged and not len(new_hashes),
                )

    @property
    def _is_whole(self) -> bool:
        return len(self.vocabulary.hashes) == self.num_features

    def _hold(self, vocabulary: Vocabulary) -> None:
        self._held.close()
        self._cases = self._held.enter_context(SparseCases(self._hashed, vocabulary))
        self.vocabulary, self.spread = vocabulary, self._cases.spread()

    def _joining(self, loss: Loss, penalty: Penalty, fit: GradientFit) -> np.ndarray:
        """Return the feature hashes to add next, or an empty array if no inactive feature violates the KKT condition."""
        if self._is_whole:
            return np.zeros(0, np.int64)
        scale_expr = "deviation" if penalty.standardize else "sign(deviation)"
        # A constant feature has a null score. A feature that overflows is added so that the optimiser reports it.
        score_expr = f"if(deviation < double('inf'), try_divide(abs(gradient), {scale_expr}), double('inf')) AS pull"
        candidates_df = (
            self._outside(loss, fit)
            .selectExpr("hash", score_expr)
            .filter(col("pull") > _NEAR_THRESHOLD_RATIO * penalty.l1)
        )
        top_candidates_df = candidates_df.orderBy(desc("pull"), "hash").limit(
            max(_STEP, len(self.vocabulary.hashes))
        )
        hashes, scores = (
            column.to_numpy() for column in top_candidates_df.toArrow().columns
        )
        return hashes[:0] if (scores <= penalty.l1).all() else hashes

    def _outside(self, loss: Loss, fit: GradientFit) -> DataFrame:
        """Return each inactive feature's `hash`, standard `deviation`, and mean loss `gradient` at `fit`."""
        num_rows = self.spread.num_rows
        loss_fn = loss.of
        intercept = fit.intercept
        # Centring the derivatives is equivalent to centring the features, and preserves sparsity.
        mean_derivative = (
            self._cases.loss_sums(
                loss, np.zeros_like(fit.slopes), intercept, fit.slopes
            )[1]
            / num_rows
        )
        broadcast_weights = self._hashed.sparkSession.sparkContext.broadcast(
            (self.vocabulary.hashes, np.r_[fit.slopes, 0.0])
        )

        def compute_gradient_terms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab_hashes, slopes = broadcast_weights.value
            for labels, hashes, values in (batch.columns for batch in batches):
                matrix = SparseRows.from_lists(hashes, values)
                unique_hashes, columns = np.unique(matrix.columns, return_inverse=True)
                matrix = matrix._replace(columns=columns)
                indices = find_hash_indices(vocab_hashes, unique_hashes)
                _, derivatives = loss_fn(
                    intercept + matrix.times(slopes[indices]), labels.to_numpy()
                )
                matrix = matrix.only(indices[columns] < 0).without_repeats()
                products = (
                    matrix.values * (derivatives - mean_derivative)[matrix.owners()]
                )
                arrays = [
                    unique_hashes[matrix.columns],
                    matrix.values.astype(float),
                    products,
                ]
                yield pa.record_batch(arrays, ["hash", "value", "product"])

        terms_df = self._hashed.mapInArrow(
            compute_gradient_terms, "hash bigint, value double, product double"
        )
        density = count("*") / num_rows
        mean = avg("value")
        stddev = sqrt(density * (var_pop("value") + (1 - density) * mean * mean))
        return terms_df.groupBy("hash").agg(
            stddev.alias("deviation"), (F.sum("product") / num_rows).alias("gradient")
        )
