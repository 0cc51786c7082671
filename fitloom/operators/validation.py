"""Cross-validation from per-fold moments, so the number of data passes is independent of the number of folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from fitloom.operators.elastic_net import elastic_net_models
from fitloom.operators.evaluation import error_summary
from fitloom.operators.formula import Formula
from fitloom.operators.linear import solve_moments, with_residuals
from fitloom.operators.moments import (
    merge_moments,
    compute_moments,
    read_gram_matrices,
    compute_weighted_moments,
)
from fitloom.operators.numbering import assign_round_robin_groups, number_any
from fitloom.runtime import ScratchSpace, create_local_dataframe
from fitloom.solvers.extended import DoubleDouble
from fitloom.solvers.penalised import Penalty, solve_penalised_least_squares


class PenaltySearchResult(NamedTuple):
    """Scores per candidate penalty (`lambda_value`, `rmse`, `best`), and the best model refitted on all rows."""

    scores: DataFrame
    model: DataFrame


def assign_folds(
    df: DataFrame,
    formula: Formula,
    order_by: Sequence[str],
    num_folds: int,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the valid rows with a `fold` column, assigned round-robin in ascending `order_by` for balanced folds."""
    numbered = number_any(df.filter(formula.usable()), order_by, scratch)
    return assign_round_robin_groups(numbered, num_folds, "fold").drop("rownum")


def cross_validate_linear(
    folds_df: DataFrame, formula: Formula, num_folds: int
) -> DataFrame:
    """Return one row per fold, with `coef` fitted on the other folds and `rmse` and `mae` on the held-out fold."""
    other_folds = explode(expr(f"array_remove(sequence(0, {num_folds - 1}), fold)"))
    train_moments_df = compute_moments(folds_df, formula, ["fold"]).withColumn(
        "fold", other_folds
    )
    coef_df = solve_moments(merge_moments(train_moments_df, ["fold"]), formula).select(
        "fold", "coef"
    )
    models_df = create_local_dataframe(
        folds_df.sparkSession, coef_df.collect(), "fold int, coef array<double>"
    )
    metrics_df = error_summary(
        with_residuals(folds_df, models_df, formula, ["fold"]), ["fold"]
    )
    return metrics_df.join(models_df, "fold", "left").select(
        "fold", "num_rows", "coef", "rmse", "mae"
    )


def choose_penalty(
    folds_df: DataFrame, formula: Formula, num_folds: int, penalties: Sequence[Penalty]
) -> PenaltySearchResult:
    """Select an elastic-net penalty by cross-validated RMSE in one pass. Ties go to the stronger penalty."""

    def add_fold_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield batch, batch["fold"].to_numpy() == np.arange(num_folds)[:, None]

    # Each fold's moments are held out in one trial and used for training in the others. An extra
    # final trial trains on all folds.
    trials_df = (
        compute_weighted_moments(folds_df, formula, add_fold_weights, ["fold"])
        .withColumn("trial", explode(expr(f"sequence(0, {num_folds})")))
        .withColumn("held_out", expr("trial = groupnum"))
    )
    moments = merge_moments(trials_df, ["trial", "held_out"]).toArrow().sort_by("trial")
    gram = read_gram_matrices(moments, formula)
    is_held_out = np.array(moments["held_out"], bool)
    train_gram = gram[~is_held_out]
    held_out_gram = gram[is_held_out]
    if len(held_out_gram) < num_folds:
        raise ValueError(f"{num_folds} folds need at least {num_folds} usable rows")

    def compute_rmse(penalty: Penalty) -> float:
        fold_rss = _residual_sum_of_squares(
            held_out_gram, solve_penalised_least_squares(train_gram[:-1], penalty)
        )
        return float(np.sqrt(fold_rss.sum() / train_gram.high[-1, 0, 0]))

    rmse_by_penalty = {penalty: compute_rmse(penalty) for penalty in penalties}
    best_penalty = min(
        rmse_by_penalty,
        key=lambda penalty: (rmse_by_penalty[penalty], -penalty.lambda_value),
    )
    scores = [
        (penalty.lambda_value, rmse, penalty == best_penalty)
        for penalty, rmse in rmse_by_penalty.items()
    ]
    spark = folds_df.sparkSession
    return PenaltySearchResult(
        create_local_dataframe(
            spark, scores, "lambda_value double, rmse double, best boolean"
        ),
        elastic_net_models(spark, train_gram[-1:], formula, [best_penalty]),
    )


def _residual_sum_of_squares(gram: DoubleDouble, coef: np.ndarray) -> np.ndarray:
    """Compute the residual sum of squares for each row of `coef` from the corresponding Gram matrix."""
    weights = DoubleDouble(
        np.pad(-coef, ((0, 0), (0, 1)), constant_values=1.0)[:, None, :]
    )
    return np.maximum((weights @ gram @ weights.transposed()).high[:, 0, 0], 0.0)
