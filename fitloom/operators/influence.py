"""Influence diagnostics for least-squares fits: leverage and Cook's distance (Cook, 1977).

Both are derived from the moments already computed for the fit. The moments become constants in a
per-row expression, which avoids materializing the hat matrix or running leave-one-out refits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fitloom.operators.formula import Formula
from fitloom.operators.linear import fit_from_moments, with_residuals
from fitloom.operators.moments import compute_moments, read_gram_matrices
from fitloom.solvers.least_squares import (
    orthonormal_combinations,
    solve_normal_equations,
)

# Above this leverage a row determines its own fitted value, so its residual is uninformative.
MAX_LEVERAGE = 0.999
# A fit is treated as exact if its residual sum of squares is at most this fraction of the sum of squared labels.
_EXACT_FIT_TOLERANCE = 1e-12


class InfluenceDiagnostics(NamedTuple):
    """A model in the format returned by `fit_linear`, and its training rows with influence metrics."""

    model: DataFrame
    rows: DataFrame


def diagnose_linear(
    rows: DataFrame, formula: Formula, cutoff: float = 4.0
) -> InfluenceDiagnostics:
    """Fit in one pass, and add `residual`, `leverage`, `cooks_distance` and `influential` to the n usable rows.

    Cook's distance is null for an exact fit and for rows with leverage above `MAX_LEVERAGE`. A row is
    influential if it exceeds that leverage or its distance exceeds `cutoff / n`. The rank is used as the
    parameter count to account for collinear terms.
    """
    moments = compute_moments(rows, formula).toArrow()
    usable_rows = rows.filter(formula.usable())
    model = fit_from_moments(rows.sparkSession, moments, formula)
    leverage = cooks_distance = threshold = lit(None).cast("double")
    if len(moments):
        num_rows = moments["num_rows"][0].as_py()
        gram = read_gram_matrices(moments, formula)
        model_gram = gram if formula.intercept else gram[:, 1:, 1:]
        _, _, [rss], [rank] = solve_normal_equations(model_gram)
        squares = [
            f"pow({formula.score_sql(weights)}, 2)"
            for weights in orthonormal_combinations(model_gram[0])
        ]
        leverage = expr(f"least(1D, {' + '.join(squares) or '0D'})")
        threshold = lit(cutoff / num_rows)
        if rank and rss > _EXACT_FIT_TOLERANCE * gram.high[0, -1, -1]:
            scale = float((num_rows - rank) / (rank * rss))
            unscaled = expr("residual * residual * leverage / pow(1 - leverage, 2)")
            cooks_distance = when(col("leverage") <= MAX_LEVERAGE, unscaled * scale)

    is_influential = (col("leverage") > MAX_LEVERAGE) | coalesce(
        col("cooks_distance") > threshold, lit(False)
    )
    diagnostics = (
        with_residuals(usable_rows, model, formula)
        .drop("predict")
        .withColumn("leverage", leverage)
        .withColumn("cooks_distance", cooks_distance)
        .withColumn("influential", is_influential)
    )
    return InfluenceDiagnostics(model, diagnostics)
