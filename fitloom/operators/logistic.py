"""Binary logistic regression using Newton's method, or a gradient-based optimiser for wide feature sets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.formula import Formula
from fitloom.operators.gradient_fit import (
    LOGISTIC,
    NO_PENALTY,
    DenseTrainingData,
    fit_by_gradients,
)
from fitloom.operators.models import store_model, with_score
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.columnar import to_lists
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.distributions import normal_two_sided_p_value
from fitloom.solvers.newton import (
    LogisticFit,
    TrialPoint,
    likelihood_sums,
    maximise_likelihood,
)
from fitloom.solvers.penalised import Penalty
from fitloom.sources.warehouse import Warehouse

METHOD = "logregr"
MAX_ITERATIONS = 20

STATISTICS_SCHEMA = (
    "features array<string>, coef array<double>, std_err array<double>,"
    " z_stats array<double>, p_values array<double>, odds_ratios array<double>,"
    " log_likelihood double, num_iterations int, converged boolean"
)
_MAX_LOCAL_VALUES = 250_000

_log = logging.getLogger(__name__)


class CaseCounts(NamedTuple):
    """One weighted case per distinct feature combination, plus the total row count including unusable rows."""

    cases: np.ndarray
    num_rows: int


def fit_logistic(
    rows: DataFrame,
    formula: Formula,
    *,
    max_iterations: int = MAX_ITERATIONS,
    discrete: bool = False,
    optimiser: Optimiser | None = None,
    counts: CaseCounts | None = None,
) -> DataFrame:
    """Return the maximum-likelihood model as a single row, or an empty DataFrame if no rows are usable.

    Each iteration makes one pass over the cached cases. With `discrete`, rows are first aggregated
    by feature combination; if the result is small, it is fitted on the driver with no further passes.
    Pass precomputed `counts` to skip that aggregation.

    Newton's method aggregates an information matrix, whose cost is quadratic in the number of features.
    An `optimiser` needs more passes, up to its own iteration limit, but aggregates only gradients, so
    the resulting model has no standard errors or significance tests.
    """
    spark = rows.sparkSession
    usable_df = rows.filter(formula.usable_binary())
    if optimiser:
        return create_local_dataframe(
            spark,
            _fit_by_gradients(usable_df, formula, optimiser),
            f"num_rows bigint, {STATISTICS_SCHEMA}",
        )
    if discrete and counts is None:
        counts = _try_collect_case_counts(rows, formula)
    if counts is None:
        fit = fit_distributed(usable_df, formula, max_iterations=max_iterations)
    else:
        evaluate = partial(likelihood_sums, counts.cases)
        fit = maximise_likelihood(
            evaluate, 1, formula.width, max_iterations, intercept=formula.intercept
        )
    warn_if_unconverged(fit, formula)
    num_rows, [model] = (
        int(np.rint(fit.num_rows[0])),
        pa.table(build_model_columns(fit, formula)).to_pylist(),
    )
    return create_local_dataframe(
        spark,
        [(num_rows, *model.values())] if num_rows else [],
        f"num_rows bigint, {STATISTICS_SCHEMA}",
    )


def train_logistic(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    formula: Formula,
    *,
    discrete: bool = False,
    **options,
) -> DataFrame:
    """Fit a model, passing `options` to `fit_logistic`, and overwrite model table `name` and its summary."""
    counts = (
        _try_collect_case_counts(source, formula)
        if discrete and not options.get("optimiser")
        else None
    )
    model = fit_logistic(source, formula, counts=counts, **options)
    return store_model(
        warehouse,
        name,
        model,
        source,
        METHOD,
        formula,
        num_source_rows=counts and counts.num_rows,
    )


def fit_distributed(
    usable_df: DataFrame,
    formula: Formula,
    *,
    group: str = "0",
    num_groups: int = 1,
    weight: str = "1",
    max_iterations: int = MAX_ITERATIONS,
    penalty: Penalty | None = None,
) -> LogisticFit:
    """Fit one model per zero-based group ID, summing gradients and information matrices across the cluster."""
    with VectorBlocks(
        usable_df, _case_vector(formula, group, weight), formula.width + 3
    ) as case_blocks:

        def evaluate(trial: TrialPoint) -> np.ndarray:
            compute_block_sums = partial(likelihood_sums, trial=trial)
            return case_blocks.total(
                compute_block_sums, num_groups, num_sums_per_group(formula)
            )

        return maximise_likelihood(
            evaluate,
            num_groups,
            formula.width,
            max_iterations,
            penalty,
            formula.intercept,
        )


def classify(
    rows: DataFrame, model: DataFrame, formula: Formula, by: Sequence[str] = ()
) -> DataFrame:
    """Add `log_odds`, `probability` and `predicted`, which is true when the probability exceeds 0.5."""
    return with_score(rows, model, formula, "log_odds", by).withColumns(
        {
            "probability": F.expr("1 / (1 + exp(-log_odds))"),
            "predicted": F.expr("log_odds > 0"),
        }
    )


def warn_if_unconverged(fit: LogisticFit, formula: Formula) -> None:
    """Log a warning if any group failed to converge."""
    if not fit.converged.all():
        _log.warning(
            "the fit of %s did not converge; the features may separate the labels",
            formula.label,
        )


def max_local_cases(formula: Formula) -> int:
    """Return the maximum number of cases per group that can be fitted on the driver or in a single task."""
    return _MAX_LOCAL_VALUES // (formula.width + 3)


def num_sums_per_group(formula: Formula) -> int:
    """Return the number of values that `likelihood_sums` produces per group."""
    return 1 + (formula.width + 1) * (formula.width + 2)


def build_model_columns(fit: LogisticFit, formula: Formula) -> dict[str, pa.Array]:
    """Build the `STATISTICS_SCHEMA` columns, one row per group. Groups with no cases get null statistics."""
    is_empty = fit.num_rows < 0.5
    z_stats = fit.coef / np.where(fit.std_err > 0, fit.std_err, np.nan)
    with np.errstate(over="ignore"):
        odds_ratios = np.exp(fit.coef)
    return {
        "features": pa.repeat(pa.scalar(formula.terms), len(fit.coef)),
        "coef": to_lists(fit.coef, is_empty),
        "std_err": to_lists(fit.std_err, is_empty),
        "z_stats": to_lists(z_stats, is_empty),
        "p_values": to_lists(normal_two_sided_p_value(z_stats), is_empty),
        "odds_ratios": to_lists(odds_ratios, is_empty),
        "log_likelihood": pa.array(fit.log_likelihood, mask=is_empty),
        "num_iterations": pa.array(fit.num_iterations, mask=is_empty),
        "converged": pa.array(fit.converged, mask=is_empty),
    }


def _fit_by_gradients(
    usable_df: DataFrame, formula: Formula, optimiser: Optimiser
) -> list[tuple]:
    with DenseTrainingData(usable_df, formula) as training_data:
        stats = training_data.spread()
        if not stats.num_rows:
            return []
        fit = fit_by_gradients(
            training_data, stats, LOGISTIC, NO_PENALTY, optimiser, formula.intercept
        )
    coef = np.r_[fit.intercept, fit.slopes][-len(formula.terms) :]
    with np.errstate(over="ignore"):
        estimates = coef.tolist(), None, None, None, np.exp(coef).tolist()
    return [
        (
            stats.num_rows,
            formula.terms,
            *estimates,
            -fit.loss * stats.num_rows,
            fit.num_rounds,
            fit.converged,
        )
    ]


def _case_vector(formula: Formula, group: str = "0", weight: str = "1") -> Column:
    """Build the vector column in the layout that `likelihood_sums` expects."""
    return F.expr(formula.vector_sql(before=[group, weight, formula.label]))


def _try_collect_case_counts(rows: DataFrame, formula: Formula) -> CaseCounts | None:
    """Collect one weighted case per distinct feature combination, or return None if there are too many."""
    aliased_formula = formula.evaluated().formula
    is_usable = formula.usable_binary()
    expr_aliases = zip(
        [formula.label, *formula.features],
        [aliased_formula.label, *aliased_formula.features],
    )
    # Unusable rows are aggregated into one extra case with null values.
    counts = (
        rows.select(
            *[
                when(is_usable, F.expr(f"double({expr})")).alias(name)
                for expr, name in expr_aliases
            ]
        )
        .groupBy(*aliased_formula.features)
        .agg(
            F.expr("count(*) AS _count"),
            F.expr(f"avg({aliased_formula.label}) AS {aliased_formula.label}"),
        )
        .select(_case_vector(aliased_formula, weight="_count"))
        .take(max_local_cases(formula) + 2)
    )
    case_matrix = np.array([row[0] for row in counts], float).reshape(
        -1, formula.width + 3
    )
    _, weights, labels = case_matrix.T[:3]
    cases = case_matrix[~np.isnan(labels)]
    return (
        CaseCounts(cases, int(weights.sum()))
        if len(cases) <= max_local_cases(formula)
        else None
    )
