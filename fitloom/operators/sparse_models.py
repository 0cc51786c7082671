"""Penalised linear and logistic regression on high-dimensional sparse features.

A model is a table with one row per term: `is_intercept`, the `feature` name, its `coef` on the original
scale, and `num_cases`, the number of rows that contain it. Unselected features have coefficient 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from fitloom.operators.gradient_fit import LOGISTIC, SQUARED, GradientFit
from fitloom.operators.sparse import SparseFormula, Vocabulary, weighted_sum
from fitloom.operators.working_set import WorkingSet
from fitloom.runtime import create_local_dataframe, stage
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.sources.warehouse import Warehouse

FISTA = Optimiser("fista")
LBFGS = Optimiser("lbfgs")

_SUMMARY_SCHEMA = (
    "method string, label string, optimiser string, lambda_value double, alpha double, num_features bigint,"
    " num_rows bigint, num_rows_used bigint, num_rows_skipped bigint,"
    " loss double, num_iterations int, converged boolean"
)


class SparseModel(NamedTuple):
    """A model's terms and its single-row training summary."""

    terms: DataFrame
    summary: DataFrame

    def store(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Atomically replace the model table and its summary, and return the stored terms."""
        return warehouse.replace(name, self.terms, summary=self.summary)


def fit_sparse_elastic_net(
    rows: DataFrame,
    formula: SparseFormula,
    penalty: Penalty,
    optimiser: Optimiser = FISTA,
) -> SparseModel:
    """Minimise RSS / 2n plus the penalty. The model has no terms if there are no valid rows."""
    return fit_sparse_path(rows, formula, [penalty], optimiser)[0]


def fit_sparse_logistic(
    rows: DataFrame,
    formula: SparseFormula,
    penalty: Penalty,
    optimiser: Optimiser = LBFGS,
) -> SparseModel:
    """Minimise the mean negative log-likelihood plus the penalty. The model has no terms unless both classes occur."""
    return fit_sparse_path(rows, formula, [penalty], optimiser, binary=True)[0]


def fit_sparse_path(
    rows: DataFrame,
    formula: SparseFormula,
    penalties: Sequence[Penalty],
    optimiser: Optimiser = LBFGS,
    binary: bool = False,
) -> list[SparseModel]:
    """Fit a regularisation path: one elastic net per penalty, or one logistic model if `binary`.

    The rows are encoded and cached once. Each fit is warm-started from the previous one, so it is best
    to pass the penalties in decreasing order.
    """
    spark = rows.sparkSession
    valid_df = formula.cases(rows, binary)
    num_rows = rows.count()
    exploded_df = valid_df.selectExpr(
        "explode(array_distinct(entries.feature)) AS feature"
    )
    features_df = stage(
        exploded_df.groupBy("feature").agg(count("*").alias("num_cases"))
    )
    method, loss = (
        ("sparse_logregr", LOGISTIC) if binary else ("sparse_elastic_net", SQUARED)
    )

    with WorkingSet(
        valid_df, features_df, selective=all(penalty.l1 > 0 for penalty in penalties)
    ) as working_set:
        stats, fit, models = working_set.spread, None, []
        counts = (
            working_set.num_features,
            num_rows,
            stats.num_rows,
            num_rows - stats.num_rows,
        )
        for penalty in penalties:
            if stats.deviations[0] if binary else stats.num_rows:
                fit = working_set.fit(loss, penalty, optimiser, start_from=fit)
            settings = (
                method,
                formula.label,
                optimiser.method,
                penalty.lambda_value,
                penalty.alpha,
            )
            metrics = (
                (fit.loss, fit.num_rounds, fit.converged) if fit else (None, 0, None)
            )
            summary_df = create_local_dataframe(
                spark, [(*settings, *counts, *metrics)], _SUMMARY_SCHEMA
            )
            models.append(
                SparseModel(
                    _build_terms(
                        features_df, working_set.vocabulary, fit, stats.num_rows
                    ),
                    summary_df,
                )
            )
    return models


def predict_sparse(
    rows: DataFrame, terms_df: DataFrame, formula: SparseFormula, name: str = "predict"
) -> DataFrame:
    """Add each row's linear score from the stored model `terms_df`, without a shuffle.

    Features missing from the model are ignored. The score is null if the model is empty or the features are invalid.
    """
    intercepts = terms_df.filter("is_intercept").select("coef").take(1)
    if not intercepts:
        return rows.withColumn(name, lit(None).cast("double"))
    vocabulary, nonzero_terms = Vocabulary.of(
        terms_df.filter("coef != 0 AND NOT is_intercept"), "coef"
    )
    dot_product = weighted_sum(
        rows, formula.entries(rows), vocabulary, nonzero_terms["coef"].to_numpy()
    )
    return rows.withColumn(name, intercepts[0].coef + dot_product)


def classify_sparse(
    rows: DataFrame, terms_df: DataFrame, formula: SparseFormula
) -> DataFrame:
    """Add `log_odds`, `probability` and `predicted`, which is true when the probability exceeds 0.5."""
    return predict_sparse(rows, terms_df, formula, "log_odds").withColumns(
        {
            "probability": expr("1 / (1 + exp(-log_odds))"),
            "predicted": expr("log_odds > 0"),
        }
    )


def _build_terms(
    features_df: DataFrame,
    vocabulary: Vocabulary,
    fit: GradientFit | None,
    num_rows: int,
) -> DataFrame:
    terms_df = features_df.selectExpr(
        "false AS is_intercept", "feature", "0D AS coef", "num_cases"
    )
    if fit is None:
        return terms_df.filter("false")
    coef = weighted_sum(
        features_df, expr("array(struct(feature, 1D AS value))"), vocabulary, fit.slopes
    )
    single_row_df = features_df.sparkSession.range(1, numPartitions=1)
    intercept_df = single_row_df.select(
        *map(lit, (True, None, fit.intercept, num_rows))
    )
    return terms_df.withColumn("coef", coef).union(intercept_df)
