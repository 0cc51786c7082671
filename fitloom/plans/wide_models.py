"""Model training and elastic-net feature selection on a wide feature array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import elastic_net, linear, logistic
from fitloom.operators.formula import Formula
from fitloom.operators.models import store_model, term_report
from fitloom.operators.validation import assign_folds, choose_penalty
from fitloom.runtime import ScratchSpace
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.sources.schemas import FEATURE_WIDTH
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

REGRESSION_FORMULA = Formula.of_array("y", "x", FEATURE_WIDTH)
CLASSIFICATION_FORMULA = Formula.of_array("outcome", "x", FEATURE_WIDTH)

_COEFFICIENT_COLUMNS = {"term_no": "term_no", "coef": "coef"}


def array_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear regression on the feature array, and report each coefficient's significance."""
    df = load(spark, data_dir, "feature_rows")
    warehouse = Warehouse(spark, output_dir)
    saved_model = linear.train_linear(
        df, warehouse, "features_linregr", REGRESSION_FORMULA
    )
    significance_columns = {
        "std_err": "std_err",
        "t_stat": "t_stats",
        "p_value": "p_values",
    }
    return term_report(saved_model, {**_COEFFICIENT_COLUMNS, **significance_columns})


def array_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression on the feature array, and return the model as a single row."""
    df = load(spark, data_dir, "feature_rows")
    warehouse = Warehouse(spark, output_dir)
    saved_model = logistic.train_logistic(
        df, warehouse, "features_logregr", CLASSIFICATION_FORMULA
    )
    return saved_model.select(
        "coef", "std_err", "log_likelihood", "num_rows", "num_iterations"
    )


def array_logistic_by_gradients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optimiser: str = "lbfgs",
    max_rounds: int = 500,
) -> DataFrame:
    """Fit a logistic regression on the feature array using only gradients, without an information matrix."""
    df = load(spark, data_dir, "feature_rows")
    warehouse = Warehouse(spark, output_dir)
    solver = Optimiser(optimiser, max_rounds)
    saved_model = logistic.train_logistic(
        df, warehouse, "features_logregr", CLASSIFICATION_FORMULA, optimiser=solver
    )
    return saved_model.select(
        "coef", "log_likelihood", "num_rows", "num_iterations", "converged"
    )


def elastic_net_path(
    spark: SparkSession, data_dir: str, lambdas: Sequence[float] = (3.0, 1.0, 0.1)
) -> DataFrame:
    """Compute the elastic-net regularisation path, showing which features are selected at each lambda."""
    df = load(spark, data_dir, "feature_rows")
    models = elastic_net.fit_elastic_net(df, REGRESSION_FORMULA, *map(Penalty, lambdas))
    return term_report(models, _COEFFICIENT_COLUMNS, by=["lambda_value"])


def elastic_net_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lambda_value: float = 0.1,
) -> DataFrame:
    """Fit and save an elastic-net logistic regression for feature selection, and return its coefficients."""
    df = load(spark, data_dir, "feature_rows")
    warehouse = Warehouse(spark, output_dir)
    model = elastic_net.fit_elastic_net_logistic(
        df, CLASSIFICATION_FORMULA, Penalty(lambda_value)
    )
    saved_model = store_model(
        warehouse,
        "features_en_logistic",
        model,
        df,
        elastic_net.METHOD,
        CLASSIFICATION_FORMULA,
    )
    return term_report(saved_model, _COEFFICIENT_COLUMNS)


def elastic_net_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lambdas: Sequence[float] = (0.0, 0.01, 0.1, 1.0),
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate each lambda (0 is ordinary least squares), save the best model, and return the scores."""
    df = load(spark, data_dir, "feature_rows")
    warehouse = Warehouse(spark, output_dir)
    key_columns = ["id", "y", "x"]
    with ScratchSpace(spark) as scratch:
        folds_df = assign_folds(
            df.select(*key_columns), REGRESSION_FORMULA, key_columns, num_folds, scratch
        )
        cv_result = choose_penalty(
            folds_df,
            REGRESSION_FORMULA,
            num_folds,
            [Penalty(value) for value in lambdas],
        )
    store_model(
        warehouse,
        "features_en",
        cv_result.model,
        df,
        elastic_net.METHOD,
        REGRESSION_FORMULA,
    )
    return cv_result.scores
