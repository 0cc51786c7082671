"""Jobs for model configuration and selection: custom terms, custom grouping, or the best of several candidates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from fitloom.operators import elastic_net, linear, logistic
from fitloom.operators.constraints import union_reports
from fitloom.operators.formula import Formula
from fitloom.operators.models import store_model, term_report, with_score
from fitloom.operators.splitting import IS_TRAINING, split_by_key
from fitloom.plans.prices import PRICE_FORMULA, PRICE_PENALTY
from fitloom.plans.risk import RISK_FORMULA
from fitloom.runtime import run_concurrently
from fitloom.sources.tables import load, load_all
from fitloom.sources.warehouse import Warehouse

BEST_PRICE_MODEL_TABLE = "houses_best_model"
FULL_PRICE_FORMULA = Formula("price", ("tax", "bath", "size", "lot"))

_CANDIDATES = ("overall", "grouped", "penalised")


def fits_without_intercept(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intercept: bool = False,
) -> DataFrame:
    """Fit and write the price and risk models, without an intercept by default, and report each coefficient."""
    houses, patients = load_all(spark, data_dir, ["houses", "patients"]).values()
    warehouse = Warehouse(spark, output_dir)
    price_formula, risk_formula = (
        replace(formula, intercept=intercept)
        for formula in (PRICE_FORMULA, RISK_FORMULA)
    )
    train_logistic = partial(logistic.train_logistic, discrete=True)
    trainers = {
        "houses": partial(
            linear.train_linear,
            houses,
            warehouse,
            "houses_origin_linregr",
            price_formula,
        ),
        "patients": partial(
            train_logistic, patients, warehouse, "patients_origin_logregr", risk_formula
        ),
    }
    columns = {
        "attribute": "features",
        "coefficient": "coef",
        "standard_error": "std_err",
    }
    reports = [
        term_report(model, columns, by=["num_rows"])
        for model in run_concurrently(spark, list(trainers.values()))
    ]
    return union_reports(dict(zip(trainers, reports)), "model").select(
        "model", *columns, "num_rows"
    )


def bedroom_elastic_net_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_by: str = "bedroom",
    excluded: Sequence[str] = ("lot",),
) -> DataFrame:
    """Write an elastic-net price model per group, omitting the excluded features, and return the selected terms."""
    houses = load(spark, data_dir, "houses")
    formula = FULL_PRICE_FORMULA.without(excluded)
    models = elastic_net.fit_elastic_net(houses, formula, PRICE_PENALTY, by=[group_by])
    warehouse = Warehouse(spark, output_dir)
    stored = store_model(
        warehouse,
        f"houses_en_{group_by}",
        models,
        houses,
        elastic_net.METHOD,
        formula,
        [group_by],
    )
    return elastic_net.selected_terms(stored, [group_by, "num_rows"]).select(
        group_by, "attributes", "coef", "num_rows"
    )


def price_model_selection_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train three candidate price models on the same split, and write the one with the lowest test error.

    Use `predict_with_best_model` to score other houses. If the training or test set is empty, no model
    is selected and the stored model table is empty.
    """
    warehouse = Warehouse(spark, output_dir)
    sales = (
        load(spark, data_dir, "houses")
        .filter(PRICE_FORMULA.usable())
        .select("id", "bedroom", *PRICE_FORMULA.features, "price")
    )
    split_df = warehouse.replace(
        "houses_selection_split", split_by_key(sales, "id", seed).drop("random")
    )
    models = warehouse.replace(
        "houses_selection_models", _train_candidate_models(split_df.filter(IS_TRAINING))
    )

    scored = split_df
    for candidate in _CANDIDATES:
        scored = _with_predicted_price(
            scored, models.filter(col("candidate") == candidate), candidate
        )
    test_predictions = scored.filter(f"NOT ({IS_TRAINING})").unpivot(
        "price", list(_CANDIDATES), "candidate", "predict"
    )
    squared_errors = test_predictions.groupBy("candidate").agg(
        expr("count(predict) AS num_rows"),
        expr("sum(pow(price - predict, 2)) AS squared_error"),
    )
    errors = (
        warehouse.replace("houses_selection_errors", squared_errors).dropna().collect()
    )
    ranked = sorted(
        (row.squared_error, _CANDIDATES.index(row.candidate), row.candidate)
        for row in errors
    )
    best_candidate = lit(ranked[0][-1] if ranked else None).cast("string")
    warehouse.replace(
        BEST_PRICE_MODEL_TABLE, models.filter(col("candidate") == best_candidate)
    )
    return scored.withColumn("chosen", best_candidate)


def predict_with_best_model(houses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `predict` column using the model stored by the latest model selection run."""
    return _with_predicted_price(
        houses, warehouse.read(BEST_PRICE_MODEL_TABLE), "predict"
    )


def _train_candidate_models(train_df: DataFrame) -> DataFrame:
    """Fit all candidates and return them in one schema: a global `for_all` row each, plus any per-bedroom rows."""
    trainers = [
        partial(linear.fit_linear, train_df, PRICE_FORMULA),
        partial(elastic_net.fit_elastic_net, train_df, PRICE_FORMULA, PRICE_PENALTY),
    ]
    common_cols = ["features", "coef", "num_rows"]
    overall, penalised = (
        model.selectExpr("true AS for_all", "int(NULL) AS bedroom", *common_cols)
        for model in run_concurrently(train_df.sparkSession, trainers)
    )
    per_bedroom = linear.fit_linear(train_df, PRICE_FORMULA, ["bedroom"]).selectExpr(
        "false", "bedroom", *common_cols
    )
    return union_reports(
        dict(zip(_CANDIDATES, [overall, overall.union(per_bedroom), penalised])),
        "candidate",
    )


def _with_predicted_price(
    houses: DataFrame, model: DataFrame, output_col: str
) -> DataFrame:
    global_scored = with_score(
        houses, model.filter("for_all"), PRICE_FORMULA, output_col
    )
    group_scored = with_score(
        global_scored, model.filter("NOT for_all"), PRICE_FORMULA, "_own", ["bedroom"]
    )
    return group_scored.withColumn(output_col, coalesce("_own", output_col)).drop(
        "_own"
    )
