"""House price models: OLS, grouped by bedroom count, elastic net, holdout and bootstrap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import bagging, elastic_net, linear
from fitloom.operators.evaluation import error_summary
from fitloom.operators.formula import Formula
from fitloom.operators.influence import diagnose_linear
from fitloom.operators.models import store_model, term_report, with_score
from fitloom.operators.moments import TableMoments, total_moments
from fitloom.operators.numbering import number_any
from fitloom.operators.resampling import Bags
from fitloom.operators.splitting import IS_TRAINING, split_by_key
from fitloom.plans.loading import parse_pending_lines, get_rejected_lines
from fitloom.plans.tables import pack_columns
from fitloom.runtime import ScratchSpace, stage
from fitloom.solvers.penalised import Penalty
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

PRICE_FORMULA = Formula("price", ("tax", "bath", "size"))
PRICE_PENALTY = Penalty(lambda_value=0.1, alpha=0.5)
PRICE_MODEL_TABLE = "houses_linregr"
BEDROOM_MODELS_TABLE = "houses_linregr_bedroom"
PENALISED_PRICE_MODEL_TABLE = "houses_en"

# In tiny groups, a residual sum of squares below this fraction of the sum of squared prices counts as an exact fit.
_EXACT_FIT_TOLERANCE = 1e-12
_ESTIMATE_COLUMNS = {
    "attribute": "features",
    "coefficient": "coef",
    "standard_error": "std_err",
    "t_stat": "t_stats",
}
_ESTIMATE_COLUMNS_WITH_PVALUE = {**_ESTIMATE_COLUMNS, "pvalue": "p_values"}


def train_price_model(
    houses: DataFrame,
    warehouse: Warehouse,
    name: str = PRICE_MODEL_TABLE,
    totals: TableMoments | None = None,
) -> DataFrame:
    """Train the price model on all valid sales and overwrite the model and summary tables."""
    return linear.train_linear(houses, warehouse, name, PRICE_FORMULA, totals=totals)


def train_bedroom_models(
    houses: DataFrame, warehouse: Warehouse, totals: TableMoments | None = None
) -> DataFrame:
    """Train one price model per bedroom count and overwrite the model and summary tables."""
    return linear.train_linear(
        houses,
        warehouse,
        BEDROOM_MODELS_TABLE,
        PRICE_FORMULA,
        ["bedroom"],
        _EXACT_FIT_TOLERANCE,
        totals,
    )


def train_penalised_price_model(
    houses: DataFrame, warehouse: Warehouse, totals: TableMoments | None = None
) -> DataFrame:
    """Train an elastic net price model and overwrite the model and summary tables."""
    totals = totals or total_moments(houses, PRICE_FORMULA)
    model = elastic_net.fit_elastic_net(
        houses, PRICE_FORMULA, PRICE_PENALTY, totals=totals
    )
    return store_model(
        warehouse,
        PENALISED_PRICE_MODEL_TABLE,
        model,
        houses,
        elastic_net.METHOD,
        PRICE_FORMULA,
        num_source_rows=totals.num_rows,
    )


def houses_regression_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "houses",
    name: str = PRICE_MODEL_TABLE,
    label: str = PRICE_FORMULA.label,
    features: Sequence[str] = PRICE_FORMULA.features,
) -> DataFrame:
    """Save the price model, its summary and a per-term report, and return the model as a single row."""
    warehouse = Warehouse(spark, output_dir)
    model = linear.train_linear(
        load(spark, data_dir, source), warehouse, name, Formula(label, features)
    )
    warehouse.replace(
        f"{name}_report", term_report(model, _ESTIMATE_COLUMNS_WITH_PVALUE)
    )
    return model.select(
        "features", "coef", "std_err", "t_stats", "p_values", "r2", "num_rows"
    )


def houses_packed_fit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the price model on the packed houses table and return one flattened struct per term."""
    model = linear.fit_linear_packed(
        pack_columns(spark, data_dir, output_dir), PRICE_FORMULA
    )
    return linear.explode_terms(model).select("term.*")


def houses_packed_coefficients_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the price model on the packed houses table and return only the coefficients, intercept first."""
    model = linear.fit_linear_packed(
        pack_columns(spark, data_dir, output_dir), PRICE_FORMULA
    )
    return term_report(model, {"term_no": "term_no", "coef": "coef"})


def bedroom_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one price model per bedroom count and report the groups large enough for significance tests."""
    models = train_bedroom_models(
        load(spark, data_dir, "houses"), Warehouse(spark, output_dir)
    )
    return term_report(
        models, _ESTIMATE_COLUMNS_WITH_PVALUE, by=["bedroom"], drop_incomplete=True
    )


def bedroom_report_all_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the per-bedroom models without p-values, so that single-row groups are included."""
    models = train_bedroom_models(
        load(spark, data_dir, "houses"), Warehouse(spark, output_dir)
    )
    return term_report(models, _ESTIMATE_COLUMNS, by=["bedroom"])


def houses_elastic_net_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an elastic net price model and return its selected features and intercept."""
    houses = load(spark, data_dir, "houses")
    return elastic_net.selected_terms(
        train_penalised_price_model(houses, Warehouse(spark, output_dir))
    )


def holdout_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit the price model on the training set, score the training and test sets, and save error metrics for each."""
    warehouse = Warehouse(spark, output_dir)
    sales = _select_valid_sales(load(spark, data_dir, "houses"), "id")
    split_df = warehouse.replace(
        "houses_holdout", split_by_key(sales, "id", seed).drop("random")
    )
    model = train_price_model(
        split_df.filter(IS_TRAINING), warehouse, "houses_holdout_linregr"
    )
    predictions = linear.with_residuals(split_df, model, PRICE_FORMULA)
    warehouse.replace(
        "houses_holdout_errors", error_summary(predictions, ["train_test"])
    )
    return predictions


def price_new_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on existing sales and predict prices for pending house records, quarantining rejected lines."""
    warehouse = Warehouse(spark, output_dir)
    model = train_price_model(load(spark, data_dir, "houses"), warehouse)
    parsed_df = parse_pending_lines(load(spark, data_dir, "value_rows"), "houses")
    warehouse.replace("new_houses_quarantine", get_rejected_lines(parsed_df))
    predictions = linear.with_residuals(
        parsed_df.filter("reason IS NULL"), model, PRICE_FORMULA
    )
    return predictions.select("line_id", "id", "price", "predict", "residual")


def influential_sales_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect influential observations, quarantine them for review, and refit the price model without them."""
    houses = load(spark, data_dir, "houses")
    warehouse = Warehouse(spark, output_dir)
    model, sales = diagnose_linear(
        houses.select("id", *PRICE_FORMULA.features, PRICE_FORMULA.label), PRICE_FORMULA
    )
    store_model(
        warehouse, PRICE_MODEL_TABLE, model, houses, linear.METHOD_NAME, PRICE_FORMULA
    )
    warehouse.replace("influential_sales_quarantine", sales.filter("influential"))
    refit_model = linear.fit_linear(sales.filter("NOT influential"), PRICE_FORMULA)
    saved_model = store_model(
        warehouse,
        f"{PRICE_MODEL_TABLE}_refit",
        refit_model,
        houses,
        linear.METHOD_NAME,
        PRICE_FORMULA,
    )
    return with_score(sales, saved_model, PRICE_FORMULA, "refit_predict")


def bagged_price_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Return the mean and spread of the bagged models' price predictions for each house."""
    houses = load(spark, data_dir, "houses")
    warehouse = Warehouse(spark, output_dir)
    models = _train_on_bags(houses, warehouse, "houses_bagged_linregr", num_bags, seed)
    features_df = houses.filter(PRICE_FORMULA.has_features()).select(
        "id", *PRICE_FORMULA.features
    )
    return bagging.average_predictions(features_df, models, PRICE_FORMULA)


def bootstrap_coefficient_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap coefficient standard errors and 95% confidence intervals without assuming homoscedasticity."""
    houses = load(spark, data_dir, "houses")
    warehouse = Warehouse(spark, output_dir)
    models = _train_on_bags(
        houses, warehouse, "houses_bootstrap_linregr", num_bags, seed
    )
    full_sample_model = linear.fit_linear(houses, PRICE_FORMULA)
    estimates = term_report(
        full_sample_model, {"attribute": "features", "coefficient": "coef"}
    )
    return estimates.join(bagging.coefficient_intervals(models), "attribute")


def bootstrap_price_statistics(
    spark: SparkSession, data_dir: str, num_bags: int = 100, seed: int = 0
) -> DataFrame:
    """Return the bootstrap distribution of the mean and median house price."""
    prices = load(spark, data_dir, "houses").select("price").filter("price IS NOT NULL")
    with ScratchSpace(spark) as scratch:
        numbered_prices = number_any(prices, ["price"], scratch)
        statistics = stage(
            bagging.compute_bag_statistics(
                numbered_prices.rows,
                Bags.full_size(numbered_prices, num_bags, seed),
                "price",
            )
        )
    return statistics.withColumnsRenamed(
        {"mean": "mean_price", "median": "median_price"}
    )


def _select_valid_sales(houses: DataFrame, *extra_cols: str) -> DataFrame:
    return houses.filter(PRICE_FORMULA.usable()).select(
        *extra_cols, *PRICE_FORMULA.features, PRICE_FORMULA.label
    )


def _train_on_bags(
    houses: DataFrame, warehouse: Warehouse, name: str, num_bags: int, seed: int
) -> DataFrame:
    with ScratchSpace(warehouse.spark) as scratch:
        numbered_sales = number_any(_select_valid_sales(houses), scratch=scratch)
        bags = Bags.full_size(numbered_sales, num_bags, seed)
        return warehouse.replace(
            name, bagging.fit_linear_bags(numbered_sales.rows, bags, PRICE_FORMULA)
        )
