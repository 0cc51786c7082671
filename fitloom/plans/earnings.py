"""Training, reporting, scoring and evaluation of a single least-squares earnings model for the whole census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from fitloom.functions.sql_functions import register_sql_functions
from fitloom.operators import linear
from fitloom.operators.evaluation import error_summary, percentiles, top_ranked
from fitloom.operators.formula import Formula
from fitloom.operators.models import term_report
from fitloom.operators.numbering import number_stored
from fitloom.operators.packing import PACKED_FILE_OPTIONS, pack_in_stored_order
from fitloom.operators.resampling import sample_rows
from fitloom.operators.validation import assign_folds, cross_validate_linear
from fitloom.plans.tables import CENSUS_ANSWER_COLUMNS
from fitloom.runtime import ScratchSpace, stage
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

EARNINGS_FORMULA = Formula("earns", ("hours", "bachelor", "married"))
EARNINGS_MODEL_TABLE = "census_linregr"


def train_earnings_model(census: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit the earnings model on all valid rows and overwrite the stored model and its summary."""
    return linear.train_linear(
        census, warehouse, EARNINGS_MODEL_TABLE, EARNINGS_FORMULA
    )


def census_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the earnings model, and report each term's significance."""
    model = train_earnings_model(
        load(spark, data_dir, "census"), Warehouse(spark, output_dir)
    )
    statistics = {name: name for name in ("coef", "std_err", "t_stats", "p_values")}
    return term_report(model, {"attribute": "features", **statistics}, intercept="1")


def census_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a prediction and residual to every census row using the stored earnings model."""
    census = load(spark, data_dir, "census")
    model = train_earnings_model(census, Warehouse(spark, output_dir))
    return linear.with_residuals(census, model, EARNINGS_FORMULA)


def census_sql_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the census in Spark SQL using the stored model table and the library's SQL functions."""
    census = load(spark, data_dir, "census")
    model = train_earnings_model(census, Warehouse(spark, output_dir))
    register_sql_functions(spark, ["linear_predict"])
    query = """SELECT *, earns - predict AS residual
               FROM (SELECT *,
                            linear_predict((SELECT coef FROM {model}), array(1, hours, bachelor, married)) AS predict
                     FROM {census})"""
    return spark.sql(query, census=census, model=model)


def census_packed_fit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the census responses as packed arrays, fit the earnings model on them, and return one row per term."""
    return linear.explode_terms(_fit_packed(spark, data_dir, output_dir)).select(
        "term.*"
    )


def census_packed_coefficients_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the earnings model on the packed census and return only the coefficients, intercept first."""
    model = _fit_packed(spark, data_dir, output_dir)
    return term_report(model, {"term_no": "term_no", "coef": "coef"})


def largest_residuals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the rows with the largest absolute residuals, which may indicate data errors."""
    key_cols = ["person_id", *CENSUS_ANSWER_COLUMNS]
    order_by = [F.abs("residual").desc(), *map(asc_nulls_last, key_cols)]
    return top_ranked(
        _compute_residuals(spark, data_dir).select(*key_cols, "residual"),
        order_by,
        count,
    )


def residuals_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise residuals by district to show where the global earnings model is biased or inaccurate."""
    return error_summary(_compute_residuals(spark, data_dir), ["district_id"])


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual quantiles by degree status, for use in prediction intervals."""
    percents = [1, 5, 25, 50, 75, 95, 99]
    return percentiles(
        _compute_residuals(spark, data_dir), "residual", percents, by=["bachelor"]
    )


def regression_cross_validation(
    spark: SparkSession, data_dir: str, num_folds: int = 10
) -> DataFrame:
    """Evaluate the earnings model with k-fold cross-validation on the census."""
    key_cols = ["person_id", *CENSUS_ANSWER_COLUMNS]
    census = load(spark, data_dir, "census").select(*key_cols)
    with ScratchSpace(spark) as scratch:
        folds_df = assign_folds(census, EARNINGS_FORMULA, key_cols, num_folds, scratch)
        return stage(cross_validate_linear(folds_df, EARNINGS_FORMULA, num_folds))


def sampled_regression(
    spark: SparkSession, data_dir: str, sample_size: int = 100_000, seed: int = 0
) -> DataFrame:
    """Fit the earnings model on a fixed-size sample drawn with replacement, for exploratory analysis."""
    valid_df = (
        load(spark, data_dir, "census")
        .select(*CENSUS_ANSWER_COLUMNS)
        .filter(EARNINGS_FORMULA.usable())
    )
    num_rows = valid_df.count()
    model = linear.fit_linear(
        sample_rows(valid_df, num_rows, 1, sample_size, seed), EARNINGS_FORMULA
    )
    terms = term_report(
        model, {"attribute": "features", "coef": "coef"}, by=["num_rows"], intercept="1"
    )
    return terms.selectExpr(
        "attribute", "coef", f"{num_rows}L AS num_rows", "num_rows AS num_sampled"
    )


def _fit_packed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    packed = pack_in_stored_order(
        number_stored(load(spark, data_dir, "census")).rows, CENSUS_ANSWER_COLUMNS
    )
    stored_df = Warehouse(spark, output_dir).replace(
        "census_packed", packed, options=PACKED_FILE_OPTIONS
    )
    return linear.fit_linear_packed(stored_df, EARNINGS_FORMULA)


def _compute_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = load(spark, data_dir, "census").filter(EARNINGS_FORMULA.usable())
    return linear.with_residuals(
        valid_df, linear.fit_linear(valid_df, EARNINGS_FORMULA), EARNINGS_FORMULA
    )
