"""Fit one model per census district, for a large number of districts with highly skewed sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.operators import linear, logistic
from fitloom.operators.formula import Formula
from fitloom.operators.incremental import IncrementalModels
from fitloom.operators.joins import join_stored
from fitloom.operators.logistic_groups import GroupedLogistic
from fitloom.plans.earnings import EARNINGS_FORMULA
from fitloom.plans.tables import CENSUS_ANSWER_COLUMNS, NUM_BUCKETS
from fitloom.runtime import ScratchSpace
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

DISTRICT_KEYS = ("district_id",)
DEGREE_FORMULA = Formula("bachelor", ("earns / 10000",))


def district_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write an earnings model per district, and report its number of linearly independent terms."""
    models = _train_district_models(
        load(spark, data_dir, "census"), Warehouse(spark, output_dir)
    )
    return models.selectExpr(
        *DISTRICT_KEYS, "num_rows", "rank AS num_independent", "coef"
    )


def district_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every census row with the stored model for its district."""
    census = load(spark, data_dir, "census").select(
        "person_id", *DISTRICT_KEYS, *CENSUS_ANSWER_COLUMNS
    )
    models = _train_district_models(census, Warehouse(spark, output_dir))
    return linear.predict(census, models, EARNINGS_FORMULA, DISTRICT_KEYS)


def bucketed_district_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Write the census and district models with the same bucketing, then score the census with a bucketed join."""
    warehouse = Warehouse(spark, output_dir)
    buckets = Buckets("district_id", num_buckets)
    census = load(spark, data_dir, "census")
    with ScratchSpace(spark) as scratch:
        models = scratch.stage(
            linear.fit_linear(census, EARNINGS_FORMULA, DISTRICT_KEYS)
        )
        warehouse.replace("district_linregr_bucketed", models, buckets=buckets)
    warehouse.replace("census_bucketed", census, buckets=buckets)

    derived_cols = EARNINGS_FORMULA.score("coef").alias(
        "predict"
    ), buckets.number().alias("bucket_no")
    joined = join_stored(warehouse, "census_bucketed", "district_linregr_bucketed")
    return joined.select(
        "person_id", *DISTRICT_KEYS, *CENSUS_ANSWER_COLUMNS, *derived_cols
    )


def district_model_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "2024-12-01",
) -> DataFrame:
    """Write district models for rows loaded before `new_from`, then update them incrementally with the newer rows."""
    census = load(spark, data_dir, "census")
    is_new = col("loaded_on") >= lit(new_from).cast("date")
    warehouse = Warehouse(spark, output_dir)
    models = IncrementalModels(
        warehouse, "district_linregr_current", EARNINGS_FORMULA, DISTRICT_KEYS
    )
    models.rebuild(census.filter(~is_new | col("loaded_on").isNull()))
    updated_models = models.apply_load(census.filter(is_new), load_id=new_from)
    return updated_models.select(*DISTRICT_KEYS, "num_rows", "coef", "status")


def district_logistic_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of degree status on earnings for each district.

    A district where earnings separate the two classes has no finite maximum likelihood estimate
    and is reported as not `estimable`.
    """
    models = _train_degree_models(
        load(spark, data_dir, "census"), Warehouse(spark, output_dir)
    )
    return models.selectExpr(
        *DISTRICT_KEYS,
        "num_rows",
        "coef IS NOT NULL AS estimable",
        "coef[0] AS intercept",
        "coef[1] AS slope",
    )


def district_logistic_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a degree for every census row with the stored model for its district."""
    census = load(spark, data_dir, "census").select(
        "person_id", *DISTRICT_KEYS, "earns", "bachelor"
    )
    models = _train_degree_models(census, Warehouse(spark, output_dir))
    return logistic.classify(census, models, DEGREE_FORMULA, DISTRICT_KEYS).drop(
        "log_odds"
    )


def _train_degree_models(census: DataFrame, warehouse: Warehouse) -> DataFrame:
    # A very small, nearly separable district can take far more iterations than usual to converge.
    models = GroupedLogistic(
        DEGREE_FORMULA, DISTRICT_KEYS, require_overlap=True, max_iterations=200
    ).fit(census)
    return warehouse.replace("district_logregr", models)


def _train_district_models(census: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.replace(
        "district_linregr", linear.fit_linear(census, EARNINGS_FORMULA, DISTRICT_KEYS)
    )
