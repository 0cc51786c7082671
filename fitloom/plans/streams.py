"""Jobs that read a source table as a stream.

Each job processes all available data and then stops. When rerun with the same `output_dir`, it
processes only new data and reuses the model saved by the first run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.operators.evaluation import accuracy, error_summary
from fitloom.operators.keyed_table import KeyedTable
from fitloom.operators.linear import solve_moments, with_residuals
from fitloom.operators.moments import compute_moments
from fitloom.operators.splitting import split_by_key
from fitloom.plans.earnings import (
    EARNINGS_FORMULA,
    EARNINGS_MODEL_TABLE,
    train_earnings_model,
)
from fitloom.plans.risk import RISK_MODEL_TABLE, classify_patients, train_risk_model
from fitloom.runtime import run_concurrently
from fitloom.sources.schemas import POINT_WIDTH
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse
from fitloom.streaming.clustering import run_streaming_kmeans
from fitloom.streaming.sinks import append_stream, for_each_batch, upsert_stream
from fitloom.streaming.sources import arrivals

# Daily and monthly aggregation state is only a few small rows, regardless of input volume.
_SMALL_PARTITION_COUNT = 2


def stream_census_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the census stream with the saved earnings model and append the predictions to a table."""
    warehouse = Warehouse(spark, output_dir)
    predictions = _score_census_stream(warehouse, data_dir)
    columns = ["person_id", "surveyed_at", "earns", "predict", "residual"]
    return append_stream(predictions.select(*columns), warehouse, "census_scored")


def stream_daily_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Monitor the saved earnings model for drift by tracking mean residual and RMSE per survey day."""
    warehouse = Warehouse(spark, output_dir)
    residuals = (
        _score_census_stream(warehouse, data_dir, _SMALL_PARTITION_COUNT)
        .filter("residual IS NOT NULL AND surveyed_at IS NOT NULL")
        .withColumn("survey_day", expr("date(surveyed_at)"))
    )
    late_row_count = expr(
        f"count_if(datediff(loaded_on, survey_day) > {late_after_days}) AS late_rows"
    )
    daily_metrics = error_summary(residuals, ["survey_day"], late_row_count).select(
        "survey_day", "num_rows", "late_rows", "mean_residual", "rmse"
    )
    return upsert_stream(daily_metrics, warehouse, "daily_residuals", ["survey_day"])


def stream_monthly_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update one earnings model per survey month from moments held in streaming state."""
    warehouse = Warehouse(spark, output_dir)
    census_stream = (
        arrivals(warehouse, data_dir, "census", _SMALL_PARTITION_COUNT)
        .filter("surveyed_at IS NOT NULL")
        .withColumn("survey_month", expr("trunc(date(surveyed_at), 'month')"))
    )
    models = upsert_stream(
        compute_moments(census_stream, EARNINGS_FORMULA, ["survey_month"]),
        warehouse,
        "monthly_linregr",
        ["survey_month"],
        finish=lambda updated_moments: solve_moments(updated_moments, EARNINGS_FORMULA),
    )
    return models.select("survey_month", "num_rows", "coef", "r2")


def stream_prediction_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the patient stream with the saved model and upsert the running accuracy per treatment."""
    warehouse = Warehouse(spark, output_dir)
    parallelism = spark.sparkContext.defaultParallelism
    patients, model = _load_stream_and_model(
        warehouse, data_dir, "patients", RISK_MODEL_TABLE, train_risk_model, parallelism
    )
    running_accuracy = accuracy(classify_patients(patients, model), ["treatment"])
    return upsert_stream(
        running_accuracy, warehouse, "accuracy_by_treatment", ["treatment"]
    )


def stream_seeded_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign incoming patient rows to the training or test set, matching the seeded batch split."""
    warehouse = Warehouse(spark, output_dir)
    split_df = split_by_key(arrivals(warehouse, data_dir, "patients"), "id", seed)
    return append_stream(split_df.drop("random"), warehouse, "patients_split")


def stream_text_inserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of insert requests to a copy of the texts table and return each request's outcome."""
    warehouse = Warehouse(spark, output_dir)
    table = KeyedTable(warehouse, "texts_live", key="id", order="insert_no")
    table.start_from(load(spark, data_dir, "texts"))
    requests = arrivals(warehouse, data_dir, "text_inserts")
    for_each_batch(
        requests, warehouse, table.name, lambda batch, _batch_id: table.insert(batch)
    )
    return table.outcomes()


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    decay: float = 1.0,
) -> DataFrame:
    """Incrementally update k-means centroids from the sample stream without rereading earlier batches."""
    warehouse = Warehouse(spark, output_dir)
    samples = arrivals(warehouse, data_dir, "point_samples")
    centroids = run_streaming_kmeans(
        samples, "points", POINT_WIDTH, k, warehouse, "km_live", decay=decay
    )
    return centroids.select("cluster_id", "centroid", "size")


def _score_census_stream(
    warehouse: Warehouse, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    census, model = _load_stream_and_model(
        warehouse,
        data_dir,
        "census",
        EARNINGS_MODEL_TABLE,
        train_earnings_model,
        state_partitions,
    )
    return with_residuals(census, model, EARNINGS_FORMULA)


def _load_stream_and_model(
    warehouse: Warehouse,
    data_dir: str,
    source_table: str,
    model_table: str,
    train_fn: Callable[[DataFrame, Warehouse], DataFrame],
    state_partitions: int | None,
) -> list[DataFrame]:
    """Return a table's streaming DataFrame (not yet started) and its saved model, training the model if missing."""

    def load_or_train_model() -> DataFrame:
        if warehouse.exists(model_table):
            return warehouse.read(model_table)
        return train_fn(load(warehouse.spark, data_dir, source_table), warehouse)

    read_stream = partial(arrivals, warehouse, data_dir, source_table, state_partitions)
    return run_concurrently(warehouse.spark, [read_stream, load_or_train_model])
