"""Rebuild the persistent model, prediction, split and bag tables in a single job, and list training summaries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.constraints import union_reports
from fitloom.operators.kmeans import TooFewPointsError
from fitloom.operators.moments import total_moments
from fitloom.operators.numbering import number_stored
from fitloom.plans import bootstrap, clusters, earnings, prices, risk, splits
from fitloom.runtime import run_concurrently, create_local_dataframe, run_once
from fitloom.sources.tables import load_all
from fitloom.sources.warehouse import Warehouse

REBUILD_REPORT_TABLE = "rebuild_report"

# Maps each table name to the function that builds and writes it, in dependency order.
TablePipeline = Mapping[str, Callable[[Warehouse], DataFrame]]

_log = logging.getLogger(__name__)


def rebuild_all_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Rebuild nine tables and return each table's row count, or null if it had no usable input.

    All inputs are validated before anything is written. The report is written last and marks the
    rebuild as complete; until then, rerunning with the same seed builds only the remaining tables.
    """
    sources = ["census", "houses", "patients", "point_samples", "xy_pairs"]
    census, houses, patients, samples, pairs = load_all(
        spark, data_dir, sources
    ).values()
    # Compute the moments lazily, so a restart skips the houses scan if all three price models are already built.
    get_price_moments = run_once(partial(total_moments, houses, prices.PRICE_FORMULA))
    pipelines: list[TablePipeline] = [
        {earnings.EARNINGS_MODEL_TABLE: partial(earnings.train_earnings_model, census)},
        {
            prices.PRICE_MODEL_TABLE: lambda target: prices.train_price_model(
                houses, target, totals=get_price_moments()
            )
        },
        {
            prices.BEDROOM_MODELS_TABLE: lambda target: prices.train_bedroom_models(
                houses, target, totals=get_price_moments()
            )
        },
        {
            prices.PENALISED_PRICE_MODEL_TABLE: lambda target: prices.train_penalised_price_model(
                houses, target, totals=get_price_moments()
            )
        },
        {
            risk.RISK_MODEL_TABLE: partial(risk.train_risk_model, patients),
            risk.RISK_RESULTS_TABLE: partial(risk.store_predictions, patients),
        },
        {
            splits.SEEDED_SPLIT_TABLE: partial(
                splits.store_seeded_split, patients, seed=seed
            )
        },
        {
            clusters.SAMPLE_CLUSTERS_TABLE: partial(
                clusters.cluster_samples, samples, seed=seed
            )
        },
        {bootstrap.PACKED_BAGS_TABLE: partial(_store_bags, pairs, seed=seed)},
    ]
    warehouse = Warehouse(spark, output_dir)
    last_completed_run = int(
        (warehouse.label_of(REBUILD_REPORT_TABLE) or "0").split("_")[0]
    )
    warehouse.label = f"{last_completed_run + 1}_seed{seed}"
    results = run_concurrently(
        spark,
        [partial(_run_table_pipeline, pipeline, warehouse) for pipeline in pipelines],
    )
    row_counts = [entry for result in results for entry in result.items()]
    report = create_local_dataframe(
        spark, row_counts, "table_name string, num_rows bigint"
    )
    return warehouse.replace(REBUILD_REPORT_TABLE, report)


def training_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved regression model summaries, training any missing models first."""
    census, houses, patients = load_all(
        spark, data_dir, ["census", "houses", "patients"]
    ).values()
    warehouse = Warehouse(spark, output_dir)
    trainers = {
        earnings.EARNINGS_MODEL_TABLE: partial(
            earnings.train_earnings_model, census, warehouse
        ),
        prices.PRICE_MODEL_TABLE: partial(prices.train_price_model, houses, warehouse),
        prices.BEDROOM_MODELS_TABLE: partial(
            prices.train_bedroom_models, houses, warehouse
        ),
        risk.RISK_MODEL_TABLE: partial(risk.train_risk_model, patients, warehouse),
    }
    run_concurrently(
        spark,
        [train_fn for name, train_fn in trainers.items() if not warehouse.exists(name)],
    )
    summaries = {name: warehouse.read(name, "summary") for name in trainers}
    return union_reports(summaries, "model").drop("features", "group_cols", "num_rows")


def _run_table_pipeline(
    chain: TablePipeline, warehouse: Warehouse
) -> dict[str, int | None]:
    """Build a pipeline's tables and return their row counts, stopping at the first with no usable input."""
    row_counts = dict.fromkeys(chain)
    for name, build_fn in chain.items():
        try:
            is_up_to_date = warehouse.label_of(name) == warehouse.label
            num_rows = (
                warehouse.read(name) if is_up_to_date else build_fn(warehouse)
            ).count()
            # An empty split is valid, but an empty model or bag table is unusable.
            row_counts[name] = (
                num_rows if num_rows or name == splits.SEEDED_SPLIT_TABLE else None
            )
        except TooFewPointsError as exc:
            _log.warning("%s", exc)
        if row_counts[name] is None:
            _log.warning("%s has no usable input", name)
            break
    return row_counts


def _store_bags(pairs: DataFrame, warehouse: Warehouse, seed: int) -> DataFrame:
    return bootstrap.store_packed_bags(number_stored(pairs), warehouse, seed=seed)
