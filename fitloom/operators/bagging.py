"""Fit models and compute statistics over many full-size bootstrap samples (bags).

Each bag is represented as weights on the numbered rows and is never materialized, so all bags are
processed in a single pass over the table and only their sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from fitloom.operators.formula import Formula
from fitloom.operators.linear import solve_moments
from fitloom.operators.logistic_groups import GroupedLogistic
from fitloom.operators.models import term_report
from fitloom.operators.moments import SUM_COLUMNS, compute_weighted_moments
from fitloom.operators.resampling import Bags
from fitloom.runtime import stage

MAX_ENSEMBLE_MODELS = 10_000


def fit_linear_bags(df: DataFrame, bags: Bags, formula: Formula) -> DataFrame:
    """Fit one least-squares model per bag, keyed by `groupnum`, from valid rows with `rownum`."""

    def weight_by_draw_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return ((batch, counts) for batch, counts, _ in bags.counted(batches))

    moments = compute_weighted_moments(
        bags.spread(df), formula, weight_by_draw_counts, ["rownum"]
    )
    return solve_moments(moments, formula).drop(*SUM_COLUMNS)


def fit_logistic_bags(df: DataFrame, num_bags: int, formula: Formula) -> DataFrame:
    """Fit one logistic model per bag, keyed by `groupnum`, from valid rows with `draw_counts`.

    Rows with the same label and features are aggregated first, then weighted by each bag's draw counts.
    """
    columns, evaluated_formula = formula.evaluated()
    draw_sums_sql = ", ".join(f"sum(draw_counts[{bag}])" for bag in range(num_bags))
    aggregated = df.groupBy(*map(expr, columns)).agg(
        expr(f"array({draw_sums_sql}) AS draw_counts")
    )
    exploded = stage(aggregated).selectExpr(
        "*", "posexplode(draw_counts) AS (groupnum, _draws)"
    )
    models = GroupedLogistic(evaluated_formula, ["groupnum"], weight="_draws").fit(
        exploded.filter("_draws > 0")
    )
    return models.withColumn("features", lit(formula.terms))


def average_predictions(
    df: DataFrame, models: DataFrame, formula: Formula
) -> DataFrame:
    """Add `predict` and `spread`: the mean and sample standard deviation of the models' predictions.

    Both are derived from the mean and covariance of the coefficients, so the cost per row does not grow
    with the number of models.
    """
    coef = _collect_coefficients(models)
    stddev = lit(None).cast("double")
    if len(coef) > 1:
        r_factor = np.linalg.qr(
            (coef - coef.mean(axis=0)) / math.sqrt(len(coef) - 1), mode="r"
        )
        variance_sql = " + ".join(
            f"pow({formula.score_sql(row)}, 2)" for row in r_factor
        )
        stddev = when(formula.has_features(), expr(f"sqrt({variance_sql})"))
    mean = formula.score(coef.mean(axis=0) if len(coef) else None)
    return df.withColumns({"predict": mean, "spread": stddev})


def count_votes(df: DataFrame, models: DataFrame, formula: Formula) -> DataFrame:
    """Add class 1 vote counts from the per-bag logistic models to valid rows with `draw_counts`.

    `votes` counts the votes of all models, `oob_bags` is the number of bags for which the row is
    out-of-bag, and `oob_votes` counts the votes of those bags only.
    """
    vote_exprs = [
        f"int({formula.score_sql(coef)} > 0)" for coef in _collect_coefficients(models)
    ]
    return (
        df.selectExpr(
            "*", f"CAST(array({', '.join(vote_exprs)}) AS array<int>) AS _ballots"
        )
        .selectExpr(
            "*",
            "array_size(array_remove(_ballots, 0)) AS votes",
            "array_size(draw_counts) - array_size(array_remove(draw_counts, 0)) AS oob_bags",
            "array_size(filter(_ballots, (vote, bag) -> vote > draw_counts[bag])) AS oob_votes",
        )
        .drop("_ballots")
    )


def coefficient_intervals(
    models: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Return each term's bootstrap standard error (`boot_std_err`) and percentile interval (`ci_low`, `ci_high`)."""
    tail_prob = (1 - Fraction(str(confidence_level))) / 2
    rank_sql = f"greatest(1, int(count(*) * {tail_prob.numerator} div {tail_prob.denominator}))"
    return (
        term_report(models, {"attribute": "features", "coef": "coef"})
        .groupBy("attribute")
        .agg(
            expr("stddev_samp(coef) AS boot_std_err"),
            expr(f"element_at(sort_array(collect_list(coef)), {rank_sql}) AS ci_low"),
            expr(f"element_at(sort_array(collect_list(coef)), -{rank_sql}) AS ci_high"),
        )
    )


def compute_bag_statistics(sorted_df: DataFrame, bags: Bags, column: str) -> DataFrame:
    """Return `num_rows` and the `mean` and exact lower `median` of `column` for each `groupnum`.

    Rows must be non-null and numbered in ascending order of `column`. Each task knows the cumulative
    draw count of the preceding rows, so the task holding a bag's median can find it without sorting.
    """
    median_rank = (bags.bag_size + 1) // 2

    def compute_partial_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, counts, offsets in bags.counted(batches):
            draws = counts.sum(axis=1)
            has_median = (offsets < median_rank) & (median_rank <= offsets + draws)
            indices = np.zeros(bags.num_bags, int)
            indices[has_median] = np.sum(
                offsets[has_median, None] + counts[has_median].cumsum(axis=1)
                < median_rank,
                axis=1,
            )
            yield pa.record_batch(
                {
                    "groupnum": np.arange(bags.num_bags, dtype=np.int32),
                    "draws": draws,
                    "total": counts @ batch[column].to_numpy().astype(float),
                    "median": batch[column].take(pa.array(indices, mask=~has_median)),
                }
            )

    value_type = sorted_df.schema[column].dataType.simpleString()
    return (
        bags.spread(sorted_df.select("rownum", column))
        .mapInArrow(
            compute_partial_stats,
            f"groupnum int, draws bigint, total double, median {value_type}",
        )
        .groupBy("groupnum")
        .agg(
            expr("sum(draws) AS num_rows"),
            expr("sum(total) / sum(draws) AS mean"),
            expr("max(median) AS median"),
        )
    )


def _collect_coefficients(models: DataFrame) -> np.ndarray:
    """Collect the model coefficients to the driver, ordered by bag."""
    rows = models.orderBy("groupnum").select("coef").take(MAX_ENSEMBLE_MODELS + 1)
    if len(rows) > MAX_ENSEMBLE_MODELS:
        raise ValueError(f"an ensemble may hold at most {MAX_ENSEMBLE_MODELS} models")
    return np.array([row.coef for row in rows])
