"""Evaluation metrics for predictions: regression errors, classification accuracy and ranking quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, expr, inline, lit, row_number

from fitloom.functions.sql_text import double_array_sql, quoted


def error_summary(
    predictions_df: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, mean `residual`, MAE, RMSE and any `extra_aggs` for each group."""
    return predictions_df.groupBy(*by).agg(
        expr("count(*) AS num_rows"),
        expr("avg(residual) AS mean_residual"),
        expr("avg(abs(residual)) AS mae"),
        expr("sqrt(avg(residual * residual)) AS rmse"),
        *extra_aggs,
    )


def top_ranked(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, prepending a 1-based `rank_no`. Each task sends only its top `n`."""
    rank_no = row_number().over(Window.orderBy(*order_by)).alias("rank_no")
    return df.orderBy(*order_by).limit(n).select(rank_no, "*")


def percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of `column` per group and `pct`, with a rank error of at most `num_rows` / `accuracy`."""
    fractions_sql = double_array_sql([percent / 100 for percent in percents])
    agg_df = df.groupBy(*by).agg(
        count(column).alias("num_rows"),
        expr(
            f"approx_percentile({quoted(column)}, {fractions_sql}, {accuracy}) AS _values"
        ),
    )
    pairs = inline(arrays_zip(lit(list(percents)), "_values")).alias("pct", column)
    return agg_df.select(*by, "num_rows", pairs).select(*by, "pct", "num_rows", column)


def is_correct(prediction: str, label: str) -> Column:
    """Return 1 if the prediction equals the label, 0 if not, and null if either is null."""
    return expr(f"int(int({prediction}) = double({label})) AS correct")


def accuracy(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per group, with counts of all rows, rows with a non-null `correct`, and correct rows."""
    return predictions_df.groupBy(*by).agg(
        expr("count(*) AS num_rows"),
        expr("count(correct) AS num_judged"),
        expr("count_if(correct = 1) AS num_correct"),
        expr("avg(correct) AS accuracy"),
    )


def confusion_by_threshold(
    predictions_df: DataFrame, label: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute the confusion matrix at each `probability` threshold in one pass. Labels must be 0 or 1."""

    def class_counts_sql(condition: str) -> str:
        return f"count_if(_positive AND {condition}), count_if(NOT _positive AND {condition})"

    threshold_exprs = [
        f"struct({pct}, {class_counts_sql(f'probability > {pct / 100}D')})"
        for pct in threshold_pcts
    ]
    return (
        predictions_df.selectExpr("probability", f"double({label}) = 1 AS _positive")
        .selectExpr(
            f"array({class_counts_sql('true')}) AS totals",
            f"array({', '.join(threshold_exprs)}) AS cut_offs",
        )
        .selectExpr(
            "totals", "inline(cut_offs) AS (threshold_pct, true_pos, false_pos)"
        )
        .selectExpr(
            "threshold_pct",
            "true_pos",
            "false_pos",
            "totals[1] - false_pos AS true_neg",
            "totals[0] - true_pos AS false_neg",
            "try_divide(true_pos + totals[1] - false_pos, totals[0] + totals[1]) AS accuracy",
        )
    )


def ranking_quality(predictions_df: DataFrame, label: str) -> DataFrame:
    """Return one row with `num_rows`, exact `auc`, `log_loss` and `baseline_accuracy`. Labels must be 0 or 1.

    Rows are aggregated and range-partitioned by score. Concordant pairs are counted within each partition,
    then across partition totals, so pairs are never materialised and no task has to process all scores.
    """
    neg_margin_sql = "if(_positive, -log_odds, log_odds)"
    score_counts_df = (
        predictions_df.selectExpr("log_odds", f"double({label}) = 1 AS _positive")
        .groupBy("log_odds")
        .agg(
            expr("count_if(_positive) AS positives"),
            expr("count_if(NOT _positive) AS negatives"),
            expr(
                f"sum(greatest({neg_margin_sql}, 0) + log1p(exp(-abs(log_odds)))) AS loss"
            ),
        )
        .repartitionByRange("log_odds")
        .selectExpr(
            "*", "0.5D * positives * negatives AS wins", "spark_partition_id() AS band"
        )
    )
    partition_counts_df = _merge_ranked_counts(score_counts_df, ["band"], "log_odds")
    # The final window has no partition key, but processes only one row per shuffle partition.
    return _merge_ranked_counts(partition_counts_df, [], "band").selectExpr(
        "coalesce(positives + negatives, 0) AS num_rows",
        "try_divide(wins, double(positives) * negatives) AS auc",
        "if(positives > 0 AND negatives > 0, loss / (positives + negatives), NULL) AS log_loss",
        "greatest(positives, negatives) / (positives + negatives) AS baseline_accuracy",
    )


def _merge_ranked_counts(
    counts_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates, adding each pair of a positive and a lower-ranked negative to `wins`."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*by)
        .agg(
            *[
                expr(f"sum({column}) AS {column}")
                for column in ("positives", "negatives", "loss")
            ],
            expr("sum(wins + double(positives) * coalesce(beaten, 0)) AS wins"),
        )
    )
