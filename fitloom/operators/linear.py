"""Ordinary least squares, global or per group, in one pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from fitloom.operators.formula import Formula
from fitloom.operators.models import store_model, term_report, with_score
from fitloom.operators.moments import (
    SUM_COLUMNS,
    TableMoments,
    compute_moments,
    read_gram_matrices,
    total_moments,
)
from fitloom.operators.packing import unnest
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.columnar import to_lists, with_columns
from fitloom.solvers.distributions import student_two_sided_p_value
from fitloom.solvers.least_squares import solve_least_squares
from fitloom.sources.warehouse import Warehouse

METHOD_NAME = "linregr"
TERM_SCHEMA = (
    "variable string, coef_est double, std_error double, t_stat double, p_value double"
)

_STATISTICS_SCHEMA = (
    "features array<string>, coef array<double>, std_err array<double>, t_stats array<double>,"
    " p_values array<double>, r2 double, rank int"
)


def fit_linear(
    rows: DataFrame,
    formula: Formula,
    by: Sequence[str] = (),
    exact_fit_share: float = 0.0,
    totals: TableMoments | None = None,
) -> DataFrame:
    """Fit one model per group with at least one usable row. Null keys form their own group.

    Degenerate groups do not fail the fit. Collinear terms get the minimum-norm solution, intercept included.
    Without residual degrees of freedom, `std_err`, `t_stats` and `p_values` are null. For an exact fit,
    standard errors are 0, and t-statistics and p-values are null. A fit is treated as exact if its residual
    sum of squares is below `exact_fit_share` of the sum of squared labels. Given precomputed `totals`,
    an ungrouped fit does not scan the data.
    """
    if by:
        return solve_moments(
            compute_moments(rows, formula, by), formula, exact_fit_share
        ).drop(*SUM_COLUMNS)
    moments = totals.summed if totals else compute_moments(rows, formula).toArrow()
    return fit_from_moments(rows.sparkSession, moments, formula, exact_fit_share)


def fit_from_moments(
    spark: SparkSession,
    moments: pa.Table,
    formula: Formula,
    exact_fit_share: float = 0.0,
) -> DataFrame:
    """Fit a model from ungrouped moments that have already been collected."""
    model_batches = [
        _with_statistics(batch, formula, exact_fit_share)
        for batch in filter(len, moments.to_batches())
    ]
    models = [
        model.values()
        for batch in model_batches
        for model in batch.drop_columns(SUM_COLUMNS).to_pylist()
    ]
    return create_local_dataframe(
        spark, models, f"num_rows bigint, {_STATISTICS_SCHEMA}"
    )


def train_linear(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    formula: Formula,
    by: Sequence[str] = (),
    exact_fit_share: float = 0.0,
    totals: TableMoments | None = None,
) -> DataFrame:
    """Fit a model, overwrite model table `name` and its summary, and return the stored model.

    An ungrouped model and its summary share one pass. Models with the same source and formula can also reuse `totals`.
    """
    if not by and not totals:
        totals = total_moments(source, formula)
    model = fit_linear(source, formula, by, exact_fit_share, totals)
    return store_model(
        warehouse,
        name,
        model,
        source,
        METHOD_NAME,
        formula,
        by,
        totals and totals.num_rows,
    )


def fit_linear_packed(packed: DataFrame, formula: Formula) -> DataFrame:
    """Fit one model over all chunks of a packed table. The formula refers to the table's array columns."""
    return fit_linear(unnest(packed, [formula.label, *formula.features]), formula)


def solve_moments(
    moments: DataFrame, formula: Formula, exact_fit_share: float = 0.0
) -> DataFrame:
    """Add the model statistics to each row of a moments table."""

    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_statistics(batch, formula, exact_fit_share)

    return moments.mapInArrow(
        solve_batches, f"{moments.schema.toDDL()}, {_STATISTICS_SCHEMA}"
    )


def predict(
    rows: DataFrame, model: DataFrame, formula: Formula, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `predict` column, which is null where a feature or the model is missing."""
    return with_score(rows, model, formula, "predict", by)


def with_residuals(
    rows: DataFrame, model: DataFrame, formula: Formula, by: Sequence[str] = ()
) -> DataFrame:
    """Add `predict` and `residual` (label minus prediction) columns."""
    residual = expr(f"double({formula.label}) - predict")
    return predict(rows, model, formula, by).withColumn("residual", residual)


def explode_terms(model: DataFrame) -> DataFrame:
    """Return one row per model term, as a struct column `term` with schema `TERM_SCHEMA`."""
    array_columns = ["features", "coef", "std_err", "t_stats", "p_values"]
    terms = term_report(
        model, dict(zip(array_columns, array_columns)), intercept="(Intercept)"
    )
    return terms.select(
        struct(*array_columns).cast(f"struct<{TERM_SCHEMA}>").alias("term")
    )


def _with_statistics(
    batch: pa.RecordBatch, formula: Formula, exact_fit_share: float
) -> pa.RecordBatch:
    fit = solve_least_squares(
        read_gram_matrices(batch, formula), formula.intercept, exact_fit_share
    )
    residual_dof = batch["num_rows"].to_numpy() - fit.rank
    t_stats = fit.coef / np.where(fit.std_err > 0, fit.std_err, np.nan)
    return with_columns(
        batch,
        features=pa.repeat(pa.scalar(formula.terms), len(batch)),
        coef=to_lists(fit.coef),
        std_err=to_lists(fit.std_err, residual_dof <= 0),
        t_stats=to_lists(t_stats, residual_dof <= 0),
        p_values=to_lists(
            student_two_sided_p_value(t_stats, residual_dof[:, None]), residual_dof <= 0
        ),
        r2=pa.array(fit.r2, from_pandas=True),
        rank=pa.array(fit.rank, pa.int32()),
    )
