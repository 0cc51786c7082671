"""Regression and classification with an elastic-net penalty.

Features are standardised by mean and population standard deviation, the intercept is not
penalised, and coefficients are reported on the original scale. Constant features get a zero coefficient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitloom.operators.formula import INTERCEPT, Formula
from fitloom.operators.logistic import fit_distributed, warn_if_unconverged
from fitloom.operators.moments import TableMoments, compute_moments, read_gram_matrices
from fitloom.operators.packing import unnest
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.columnar import with_columns
from fitloom.solvers.extended import DoubleDouble
from fitloom.solvers.penalised import Penalty, solve_penalised_least_squares

METHOD = "elastic_net"

_MODEL_SCHEMA = (
    "lambda_value double, alpha double, num_rows bigint, features array<string>,"
    " coef array<double>, features_selected array<string>, coef_nonzero array<double>,"
    " intercept double"
)


def fit_elastic_net(
    rows: DataFrame,
    formula: Formula,
    *penalties: Penalty,
    by: Sequence[str] = (),
    totals: TableMoments | None = None,
) -> DataFrame:
    """Fit one model per penalty and group in a single pass, minimising RSS / 2n plus the penalty.

    Each group is standardised independently, and null keys form their own group. An ungrouped fit
    skips the scan if precomputed moments are passed as `totals`.
    """
    _require_intercept(formula)
    if not by:
        moments = totals.summed if totals else compute_moments(rows, formula).toArrow()
        return elastic_net_models(
            rows.sparkSession, read_gram_matrices(moments, formula), formula, penalties
        )
    moments_df = compute_moments(rows, formula, by)
    model_type = to_arrow_type(StructType.fromDDL(_MODEL_SCHEMA))

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for penalty in penalties:
                models = pa.array(
                    _fit_model_rows(
                        read_gram_matrices(batch, formula), formula, penalty
                    ),
                    model_type,
                )
                yield with_columns(
                    batch.select(by), **dict(zip(model_type.names, models.flatten()))
                )

    return moments_df.mapInArrow(
        fit_partition, f"{moments_df.select(*by).schema.toDDL()}, {_MODEL_SCHEMA}"
    )


def elastic_net_models(
    spark: SparkSession,
    gram: DoubleDouble,
    formula: Formula,
    penalties: Sequence[Penalty],
) -> DataFrame:
    """Fit one model per penalty from ungrouped moments already collected to the driver."""
    return create_local_dataframe(
        spark,
        [
            model
            for penalty in penalties
            for model in _fit_model_rows(gram, formula, penalty)
        ],
        _MODEL_SCHEMA,
    )


def fit_elastic_net_logistic(
    rows: DataFrame, formula: Formula, penalty: Penalty, max_iterations: int = 50
) -> DataFrame:
    """Minimise the mean negative log-likelihood plus the penalty. Return no rows unless both classes are present.

    Each pass builds a quadratic approximation that is solved exactly, so only a few passes are needed.
    """
    _require_intercept(formula)
    valid_df = rows.where(formula.usable_binary())
    fit = fit_distributed(
        valid_df, formula, max_iterations=max_iterations, penalty=penalty
    )
    warn_if_unconverged(fit, formula)
    num_rows, num_positive = (
        np.rint([fit.num_rows[0], fit.num_positive[0]]).astype(int).tolist()
    )
    models = (
        [_build_model_row(formula, penalty, num_rows, fit.coef[0])]
        if 0 < num_positive < num_rows
        else []
    )
    return create_local_dataframe(rows.sparkSession, models, _MODEL_SCHEMA)


def selected_terms(model_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return a row of `keep_cols`, `attributes` and `coef` for each non-zero coefficient and for the intercept."""
    selected_df = unnest(
        model_df, ["features_selected", "coef_nonzero"], keep=keep_cols
    ).toDF(*keep_cols, "attributes", "coef")
    return selected_df.union(model_df.select(*keep_cols, lit(INTERCEPT), "intercept"))


def _require_intercept(formula: Formula) -> None:
    if not formula.intercept:
        raise ValueError(
            "the elastic net centres its features, so its formula needs an intercept"
        )


def _fit_model_rows(
    gram: DoubleDouble, formula: Formula, penalty: Penalty
) -> list[tuple]:
    fits = zip(gram.high[:, 0, 0], solve_penalised_least_squares(gram, penalty))
    return [
        _build_model_row(formula, penalty, int(num_rows), coef)
        for num_rows, coef in fits
    ]


def _build_model_row(
    formula: Formula, penalty: Penalty, num_rows: int, coef: np.ndarray
) -> tuple:
    nonzero_indices = np.flatnonzero(coef[1:])
    return (
        penalty.lambda_value,
        penalty.alpha,
        num_rows,
        formula.terms,
        coef.tolist(),
        [formula.features[i] for i in nonzero_indices],
        coef[1:][nonzero_indices].tolist(),
        coef[0],
    )
