"""SQL functions for array math and model scoring.

Spark inlines these functions into the calling query, so no Python runs per row. They handle nulls
and length mismatches in the same way as the functions in `fitloom.functions.arrays`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

_UNARY_SIGNATURE = "(a array<double>)"
_BINARY_SIGNATURE = "(a array<double>, b array<double>)"


def _elementwise_sql(expression: str) -> str:
    return f"if(array_size(a) = array_size(b), zip_with(a, b, (x, y) -> {expression}), NULL)"


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"


_COUNT = "array_size(array_compact(a))"
_MEAN = f"try_divide({_array_sum_sql('array_compact(a)')}, {_COUNT})"
_SUM_SQUARED_DEVIATIONS = _array_sum_sql(
    f"zip_with(array_compact(a), array_repeat({_MEAN}, {_COUNT}), (x, m) -> (x - m) * (x - m))"
)

DEFINITIONS = {
    "array_mean": f"{_UNARY_SIGNATURE} RETURNS double RETURN {_MEAN}",
    "array_stddev": f"{_UNARY_SIGNATURE} RETURNS double RETURN if({_COUNT} > 1, sqrt({_SUM_SQUARED_DEVIATIONS} / ({_COUNT} - 1)), NULL)",
    "array_add": f"{_BINARY_SIGNATURE} RETURNS array<double> RETURN {_elementwise_sql('x + y')}",
    "array_sub": f"{_BINARY_SIGNATURE} RETURNS array<double> RETURN {_elementwise_sql('x - y')}",
    "array_total": f"{_BINARY_SIGNATURE} RETURNS double RETURN {_array_sum_sql('array_compact(concat(a, b))')}",
    "squared_distance": f"{_BINARY_SIGNATURE} RETURNS double RETURN {_array_sum_sql(_elementwise_sql('(x - y) * (x - y)'))}",
    "linear_predict": f"{_BINARY_SIGNATURE} RETURNS double RETURN {_array_sum_sql(_elementwise_sql('x * y'))}",
    "logistic_predict": f"{_BINARY_SIGNATURE} RETURNS boolean RETURN {_array_sum_sql(_elementwise_sql('x * y'))} > 0",
}


def register_sql_functions(
    spark: SparkSession, names: Iterable[str] = DEFINITIONS
) -> None:
    """Register the SQL functions in this session.

    The two prediction functions take a model's `coef` and a feature array with a leading 1, in either order.
    """
    for name in names:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{DEFINITIONS[name]}")
