"""Jobs that apply a user-defined scalar, array or table function to a table.

Each job takes the function as an argument. The defaults at the top of this module also serve as
examples of vectorised UDFs that operate on Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.user_defined import (
    BatchFunction,
    apply_table_function,
    define_function,
    define_table_function,
)
from fitloom.plans.tables import pack_columns
from fitloom.solvers.columnar import owners
from fitloom.sources.tables import load

ARRAY_PAIR_SCHEMA = "x array<double>, y array<double>"


def coordinate(x: pa.Array, y: pa.Array) -> pa.Array:
    """Format each pair as `(x, y)` with one decimal place and no exponent, rendering nulls as "None"."""
    formatted = [
        values.cast(pa.decimal128(38, 1)).cast(pa.string()) for values in (x, y)
    ]
    return pc.binary_join_element_wise(
        "(",
        formatted[0],
        ", ",
        formatted[1],
        ")",
        "",
        null_handling="replace",
        null_replacement="None",
    )


def total_of_entries(x: pa.Array, y: pa.Array) -> pa.Array:
    """Sum the non-null elements of both arrays in each row. The result is null if either array is null."""

    def sum_by_row(lists: pa.Array) -> pa.Array:
        sums = np.bincount(owners(lists), lists.flatten().fill_null(0), len(lists))
        return pc.if_else(lists.is_valid(), sums.astype(float), None)

    return pc.add(sum_by_row(x), sum_by_row(y))


def line_through(x: pa.Array, y: pa.Array) -> pa.Array:
    """Fit a least-squares line per row and return intercept and slope records, or none if the fit is undefined."""
    same_length = pc.equal(x.value_lengths(), y.value_lengths()).fill_null(False)
    x, y = x.filter(same_length), y.filter(same_length)
    pairs = np.stack(
        [values.flatten().to_numpy(zero_copy_only=False) for values in (x, y)]
    )
    is_complete = ~np.isnan(pairs).any(axis=0)
    row_indices = np.flatnonzero(same_length)[owners(x)][is_complete]
    pairs = pairs[:, is_complete]

    def sum_by_row(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_indices, values, len(same_length))

    # Shift each row by its first pair to avoid catastrophic cancellation on large values with low variance.
    origin = np.zeros((2, len(same_length)))
    is_first_pair = np.diff(row_indices, prepend=-1) > 0
    origin[:, row_indices[is_first_pair]] = pairs[:, is_first_pair]
    dx, dy = pairs - origin[:, row_indices]
    count, sum_x, sum_y = (
        sum_by_row(values).astype(np.longdouble) for values in (None, dx, dy)
    )
    denominator = count * sum_by_row(dx * dx) - sum_x * sum_x
    has_fit = denominator > 0
    slope = (count * sum_by_row(dx * dy) - sum_x * sum_y)[has_fit] / denominator[
        has_fit
    ]
    mean_x, mean_y = (
        origin[:, has_fit] + np.stack([sum_x, sum_y])[:, has_fit] / count[has_fit]
    )
    records = pa.record_batch(
        {
            "variable": pa.array(["(Intercept)", "array1"]).take(
                np.tile([0, 1], has_fit.sum())
            ),
            "coef_est": np.column_stack([mean_y - slope * mean_x, slope])
            .ravel()
            .astype(float),
            "num_pairs": np.repeat(count[has_fit], 2).astype(np.int32),
        }
    )
    offsets = pa.array(np.r_[0, 2 * np.cumsum(has_fit)], pa.int32())
    return pa.ListArray.from_arrays(offsets, records.to_struct_array())


def coordinate_function_job(
    spark: SparkSession, data_dir: str, function: BatchFunction = coordinate
) -> DataFrame:
    """Apply a UDF that maps two doubles to a string to each house's tax and size."""
    define_function(spark, "coordinate", function, "x double, y double", "string")
    return load(spark, data_dir, "houses").selectExpr(
        "coordinate(tax, size) AS coord", "tax", "size"
    )


def array_function_rows(
    spark: SparkSession, data_dir: str, function: BatchFunction = total_of_entries
) -> DataFrame:
    """Apply a numeric UDF to the two arrays of doubles in each row."""
    define_function(spark, "entries_total", function, ARRAY_PAIR_SCHEMA, "double")
    pairs_df = load(spark, data_dir, "array_pairs")
    return pairs_df.selectExpr("id", "entries_total(array1, array2) AS total")


def packed_total_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    function: BatchFunction = total_of_entries,
) -> DataFrame:
    """Use an array UDF as an aggregate by applying it to each packed chunk and summing the results."""
    define_function(spark, "entries_total", function, ARRAY_PAIR_SCHEMA, "double")
    return (
        pack_columns(spark, data_dir, output_dir)
        .selectExpr("entries_total(tax, bedroom) AS total", "num_rows")
        .selectExpr(
            "coalesce(sum(total), 0) AS total", "coalesce(sum(num_rows), 0) AS num_rows"
        )
    )


def table_function_rows(
    spark: SparkSession, data_dir: str, function: BatchFunction = line_through
) -> DataFrame:
    """Apply a table function that returns multiple typed records per row, and expand their fields into columns."""
    record_schema = "variable string, coef_est double, num_pairs int"
    define_table_function(
        spark, "fitted_line", function, ARRAY_PAIR_SCHEMA, record_schema
    )
    pairs_df = load(spark, data_dir, "array_pairs")
    return apply_table_function(
        pairs_df, "fitted_line", ["array1", "array2"], keep=["id"]
    )
