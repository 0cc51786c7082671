"""Register Python functions as named UDFs with declared argument and return types.

A function takes one PyArrow array per argument, holding a batch of rows, and returns an array of
the same length. Nulls are passed to the function. Spark first casts values to the declared argument
types, in both SQL and DataFrame calls. Registering a name again replaces the function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitloom.functions.sql_text import quoted

BatchFunction = Callable[..., pa.Array | Sequence]


def define_function(
    spark: SparkSession,
    name: str,
    function: BatchFunction,
    arguments: str,
    returns: str,
) -> None:
    """Register a scalar UDF, callable by `name` in any SQL expression.

    `arguments` is a DDL string such as "x double, y array<double>", and `returns` is a type such as "string".
    """
    call_sql = _register_arrow_udf(
        spark, name, function, arguments, DataType.fromDDL(returns)
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}({arguments})"
        f" RETURNS {returns} RETURN {call_sql}"
    )


def define_table_function(
    spark: SparkSession, name: str, function: BatchFunction, arguments: str, record: str
) -> None:
    """Register a table function that returns a list of records per row, for `LATERAL name(...)` in SQL.

    `record` is the output schema as a DDL string, such as "word string, pos string".
    """
    return_type = DataType.fromDDL(f"array<struct<{record}>>")
    call_sql = _register_arrow_udf(spark, name, function, arguments, return_type)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}({arguments})"
        f" RETURNS TABLE({record}) RETURN SELECT inline({call_sql})"
    )


def apply_table_function(
    df: DataFrame, name: str, arguments: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Lateral join `df` with a table function, returning the `keep` columns and the function's output fields."""
    columns = ", ".join([*[f"source.{quoted(column)}" for column in keep], "records.*"])
    call_sql = f"{quoted(name)}({', '.join(f'source.{quoted(column)}' for column in arguments)})"
    query = f"SELECT {columns} FROM {{rows}} source, LATERAL {call_sql} records"
    return df.sparkSession.sql(query, rows=df)


def row_by_row(function: Callable) -> BatchFunction:
    """Wrap a row-wise Python function as a batch function. Convenient, but much slower than vectorized code."""

    def process_batch(*columns: pa.Array) -> list:
        return list(map(function, *[column.to_pylist() for column in columns]))

    return process_batch


def _register_arrow_udf(
    spark: SparkSession,
    name: str,
    function: BatchFunction,
    arguments: str,
    return_type: DataType,
) -> str:
    """Register the underlying Arrow UDF and return the SQL expression that calls it."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = function(*columns)
        return values if isinstance(values, pa.Array) else pa.array(values, arrow_type)

    spark.udf.register(f"{name}_batches", arrow_udf(process_batch, return_type))
    arg_names = DataType.fromDDL(f"struct<{arguments}>").names
    return f"`{name}_batches`({', '.join(map(quoted, arg_names))})"
