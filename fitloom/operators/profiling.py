"""Profile the columns of stored tables: data types, counts and value ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from fitloom.functions.sql_text import quoted, string_sql
from fitloom.runtime import create_local_dataframe
from fitloom.sources.warehouse import Warehouse

COLUMN_PROFILE_SCHEMA = (
    "column_no int, column_name string, column_type string,"
    " num_rows bigint, num_values bigint, min_value double, max_value double"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one `COLUMN_PROFILE_SCHEMA` row per column, numbered from 1, using a single scan.

    `num_values` counts non-null values, excluding NaN and infinity in numeric columns. `min_value` and
    `max_value` cover the same values, and are null if there are none or the column is not numeric.
    An empty table still produces one row per column.
    """
    profile_exprs = ", ".join(
        _profile_sql(column_no, field) for column_no, field in enumerate(df.schema, 1)
    )
    profiles_df = df.selectExpr(
        f"CAST(array({profile_exprs}) AS array<struct<{COLUMN_PROFILE_SCHEMA}>>) AS profiles"
    )
    return profiles_df.selectExpr("inline(profiles)")


def profile_tables(warehouse: Warehouse, schemas: Sequence[str] = ()) -> DataFrame:
    """Return column profiles with `table_name` for every table in `schemas`, or the whole warehouse by default."""
    profiles = [
        profile_columns(warehouse.read(name)).selectExpr(
            f"{string_sql(name)} AS table_name", "*"
        )
        for name in warehouse.tables(*schemas)
    ]
    return reduce(
        DataFrame.union,
        profiles,
        create_local_dataframe(
            warehouse.spark, [], f"table_name string, {COLUMN_PROFILE_SCHEMA}"
        ),
    )


def _profile_sql(column_no: int, field: StructField) -> str:
    value_expr = quoted(field.name)
    numeric_expr = "double(NULL)"
    if isinstance(field.dataType, NumericType):
        value_expr = numeric_expr = (
            f"if(abs(double({value_expr})) < double('inf'), double({value_expr}), NULL)"
        )
    metadata_exprs = f"{column_no}, {string_sql(field.name)}, {string_sql(field.dataType.simpleString())}"
    return f"struct({metadata_exprs}, count(*), count({value_expr}), min({numeric_expr}), max({numeric_expr}))"
