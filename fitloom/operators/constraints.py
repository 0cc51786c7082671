"""Report row counts and key constraint violations, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


def count_key_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row with null and duplicate key counts, and whether NOT NULL and PRIMARY KEY would hold."""
    return (
        df.groupBy(col(key_col).alias("key"))
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS num_rows",
            "coalesce(sum(copies) FILTER (WHERE key IS NULL), 0) AS null_keys",
            "count_if(key IS NOT NULL AND copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1) FILTER (WHERE key IS NOT NULL), 0) AS surplus_rows",
        )
        .selectExpr(
            "*",
            "null_keys = 0 AS not_null_ok",
            "null_keys = 0 AND repeated_keys = 0 AS primary_key_ok",
        )
    )


def union_reports(reports: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union reports that share a schema, prepending each report's name as `name_col`."""
    named_dfs = [
        report_df.select(lit(name).alias(name_col), "*")
        for name, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, named_dfs)
