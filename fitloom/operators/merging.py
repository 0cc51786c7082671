"""Merge existing and incoming rows: distinct union, upsert, and inserts under a primary key constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, min_by, struct, when

from fitloom.operators.joins import null_safe_join, join_lookup_table


def union_distinct(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column position and deduplicate, treating nulls as equal."""
    return left_df.union(right_df).distinct()


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing rows that match on `keys` and inserting the rest.

    Each input is evaluated only once, as required for a micro-batch of a stateful stream.
    """
    record = struct(*target_df.columns)
    old_df = target_df.select(*keys, record.alias("_old"))
    new_df = updates_df.select(*keys, record.alias("_new"))
    return (
        null_safe_join(old_df, new_df, keys, "full")
        .selectExpr("coalesce(_new, _old) AS _row")
        .select("_row.*")
    )


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the lowest `order_col` and dropping null keys.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(min_by(struct(*value_cols), order_col).alias("_first"))
        .select(key, "_first.*")
    )


def with_insert_status(
    requests_df: DataFrame, inserted_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Add `status`: 'inserted' for rows in `inserted_df`, else the rejection reason ('null_id', 'exists' or 'duplicate')."""
    status = (
        when(isnull(key), "null_id")
        .when(isnull("_winner"), "exists")
        .when(col("_winner") == col(order_col), "inserted")
        .otherwise("duplicate")
    )
    joined_df = join_lookup_table(
        requests_df, inserted_df.select(key, col(order_col).alias("_winner")), [key]
    )
    return joined_df.withColumn("status", status).drop("_winner")
