"""Null-safe joins and skew-aware lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, struct
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from fitloom.functions.sql_text import quoted
from fitloom.sources.layout import get_bucket_id
from fitloom.sources.warehouse import Warehouse

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-task size limit for the build side of a hash join, which cannot spill to disk.
MAX_HASHED_BYTES = 256 * 2**20
_MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left-join `lookup`, which has one row per key, to `rows`, whose keys may be skewed.

    The lookup table is broadcast if its estimated size is within the limit. Otherwise only its rows
    for the most frequent keys are broadcast, and the remaining keys use a shuffle join.
    """
    broadcast_limit = max_broadcast_bytes or MAX_BROADCAST_BYTES
    total_bytes, max_row_bytes = estimate_size_bytes(lookup)
    if total_bytes <= broadcast_limit:
        return null_safe_join(rows, broadcast(lookup), keys, "left")

    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_key_counts = (
        rows.groupBy(expr(key_hash))
        .count()
        .orderBy(desc("count"))
        .take(max(1, min(_MAX_HOT_KEYS, broadcast_limit // max_row_bytes)))
    )
    is_hot_key = expr(
        f"{key_hash} IN ({', '.join(f'{key}L' for key, _ in hot_key_counts) or 'NULL'})"
    )
    lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    broadcast_joined = null_safe_join(
        rows.filter(is_hot_key), broadcast(lookup.filter(is_hot_key)), keys, "left"
    )
    return broadcast_joined.union(
        null_safe_join(rows.filter(~is_hot_key), lookup, keys, "left")
    )


def join_bucketed(
    rows: DataFrame, lookup: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Like `join_lookup_table`, but without a shuffle, for two tables bucketed identically by `key`.

    Each bucket is joined by a single task. A hash join is used if every bucket of `lookup` is estimated
    to fit in a hash table, with `rows` as the streamed side. Otherwise a sort-merge join is used.

    A key with more rows than the average bucket would cause a straggler task, and Spark needs a shuffle
    to match null keys. Rows with those keys are therefore read with a non-bucketed scan and joined to a
    broadcast of the matching lookup rows, of which there are at most `num_buckets`.
    """
    is_null_or_skewed = isnull(key) | col(key).isin(
        _find_skewed_keys(rows, key, num_buckets)
    )
    bucket_sizes = lookup.groupBy(get_bucket_id(key, num_buckets)).agg(
        F.sum(_estimate_row_bytes(lookup)).alias("size")
    )
    join_hint = (
        "shuffle_hash"
        if bucket_sizes.filter(col("size") > MAX_HASHED_BYTES).isEmpty()
        else "merge"
    )
    bucket_joined = rows.filter(~is_null_or_skewed).join(
        lookup.hint(join_hint), key, "left"
    )
    return null_safe_join(
        rows.filter(is_null_or_skewed),
        broadcast(lookup.filter(is_null_or_skewed)),
        [key],
        "left",
    ).unionByName(bucket_joined)


def join_stored(warehouse: Warehouse, name: str, other: str) -> DataFrame:
    """Left-join table `other`, which has one row per key, to table `name` on the bucketing key of `other`.

    Uses a bucketed join if both tables are bucketed identically, and falls back to `join_lookup_table` otherwise.
    """
    rows = warehouse.read(name)
    lookup = warehouse.read(other)
    left_buckets = warehouse.definition(name).buckets
    right_buckets = warehouse.definition(other).buckets
    if right_buckets is None:
        raise ValueError(f"{other} is not placed by a key")
    key = right_buckets.key
    if left_buckets and (
        left_buckets.key,
        left_buckets.count,
        rows.schema[left_buckets.key].dataType,
    ) == (key, right_buckets.count, lookup.schema[key].dataType):
        return join_bucketed(rows, lookup, key, right_buckets.count)
    return join_lookup_table(rows, lookup, [key])


def estimate_size_bytes(df: DataFrame) -> tuple[int, int]:
    """Estimate the in-memory size of a DataFrame and of its largest row, in bytes."""
    [(total_bytes, max_row_bytes)] = df.agg(
        F.sum(_estimate_row_bytes(df)), F.max(_estimate_row_bytes(df))
    ).collect()
    return total_bytes or 0, max_row_bytes or 0


def _find_skewed_keys(rows: DataFrame, key: str, num_buckets: int) -> list:
    """Return the non-null keys in oversized buckets that have more rows than the average bucket.

    Keys are counted with a non-bucketed scan, so no single task reads an entire oversized bucket.
    """
    bucket_id = get_bucket_id(key, num_buckets)
    bucket_counts = dict(rows.groupBy(bucket_id).count().collect())
    avg_bucket_rows = sum(bucket_counts.values()) / num_buckets
    skewed_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count > 1.5 * avg_bucket_rows
    ]
    key_counts = (
        rows.filter(bucket_id.isin(skewed_buckets))
        .groupBy(struct(key).alias("_keyed"))
        .count()
    )
    return [
        value
        for [value], _ in key_counts.filter(col("count") > avg_bucket_rows).collect()
        if value is not None
    ]


def _estimate_row_bytes(df: DataFrame) -> Column:
    return expr(
        " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)])
    )


def _field_size_sql(field: StructField) -> str:
    match field.dataType:
        case StringType() | BinaryType():
            payload_size_sql = f"octet_length({quoted(field.name)})"
        case ArrayType(elementType=NumericType()):
            payload_size_sql = f"16 + 8 * array_size({quoted(field.name)})"
        case AtomicType():
            return "8"
        case _:
            payload_size_sql = f"2 * octet_length(to_json({quoted(field.name)}))"
    return f"8 + coalesce({payload_size_sql}, 0)"
