"""Shared helpers for corpus operators: deduplication by key, and skew-tolerant joins and group aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from fitloom.operators.joins import (
    null_safe_join,
    join_lookup_table,
    estimate_size_bytes,
)
from fitloom.runtime import get_shuffle_partitions, stage

# Word separators, for use inside a regex character class: space, and tab through carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_BYTES = 8 * 2**20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings and invalid UTF-8 bytes with U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per `key`, as required by operators that join or compare rows.

    Rows with a null key cannot be referenced and are dropped. Among rows with the same key, the one that
    sorts last when cast to a string is kept. If the keys are already unique, only the key column is shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return rows
    duplicate_keys = stage(duplicate_keys)
    duplicates = semi_join_ids(rows, duplicate_keys).select(struct("*").alias("row"))
    deduplicated = duplicates.groupBy(col("row")[key]).agg(
        max_by("row", col("row").cast("string")).alias("row")
    )
    return anti_join_ids(rows, duplicate_keys).union(deduplicated.select("row.*"))


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose key is in `ids`, a staged table containing only the key column."""
    return _join_ids(rows, ids, "left_semi")


def anti_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `ids`, a staged table containing only the key column."""
    return _join_ids(rows, ids, "left_anti")


def _join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Count `ids` and use a broadcast join if there are few, to avoid shuffling `rows`, or a shuffle join otherwise."""
    [key] = ids.columns
    lookup_ids = ids.toDF("listed")
    right = (
        broadcast(lookup_ids) if lookup_ids.count() <= MAX_BROADCAST_IDS else lookup_ids
    )
    return rows.join(right, rows[key] == lookup_ids["listed"], how)


def left_join_skewed(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join `rows`, whose join keys may be heavily skewed, to a staged `lookup` table with one row per key."""
    return join_lookup_table(rows, lookup, keys, MAX_BROADCAST_BYTES)


def left_join_unique(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join like `left_join_skewed`, for `rows` whose join key is also unique.

    There are no hot keys, so `rows` is scanned once regardless of the size of `lookup`.
    """
    lookup_bytes, _ = estimate_size_bytes(lookup)
    return null_safe_join(
        rows,
        broadcast(lookup) if lookup_bytes <= MAX_BROADCAST_BYTES else lookup,
        [key],
        "left",
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a whole group to one task.

    Each total is `(F.min, F.max or F.sum, value)`. Groups are salted by the column `salt_by`. A task merges
    only one partial aggregate per salt, and the totals are joined back to the rows on key and salt.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows.sparkSession)))
    )
    partial = salted.groupBy(*keys, "_salt").agg(
        *[agg(value).alias(name) for name, (agg, value) in totals.items()]
    )
    window = Window.partitionBy(*keys)
    merged = partial.withColumns(
        {name: agg(name).over(window) for name, (agg, _) in totals.items()}
    )
    return null_safe_join(salted, merged, [*keys, "_salt"]).drop("_salt")
