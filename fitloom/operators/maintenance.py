"""Table maintenance: bucket audits, compaction and rebucketing.

Rewrites create a new table version, so concurrent readers are unaffected and an interrupted rewrite changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    substring_index,
)

from fitloom.functions.sql_text import quoted
from fitloom.operators.key_index import INDEX_NAME
from fitloom.runtime import create_local_dataframe, get_directory_size
from fitloom.sources.catalog import ROWS, TableDefinition
from fitloom.sources.layout import Buckets, get_bucket_id
from fitloom.sources.warehouse import Warehouse

# Spark encodes the bucket ID in the file name and relies on it for shuffle-free joins.
_BUCKET_ID_PATTERN = r"_(\d+)\.c\d+"


def placement_skew(
    df: DataFrame, candidate_keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Measure the bucket skew of each candidate key in a single pass that shuffles only counts.

    `skew` is `largest_bucket` divided by the mean bucket size, which is the slowdown of a bucketed join
    relative to an even distribution. It is null for an empty table.
    """
    key_buckets = [
        struct(
            lit(key).alias("key"),
            get_bucket_id(quoted(key), num_buckets).alias("bucket"),
        )
        for key in candidate_keys
    ]
    bucket_counts = (
        df.select(inline(array(*key_buckets)))
        .groupBy("key", "bucket")
        .count()
        .drop("bucket")
    )
    zero_counts = create_local_dataframe(
        df.sparkSession,
        [(key, 0) for key in candidate_keys],
        "key string, count bigint",
    )
    return (
        bucket_counts.union(zero_counts)
        .groupBy("key")
        .agg(
            expr("count_if(count > 0) AS buckets_used"),
            expr("max(count) AS largest_bucket"),
            expr(f"try_divide(max(count), sum(count)) * {num_buckets} AS skew"),
        )
    )


def audit_placement(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return `bucket_no`, `num_rows`, `num_files` and the `misplaced` row count for each non-empty bucket."""
    buckets = warehouse.definition(table_name).buckets
    if not buckets:
        raise ValueError(f"{table_name} is not stored in buckets")
    expected_df = warehouse.read(table_name).select(
        col("_metadata.file_path").alias("file"), buckets.number().alias("due")
    )
    actual_bucket = regexp_extract(
        substring_index("file", "/", -1), _BUCKET_ID_PATTERN, 1
    ).cast("int")
    per_bucket = (
        expected_df.groupBy("file", "due")
        .count()
        .withColumn("bucket_no", actual_bucket)
        .groupBy("bucket_no")
    )
    return per_bucket.agg(
        expr("sum(count) AS num_rows"),
        expr("count(DISTINCT file) AS num_files"),
        expr("sum(if(due = bucket_no, 0, count)) AS misplaced"),
    )


def compact(warehouse: Warehouse, table_name: str, min_growth: float = 0.0) -> bool:
    """Compact a table's loads into one if needed, and return whether compaction ran.

    The layout, constraints and companion tables are preserved. Compaction runs once the appended bytes
    reach `min_growth` times the size of the first load. A positive value keeps write amplification
    bounded by a constant, even if this is called after every append.
    """
    base_size, *appended_sizes = (
        get_directory_size(warehouse.spark, path)
        for path in warehouse.locations(table_name)
    )
    should_compact = (
        bool(appended_sizes) and sum(appended_sizes) >= min_growth * base_size
    )
    if should_compact:
        _rewrite_table(warehouse, table_name, warehouse.definition(table_name))
    return should_compact


def redistribute(
    warehouse: Warehouse, table_name: str, buckets: Buckets | None
) -> None:
    """Rebucket a table if its bucketing differs from `buckets`, preserving constraints. None removes bucketing."""
    definition = warehouse.definition(table_name)
    if buckets != definition.buckets:
        _rewrite_table(
            warehouse, table_name, definition._replace(buckets=buckets, partition_by=())
        )


def _rewrite_table(
    warehouse: Warehouse, table_name: str, definition: TableDefinition
) -> None:
    if INDEX_NAME in definition.schemas:
        raise ValueError(
            f"the key index of {table_name} names its files, so only IndexedTable.replace may rewrite it"
        )
    warehouse.replace(
        table_name,
        warehouse.read(table_name),
        partition_by=definition.partition_by,
        buckets=definition.buckets,
        constraints=definition.constraints,
        **{
            part: warehouse.read(table_name, part)
            for part in definition.schemas
            if part != ROWS
        },
    )
