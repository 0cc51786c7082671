"""Assign consecutive row numbers without moving a whole table, or a skewed group, into one partition.

Each stored row has a fixed index in its Parquet file. Adding the row count of all preceding files
gives a row number that needs no shuffle and is deterministic across evaluations and retries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    row_number,
    xxhash64,
)

from fitloom.operators.joins import join_lookup_table
from fitloom.runtime import (
    ScratchSpace,
    create_local_dataframe,
    get_shuffle_partitions,
    stage,
)
from fitloom.sources.layout import sort_rows

SPLIT_COLUMN = "_piece"

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path) AS _file"
_ROW_INDEX_EXPR = "_metadata.row_index AS _place"
_MAX_INLINED_FILES = 32
_MAX_BROADCAST_FILES = 2_000_000
# Limits the average rows per task. Splits are hash-partitioned, so the largest task may sort about twice as many.
_MAX_TASK_ROWS = 500_000
# About one salt bucket per split is shuffled twice, so keep buckets small while capping the size of their lookup table.
_SALTS_PER_SPLIT = 10
_MAX_CELLS = 200_000


class NumberedRows(NamedTuple):
    """Rows whose first column, `rownum`, runs from 1 to `size`."""

    rows: DataFrame
    size: int


def number_stored(df: DataFrame) -> NumberedRows:
    """Add row numbers in storage order to a DataFrame read directly from Parquet. Column projections are allowed."""
    file_row_counts = _count_rows_per_file(df)
    *starts, end = accumulate(file_row_counts.values(), initial=1)
    first_rownums = list(zip(file_row_counts, starts)) or [(0, 1)]

    indexed_df = df.selectExpr("*", _FILE_HASH_EXPR, _ROW_INDEX_EXPR)
    if len(file_row_counts) <= _MAX_INLINED_FILES:
        map_entries = ", ".join(
            f"{file_hash}L, {start}L" for file_hash, start in first_rownums
        )
        indexed_df = indexed_df.withColumn("_start", expr(f"map({map_entries})[_file]"))
    else:
        offsets_df = create_local_dataframe(
            df.sparkSession, first_rownums, "_file bigint, _start bigint"
        )
        can_broadcast = len(file_row_counts) <= _MAX_BROADCAST_FILES
        indexed_df = indexed_df.join(
            broadcast(offsets_df) if can_broadcast else offsets_df, "_file"
        )
    return NumberedRows(
        indexed_df.select(expr("_start + _place AS rownum"), *df.columns), end - 1
    )


def number_any(
    rows: DataFrame, order_by: Sequence[str] = (), scratch: ScratchSpace | None = None
) -> NumberedRows:
    """Add row numbers to any DataFrame, ordered by `order_by` (ascending, nulls last) or arbitrarily if omitted.

    This stages a copy of the data for the lifetime of `scratch`, or of the application if none is given.
    """
    scratch = scratch or ScratchSpace(rows.sparkSession)
    return number_stored(scratch.stage(sort_rows(rows, order_by) if order_by else rows))


def assign_round_robin_groups(
    numbered: NumberedRows, num_groups: int, name: str = "groupnum"
) -> DataFrame:
    """Add `rownum` modulo `num_groups` as column `name`, so that group sizes differ by at most one."""
    group_id = expr(f"int(rownum % {num_groups})").alias(name)
    return numbered.rows.select("rownum", group_id, *numbered.rows.columns[1:])


def assign_contiguous_slices(numbered: NumberedRows, num_slices: int) -> DataFrame:
    """Replace `rownum` with `slice_no`, which identifies contiguous row ranges whose sizes differ by at most one.

    Adjacent rows are already colocated, so writing the slices needs no shuffle.
    """
    slice_no = expr(f"int((rownum - 1) * {num_slices} div {max(numbered.size, 1)})")
    return numbered.rows.withColumn("slice_no", slice_no).drop("rownum")


def number_within_groups(
    df: DataFrame,
    by: Sequence[str],
    piece_rows: int = 50_000,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add a one-based `rownum` within each group, in arbitrary order, to a DataFrame read directly from Parquet.

    Rows are partitioned by group and split, where a split is a range of `piece_rows` consecutive row numbers.
    With `chunk_rows`, the split size is rounded up to whole chunks and the output includes `SPLIT_COLUMN`.
    Each chunk is then in a single partition, so packing by group and split needs no extra shuffle.
    """
    if chunk_rows:
        piece_rows += -piece_rows % chunk_rows
    indexed_df = df.selectExpr("*", _FILE_HASH_EXPR, _ROW_INDEX_EXPR)
    group_sizes = stage(df.groupBy(*by).agg(count("*").alias("_size")))
    is_large = f"_size > {piece_rows}"
    [(num_rows, num_large_rows)] = group_sizes.selectExpr(
        "sum(_size)", f"sum(_size) FILTER (WHERE {is_large})"
    ).collect()
    num_tasks = _num_tasks(df.sparkSession, num_rows or 0, piece_rows)

    if num_large_rows:
        rows_per_salt = min(
            piece_rows, max(piece_rows / _SALTS_PER_SPLIT, num_large_rows / _MAX_CELLS)
        )
        large_groups = stage(
            group_sizes.filter(is_large).select(
                *by, ceil(col("_size") / rows_per_salt).alias("_num_cells")
            )
        )
        numbered_df = _number_skewed_groups(
            indexed_df, large_groups, by, piece_rows, num_tasks
        )
    else:
        numbered_df = indexed_df.repartition(num_tasks, *by).withColumns(
            {"rownum": _row_number_in_file_order(by), SPLIT_COLUMN: expr("0L")}
        )
    return numbered_df.select(
        "rownum", *([SPLIT_COLUMN] if chunk_rows else []), *df.columns
    )


def _number_skewed_groups(
    indexed_df: DataFrame,
    large_groups: DataFrame,
    by: Sequence[str],
    piece_rows: int,
    num_tasks: int,
) -> DataFrame:
    """Salt each large group into buckets (`_cell`) and number each bucket's rows from its cumulative offset.

    The salt is a hash of the file and row index, so it spreads even duplicate rows and is stable across task
    retries. A bucket that spans two splits is replicated to both, and each keeps only its own row number range.
    """
    salted_keys = [*by, "_cell"]
    salted_df = join_lookup_table(indexed_df, large_groups, by).withColumn(
        "_cell", expr("pmod(xxhash64(_file, _place), _num_cells)")
    )
    bucket_sizes = (
        salted_df.filter("_cell IS NOT NULL")
        .groupBy(*salted_keys)
        .agg(count("*").alias("_size"))
    )
    bucket_offset = F.sum("_size").over(Window.partitionBy(*by).orderBy("_cell")) - col(
        "_size"
    )
    with_offsets_df = join_lookup_table(
        salted_df, stage(bucket_sizes.withColumn("_offset", bucket_offset)), salted_keys
    ).fillna({"_offset": 0, "_size": 1})

    split_ids = expr(
        f"explode(sequence(_offset div {piece_rows}, (_offset + _size - 1) div {piece_rows}))"
    )
    partitioned_df = with_offsets_df.select(
        *indexed_df.columns, "_offset", split_ids.alias(SPLIT_COLUMN)
    ).repartition(num_tasks, *by, SPLIT_COLUMN)
    numbered_df = partitioned_df.withColumn(
        "rownum",
        col("_offset") + _row_number_in_file_order([*by, SPLIT_COLUMN, "_offset"]),
    )
    return numbered_df.filter(f"(rownum - 1) div {piece_rows} = {SPLIT_COLUMN}")


def _num_tasks(spark: SparkSession, num_rows: int, piece_rows: int) -> int:
    """Return the session's shuffle partition count, scaled down for small tables and up for very large ones.

    Spark would size partitions by compressed bytes, giving each task more rows to sort when data compresses well.
    """
    return min(
        max(get_shuffle_partitions(spark), num_rows // _MAX_TASK_ROWS + 1),
        num_rows // piece_rows + 1,
    )


def _row_number_in_file_order(keys: Sequence[str]) -> Column:
    # Spark's fast prefix comparison uses only the first sort key, so lead with a hash of all keys.
    return (
        row_number()
        .over(Window.partitionBy(xxhash64(*keys), *keys).orderBy("_file", "_place"))
        .cast("bigint")
    )


def _count_rows_per_file(df: DataFrame) -> dict[int, int]:
    """Return row counts keyed by file hash, in path order. The result is no larger than Spark's own file listing."""
    # Include the path only on each file's first row to avoid rehashing the string for every row.
    path_expr = "if(_metadata.row_index = 0, _metadata.file_path, '') AS path"
    file_stats_df = (
        df.selectExpr(_FILE_HASH_EXPR, path_expr, "_metadata.row_index")
        .groupBy("_file", "path")
        .agg(expr("count(*)"), expr("max(row_index) + 1"))
    )
    paths = {}
    row_counts = Counter()
    expected_counts = Counter()
    for file_hash, path, num_rows, end_index in file_stats_df.collect():
        paths[file_hash] = paths.get(file_hash) or path
        row_counts[file_hash] += num_rows
        expected_counts[file_hash] = max(expected_counts[file_hash], end_index)
    if row_counts != expected_counts:
        raise ValueError("rows were dropped or added after reading; use number_any")
    return {
        file_hash: row_counts[file_hash]
        for file_hash in sorted(
            paths, key=lambda file_hash: _natural_sort_key(paths[file_hash])
        )
    }


def _natural_sort_key(path: str) -> list:
    """Return a natural sort key, so that part-99999 sorts before part-100000."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", path))
    ]
