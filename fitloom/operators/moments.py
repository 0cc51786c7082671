"""Sums of products: the sufficient statistics for least-squares and elastic-net fits.

A moments table has the group columns, `num_rows`, and the upper triangle of Z'Z, where a row of Z
holds 1, the features and the label. Each entry is a double-double (`sums` plus `sums_low`) with about
32 digits, so outliers and large means cause no loss of accuracy, and partial results merge in any
order. Each task pre-aggregates its rows, so even a huge group shuffles only one small row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when, xxhash64

from fitloom.functions.sql_text import quoted
from fitloom.operators.formula import Formula
from fitloom.solvers.columnar import to_lists, to_matrix, with_columns
from fitloom.solvers.extended import (
    DoubleDouble,
    segmented_gram_products,
    weighted_gram_products,
)

SUM_COLUMNS = ("sums", "sums_low")
MOMENT_COLUMNS = ("num_rows", *SUM_COLUMNS)

# Record batches, each paired with a (groups x rows) matrix of integer weights.
WeightedBatches = Iterable[tuple[pa.RecordBatch, np.ndarray]]

_MOMENTS_SCHEMA = "num_rows bigint, sums array<double>, sums_low array<double>"
# The product of any two values of these types fits in a bigint.
_NATIVE_TYPES = {"boolean", "tinyint", "smallint", "int"}
# Wider formulas need more aggregate state than whole-stage code generation allows, and are summed
# far faster as matrix products.
_MAX_NATIVE_WIDTH = 5
# Above this many partitions, partial sums are merged in two stages.
_MERGE_FAN_IN = 1_000


class TableMoments(NamedTuple):
    """The collected moments of a whole table, plus the total row count including unusable rows."""

    summed: pa.Table
    num_rows: int


def compute_moments(
    rows: DataFrame,
    formula: Formula,
    by: Sequence[str] = (),
    *,
    count_all: bool = False,
) -> DataFrame:
    """Compute the moments of each group with usable rows. Supports streams if all formula columns are integers.

    `count_all` (ungrouped only) adds the total row count as `num_rows_read`, even if no rows are usable.
    """
    if by and count_all:
        raise ValueError("count_all takes no groups")
    input_df = rows if count_all else rows.filter(formula.usable())
    if formula.width <= _MAX_NATIVE_WIDTH or rows.isStreaming:
        if {
            dtype
            for _, dtype in rows.selectExpr(formula.label, *formula.features).dtypes
        } <= _NATIVE_TYPES:
            return _compute_integer_moments(input_df, formula, by, count_all)
    if rows.isStreaming:
        raise ValueError(
            "only integer columns are summed as stream state; give each batch to IncrementalModels"
        )
    if by:
        return _compute_group_moments(input_df, formula, by)
    return compute_weighted_moments(
        input_df, formula, _with_unit_weights, count_all=count_all
    ).drop("groupnum")


def total_moments(rows: DataFrame, formula: Formula) -> TableMoments:
    """Collect the moments and row count needed for ungrouped models and their summaries in a single pass."""
    moments = compute_moments(rows, formula, count_all=True).toArrow()
    non_empty_moments = moments.filter(moments["num_rows"].to_numpy() > 0)
    return TableMoments(
        non_empty_moments.select(MOMENT_COLUMNS),
        sum(moments["num_rows_read"].to_pylist()),
    )


def compute_weighted_moments(
    rows: DataFrame,
    formula: Formula,
    weight_fn: Callable[[Iterable[pa.RecordBatch]], WeightedBatches],
    weight_input_cols: Sequence[str] = (),
    *,
    count_all: bool = False,
) -> DataFrame:
    """Compute moments per `groupnum` for a few possibly overlapping groups, such as folds or bootstrap samples.

    `weight_fn` reads `weight_input_cols` and returns each row's frequency weight in each group, so rows
    are never duplicated per group. All `rows` must be usable unless `count_all` is set, in which case
    unusable rows have null `_values` and no weights, and count only towards `num_rows_read`.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = DoubleDouble(np.zeros((1, comb(formula.width + 3, 2))))
        num_rows_read = 0
        for batch, weights in weight_fn(batches):
            num_rows_read += len(batch)
            if weights.size:
                sums += weighted_gram_products(
                    to_matrix(batch["_values"], formula.width + 1), weights
                )
        group_ids = (
            np.arange(len(sums)) if count_all else np.flatnonzero(sums.high[:, 0])
        )
        counts = {
            "groupnum": group_ids.astype(np.int32),
            "num_rows_read": np.full(len(group_ids), num_rows_read),
        }
        yield pa.record_batch({**counts, **_moment_columns(sums[group_ids])})

    values, extra_aggs = _values(formula), []
    if count_all:
        values = when(formula.usable(), values).alias("_values")
        extra_aggs = [F.expr("sum(num_rows_read) AS num_rows_read")]
    input_df = rows.select(*weight_input_cols, values)
    partials_df = input_df.mapInArrow(
        aggregate_partition, f"groupnum int, num_rows_read bigint, {_MOMENTS_SCHEMA}"
    )
    return _merge_partial_moments(
        partials_df, ["groupnum"], input_df.rdd.getNumPartitions(), *extra_aggs
    )


def merge_moments(
    partials_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial moments of disjoint row sets. The number of partials per group must be bounded.

    Uses compensated summation: rounding errors from adding `sums` accumulate in `sums_low`.
    `extra_aggs` are additional aggregates to compute over the partials.
    """
    high_sum = "(so_far.high + p.sums[cell])"
    effective_addend = f"({high_sum} - so_far.high)"
    rounding_error = f"((so_far.high - ({high_sum} - {effective_addend})) + (p.sums[cell] - {effective_addend}))"
    merge_lambda = f"(so_far, p) -> struct({high_sum} AS high, so_far.low + p.sums_low[cell] + {rounding_error} AS low)"
    merged_sums = f"transform(_parts[0].sums, (unused, cell) -> aggregate(_parts, struct(0D AS high, 0D AS low), {merge_lambda}))"
    return (
        partials_df.groupBy(*by)
        .agg(
            *extra_aggs,
            F.expr("sum(num_rows) AS num_rows"),
            F.expr("collect_list(struct(sums, sums_low)) AS _parts"),
        )
        .selectExpr("* EXCEPT (_parts)", f"{merged_sums} AS _cells")
        .selectExpr(
            "* EXCEPT (_cells)", "_cells.high AS sums", "_cells.low AS sums_low"
        )
    )


def read_gram_matrices(
    batch: pa.RecordBatch | pa.Table, formula: Formula
) -> DoubleDouble:
    """Reconstruct the full Gram matrix for each row of a moments table."""
    size = formula.width + 2
    packed_indices = np.zeros((size, size), int)
    upper_indices = np.triu_indices(size)
    packed_indices[upper_indices] = packed_indices.T[upper_indices] = np.arange(
        len(upper_indices[0])
    )
    return DoubleDouble.sum_of(
        *(to_matrix(batch[name], len(upper_indices[0])) for name in SUM_COLUMNS)
    )[:, packed_indices]


def _compute_integer_moments(
    rows: DataFrame, formula: Formula, by: Sequence[str], count_all: bool
) -> DataFrame:
    """Compute moments by summing each product as three 21-bit limbs, which cannot overflow below 2^42 rows."""
    value_cols = [f"_z{i}" for i in range(formula.width + 1)]
    values = [F.expr(f"bigint({expr})") for expr in [*formula.features, formula.label]]
    num_usable, extra_aggs = "count(*)", []
    if count_all:
        values = [when(formula.usable(), value) for value in values]
        num_usable = f"count({value_cols[0]})"
        extra_aggs = [F.expr("count(*) AS num_rows_read")]
    limb_mask = 2**21 - 1
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(value_cols, 2)]
    limb_sums = [
        f"array({num_usable}, 0L, 0L)",
        *[
            f"array(sum({z} & {limb_mask}), sum(shiftright({z}, 21)), 0L)"
            for z in value_cols
        ],
        *[
            f"array(sum({z} & {limb_mask}), sum(shiftright({z}, 21) & {limb_mask}), sum(shiftright({z}, 42)))"
            for z in products
        ],
    ]
    # Propagate carries, then repack the limbs into two 52-bit values, which doubles represent exactly.
    middle_limb = "(d[1] + shiftright(d[0], 21))"
    top_limb = f"(d[2] + shiftright({middle_limb}, 21))"
    high_bits = f"double(shiftright({top_limb}, 10)) * {2**52}D"
    low_bits = f"double(shiftleft({top_limb} & 1023, 42) + shiftleft({middle_limb} & {limb_mask}, 21) + (d[0] & {limb_mask}))"
    return (
        rows.select(
            *map(quoted, by),
            *[value.alias(name) for value, name in zip(values, value_cols)],
        )
        .groupBy(*by)
        .agg(
            *extra_aggs,
            F.expr(f"{num_usable} AS num_rows"),
            F.expr(
                f"transform(array({', '.join(limb_sums)}), d -> array({high_bits}, {low_bits})) AS _cells"
            ),
        )
        .filter("num_rows_read > 0" if count_all else "num_rows > 0")
        .selectExpr(
            "* EXCEPT (_cells)",
            "transform(_cells, c -> c[0] + c[1]) AS sums",
            "transform(_cells, c -> c[1] - (c[0] + c[1] - c[0])) AS sums_low",
        )
    )


def _compute_group_moments(
    usable_df: DataFrame, formula: Formula, by: Sequence[str]
) -> DataFrame:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate rows sorted by group, buffering each batch's last group as it may continue in the next batch."""
        pending_key, pending_sums = None, None
        for batch in filter(len, batches):
            group_starts = np.r_[
                0, np.flatnonzero(np.diff(batch["_group"].to_numpy())) + 1
            ]
            keys = batch.drop_columns("_values").take(group_starts)
            sums = segmented_gram_products(
                to_matrix(batch["_values"], formula.width + 1), group_starts
            )
            if pending_key and pending_key["_group"][0] == keys["_group"][0]:
                sums[:1] += pending_sums
            elif pending_key:
                yield with_columns(
                    pending_key.select(by), **_moment_columns(pending_sums)
                )
            yield with_columns(keys[:-1].select(by), **_moment_columns(sums[:-1]))
            pending_key, pending_sums = keys[-1:], sums[-1:]
        if pending_key:
            yield with_columns(pending_key.select(by), **_moment_columns(pending_sums))

    group_hash = xxhash64(*by, *map(isnull, by)).alias("_group")
    input_df = usable_df.select(*by, group_hash, _values(formula)).sortWithinPartitions(
        *by
    )
    partials_df = input_df.mapInArrow(
        aggregate_partition,
        f"{usable_df.select(*by).schema.toDDL()}, {_MOMENTS_SCHEMA}",
    )
    return _merge_partial_moments(partials_df, by, input_df.rdd.getNumPartitions())


def _merge_partial_moments(
    partials_df: DataFrame, by: Sequence[str], num_partitions: int, *extra_aggs: Column
) -> DataFrame:
    if num_partitions > _MERGE_FAN_IN:
        salted_df = partials_df.withColumn(
            "_branch", F.expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
        )
        partials_df = merge_moments(salted_df, [*by, "_branch"], *extra_aggs)
    return merge_moments(partials_df, by, *extra_aggs)


def _values(formula: Formula) -> Column:
    return F.expr(formula.vector_sql(after=[formula.label])).alias("_values")


def _with_unit_weights(batches: Iterable[pa.RecordBatch]) -> WeightedBatches:
    return (
        (batch, np.ones((1, len(batch) - batch["_values"].null_count)))
        for batch in batches
    )


def _moment_columns(sums: DoubleDouble) -> dict[str, pa.Array]:
    num_rows = pa.array(sums.high[:, 0].astype(np.int64))
    return {
        "num_rows": num_rows,
        "sums": to_lists(sums.high),
        "sums_low": to_lists(sums.low),
    }
