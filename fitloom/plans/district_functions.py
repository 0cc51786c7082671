"""Jobs that apply a user-defined aggregate or table function to all rows of each district.

Each job takes the function as an argument. The defaults at the top of this module also serve as
examples of implementations that scale to groups of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.group_functions import (
    GroupFunction,
    RunningFunction,
    apply_group_function,
    define_group_function,
)
from fitloom.operators.numbering import SPLIT_COLUMN, number_within_groups
from fitloom.operators.packing import CHUNK_ROWS, PACKED_FILE_OPTIONS, pack
from fitloom.operators.user_aggregates import (
    Aggregate,
    apply_aggregate,
    define_aggregate,
)
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

DISTRICT_KEYS = ("district_id",)

# (row count, distinct positive values in ascending order, count of each value)
Histogram = tuple[int, np.ndarray, np.ndarray]


class InequalityAggregate(Aggregate[Histogram]):
    """Compute the exact Gini coefficient and the mode of the positive values in an integer column."""

    PART_BITS = 18

    def summarise(self, values: pa.Array) -> Histogram:
        """Return the row count and the frequency of each positive value."""
        non_null = values.drop_null().to_numpy()
        return len(values), *np.unique(non_null[non_null > 0], return_counts=True)

    def split(self, state: Histogram) -> Iterator[tuple[int, Histogram]]:
        """Split the histogram by value range to cap each part at a few megabytes. The first holds the row count."""
        num_rows, values, counts = state
        part_ids = values >> self.PART_BITS
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(part_ids)) + 1, len(values)]
        ):
            yield part_ids[start] if stop else 0, (
                0 if start else num_rows,
                values[start:stop],
                counts[start:stop],
            )

    def merge(self, states: list[Histogram]) -> Histogram:
        """Merge partial histograms by summing the counts for each value."""
        row_counts, values, counts = zip(*states)
        distinct_values, inverse_indices = np.unique(
            np.concatenate(values), return_inverse=True
        )
        merged_counts = np.zeros(len(distinct_values), np.int64)
        np.add.at(merged_counts, inverse_indices, np.concatenate(counts))
        return sum(row_counts), distinct_values, merged_counts

    def finish(self, parts: Iterator[Histogram]) -> tuple:
        """Return the counts, Gini coefficient and mode, summing pairwise differences in arbitrary precision."""
        num_rows = count = total = diff_sum = mode_count = 0
        mode = None
        for row_count, values, counts in parts:
            num_rows += row_count
            for value, freq in zip(values.tolist(), counts.tolist()):
                diff_sum = diff_sum + freq * (value * count - total)
                count = count + freq
                total = total + freq * value
                if freq > mode_count:
                    mode, mode_count = value, freq
        return num_rows, count, diff_sum / (count * total) if count else None, mode


class ExponentialMovingAverage(RunningFunction):
    """Prepend a step number to each row and append the exponential moving average (EMA) of its last column."""

    KEPT, FRESH = 0.9, 0.1

    def __init__(self):
        self.num_steps = 0
        self.first = 0.0
        self.level = 0.0

    def read(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compute the EMA with a prefix scan, where each doubling of `stride` covers twice as many preceding rows."""
        values = batch.columns[-1].to_numpy()
        ema, stride = self.FRESH * values, 1
        if self.num_steps:
            ema[0] += self.KEPT * self.level
        else:
            ema[0] = self.first = float(values[0])
        while stride < len(ema):
            ema[stride:] += self.KEPT**stride * ema[:-stride]
            stride *= 2
        steps = self.num_steps + 1 + np.arange(len(batch))
        self.num_steps, self.level = self.num_steps + len(batch), float(ema[-1])
        yield pa.record_batch(
            [steps, *batch.columns, ema], ["step_no", *batch.schema.names, "smoothed"]
        )

    def follow(self, previous: ExponentialMovingAverage) -> None:
        """Merge in the preceding state, replacing the decayed contribution of this EMA's initial value."""
        self.level += self.KEPT**self.num_steps * (previous.level - self.first)
        self.num_steps, self.first = previous.num_steps + self.num_steps, previous.first


def custom_aggregate_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    aggregate: Aggregate | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Pack each district's earnings into chunks and aggregate them to measure earnings inequality."""
    output_schema = "num_rows bigint, num_earners bigint, gini double, mode_earns int"
    define_aggregate(
        spark,
        "inequality",
        aggregate or InequalityAggregate(),
        "earns array<int>",
        output_schema,
    )
    numbered = number_within_groups(
        load(spark, data_dir, "census").select(*DISTRICT_KEYS, "earns"),
        DISTRICT_KEYS,
        chunk_rows=chunk_rows,
    )
    chunks = pack(
        numbered, ["earns"], by=[*DISTRICT_KEYS, SPLIT_COLUMN], chunk_rows=chunk_rows
    ).drop(SPLIT_COLUMN)
    packed = Warehouse(spark, output_dir).replace(
        "district_earnings_packed", chunks, options=PACKED_FILE_OPTIONS
    )
    return apply_aggregate(packed, "inequality", ["earns"], DISTRICT_KEYS)


def ordered_table_function_job(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[], GroupFunction] = ExponentialMovingAverage,
) -> DataFrame:
    """Smooth each district's earnings with a table function that processes survey responses in time order."""
    schema = "person_id bigint, surveyed_at timestamp_ntz, earns int"
    define_group_function(
        spark,
        "smoothed_level",
        function,
        schema,
        f"step_no bigint, {schema}, smoothed double",
    )
    responses = load(spark, data_dir, "census").dropna(subset=["surveyed_at", "earns"])
    input_cols = ["person_id", "surveyed_at", "earns"]
    order_by = ["surveyed_at", "person_id", "earns"]
    return apply_group_function(
        responses, "smoothed_level", input_cols, DISTRICT_KEYS, order_by
    )
