"""User-defined aggregates over packed columns, computed by tree aggregation.

The caller defines a chunk's partial state and how states merge. Each task aggregates its local chunks
per group, intermediate levels each merge the states of a bounded number of tasks, and the final level
converts each group's state to the declared record. Only states are shuffled, never the input columns.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.registry import Registry
from fitloom.operators.sorted_groups import (
    prepend_group_keys,
    group_key_hash,
    iter_groups,
)

MERGE_FAN_IN = 64

_AGGREGATES = Registry("aggregate")
_STATE_SCHEMA = pa.schema({"_part": pa.int64(), "_state": pa.binary()})


class Aggregate[State](ABC):
    """An aggregate whose state consists of plain Python, NumPy and PyArrow values.

    The result must be independent of how rows are chunked and of the order in which states are merged.
    """

    @abstractmethod
    def summarise(self, *columns: pa.Array) -> State:
        """Return the partial state for a subset of a group's rows, given one array per argument, nulls included."""

    @abstractmethod
    def merge(self, states: list[State]) -> State:
        """Merge partial states into a single state."""

    @abstractmethod
    def finish(self, parts: Iterator[State]) -> tuple:
        """Return the output record's fields from a group's merged state parts, given by ascending part number."""

    def split(self, state: State) -> Iterable[tuple[int, State]]:
        """Split a state into numbered parts, each of which is merged only with parts of the same number.

        This avoids holding the entire state at once when it grows with the group, as a histogram does.
        """
        return [(0, state)]


def define_aggregate(
    spark: SparkSession, name: str, aggregate: Aggregate, arguments: str, record: str
) -> None:
    """Define or replace an aggregate over array `arguments`, such as "x array<double>", that gives one `record`.

    `apply_aggregate` runs it on groups of any size. SQL can call it too, as in `SELECT k, name(x).field
    FROM packed GROUP BY k`, but Spark then gathers each group's chunks in one task.
    """
    definition = _AGGREGATES.define(spark, name, aggregate, arguments, record)
    input_schema = to_arrow_schema(definition.arguments)
    result_type = pa.struct(definition.arrow_record())

    def aggregate_group(*chunks: pa.Array) -> pa.Scalar:
        parts = _compute_partial_states(
            aggregate,
            [pa.record_batch(list(chunks), input_schema.names).cast(input_schema)],
        )
        return pa.scalar(
            aggregate.finish(state for _, state in sorted(parts.items())), result_type
        )

    spark.udf.register(name, arrow_udf(aggregate_group, definition.record))


def apply_aggregate(
    packed_df: DataFrame,
    name: str,
    arguments: Sequence[str],
    by: Sequence[str] = (),
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Apply aggregate `name` to `arguments` of a packed table, returning `by` and the output fields per group.

    Null keys form their own group. The arrays in a row must have equal length, and a null array is treated
    as empty. Without `by`, one row is returned even for empty input. No task merges more than `fan_in`
    states per part.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    definition = _AGGREGATES.find(packed_df.sparkSession, name)
    aggregate = definition.code
    key_schema = packed_df.select(*by).schema
    chunks_df = packed_df.select(
        group_key_hash(by), *by, definition.bind(arguments).alias("_arrays")
    )
    if not by:
        chunks_df = chunks_df.union(
            packed_df.sparkSession.range(1, numPartitions=1).select(
                group_key_hash(by), lit(None)
            )
        )
    state_schema = StructType(
        [*key_schema, *StructType.fromDDL("_part bigint, _state binary")]
    )

    sorted_df = chunks_df.sortWithinPartitions("_group", *by).select(
        "_group", *by, "_arrays.*"
    )
    states_df = sorted_df.mapInArrow(
        partial(_aggregate_partition, aggregate, len(by)), state_schema
    )
    states_df = states_df.withColumn("_branch", spark_partition_id())
    num_branches = chunks_df.rdd.getNumPartitions()
    while num_branches > fan_in:
        num_branches = -(-num_branches // fan_in)
        branch_keys = [*by, "_branch"]
        bucketed_df = states_df.withColumn("_branch", col("_branch") % num_branches)
        schema = bucketed_df.select(*branch_keys, "_part", "_state").schema
        shuffled_df = _shuffle_and_sort_states(bucketed_df, branch_keys, "_part")
        states_df = shuffled_df.mapInArrow(
            partial(_merge_partition, aggregate, len(branch_keys)), schema
        )

    finalise = partial(
        _finalise_partition, aggregate, definition.arrow_record(), len(by)
    )
    return _shuffle_and_sort_states(states_df, by).mapInArrow(
        finalise, StructType([*key_schema, *definition.record])
    )


def _shuffle_and_sort_states(
    states_df: DataFrame, keys: Sequence[str], *extra_partition_cols: str
) -> DataFrame:
    hashed_df = states_df.select(group_key_hash(keys), *keys, "_part", "_state")
    return hashed_df.repartition("_group", *extra_partition_cols).sortWithinPartitions(
        "_group", *keys, "_part"
    )


def _aggregate_partition(
    aggregate: Aggregate, num_keys: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = iter_groups(batches, num_keys)
    return prepend_group_keys(
        (
            group.key,
            _serialise_states(
                _compute_partial_states(aggregate, group.batches).items()
            ),
        )
        for group in groups
    )


def _merge_partition(
    aggregate: Aggregate, num_keys: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_merged_states() -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        for group in iter_groups(batches, num_keys):
            parts = _merge_states_by_part(aggregate, group.batches)
            yield group.key, _serialise_states(filter(None, [next(parts, None)]))
            yield from ((group.key, _serialise_states([part])) for part in parts)

    return prepend_group_keys(iter_merged_states())


def _finalise_partition(
    aggregate: Aggregate,
    record: pa.Schema,
    num_keys: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def finalise_group(state_batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        fields = aggregate.finish(
            map(itemgetter(1), _merge_states_by_part(aggregate, state_batches))
        )
        return pa.RecordBatch.from_struct_array(pa.array([fields], pa.struct(record)))

    return prepend_group_keys(
        (group.key, finalise_group(group.batches))
        for group in iter_groups(batches, num_keys)
    )


def _compute_partial_states[State](
    aggregate: Aggregate[State], batches: Iterable[pa.RecordBatch]
) -> dict[int, State]:
    """Aggregate batches of chunks into one state per part, merging similar-sized states pairwise to limit re-merging."""
    stacks = defaultdict(list)
    for batch in batches:
        lengths = (
            [column.value_lengths().fill_null(0) for column in batch.columns]
            if batch.num_columns > 1
            else []
        )
        if any(other != lengths[0] for other in lengths[1:]):
            raise ValueError("the arrays of a chunk differ in length")
        for part, state in aggregate.split(
            aggregate.summarise(*(column.flatten() for column in batch.columns))
        ):
            stack, height = stacks[int(part)], 0
            while stack and stack[-1][0] == height:
                state, height = aggregate.merge([stack.pop()[1], state]), height + 1
            stack.append((height, state))
    return {
        part: _merge_states(aggregate, [state for _, state in stack])
        for part, stack in stacks.items()
    }


def _merge_states_by_part[State](
    aggregate: Aggregate[State], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, State]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["_part"].to_pylist(), batch["_state"].to_pylist())
    )
    for part, part_rows in groupby(rows, itemgetter(0)):
        if part is not None:
            yield part, _merge_states(
                aggregate, [pickle.loads(state) for _, state in part_rows]
            )


def _merge_states[State](aggregate: Aggregate[State], states: list[State]) -> State:
    return states[0] if len(states) == 1 else aggregate.merge(states)


def _serialise_states(parts: Iterable[tuple[int, object]]) -> pa.RecordBatch:
    """Pickle each part's state. A group with no parts emits a null placeholder row so it still appears in the output."""
    rows = [(part, pickle.dumps(state)) for part, state in parts] or [(None, None)]
    return pa.record_batch(list(map(list, zip(*rows))), _STATE_SCHEMA)
