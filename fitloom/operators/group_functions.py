"""Apply a user-defined table function to the sorted rows of each group, with input and output of any size.

Spark sorts the rows, spilling to disk if needed, and streams them to the function in Arrow batches.
Output is streamed back as it is yielded, so neither a group nor its output has to fit in memory.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udtf,
    asc_nulls_last,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.registry import Definition, Registry
from fitloom.operators.sorted_groups import (
    prepend_group_keys,
    group_key_hash,
    iter_groups,
)
from fitloom.runtime import reuse_shuffle
from fitloom.sources.layout import sort_rows

_FUNCTIONS = Registry("group function")


class GroupFunction(ABC):
    """Base class for a table function that is instantiated once per group."""

    @abstractmethod
    def read(self, rows: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        """Process the group's next non-empty batch and yield zero or more output batches."""

    def finish(self) -> Iterable[pa.RecordBatch]:
        """Yield any remaining output after the group's last row."""
        return ()


class RunningFunction(GroupFunction):
    """A group function with a small state that can be merged across independently processed ranges of a group.

    Examples include running totals, counters and exponential moving averages. A large group can then be
    split across tasks, each initialised with the merged state of all preceding rows.
    """

    @abstractmethod
    def follow(self, preceding: Self) -> None:
        """Merge in the state of `preceding`, as if its rows had been read before this instance's rows."""

    def skip(self, rows: pa.RecordBatch) -> None:
        """Update the state as `read` does, discarding the output."""
        deque(self.read(rows), maxlen=0)


class _BoundaryState(NamedTuple):
    """The pickled initial state of a task's first group and the ID of the group continuing past the task, if any."""

    begun: bytes | None = None
    unfinished: int | None = None


def define_group_function(
    spark: SparkSession,
    name: str,
    factory: Callable[[], GroupFunction],
    input_ddl: str,
    output_ddl: str,
) -> None:
    """Register or replace a group function with input schema `input_ddl` and output schema `output_ddl`.

    Both are DDL strings such as "at timestamp, value double", matched by position. Call the function with
    `apply_group_function` or from SQL: `SELECT * FROM name(TABLE(t) PARTITION BY k ORDER BY at)`. In SQL,
    the table's columns are the arguments, and each group is processed by a single task.
    """
    definition = _FUNCTIONS.define(spark, name, factory, input_ddl, output_ddl)
    input_schema = to_arrow_schema(definition.arguments)
    output_schema = definition.arrow_record()

    class GroupUDTF:
        def __init__(self):
            self._call = None

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            self._call = self._call or factory()
            yield from (
                _cast_to_schema(records, output_schema)
                for records in self._call.read(_cast_to_schema(rows, input_schema))
            )

        def terminate(self) -> Iterator[pa.RecordBatch]:
            yield from (
                _cast_to_schema(records, output_schema)
                for records in (self._call.finish() if self._call else ())
            )

    spark.udtf.register(name, arrow_udtf(GroupUDTF, returnType=definition.record))


def apply_group_function(
    df: DataFrame,
    name: str,
    arguments: Sequence[str],
    by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply function `name` to each group and return its output rows with the `by` columns prepended.

    Null keys form their own group. Each group is sorted by `order_by`, ascending with nulls last, and ties are
    broken by `arguments`, so the result is independent of the input layout. Rows are shuffled once. A
    `RunningFunction` splits large groups across tasks; other functions stream each group through one task.
    """
    definition = _FUNCTIONS.find(df.sparkSession, name)
    sort_cols = [f"_order{i}" for i in range(len(order_by))]
    input_df = df.select(
        group_key_hash(by),
        *by,
        *[
            expr(expression).alias(alias)
            for expression, alias in zip(order_by, sort_cols)
        ],
        definition.bind(arguments).alias("_arguments"),
    )
    sort_cols, boundary_states = ["_group", *by, *sort_cols, "_arguments"], {}
    if isinstance(definition.code(), RunningFunction):
        sorted_df = reuse_shuffle(
            sort_rows(input_df, sort_cols).select("_group", *by, "_arguments")
        )
        sorted_df = sorted_df.withColumn("_task", spark_partition_id())
        boundary_states = _chain_boundary_states(
            sorted_df.select("_group", "_task", "_arguments.*"), definition
        )
    else:
        sorted_df = input_df.repartition("_group").sortWithinPartitions(
            *map(asc_nulls_last, sort_cols)
        )
        sorted_df = sorted_df.withColumn("_task", lit(0))

    process_partition = partial(_run_task, definition, len(by), boundary_states)
    schema = StructType([*df.select(*by).schema, *definition.record])
    return sorted_df.select("_group", "_task", *by, "_arguments.*").mapInArrow(
        process_partition, schema
    )


def _chain_boundary_states(
    sorted_df: DataFrame, definition: Definition
) -> dict[int, _BoundaryState]:
    """Propagate group state across partition boundaries. Only one state per task is collected to the driver."""

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = first_group = last_group = state = None
        for batch in definition.named(filter(len, batches)):
            group_ids = batch.column(0).to_numpy()
            if partition_id is None:
                partition_id = batch.column(1)[0].as_py()
                first_group = int(group_ids[0])
            if group_ids[-1] != last_group:
                last_group = int(group_ids[-1])
                state = definition.code()
            state.skip(
                batch.select(range(2, batch.num_columns))[
                    (group_ids == last_group).argmax() :
                ]
            )
        if state:
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "first": [first_group],
                    "last": [last_group],
                    "call": [cloudpickle.dumps(state)],
                }
            )

    summaries = sorted(
        sorted_df.mapInArrow(
            summarise_partition, "task bigint, first bigint, last bigint, call binary"
        ).collect()
    )
    boundary_states, prev_state = {}, None
    for summary, next_summary in zip(summaries, [*summaries[1:], None]):
        group_continues = (
            next_summary is not None and next_summary.first == summary.last
        )
        boundary_states[summary.task] = _BoundaryState(
            prev_state and cloudpickle.dumps(prev_state),
            summary.last if group_continues else None,
        )
        state = pickle.loads(summary.call)
        if prev_state and summary.first == summary.last:
            state.follow(prev_state)
        prev_state = state if group_continues else None
    return boundary_states


def _run_task(
    definition: Definition,
    num_keys: int,
    handovers: Mapping[int, _BoundaryState],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    factory = definition.code
    output_schema = definition.arrow_record()

    def process_groups() -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        boundary_state = None
        for group in iter_groups(definition.named(batches), 1 + num_keys):
            key, group_func = group.key.remove_column(0), factory()
            if boundary_state is None:
                boundary_state = handovers.get(
                    group.key.column(0)[0].as_py(), _BoundaryState()
                )
                group_func = (
                    pickle.loads(boundary_state.begun)
                    if boundary_state.begun
                    else group_func
                )
            for batch in group.batches:
                yield from (
                    (key, _cast_to_schema(records, output_schema))
                    for records in group_func.read(batch)
                )
            if group.identity != boundary_state.unfinished:
                yield from (
                    (key, _cast_to_schema(records, output_schema))
                    for records in group_func.finish()
                )

    return prepend_group_keys(process_groups())


def _cast_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    return (
        batch
        if batch.schema == schema
        else batch.rename_columns(schema.names).cast(schema)
    )
