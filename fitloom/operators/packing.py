"""Pack columns into aligned arrays of bounded length, and explode arrays back into rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from fitloom.functions.sql_text import quoted

CHUNK_ROWS = 1_000
# Spark reads thousands of rows of a row group at once, which for long arrays takes hundreds of megabytes.
PACKED_FILE_OPTIONS = {"parquet.block.row.count.limit": 250}


def pack(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    position: str = "rownum",
    chunk_rows: int = CHUNK_ROWS,
    ordered: bool = False,
) -> DataFrame:
    """Return one row per group and chunk, with `by`, `chunk_no`, `num_rows` and an array per column.

    `position` is the column holding the 1-based row number within each group. Rows are shuffled by
    chunk, so a group of any size is distributed across the cluster. Order within a chunk is undefined
    unless `ordered` is set, which roughly triples the cost.
    """
    # Collect structs to preserve nulls, which collect_list on individual columns would drop.
    if ordered:
        records = sort_array(
            collect_list(struct(col(position).alias("_position"), *columns))
        )
    else:
        records = collect_list(struct(*columns))
    return (
        df.groupBy(*by, expr(f"({quoted(position)} - 1) div {chunk_rows} AS chunk_no"))
        .agg(expr("int(count(*)) AS num_rows"), records.alias("_records"))
        .select(
            *by,
            "chunk_no",
            "num_rows",
            *[f"_records.{quoted(column)}" for column in columns],
        )
    )


def pack_in_stored_order(
    numbered_df: DataFrame, columns: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Pack rows stored in `rownum` order, returning the same result as `pack` without grouping keys.

    Each task packs its complete chunks locally. A second scan collects the partial chunks at split
    boundaries, and only those are shuffled.
    """
    names = [quoted(column) for column in columns]
    df = numbered_df.selectExpr(f"(rownum - 1) div {chunk_rows} AS chunk_no", *names)
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, (_, dtype) in zip(names, df.dtypes[1:])
    )
    schema = f"chunk_no bigint, num_rows int, {array_fields}"
    complete_df, partial_df = (
        df.mapInArrow(partial(_split_into_chunks, chunk_rows, emit_complete), schema)
        for emit_complete in (True, False)
    )
    merged_df = partial_df.groupBy("chunk_no").agg(
        expr("int(sum(num_rows)) AS num_rows"),
        collect_list(struct(*names)).alias("parts"),
    )
    return complete_df.union(
        merged_df.selectExpr(
            "chunk_no", "num_rows", *[f"flatten(parts.{name})" for name in names]
        )
    )


def unnest(
    df: DataFrame,
    array_columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    position: str | None = None,
    pad_null_arrays: bool = False,
) -> DataFrame:
    """Zip and explode `array_columns`, repeating the `keep` columns and padding short arrays with nulls.

    `position` names an optional output column for the 1-based element index. Rows with a null array
    are dropped unless `pad_null_arrays` is set, which treats null arrays as empty.
    """
    array_exprs = [
        f"coalesce({quoted(column)}, array())" if pad_null_arrays else quoted(column)
        for column in array_columns
    ]
    exploded_df = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(arrays_zip({', '.join(array_exprs)})) AS (_place, _values)",
    )
    fields = exploded_df.schema["_values"].dataType.names
    return exploded_df.selectExpr(
        *map(quoted, keep),
        *([f"_place + 1 AS {quoted(position)}"] if position else []),
        *[
            f"_values.{quoted(field)} AS {quoted(column)}"
            for field, column in zip(fields, array_columns)
        ],
    )


def _split_into_chunks(
    chunk_rows: int, whole: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's complete chunks if `whole` is set, otherwise its partial chunks."""
    pending = defaultdict(list)
    for batch in filter(len, batches):
        chunk_ids = batch["chunk_no"].to_numpy()
        completed = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            pending[chunk_ids[start]].append(batch[start:stop])
            if sum(map(len, pending[chunk_ids[start]])) == chunk_rows:
                completed += pending.pop(chunk_ids[start])
        if whole and completed:
            yield _pack_chunk_arrays(completed)
    if pending and not whole:
        yield _pack_chunk_arrays(
            [batch_slice for slices in pending.values() for batch_slice in slices]
        )


def _pack_chunk_arrays(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(slices)
    chunk_ids = batch["chunk_no"].to_numpy()
    offsets = np.r_[0, np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)].astype(
        np.int32
    )
    arrays = [pa.ListArray.from_arrays(offsets, column) for column in batch.columns[1:]]
    names = ["chunk_no", "num_rows", *batch.schema.names[1:]]
    return pa.record_batch([chunk_ids[offsets[:-1]], np.diff(offsets), *arrays], names)
