"""Stream the groups of a sorted partition batch by batch, without loading a whole group into memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

_TARGET_BATCH_BYTES = 4 * 2**20
_MAX_RESULTS_PER_BATCH = 2_000


class Group(NamedTuple):
    """A group's key hash (`identity`), its key columns as one row, and a single-use iterator of its non-key batches."""

    identity: int
    key: pa.RecordBatch
    batches: Iterator[pa.RecordBatch]


def group_key_hash(by: Sequence[str]) -> Column:
    """Return a 64-bit hash of the grouping key, used to detect group boundaries. Null and NaN are valid key values."""
    return xxhash64(lit(0), *by, *map(isnull, by)).alias("_group")


def iter_groups(batches: Iterable[pa.RecordBatch], num_keys: int) -> Iterator[Group]:
    """Yield groups from batches whose columns are `group_key_hash`, then `num_keys` key columns, then the value columns."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_hashes = batch.column(0).to_numpy()
            keys = batch.select(range(1, 1 + num_keys))
            values = batch.select(range(1 + num_keys, batch.num_columns))
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(key_hashes)) + 1).tolist(), len(batch)]
            ):
                yield int(key_hashes[start]), keys.slice(start, 1), values.slice(
                    start, stop - start
                )

    for key_hash, group_runs in groupby(iter_runs(), itemgetter(0)):
        _, key, first_batch = next(group_runs)
        yield Group(key_hash, key, chain([first_batch], map(itemgetter(2), group_runs)))


def prepend_group_keys(
    results: Iterable[tuple[pa.RecordBatch, pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    """Prepend each group's key columns to its records, and coalesce small groups into batches of bounded size."""
    pending, num_bytes = [], 0
    for key, records in results:
        pending.append((key, records))
        num_bytes += records.nbytes
        if num_bytes >= _TARGET_BATCH_BYTES or len(pending) >= _MAX_RESULTS_PER_BATCH:
            yield _concat_group_results(pending)
            pending, num_bytes = [], 0
    if pending:
        yield _concat_group_results(pending)


def _concat_group_results(
    results: list[tuple[pa.RecordBatch, pa.RecordBatch]],
) -> pa.RecordBatch:
    keys, records = (pa.concat_batches(batches) for batches in zip(*results))
    key_indices = np.repeat(
        np.arange(len(results)), [len(group_records) for _, group_records in results]
    )
    key_columns = [column.take(key_indices) for column in keys.columns]
    return pa.record_batch(
        [*key_columns, *records.columns], [*keys.schema.names, *records.schema.names]
    )
