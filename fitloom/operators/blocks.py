"""Vectors cached as dense matrices, for iterative algorithms that scan the same rows many times.

Rows are converted once. Each later pass transfers whole matrices to NumPy and returns one short
vector per task. The cache keeps its lineage, so blocks on a lost executor are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import StructType

from fitloom.solvers.columnar import to_matrix

# Maps a matrix of vectors to another of the same shape.
Prepare = Callable[[np.ndarray], np.ndarray]

# Above this many values across all tasks, partial results are aggregated with a shuffle instead of on the driver.
_MAX_COLLECTED_NUMBERS = 1_000_000


class WeightedSample(NamedTuple):
    """A randomly sampled vector (None if all weights are 0), its weight, and the sum of all weights."""

    vector: np.ndarray | None
    weight: float
    total_weight: float


class VectorBlocks:
    """Caches a vector column (arrays of `width` doubles) as dense matrix blocks. Use as a context manager."""

    def __init__(
        self, rows: DataFrame, vector: Column, width: int, prepare: Prepare = np.asarray
    ):
        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = prepare(to_matrix(batch.column(0), width)).tobytes(order="F")
                yield pa.record_batch({"block": pa.array([block], pa.binary())})

        self.spark = rows.sparkSession
        self.width = width
        self._blocks = rows.select(
            vector.cast("array<double>").alias("vector")
        ).mapInArrow(to_blocks, "block binary")
        self._num_tasks = 0

    def __enter__(self) -> VectorBlocks:
        self._num_tasks = self._blocks.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Sum `block_fn(matrix)`, an array of the given shape, over all blocks."""
        size = int(np.prod(shape))
        partial_sums = self._results(
            lambda blocks: sum(map(block_fn, blocks), np.zeros(shape)).ravel()
        )
        if self._collectable(size):
            return _collect(partial_sums, *shape).sum(axis=0)
        element_sums = (
            partial_sums.select(posexplode("result"))
            .filter("NOT col <=> 0")
            .groupBy("pos")
            .sum("col")
        )
        indices, sums = (column.to_numpy() for column in element_sums.toArrow().columns)
        return np.bincount(indices, sums, size).reshape(shape)

    def pick(
        self, weight_fn: Callable[[np.ndarray], np.ndarray], seed: int
    ) -> WeightedSample:
        """Sample one vector with probability proportional to `weight_fn(matrix)`.

        Uses weighted reservoir sampling (Efraimidis and Spirakis, 2006): each block draws an exponential
        key with its total weight as the rate, and a row is sampled from the block with the smallest key.
        """
        width = self.width

        def sample_partition(blocks: Iterable[np.ndarray]) -> np.ndarray:
            rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
            candidate = np.r_[np.inf, 0.0, np.zeros(width)]
            total = 0.0
            for block in blocks:
                weights = weight_fn(block)
                block_weight = weights.sum()
                total += block_weight
                if (
                    block_weight > 0
                    and (key := rng.exponential() / block_weight) < candidate[0]
                ):
                    row_index = rng.choice(len(block), p=weights / block_weight)
                    candidate = np.r_[key, weights[row_index], block[row_index]]
            return np.r_[candidate, total]

        results = self._results(sample_partition)
        if self._collectable(width):
            candidates = _collect(results, width + 3).tolist()
            sample, total = min(candidates, default=None), sum(
                candidate[-1] for candidate in candidates
            )
        else:
            [(sample, total)] = results.selectExpr(
                "min(result)", "sum(element_at(result, -1))"
            ).collect()
        return (
            WeightedSample(np.array(sample[2:-1]), sample[1], total)
            if total
            else WeightedSample(None, 0.0, 0.0)
        )

    def to_rows(
        self, block_fn: Callable[[np.ndarray], list[np.ndarray]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the columns that `block_fn(matrix)` returns for each block."""
        names = StructType.fromDDL(schema).names
        return self.per_task(
            lambda blocks: (
                pa.record_batch(block_fn(block), names) for block in blocks
            ),
            schema,
        )

    def per_task(
        self,
        task_fn: Callable[[Iterable[np.ndarray]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `task_fn` to the matrices of each partition and return its batches as a DataFrame."""
        width = self.width
        return self._blocks.mapInArrow(
            lambda batches: task_fn(_iter_matrices(batches, width)), schema
        )

    def _collectable(self, values_per_task: int) -> bool:
        return values_per_task * self._num_tasks <= _MAX_COLLECTED_NUMBERS

    def _results(
        self, reduce_fn: Callable[[Iterable[np.ndarray]], np.ndarray]
    ) -> DataFrame:
        def reduce_partition(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"result": pa.array([reduce_fn(blocks)], pa.list_(pa.float64()))}
            )

        return self.per_task(reduce_partition, "result array<double>")


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(block.as_buffer()).reshape(width, -1).T
        for batch in batches
        for block in batch.column(0)
    )


def _collect(results: DataFrame, *shape: int) -> np.ndarray:
    return np.array([row.result for row in results.collect()], float).reshape(
        -1, *shape
    )
