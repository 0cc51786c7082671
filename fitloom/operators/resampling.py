"""Sample with replacement into multiple bags (bootstrap samples) of an exact size at once.

There are two strategies, depending on the sample size:

* Few draws from a large table: `draw_indices` generates row numbers and `take_rows` joins them to the data.
* Bags as large as the table: `Bags` lets each task compute the draw counts for its own rows, so no
  draws are shuffled regardless of the number of bags.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    rand,
    struct,
)

from fitloom.functions.draws import derive_seed, random_index
from fitloom.functions.sql_text import quoted
from fitloom.operators.numbering import NumberedRows, number_any
from fitloom.operators.packing import CHUNK_ROWS
from fitloom.runtime import spread, stage
from fitloom.solvers.columnar import to_lists, with_columns

# Each index row has three numeric columns, so a broadcast of this many rows is about 100 MB.
_MAX_BROADCAST_DRAWS = 2_000_000
_DRAWS_PER_TASK = 20_000_000
# These three limits bound the memory used to sample one block of rows.
_COUNTS_PER_BLOCK = 2_000_000
_MAX_BLOCK_ROWS = 8_192
_MAX_DRAWS_PER_ROW = 100
# Below this many draws, sampling on a single core is faster than a shuffle.
_MIN_DISTRIBUTED_DRAWS = 2_000_000


def draw_indices(
    spark: SparkSession, num_rows: int, num_bags: int, bag_size: int, seed: int = 0
) -> DataFrame:
    """Return one row per draw: 0-based `groupnum`, 1-based `draw_no` and a uniform random `rownum` up to `num_rows`."""
    num_draws = num_bags * bag_size if num_rows else 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // _DRAWS_PER_TASK
    )
    return spark.range(0, num_draws, 1, num_partitions).select(
        expr(f"int(id div {max(bag_size, 1)}) AS groupnum"),
        expr(f"id % {max(bag_size, 1)} + 1 AS draw_no"),
        random_index("id", max(num_rows, 1), seed, "indices").alias("rownum"),
    )


def take_rows(
    numbered: NumberedRows, indices_df: DataFrame, num_draws: int
) -> DataFrame:
    """Join the `num_draws` rows of `indices_df` to their source rows on `rownum`."""
    if num_draws <= min(numbered.size, _MAX_BROADCAST_DRAWS):
        indices_df = broadcast(indices_df)
    return indices_df.join(numbered.rows, "rownum")


def sample_rows(
    df: DataFrame, num_rows: int, num_bags: int, bag_size: int, seed: int = 0
) -> DataFrame:
    """Sample bags from any DataFrame of `num_rows` rows, returning `groupnum`, `draw_no` and its columns.

    Row numbers are assigned only to a random pool of rows. Each distinct index maps to a different
    pool row, so the sample is as uniform as if the whole table had been numbered.
    """
    indices_df = draw_indices(
        df.sparkSession, num_rows, num_bags, bag_size, seed
    ).withColumnRenamed("rownum", "_index")
    distinct_indices = number_any(indices_df.select("_index").distinct(), ["_index"])
    pool = _sample_shuffled_rows(df, num_rows, distinct_indices.size, seed)
    sampled_df = take_rows(
        pool, indices_df.join(distinct_indices.rows, "_index"), num_bags * bag_size
    )
    return sampled_df.select("groupnum", "draw_no", *df.columns)


def _sample_shuffled_rows(
    df: DataFrame, num_rows: int, min_rows: int, seed: int
) -> NumberedRows:
    """Return a prefix of a random permutation of `df`, with at least `min_rows` rows if available."""
    randomized_df = df.withColumn("_lot", rand(derive_seed(seed, "pool")))
    fraction = (min_rows + 6 * min_rows**0.5) / max(num_rows, 1)
    while True:
        pool = number_any(stage(randomized_df.filter(col("_lot") < fraction)), ["_lot"])
        if pool.size >= min_rows or fraction >= 1:
            return NumberedRows(pool.rows.drop("_lot"), pool.size)
        fraction *= 2


@dataclass(frozen=True)
class Bags:
    """`num_bags` independent samples, each of exactly `bag_size` draws from `num_rows` rows.

    Rows are grouped into blocks. Each bag's draws are split recursively over a binary tree of blocks
    using binomial variates seeded by tree node (Sanders et al., "Efficient parallel random sampling",
    2018), so tasks agree on every block's draw count without coordination. Each block is sampled
    as a whole, so rows should be in `rownum` order, as they are after row numbering.
    """

    num_rows: int
    num_bags: int
    bag_size: int
    seed: int = 0

    def __post_init__(self):
        if self.num_bags < 1:
            raise ValueError("there must be at least one bag")
        if not 0 <= self.bag_size <= _MAX_DRAWS_PER_ROW * self.num_rows:
            raise ValueError(
                f"a bag may be up to {_MAX_DRAWS_PER_ROW} times the table; for more, use sample_rows"
            )

    @classmethod
    def full_size(cls, numbered: NumberedRows, num_bags: int, seed: int = 0) -> Bags:
        """Create bags that each have as many draws as the table has rows."""
        return cls(numbered.size, num_bags, numbered.size, seed)

    @property
    def block_rows(self) -> int:
        """Rows per block, reduced when there are many bags so that a block's counts fit in memory."""
        return max(1, min(_MAX_BLOCK_ROWS, _COUNTS_PER_BLOCK // self.num_bags))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition across all cores for large samples, keeping each block of numbered rows in one partition."""
        if self.num_bags * self.bag_size < _MIN_DISTRIBUTED_DRAWS:
            return df
        return spread(df, expr(f"(rownum - 1) div {self.block_rows}"))

    def counted(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Split batches of numbered rows into runs of consecutive rows within a block.

        Yields each run, its draw counts (bags by rows) and each bag's total draws from all preceding rows.
        """
        block, counts, draw_offsets = None, None, None
        for batch in filter(len, batches):
            row_indices = batch["rownum"].to_numpy() - 1
            boundaries = (
                np.flatnonzero(
                    (np.diff(row_indices) != 1)
                    | (row_indices[1:] % self.block_rows == 0)
                )
                + 1
            )
            for start, stop in zip([0, *boundaries], [*boundaries, len(row_indices)]):
                run_block, row_offset = divmod(int(row_indices[start]), self.block_rows)
                if run_block != block:
                    block, (counts, draw_offsets) = run_block, self._draw_block(
                        run_block
                    )
                yield (
                    batch.slice(start, stop - start),
                    counts[:, row_offset : row_offset + stop - start],
                    draw_offsets + counts[:, :row_offset].sum(axis=1),
                )

    def drawn(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        """Yield the bag index, draw offset and sampled rows for each run and each bag that samples from it."""
        for run, counts, draw_offsets in self.counted(batches):
            for bag in np.flatnonzero(counts.any(axis=1)):
                yield bag, draw_offsets[bag], run.take(
                    np.repeat(np.arange(len(run)), counts[bag])
                )

    def _draw_block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        def count_rows(start_block: int, stop_block: int) -> int:
            return (
                min(stop_block * self.block_rows, self.num_rows)
                - start_block * self.block_rows
            )

        seed = derive_seed(self.seed, "bags")
        low = 0
        high = -(-self.num_rows // self.block_rows)
        draw_offsets = np.zeros(self.num_bags, np.int64)
        node_draws = np.full(self.num_bags, self.bag_size)
        while high - low > 1:
            middle = (low + high) // 2
            left_fraction = count_rows(low, middle) / count_rows(low, high)
            left_draws = np.random.default_rng([seed, low, high]).binomial(
                node_draws, left_fraction
            )
            if block < middle:
                high, node_draws = middle, left_draws
            else:
                low = middle
                draw_offsets = draw_offsets + left_draws
                node_draws = node_draws - left_draws
        block_size = count_rows(low, high)
        rng = np.random.default_rng([seed, low, high])
        counts = np.empty((self.num_bags, block_size), np.int32)
        for bag, num_draws in enumerate(node_draws):
            counts[bag] = np.bincount(
                rng.integers(block_size, size=num_draws), minlength=block_size
            )
        return counts, draw_offsets


def draw_bags(df: DataFrame, bags: Bags) -> DataFrame:
    """Return one row per draw from a numbered DataFrame, adding `groupnum` and a 1-based `draw_no`.

    Draws depend only on `rownum`, so identically numbered tables produce matching bags.
    """

    def expand_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bag, draw_offset, sampled in bags.drawn(batches):
            groupnum = np.full(len(sampled), bag, np.int32)
            draw_no = draw_offset + 1 + np.arange(len(sampled))
            yield with_columns(
                sampled, groupnum=pa.array(groupnum), draw_no=pa.array(draw_no)
            )

    return bags.spread(df).mapInArrow(
        expand_draws, f"{df.schema.toDDL()}, groupnum int, draw_no bigint"
    )


def draw_packed_bags(
    df: DataFrame, bags: Bags, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the equivalent of `draw_bags` followed by `pack` by bag, without an intermediate row per draw.

    Tasks split their draws into arrays at chunk boundaries, and only those arrays are shuffled. A chunk
    holds draws of adjacent rows, so only a complete bag is a uniform sample.
    """

    def pack_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bag, draw_offset, sampled in bags.drawn(batches):
            chunk_ids = np.arange(
                draw_offset // chunk_rows,
                (draw_offset + len(sampled) - 1) // chunk_rows + 1,
            )
            offsets = pa.array(
                np.r_[0, chunk_ids[1:] * chunk_rows - draw_offset, len(sampled)],
                pa.int32(),
            )
            arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in sampled.columns
            ]
            names = ["groupnum", "chunk_no", *sampled.schema.names]
            yield pa.record_batch(
                [np.full(len(chunk_ids), bag, np.int32), chunk_ids, *arrays], names
            )

    columns = [quoted(name) for name in df.columns]
    array_fields = ", ".join(
        f"{column} array<{dtype}>" for column, (_, dtype) in zip(columns, df.dtypes)
    )
    return (
        bags.spread(df)
        .mapInArrow(pack_draws, f"groupnum int, chunk_no bigint, {array_fields}")
        .repartition("groupnum", "chunk_no")
        .groupBy("groupnum", "chunk_no")
        .agg(collect_list(struct(*columns)).alias("_pieces"))
        .selectExpr(
            "groupnum",
            "chunk_no",
            *[f"flatten(_pieces.{column}) AS {column}" for column in columns],
        )
        .selectExpr("groupnum", "chunk_no", "array_size(rownum) AS num_rows", *columns)
    )


def with_draw_counts(df: DataFrame, bags: Bags) -> DataFrame:
    """Add `draw_counts` to a numbered DataFrame, holding the number of times each bag sampled the row."""

    def count_draws(rownums: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, counts, _ in bags.counted(
            pa.record_batch({"rownum": batch}) for batch in rownums
        ):
            yield to_lists(counts.T)

    return bags.spread(df).withColumn(
        "draw_counts", arrow_udf(count_draws, "array<int>")("rownum")
    )
