"""Label rows as 'train' or 'test' in a `train_test` column, without shuffling the data."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rand, shiftright, when

from fitloom.functions.draws import bits_to_uniform, random_bits, random_uniform
from fitloom.operators.numbering import NumberedRows
from fitloom.sources.tables import series

TRAIN_FRACTION = 0.8
IS_TRAINING = "train_test = 'train'"

_HISTOGRAM_BITS = 10
_MAX_SORTED = 100_000


def split_by_key(
    rows: DataFrame, key: str, seed: int = 0, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `random` and `train_test`, assigning all rows with the same key to the same split.

    The split depends only on the seed and key, so it is stable across runs, partitionings and streams.
    """
    return split_by_random_column(
        rows.withColumn("random", random_uniform(key, seed, "split")), train_fraction
    )


def split_by_random_column(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `train_test` based on an existing, uniformly distributed `random` column."""
    return _with_split_label(rows, col("random") < train_fraction)


def split_at_random(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a non-deterministic `train_test` label per row. Materialise the result to keep both splits consistent."""
    return _with_split_label(rows, rand() < train_fraction)


def split_exactly(
    numbered: NumberedRows, seed: int = 0, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `random` and `train_test`, labelling exactly the floor(train_fraction * size) lowest values 'train'.

    The random value is derived from `rownum`, so the threshold is found without scanning or sorting the data.
    """
    num_train = math.floor(Fraction(str(train_fraction)) * numbered.size)
    bits = random_bits("rownum", seed, "exact split")
    is_train = lit(False)
    if num_train:
        rownums_df = series(numbered.rows.sparkSession, 1, numbered.size, "rownum")
        is_train = bits <= _nth_smallest(
            rownums_df.select(bits.alias("bits")), numbered.size, num_train
        )
    return _with_split_label(
        numbered.rows.withColumn("random", bits_to_uniform(bits)), is_train
    ).drop("rownum")


def _nth_smallest(values: DataFrame, size: int, rank: int) -> int:
    """Return the value at 1-based `rank` among distinct `bits`, using radix select until few enough remain to sort."""
    shift = 64
    while size > _MAX_SORTED:
        shift = max(0, shift - _HISTOGRAM_BITS)
        prefix = shiftright("bits", shift)
        for bucket, size in sorted(values.groupBy(prefix).count().collect()):
            if rank <= size:
                values = values.filter(prefix == bucket)
                break
            rank -= size
    return values.selectExpr(f"sort_array(collect_list(bits))[{rank - 1}]").collect()[
        0
    ][0]


def _with_split_label(rows: DataFrame, is_train: Column) -> DataFrame:
    return rows.withColumn("train_test", when(is_train, "train").otherwise("test"))
