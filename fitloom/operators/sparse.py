"""High-dimensional sparse feature encoding, with cached blocks for iterative training.

A feature name can be any value, such as a word or a struct of attribute and id. Names never leave
the JVM: tasks identify each feature by a 64-bit hash, and the hashes are checked for collisions so
that distinct features are never merged. Input rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    forall,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from fitloom.operators.gradient_fit import Loss, SummaryStats
from fitloom.operators.sorted_groups import iter_groups
from fitloom.solvers.sparse_rows import SparseRows

# Each task holds a few dense vectors with one double per `Vocabulary` feature. This limit caps each at 128 MB.
MAX_FEATURES = 2**24

_HASH_SEEDS = range(4)
_INVALID_NAMES_MESSAGE = (
    "feature names must be distinct, and atomic values or records of them"
)
_SLICE_LENGTH = 2**16
# Above this many values across all tasks, vector slices are summed in a shuffle so that only one vector is collected.
_MAX_COLLECTED_NUMBERS = 2**19
_BLOCK_DTYPES = {
    "labels": np.float64,
    "offsets": np.int64,
    "columns": np.int32,
    "values": np.float64,
}


class TooManyFeaturesError(ValueError):
    """Raised when a dense vector with one value per feature would not fit in task memory."""


@dataclass(frozen=True)
class SparseFormula:
    """SQL expressions for a label and its features. `features` yields a map or an array of (name, value) structs.

    For example `SparseFormula("spam", "transform(words, word -> struct(word, 1))")`. A name is an atomic
    value or a struct of atomic values, and null is a valid name. Features missing from a row are 0, and
    duplicates within a row are summed. A row is invalid if its label, its feature list or any feature
    value is null or non-finite.
    """

    label: str
    features: str

    def entries(self, rows: DataFrame) -> Column:
        """Return the features as an array of (`feature`, `value`) structs, or null if the row cannot be scored."""
        features_col = expr(self.features)
        data_type = rows.selectExpr(self.features).schema[0].dataType
        if data_type.typeName() == "map":
            features_col, (name_field, value_field) = map_entries(features_col), (
                "key",
                "value",
            )
        else:
            name_field, value_field = data_type.elementType.names

        def normalise_entry(entry: Column) -> Column:
            return struct(
                entry[name_field].alias("feature"),
                entry[value_field].cast("double").alias("value"),
            )

        is_finite = forall(
            features_col,
            lambda entry: F.abs(entry[value_field].cast("double")) < float("inf"),
        )
        return when(is_finite, transform(features_col, normalise_entry))

    def cases(self, rows: DataFrame, binary: bool = False) -> DataFrame:
        """Return `label` and `entries` for the valid rows. If `binary`, the label must be 0, 1 or a boolean."""
        cases_df = rows.select(
            expr(f"double({self.label}) AS label"), self.entries(rows).alias("entries")
        )
        return cases_df.filter(
            "label IN (0, 1)" if binary else "abs(label) < double('inf')"
        ).dropna()


class Vocabulary(NamedTuple):
    """Feature `hashes` in ascending order, computed with a collision-free `seed`."""

    name_type: DataType
    seed: int
    hashes: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame, *columns: str) -> tuple[Vocabulary, pa.Table]:
        """Return the vocabulary of a materialised table with one row per `feature`, and its `columns` in hash order."""
        _check_feature_limit(features_df.count())
        name_type = features_df.schema["feature"].dataType
        for seed in _HASH_SEEDS:
            hashed_df = features_df.select(
                _hash_feature_name(col("feature"), name_type, seed).alias("hash"),
                *columns,
            )
            sorted_table = hashed_df.toArrow().sort_by("hash")
            if np.diff(sorted_table["hash"].to_numpy()).all():
                return (
                    cls(name_type, seed, sorted_table["hash"].to_numpy()),
                    sorted_table,
                )
        raise ValueError(_INVALID_NAMES_MESSAGE)

    @classmethod
    def empty_for(cls, features_df: DataFrame) -> Vocabulary:
        """Return an empty vocabulary whose seed is collision-free for the given features, without collecting them."""
        name_type = features_df.schema["feature"].dataType
        for seed in _HASH_SEEDS:
            if (
                features_df.groupBy(_hash_feature_name(col("feature"), name_type, seed))
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                return cls(name_type, seed, np.zeros(0, np.int64))
        raise ValueError(_INVALID_NAMES_MESSAGE)

    def extended(self, hashes: np.ndarray) -> Vocabulary:
        """Return a copy with additional feature `hashes`, which must be computed with the same seed."""
        _check_feature_limit(len(self.hashes) + len(hashes))
        return self._replace(hashes=np.sort(np.r_[self.hashes, hashes]))

    def hash_cases(self, cases_df: DataFrame) -> DataFrame:
        """Encode `SparseFormula.cases` rows as `label`, `hashes` and `values`, keeping out-of-vocabulary features."""
        return cases_df.select("label", *self.hash_entries(col("entries"))).toDF(
            "label", "hashes", "values"
        )

    def hash_entries(self, entries: Column) -> list[Column]:
        """Split an array of entries into an array of feature hashes and an array of values."""
        return [
            transform(
                entries,
                lambda e: _hash_feature_name(e["feature"], self.name_type, self.seed),
            ),
            entries["value"],
        ]


def find_hash_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the ascending `sorted_hashes`, or -1 if it is not found."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    indices = np.searchsorted(sorted_hashes[:-1], hashes)
    return np.where(sorted_hashes[indices] == hashes, indices, -1)


def weighted_sum(
    rows: DataFrame, entries: Column, vocabulary: Vocabulary, weights: np.ndarray
) -> Column:
    """Return the dot product of `entries` and `weights`. Unknown features have weight 0, and nulls propagate."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        (vocabulary.hashes, np.r_[weights, 0.0])
    )

    def score_batch(hashes: pa.Array, values: pa.Array) -> pa.Array:
        (vocab_hashes, weights), matrix = (
            broadcast_weights.value,
            SparseRows.from_lists(hashes, values),
        )
        sums = matrix._replace(
            columns=find_hash_indices(vocab_hashes, matrix.columns)
        ).times(weights)
        return pa.array(
            sums, pa.float64(), mask=hashes.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(score_batch, "double")(*vocabulary.hash_entries(entries))


class SparseCases:
    """The output of `Vocabulary.hash_cases`, cached as sparse matrix blocks of in-vocabulary features.

    Use as a context manager. The cache preserves lineage, so blocks on a lost executor are recomputed.
    """

    def __init__(self, hashed_df: DataFrame, vocabulary: Vocabulary):
        self._context = hashed_df.sparkSession.sparkContext
        self._width = len(vocabulary.hashes)
        broadcast_hashes = self._context.broadcast(vocabulary.hashes)

        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for labels, hashes, values in (batch.columns for batch in batches):
                matrix = SparseRows.from_lists(hashes, values)
                indices = find_hash_indices(broadcast_hashes.value, matrix.columns)
                matrix = (
                    matrix._replace(columns=indices)
                    .only(indices >= 0)
                    .without_repeats()
                )
                arrays = zip(_BLOCK_DTYPES.items(), [labels.to_numpy(), *matrix])
                yield pa.record_batch(
                    {
                        name: [array.astype(dtype).tobytes()]
                        for (name, dtype), array in arrays
                    }
                )

        self._blocks = hashed_df.mapInArrow(
            to_blocks, ", ".join(f"`{name}` binary" for name in _BLOCK_DTYPES)
        )
        self._num_tasks = 0

    def __enter__(self) -> SparseCases:
        # Each task returns a model-sized vector regardless of its row count, so use at most one task per core.
        self._num_tasks = max(
            1,
            min(
                self._blocks.persist().rdd.getNumPartitions(),
                self._context.defaultParallelism,
            ),
        )
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def spread(self) -> SummaryStats:
        """Compute summary statistics for the label and the features in two passes."""
        size = 1 + self._width
        counts, sums, _ = self._total(
            partial(_accumulate_moments, np.zeros(size)), 3 * size
        ).reshape(3, size)
        num_rows = int(counts[0])
        if not num_rows:
            return SummaryStats(0, *np.zeros((2, size)))
        means = sums / num_rows
        num_zeros = num_rows - counts
        _, centred_sums, sum_squares = self._total(
            partial(_accumulate_moments, means), 3 * size
        ).reshape(3, size)
        return SummaryStats.around(
            num_rows,
            means,
            centred_sums - num_zeros * means,
            sum_squares + num_zeros * means**2,
        )

    def loss_sums(
        self,
        loss: Loss,
        centre: np.ndarray,
        centred_intercept: float,
        slopes: np.ndarray,
    ) -> np.ndarray:
        """Compute the total loss and its gradient in one pass, linear in the number of non-zero values."""
        intercept = centred_intercept - centre @ slopes
        loss_fn = loss.of

        def accumulate(
            sums: np.ndarray, labels: np.ndarray, matrix: SparseRows
        ) -> None:
            block_loss, derivatives = loss_fn(intercept + matrix.times(slopes), labels)
            sums[:2] += block_loss, derivatives.sum()
            np.add.at(
                sums[2:],
                matrix.columns,
                matrix.values * np.repeat(derivatives, np.diff(matrix.offsets)),
            )

        sums = self._total(accumulate, 2 + self._width)
        sums[2:] -= centre * sums[1]
        return sums

    def _total(
        self,
        accumulate: Callable[[np.ndarray, np.ndarray, SparseRows], None],
        size: int,
    ) -> np.ndarray:
        """Call `accumulate(sums, labels, matrix)` on every block and sum the length-`size` vectors across tasks."""

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for block in (row for batch in batches for row in zip(*batch.columns)):
                labels, *matrix = (
                    np.frombuffer(blob.as_buffer(), dtype)
                    for blob, dtype in zip(block, _BLOCK_DTYPES.values())
                )
                accumulate(sums, labels, SparseRows(*matrix))
            for start in range(0, size, _SLICE_LENGTH):
                yield _slice_row(start, sums[start : start + _SLICE_LENGTH])

        slices_df = self._blocks.coalesce(self._num_tasks).mapInArrow(
            aggregate_partition, "start bigint, sums binary"
        )
        if size * self._num_tasks > _MAX_COLLECTED_NUMBERS:
            slices_df = (
                slices_df.repartition("start")
                .sortWithinPartitions("start")
                .mapInArrow(_sum_slices, slices_df.schema)
            )
        total = np.zeros(size)
        for start, sums in slices_df.collect():
            total[start : start + _SLICE_LENGTH] += np.frombuffer(sums)
        return total


def _check_feature_limit(num_features: int) -> None:
    if num_features > MAX_FEATURES:
        raise TooManyFeaturesError(
            f"there are {num_features} features to weigh, but tasks hold only {MAX_FEATURES}"
        )


def _hash_feature_name(name: Column, name_type: DataType, seed: int) -> Column:
    """Hash a feature name with a null flag per field, because Spark's hash skips nulls."""
    name = name.cast(name_type)
    fields = (
        [name[field] for field in name_type.names]
        if isinstance(name_type, StructType)
        else [name]
    )
    return xxhash64(lit(seed), *fields, *map(isnull, fields))


def _accumulate_moments(
    means: np.ndarray, sums: np.ndarray, labels: np.ndarray, matrix: SparseRows
) -> None:
    """Accumulate the count, sum and sum of squares of the mean-centred stored values per column, label first."""
    columns = np.r_[np.zeros(len(labels), int), matrix.columns + 1]
    centred_values = np.r_[labels, matrix.values] - means[columns]
    for power, moment_sums in enumerate(sums.reshape(3, -1)):
        np.add.at(moment_sums, columns, centred_values**power)


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for start, _, group_batches in iter_groups(batches, 0):
        yield _slice_row(
            start,
            sum(
                np.frombuffer(blob.as_buffer())
                for batch in group_batches
                for blob in batch["sums"]
            ),
        )


def _slice_row(start: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "sums": [sums.tobytes()]})
