"""Exact per-cluster, per-dimension medians and quantiles using histogram-based selection instead of sorting.

Each target value lies in a known range. Each pass builds an equal-width histogram over that range,
then narrows the range to the min and max of the bin containing the target rank. Bins are defined on
the bit patterns of doubles, so any value is resolved within six passes, typically three or four.
All clusters, dimensions and ranks share the same passes, and only the histograms are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.kmeans import KMeans, KMeansState
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.geometry import EUCLIDEAN, Geometry

# Maps each row of a matrix to its 0-based group index.
GroupAssigner = Callable[[np.ndarray], np.ndarray]

QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}

_HISTOGRAM_BITS = 12
# Per-task bin limit. If the targets would exceed it, bins are widened at the cost of more passes.
_MAX_CELLS = 2**21
_HISTOGRAM_SCHEMA = "target bigint, place bigint, cell bigint, size bigint, lowest bigint, highest bigint"
_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1


def compute_group_quantiles(
    points: VectorBlocks,
    assign: GroupAssigner,
    sizes: Sequence[int],
    probabilities: Sequence[float],
) -> np.ndarray:
    """Return exact quantiles as an array indexed by probability, group and dimension.

    Each quantile is the value at 1-based rank `ceil(probability * size)` in ascending order. `sizes`
    holds the number of points that `assign` maps to each group. A probability of 0 returns the minimum,
    and an empty group returns NaN. The result does not depend on how the points are partitioned.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("shares must lie from 0 to 1")
    shape = len(probabilities), len(sizes), points.width
    group_ranks = [
        max(1, math.ceil(Fraction(str(probability)) * int(size)))
        for probability in probabilities
        for size in sizes
    ]
    ranks = np.repeat(group_ranks, points.width)
    is_empty = np.broadcast_to(np.equal(sizes, 0)[:, None], shape)
    lowest = np.full(shape, _LOWEST_KEY)
    highest = np.where(is_empty, _LOWEST_KEY, _HIGHEST_KEY)

    while num_unresolved := int(np.count_nonzero(lowest < highest)):
        bits = max(
            2, min(_HISTOGRAM_BITS, (_MAX_CELLS // num_unresolved).bit_length() - 1)
        )
        histograms_df = points.per_task(
            partial(_build_histograms, assign, ranks, lowest, highest, bits),
            _HISTOGRAM_SCHEMA,
        )
        targets, *updates = (
            column.to_numpy()
            for column in _cells_of_places(histograms_df).toArrow().columns
        )
        if len(targets) < num_unresolved:
            raise ValueError("a group has fewer points than its size says")
        lowest.flat[targets], highest.flat[targets], ranks[targets] = updates
    return np.where(is_empty, np.nan, _flip_sortable_bits(lowest).view(float))


def profile_clusters(
    points: VectorBlocks,
    centres: Sequence,
    quantiles: dict[str, float] = QUARTILES,
    geometry: Geometry = EUCLIDEAN,
) -> DataFrame:
    """Return the `centre` coordinate, `size` and exact `quantiles` per `cluster_id` and 1-based `element_no`.

    Points are assigned to the nearest centre, with ties going to the lower id. Empty clusters have null quantiles.
    """
    centres = np.array(centres, float)
    [(sizes, *_)] = KMeans(geometry).tally(points, [KMeansState(centres)])
    values = compute_group_quantiles(
        points,
        lambda block: geometry.nearest(block, centres)[0],
        sizes,
        list(quantiles.values()),
    )
    rows = [
        (
            cluster,
            dim + 1,
            centre,
            sizes[cluster],
            *(x if sizes[cluster] else None for x in values[:, cluster, dim]),
        )
        for (cluster, dim), centre in np.ndenumerate(centres)
    ]
    quantile_fields = ", ".join(f"{name} double" for name in quantiles)
    return create_local_dataframe(
        points.spark,
        rows,
        f"cluster_id int, element_no int, centre double, size bigint, {quantile_fields}",
    )


def _build_histograms(
    assign: GroupAssigner,
    places: np.ndarray,
    lowest: np.ndarray,
    highest: np.ndarray,
    bits: int,
    blocks: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield one task's non-empty bins for every unresolved target, as `_HISTOGRAM_SCHEMA` rows."""
    spans = (highest - lowest).view(np.uint64).ravel()
    targets = np.flatnonzero(lowest < highest)
    shifts = np.array(
        [max(0, span.bit_length() - bits) for span in spans.tolist()], np.uint64
    )
    bin_offsets = np.zeros(len(spans), np.int64)
    bin_offsets[targets] = np.arange(len(targets)) << bits
    counts, min_keys, max_keys = (
        np.full(len(targets) << bits, initial)
        for initial in (0, _HIGHEST_KEY, _LOWEST_KEY)
    )
    # Exclude resolved targets by setting an upper bound that no key can satisfy.
    highest = np.where(lowest < highest, highest, _LOWEST_KEY)

    for block in blocks:
        groups = assign(block)
        keys = _flip_sortable_bits(np.ascontiguousarray(block + 0.0).view(np.int64))
        for target_ids, low, high in zip(
            np.arange(lowest.size).reshape(lowest.shape), lowest, highest
        ):
            in_range = (low[groups] <= keys) & (keys <= high[groups])
            target = target_ids[groups][in_range]
            key = keys[in_range]
            bin_ids = bin_offsets[target] + (
                (key - lowest.flat[target]).view(np.uint64) >> shifts[target]
            ).view(np.int64)
            np.add.at(counts, bin_ids, 1)
            np.minimum.at(min_keys, bin_ids, key)
            np.maximum.at(max_keys, bin_ids, key)

    bin_ids = np.flatnonzero(counts)
    target = targets[bin_ids >> bits]
    columns = [
        target,
        places[target],
        bin_ids,
        counts[bin_ids],
        min_keys[bin_ids],
        max_keys[bin_ids],
    ]
    yield pa.record_batch(
        columns, ["target", "place", "cell", "size", "lowest", "highest"]
    )


def _cells_of_places(cells: DataFrame) -> DataFrame:
    """For each target, return the bounds of the bin containing its rank, and its rank within that bin."""
    merged_df = cells.groupBy("target", "place", "cell").agg(
        F.sum("size").alias("size"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("target").orderBy("cell")
    ) - col("size")
    bin_ranks_df = merged_df.withColumn("place", col("place") - preceding_count)
    return bin_ranks_df.filter("place BETWEEN 1 AND size").select(
        "target", "lowest", "highest", "place"
    )


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integer keys, or back."""
    return bits ^ (bits >> 63 & _HIGHEST_KEY)
