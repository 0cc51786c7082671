"""Initialise a large number of centres in a fixed number of passes with k-means|| (Bahmani et al., 2012).

Each pass samples a small multiple of k candidates, weighted by squared distance as in k-means++. One
more pass weights each candidate by its cluster size, and that small weighted set is clustered instead
of the full dataset. Only candidates are collected to the driver, so its workload depends only on k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.draws import derive_seed
from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.kmeans import KMeans, KMeansState
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.columnar import to_lists, to_matrix
from fitloom.solvers.geometry import MATMUL_EUCLIDEAN, squared_euclidean

CODEBOOK_SCHEMA = "code int, centre array<double>, size bigint, sse double"

_MAX_RECLUSTERING_STEPS = 30


@dataclass(frozen=True)
class ParallelSeeding:
    """Samples `oversampling` * k distinct candidates in each of `num_rounds` passes. The first pass is uniform."""

    num_rounds: int = 5
    oversampling: float = 2.0
    seed: int = 0

    def centres(self, points: VectorBlocks, k: int) -> np.ndarray:
        """Return `k` distinct centres in ascending order, with no empty clusters, in `num_rounds` + 1 passes.

        If there are at most `k` distinct points, return those points. The result can initialise `KMeans.fit_from`.
        """
        if k < 1 or self.num_rounds < 1:
            raise ValueError("seeding needs at least one centre and one round")
        candidates = np.zeros((0, points.width))
        sample_size = max(k + 1, math.ceil(self.oversampling * k))
        for round_no in range(self.num_rounds):
            sampled = _sample_candidates(
                points,
                candidates,
                sample_size,
                derive_seed(self.seed, f"candidates {round_no}"),
            )
            candidates = np.vstack([candidates, sampled])
            if len(sampled) < sample_size:
                break
        if len(candidates) <= k:
            return np.unique(candidates, axis=0)

        [stats] = KMeans(MATMUL_EUCLIDEAN).tally(points, [KMeansState(candidates)])
        rng = np.random.default_rng(derive_seed(self.seed, "reclustering"))
        centres = _greedy_kmeans_plus_plus(candidates, stats.sizes, k, rng)
        return np.unique(
            _relocate_empty_clusters(
                _settled(centres, stats.sums, stats.sizes), candidates
            ),
            axis=0,
        )

    def codebook(self, points: VectorBlocks, k: int) -> DataFrame:
        """Return one `CODEBOOK_SCHEMA` row per centre, with its cluster size and sum of squared distances."""
        centres, rows = self.centres(points, k), []
        if len(centres):
            [stats] = KMeans(MATMUL_EUCLIDEAN).tally(points, [KMeansState(centres)])
            rows = zip(
                range(len(centres)), centres.tolist(), stats.sizes, stats.distances
            )
        return create_local_dataframe(points.spark, rows, CODEBOOK_SCHEMA)


def _sample_candidates(
    points: VectorBlocks, candidates: np.ndarray, sample_size: int, seed: int
) -> np.ndarray:
    """Sample up to `sample_size` distinct new points, weighted by squared distance to the existing `candidates`.

    Uses weighted reservoir sampling with exponential keys (Efraimidis and Spirakis, 2006), which avoids a pass
    to compute the total distance. Points are deduplicated so that copies of one point cannot fill the sample.
    """

    def sample_partition(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        reservoir, keys = candidates[:0], np.zeros(0)
        for block in blocks:
            weights = (
                MATMUL_EUCLIDEAN.nearest(block, candidates)[1]
                if len(candidates)
                else np.ones(len(block))
            )
            with np.errstate(divide="ignore", over="ignore"):
                block_keys = rng.exponential(size=len(block)) / weights
            below_threshold = block_keys < (
                keys[-1] if len(keys) == sample_size else np.inf
            )
            # Adding 0.0 normalises -0.0 to 0.0 so that both count as the same point.
            combined = np.vstack([reservoir, block[below_threshold] + 0.0])
            reservoir, keys = _select_smallest_keys(
                combined, np.r_[keys, block_keys[below_threshold]], sample_size
            )
        yield pa.record_batch({"point": to_lists(reservoir), "time": keys})

    reservoirs_df = points.per_task(
        sample_partition, "point array<double>, time double"
    )
    sample_df = (
        reservoirs_df.groupBy("point")
        .agg(F.min("time").alias("time"))
        .orderBy("time", "point")
        .limit(sample_size)
    )
    return to_matrix(sample_df.toArrow()["point"], points.width)


def _select_smallest_keys(
    points: np.ndarray, keys: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    indices = order[
        np.sort(np.unique(points[order], axis=0, return_index=True)[1])[:count]
    ]
    return points[indices], keys[indices]


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted greedy k-means++, keeping the lowest-cost of several sampled candidates at each step."""
    centre_indices = []
    distances = np.full(len(candidates), np.inf)
    weights = sizes.astype(float)
    while len(centre_indices) < k and weights.any():
        # If any weights overflowed to infinity, sample uniformly from just those candidates.
        weights = (
            np.isinf(weights) if np.isinf(weights.max()) else weights / weights.max()
        )
        trial_indices = rng.choice(
            len(candidates), 2 + int(math.log(k)), p=weights / weights.sum()
        )
        trial_distances = np.minimum(
            distances,
            [squared_euclidean(candidates, candidates[i]) for i in trial_indices],
        )
        best = np.argmin(trial_distances @ sizes)
        centre_indices.append(trial_indices[best])
        distances = trial_distances[best]
        weights = trial_distances[best] * sizes
    return candidates[centre_indices]


def _settled(centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on pre-aggregated cluster sums and sizes, assigning each cluster as a unit."""
    means = sums / np.maximum(sizes, 1)[:, None]
    prev_assignments = None
    for _ in range(_MAX_RECLUSTERING_STEPS):
        assignments, _ = MATMUL_EUCLIDEAN.nearest(means, centres)
        if np.array_equal(assignments, prev_assignments):
            break
        totals = np.column_stack(
            [
                np.bincount(assignments, column, len(centres))
                for column in (sizes, *sums.T)
            ]
        )
        centres, prev_assignments = (
            MATMUL_EUCLIDEAN.recentre(centres, totals[:, 1:], totals[:, 0]),
            assignments,
        )
    return centres


def _relocate_empty_clusters(centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Move each centre with no assigned candidates to the farthest candidate. Candidates are actual data points."""
    while True:
        centres = centres[np.lexsort(centres.T[::-1])]
        assignments, distances = MATMUL_EUCLIDEAN.nearest(candidates, centres)
        empty_clusters = np.setdiff1d(np.arange(len(centres)), assignments)
        if not len(empty_clusters) or not distances.any():
            return np.delete(centres, empty_clusters, axis=0)
        centres[empty_clusters[0]] = candidates[distances.argmax()]
