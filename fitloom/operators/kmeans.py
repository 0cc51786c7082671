"""k-means with k-means++ seeding (Arthur and Vassilvitskii, 2007) and a configurable geometry.

Each seed and each iteration takes one pass over the cached points and collects only per-cluster
aggregates. Multiple runs, such as one per k, share the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when

from fitloom.functions.arrays import ColumnOrName, as_column, is_complete_vector
from fitloom.functions.draws import derive_seed
from fitloom.operators.blocks import WeightedSample, Prepare, VectorBlocks
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.columnar import to_matrix
from fitloom.solvers.geometry import EUCLIDEAN, Geometry

METHOD_NAME = "kmeans"
CLUSTER_SCHEMA = "cluster_id int, centroid array<double>, size bigint, total_distance double, num_iterations int"

_CONVERGENCE_TOLERANCE = 0.01

_log = logging.getLogger(__name__)


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than clusters."""


class KMeansState(NamedTuple):
    """The state needed to resume a k-means run after `num_iterations`."""

    centres: np.ndarray
    previous: np.ndarray | None = None
    sizes: np.ndarray | None = None
    num_iterations: int = 0
    finished: bool = False


class ClusterStats(NamedTuple):
    """Per-cluster point count, total distance, count of newly assigned points and vector sum."""

    sizes: np.ndarray
    distances: np.ndarray
    arrivals: np.ndarray
    sums: np.ndarray


def usable_points(
    rows: DataFrame, vector: ColumnOrName, dim: int, prepare: Prepare = np.asarray
) -> VectorBlocks:
    """Return the vectors with exactly `dim` finite values, to be clustered inside a `with` block.

    `prepare` can rescale the vectors and is applied to one matrix at a time.
    """
    valid_rows = rows.filter(is_complete_vector(vector, dim))
    return VectorBlocks(valid_rows, as_column(vector), dim, prepare)


@dataclass(frozen=True)
class KMeans:
    """k-means that stops after `max_iterations`, or when the fraction of reassigned points is below `min_moved`.

    A few outliers can account for most of the total distance, so a run that stops early is resumed
    if updating its centres would still reduce the total by more than 1%.
    """

    geometry: Geometry = EUCLIDEAN
    max_iterations: int = 20
    min_moved: float = 0.001
    seed: int = 0

    def fit(self, points: VectorBlocks, k: int) -> DataFrame:
        """Fit `k` non-empty clusters and return one row per cluster, numbered in ascending centroid order.

        `size` and `total_distance` describe the points nearest to the returned centroid.
        """
        seeds = self.add_seeds(points, k)
        if len(seeds) < k:
            raise TooFewPointsError(
                f"{k} clusters need {k} distinct points, but there are {len(seeds)}"
            )
        return self.fit_from(points, seeds)

    def fit_from(self, points: VectorBlocks, centres: Sequence) -> DataFrame:
        """Like `fit`, but start from the given initial centres."""
        return self._cluster(points, [np.array(centres, float)]).drop("k")

    def sweep(self, points: VectorBlocks, k_values: Sequence[int]) -> DataFrame:
        """Like `fit` for all `k_values` at once, skipping any that exceed the number of distinct points."""
        seeds = self.add_seeds(points, max(k_values))
        return self._cluster(points, [seeds[:k] for k in k_values if k <= len(seeds)])

    def seed_report(self, points: VectorBlocks, k: int) -> DataFrame:
        """Return the seeds in selection order, each with its `distance` to the nearest earlier seed.

        `potential` is the sum of every point's distance to the nearest seed selected so far.
        """
        samples = list(islice(self._picks(points, []), k + 1))
        if len(samples) <= k:
            raise TooFewPointsError(
                f"{k} seeds need {k} distinct points, but there are {len(samples) - 1}"
            )
        seeds = [
            (
                i + 1,
                sample.vector.tolist(),
                sample.weight if i else None,
                next_sample.total_weight,
            )
            for i, (sample, next_sample) in enumerate(zip(samples, samples[1:]))
        ]
        schema = (
            "centre_no int, centre array<double>, distance double, potential double"
        )
        return create_local_dataframe(points.spark, seeds, schema)

    def add_seeds(
        self, points: VectorBlocks, k: int, centres: Sequence = ()
    ) -> np.ndarray:
        """Extend `centres` to `k` seeds using k-means++, stopping early if there are too few distinct points."""
        samples = islice(self._picks(points, centres), max(0, k - len(centres)))
        seeds = [sample.vector for sample in samples if sample.vector is not None]
        return np.array([*centres, *seeds]).reshape(-1, points.width)

    def iterate(
        self, points: VectorBlocks, runs: Sequence[KMeansState]
    ) -> list[KMeansState]:
        """Advance every unfinished run by one iteration. Centres of empty clusters are left unchanged."""
        run_stats = iter(self.tally(points, [run for run in runs if not run.finished]))
        return [
            run if run.finished else self._advance(run, next(run_stats)) for run in runs
        ]

    def tally(
        self, points: VectorBlocks, runs: Sequence[KMeansState]
    ) -> list[ClusterStats]:
        """Assign points to their nearest centres and compute each run's cluster statistics in one pass."""
        end_offsets = np.cumsum([len(run.centres) for run in runs])
        stats_fn = partial(_compute_block_stats, geometry=self.geometry, runs=runs)
        totals = np.split(
            points.total(stats_fn, end_offsets[-1], points.width + 3), end_offsets[:-1]
        )
        return [
            ClusterStats(part[:, 0].astype(np.int64), *part.T[1:3], part[:, 3:])
            for part in totals
        ]

    def _picks(
        self, points: VectorBlocks, centres: Sequence
    ) -> Iterator[WeightedSample]:
        """Yield successive k-means++ samples, ending with an empty sample once every point is a centre."""
        centres = list(centres)
        while True:
            weight_fn = partial(
                _seeding_weights, geometry=self.geometry, centres=centres
            )
            sample = points.pick(
                weight_fn, derive_seed(self.seed, f"centre {len(centres)}")
            )
            yield sample
            if sample.vector is None:
                return
            centres.append(sample.vector)

    def _advance(self, run: KMeansState, stats: ClusterStats) -> KMeansState:
        centres = self.geometry.recentre(run.centres, stats.sums, stats.sizes)
        moved_fraction = float(stats.arrivals.sum() / max(stats.sizes.sum(), 1))
        iteration = run.num_iterations + 1
        _log.info(
            "k = %d, iteration %d: a share of %.4f changed cluster",
            len(centres),
            iteration,
            moved_fraction,
        )
        return KMeansState(
            centres,
            run.centres,
            stats.sizes,
            iteration,
            moved_fraction < self.min_moved or iteration >= self.max_iterations,
        )

    def _cluster(
        self, points: VectorBlocks, initial_centres: Sequence[np.ndarray]
    ) -> DataFrame:
        """Iterate all runs to completion, then compute statistics for their final centres in one more pass."""
        runs, cluster_rows = [KMeansState(centres) for centres in initial_centres], []
        while runs:
            while not all(run.finished for run in runs):
                runs = self.iterate(points, runs)
            finished_runs, runs = [
                KMeansState(
                    _sort_centroids(run.centres), num_iterations=run.num_iterations
                )
                for run in runs
            ], []
            for run, stats in zip(finished_runs, self.tally(points, finished_runs)):
                if not stats.sizes.all():
                    runs.append(self._refill(points, run, stats))
                elif run.num_iterations < self.max_iterations and not self._settled(
                    run, stats
                ):
                    runs.append(self._advance(run, stats))
                else:
                    cluster_rows += _build_cluster_rows(run, stats)
        return create_local_dataframe(
            points.spark, cluster_rows, f"k int, {CLUSTER_SCHEMA}"
        )

    def _settled(self, run: KMeansState, stats: ClusterStats) -> bool:
        """Return whether another centre update would reduce the total distance by at most the convergence tolerance."""
        new_centres = self.geometry.recentre(run.centres, stats.sums, stats.sizes)
        distance = self.geometry.distance
        means = (stats.sums / stats.sizes[:, None])[:, None]
        gains = [
            distance(mean, old)[0] - distance(mean, new)[0]
            for mean, old, new in zip(means, run.centres, new_centres)
        ]
        return stats.sizes @ gains <= _CONVERGENCE_TOLERANCE * stats.distances.sum()

    def _refill(
        self, points: VectorBlocks, run: KMeansState, stats: ClusterStats
    ) -> KMeansState:
        """Return the run with its empty clusters reseeded."""
        centres = self.add_seeds(points, len(run.centres), run.centres[stats.sizes > 0])
        if len(centres) < len(run.centres):
            raise TooFewPointsError(
                f"{len(run.centres)} clusters need as many distinct points"
            )
        return KMeansState(
            centres,
            num_iterations=run.num_iterations,
            finished=run.num_iterations >= self.max_iterations,
        )


def nearest_cluster(
    vector: ColumnOrName,
    centres: Sequence,
    geometry: Geometry = EUCLIDEAN,
    prepare: Prepare = np.asarray,
) -> Column:
    """Return the index of the nearest centre, or null for an incomplete vector. Ties go to the lowest index."""
    centres = np.array(centres)
    dim = centres.shape[1]

    def nearest(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
        cluster_ids = np.zeros(len(vectors), np.int32)
        points = np.asfortranarray(prepare(to_matrix(vectors, dim)))
        cluster_ids[~null_mask] = geometry.nearest(points, centres)[0]
        return pa.array(cluster_ids, mask=null_mask)

    valid_vector = when(
        is_complete_vector(vector, dim), as_column(vector).cast("array<double>")
    )
    return arrow_udf(nearest, "int")(valid_vector)


def _build_cluster_rows(run: KMeansState, stats: ClusterStats) -> list[tuple]:
    clusters = zip(run.centres.tolist(), stats.sizes, stats.distances)
    return [
        (len(run.centres), cluster_id, *cluster, run.num_iterations)
        for cluster_id, cluster in enumerate(clusters)
    ]


def _sort_centroids(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]


def _seeding_weights(
    block: np.ndarray, geometry: Geometry, centres: Sequence
) -> np.ndarray:
    return geometry.nearest(block, centres)[1] if centres else np.ones(len(block))


def _compute_block_stats(
    block: np.ndarray, geometry: Geometry, runs: Sequence[KMeansState]
) -> np.ndarray:
    """Compute one block's `ClusterStats` columns for the clusters of every run.

    Reassignments are derived from the previous centres, so cluster assignments do not have to be
    stored between passes.
    """
    run_stats = []
    for run in runs:
        cluster_ids, distances, reassigned = geometry.reassign(
            block, run.centres, run.previous
        )
        weights = (None, distances, reassigned, *block.T)
        run_stats.append(
            np.column_stack(
                [np.bincount(cluster_ids, w, len(run.centres)) for w in weights]
            )
        )
    return np.vstack(run_stats)
