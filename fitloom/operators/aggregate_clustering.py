"""Clustering with exact medians, other quantiles or custom aggregates as cluster centres.

Unlike means, these centres cannot be computed from partial sums. Quantiles use distributed selection,
and other aggregates use a grouped aggregation. Neither gathers a whole cluster in one task, and only
one row per cluster is returned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_percentile, array, col, lit

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.kmeans import (
    CLUSTER_SCHEMA,
    KMeans,
    KMeansState,
    TooFewPointsError,
)
from fitloom.operators.order_statistics import compute_group_quantiles
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.geometry import DistanceFunction, Geometry, manhattan, plain_mean


class ExactQuantile(NamedTuple):
    """The value at rank `ceil(share * size)` among a cluster's values in ascending order."""

    share: float


CentreRule = ExactQuantile | Callable[[Column], Column]

LOWER_MEDIAN = ExactQuantile(0.5)


def approximate_median(values: Column) -> Column:
    """Approximate `LOWER_MEDIAN` to a relative rank error of 1/10,000, in one pass instead of three or four."""
    return approx_percentile(values, lit(0.5), lit(10_000))


@dataclass(frozen=True)
class AggregateClustering:
    """Clustering that applies the `centre` aggregate to each coordinate. See `Geometry` for `distance`.

    Fitting uses k-means++ initialization and stops after `max_iterations`, or once the fraction of
    reassigned points falls below `min_moved`.
    """

    distance: DistanceFunction = manhattan
    centre: CentreRule = LOWER_MEDIAN
    max_iterations: int = 20
    min_moved: float = 0.001
    seed: int = 0

    def fit(self, points: VectorBlocks, k: int) -> DataFrame:
        """Fit `k` non-empty clusters and return one row per cluster, in the same format as `KMeans.fit`."""
        kmeans = KMeans(Geometry(self.distance, plain_mean), seed=self.seed)
        centres, previous_centres, num_iterations = [], None, 0
        while True:
            centres = kmeans.add_seeds(points, k, centres)
            if len(centres) < k:
                raise TooFewPointsError(
                    f"{k} clusters need {k} distinct points, but there are {len(centres)}"
                )
            [(sizes, distances, num_reassigned, _)] = kmeans.tally(
                points, [KMeansState(centres, previous_centres)]
            )
            if not sizes.all():
                centres = centres[sizes > 0]
                previous_centres = None
                continue

            num_iterations += 1
            if (
                num_reassigned.sum() < self.min_moved * sizes.sum()
                or num_iterations >= self.max_iterations
            ):
                sorted_clusters = sorted(zip(centres.tolist(), sizes, distances))
                rows = [
                    (cluster_id, *cluster, num_iterations)
                    for cluster_id, cluster in enumerate(sorted_clusters)
                ]
                return create_local_dataframe(points.spark, rows, CLUSTER_SCHEMA)
            centres, previous_centres = (
                self._recentre(points, kmeans.geometry, centres, sizes),
                centres,
            )

    def _recentre(
        self,
        points: VectorBlocks,
        geometry: Geometry,
        centres: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        def assign_clusters(block: np.ndarray) -> np.ndarray:
            return geometry.nearest(block, centres)[0]

        if isinstance(self.centre, ExactQuantile):
            return compute_group_quantiles(
                points, assign_clusters, sizes, [self.centre.share]
            )[0]
        coordinate_cols = [f"x{i}" for i in range(points.width)]
        schema = ", ".join(
            ["place bigint", *(f"{name} double" for name in coordinate_cols)]
        )
        clusters = points.to_rows(
            lambda block: [assign_clusters(block), *block.T], schema
        ).groupBy("place")
        new_centres = clusters.agg(
            array(*(self.centre(col(name)) for name in coordinate_cols))
        )
        return np.array([centre for _, centre in sorted(new_centres.collect())])
