from dataclasses import replace

import numpy as np
import pytest

from fitloom.solvers.geometry import (
    EUCLIDEAN,
    Geometry,
    manhattan,
    plain_mean,
    squared_euclidean,
)


@pytest.mark.parametrize("geometry", [EUCLIDEAN, Geometry(manhattan, plain_mean)])
@pytest.mark.parametrize("scale", [1e-170, 1e-9, 1, 1e9, 1e153, 1e200])
@pytest.mark.parametrize("k", [1, 2, 7])
def test_reassign_matches_two_full_assignments(geometry, scale, k):
    rng = np.random.default_rng(k)
    # Place points and centroids on a grid to produce many tied distances.
    points, prev_centroids = (
        scale * rng.integers(-4, 5, (count, 2)).astype(float) for count in (2_000, k)
    )
    for step in (0, 1e-12, 0.01, 0.5, 1, 30):
        centroids = prev_centroids + step * scale * rng.integers(-1, 2, (k, 2))
        with np.errstate(over="ignore"):
            cluster_ids, distances, changed = geometry.reassign(
                points, centroids, prev_centroids
            )
            nearest, prev_nearest = geometry.nearest(
                points, centroids
            ), geometry.nearest(points, prev_centroids)
        assert (cluster_ids == nearest[0]).all() and (distances == nearest[1]).all()
        assert (changed == (nearest[0] != prev_nearest[0])).all()


def test_reassign_recomputes_distances_only_near_cluster_boundaries():
    def counting_distance(points, centroid):
        point_counts.append(len(points))
        return squared_euclidean(points, centroid)

    point_counts, rng = [], np.random.default_rng(1)
    points = rng.normal(size=(5_000, 13))
    prev_centroids = rng.normal(size=(5, 13))
    replace(EUCLIDEAN, distance=counting_distance).reassign(
        points, prev_centroids + 0.001, prev_centroids
    )
    assert sum(point_counts) < 1.1 * len(points) * len(prev_centroids)
