"""Distance functions and centroid update rules for clustering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

DistanceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Unit vectors closer than this differ only by floating-point noise.
_COSINE_TOLERANCE = 1e-14
# Relative tolerance for distance comparisons, and bounds that keep squared distances from underflowing or overflowing.
_ROUNDING = 1e-9
_SHORTEST = 1e-150
_LONGEST = 1e150
_MAX_SCORES = 2**18


@dataclass(frozen=True)
class Geometry:
    """A distance function and its centroid update rule.

    `distance(points, centre)` returns a non-negative distance for each row of a matrix, 0 for a point
    equal to the centre. `centre(mean)` maps the mean of a cluster's points to its centre.
    Set `squared_metric` if the square root of the distance satisfies the triangle inequality, which enables pruning.
    """

    distance: DistanceFunction
    centre: Callable[[np.ndarray], np.ndarray]
    squared_metric: bool = False

    def nearest(
        self, points: np.ndarray, centres: Sequence
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the distance to it. Ties go to the lowest index."""
        labels = np.zeros(len(points), np.intp)
        min_dist = np.full(len(points), np.inf)
        for i, centre in enumerate(centres):
            distance = self.distance(points, centre)
            np.putmask(labels, distance < min_dist, i)
            np.minimum(min_dist, distance, out=min_dist)
        return labels, min_dist

    def reassign(
        self, points: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the result of `nearest` plus a mask of points whose assignment is new or changed since `prev_centres`.

        With a squared metric, an assignment cannot have changed if its margin over the second-nearest centre
        exceeds the centre shifts, so previous assignments are recomputed only for the remaining points.
        """
        if prev_centres is None or not self.squared_metric:
            labels, min_dist = self.nearest(points, centres)
            return (
                labels,
                min_dist,
                labels
                != (
                    -1
                    if prev_centres is None
                    else self.nearest(points, prev_centres)[0]
                ),
            )

        labels, (min_dist, second_min_dist) = np.zeros(len(points), np.intp), np.full(
            (2, len(points)), np.inf
        )
        for i, centre in enumerate(centres):
            distance = self.distance(points, centre)
            np.putmask(labels, distance < min_dist, i)
            np.minimum(
                second_min_dist, np.maximum(min_dist, distance), out=second_min_dist
            )
            np.minimum(min_dist, distance, out=min_dist)

        shifts = np.sqrt(
            [
                self.distance(old[None], new)[0]
                for old, new in zip(prev_centres, centres)
            ]
        )
        upper_bound = (np.sqrt(min_dist) + shifts[labels] + shifts.max()) * (
            1 + _ROUNDING
        ) + _SHORTEST
        changed = ~(upper_bound < np.minimum(np.sqrt(second_min_dist), _LONGEST))
        # Preserve the memory layout: summation order affects rounding, and ties must break as they did before.
        candidates = np.asarray(
            points[changed], order="F" if points.flags.f_contiguous else "C"
        )
        changed[changed] = labels[changed] != self.nearest(candidates, prev_centres)[0]
        return labels, min_dist, changed

    def recentre(
        self, centres: np.ndarray, sums: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute new centres from per-cluster sums. Keep the old centre if a cluster is empty or the new one is undefined."""
        new_centres = centres.copy()
        for i in np.flatnonzero(weights):
            with np.errstate(invalid="ignore"):
                centre = self.centre(sums[i] / weights[i])
            if np.isfinite(centre).all():
                new_centres[i] = centre
        return new_centres


class MatmulEuclideanGeometry(Geometry):
    """Euclidean geometry that uses matrix multiplication to find the nearest of hundreds of centres.

    The product only ranks the centres, up to a known rounding error. Candidates within that error of the
    best score have their distances computed directly, so the results match an exhaustive search.
    """

    def nearest(
        self, points: np.ndarray, centres: Sequence
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the distance to it. Ties go to the lowest index."""
        centres = np.asarray(centres)
        median = np.median(centres, axis=0)
        batch_size = max(1, _MAX_SCORES // len(centres))
        factors = -2 * (centres - median).T
        centre_sq_norms = squared_euclidean(centres, median)
        labels = np.zeros(len(points), np.intp)
        min_dist = np.zeros(len(points))
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        ):
            batch = np.ascontiguousarray(points[batch_slice])
            with np.errstate(over="ignore", invalid="ignore"):
                scores = (batch - median) @ factors + centre_sq_norms
                min_scores, point_sq_norms = scores.min(axis=1), squared_euclidean(
                    batch, median
                )
                error_bound = (
                    16
                    * (len(median) + 4)
                    * np.finfo(float).eps
                    * (4 * point_sq_norms + np.abs(min_scores))
                )
                rows, candidates = np.nonzero(
                    ~(scores > (min_scores + error_bound)[:, None])
                )
            distances = squared_euclidean(batch[rows], centres[candidates])
            best = np.lexsort([distances, rows])[
                np.searchsorted(rows, np.arange(len(batch)))
            ]
            labels[batch_slice], min_dist[batch_slice] = (
                candidates[best],
                distances[best],
            )
        return labels, min_dist


def squared_euclidean(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance, which is exactly 0 for a point equal to the centre."""
    diffs = points - centre
    return np.einsum("ij,ij->i", diffs, diffs)


def manhattan(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the Manhattan (L1) distance from each point to the centre."""
    return np.abs(points - centre).sum(axis=1)


def cosine_distance(unit_points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return 1 minus the dot product. The points and the centre must be unit vectors."""
    distance = 1 - unit_points @ centre
    return np.where(distance < _COSINE_TOLERANCE, 0.0, distance)


def plain_mean(mean: np.ndarray) -> np.ndarray:
    """Return the mean unchanged, as it minimises the squared Euclidean distance."""
    return mean


def unit_mean(mean: np.ndarray) -> np.ndarray:
    """Return the L2-normalised mean, which minimises the cosine distance."""
    return mean / np.linalg.norm(mean)


EUCLIDEAN = Geometry(squared_euclidean, plain_mean, squared_metric=True)
MATMUL_EUCLIDEAN = MatmulEuclideanGeometry(squared_euclidean, plain_mean)
SPHERICAL = Geometry(cosine_distance, unit_mean)
