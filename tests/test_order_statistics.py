import math

import numpy as np
import pyarrow as pa
import pytest

from fitloom.operators import order_statistics
from fitloom.operators.aggregate_clustering import (
    AggregateClustering,
    approximate_median,
)
from fitloom.operators.kmeans import TooFewPointsError, usable_points
from fitloom.operators.order_statistics import (
    QUARTILES,
    compute_group_quantiles,
    profile_clusters,
)
from fitloom.plans import clusters
from fitloom.solvers.columnar import to_lists
from tests.support.compare import assert_same_rows, column, fetch
from tests.support.tables import Tables


def make_points(spark, matrix, num_partitions):
    df = spark.createDataFrame(pa.table({"x": to_lists(matrix)})).repartition(
        num_partitions
    )
    return usable_points(df, "x", matrix.shape[1])


def make_edge_case_columns(size):
    rng = np.random.default_rng(size)
    return np.column_stack(
        [
            rng.standard_normal(size),
            rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-320, 308, size),
            np.where(
                rng.random(size) < 0.01,
                1e300,
                1 + rng.integers(0, 9_000, size) * 2.0**-52,
            ),
            rng.choice([-0.0, 0.0, 5e-324, -3.0], size),
        ]
    )


@pytest.mark.parametrize("num_partitions", [1, 13])
def test_centroid_of_large_cluster_is_exact_lower_median(spark, num_partitions):
    matrix = make_edge_case_columns(200_000)[:, [0, 2, 3]]
    with make_points(spark, matrix, num_partitions) as points:
        [cluster] = AggregateClustering().fit(points, 1).collect()
    assert (
        cluster.centroid == np.sort(matrix, axis=0)[99_999].tolist()
        and cluster["size"] == 200_000
    )


@pytest.mark.parametrize("max_cells, max_passes", [(2**21, 6), (2**12, 11)])
def test_group_quantiles_are_exact_within_bounded_passes(
    spark, monkeypatch, max_cells, max_passes
):
    matrix = make_edge_case_columns(30_000)
    passes = []
    original_fn = order_statistics._cells_of_places
    monkeypatch.setattr(order_statistics, "_MAX_CELLS", max_cells)
    monkeypatch.setattr(
        order_statistics,
        "_cells_of_places",
        lambda cells: passes.append(1) or original_fn(cells),
    )
    max_value = matrix[:, 0].max()

    def assign_groups(block):
        return np.where(block[:, 0] == max_value, 3, block[:, 0] > 1)

    groups = assign_groups(matrix)
    deciles = [0, 1, 5, 7, 10]
    with make_points(spark, matrix, 3) as points:
        actual = compute_group_quantiles(
            points,
            assign_groups,
            np.bincount(groups),
            [decile / 10 for decile in deciles],
        )
    assert len(passes) <= max_passes and np.isnan(actual[:, 2]).all()
    for group in (0, 1, 3):
        sorted_values = np.sort(matrix[groups == group], axis=0)
        ranks = [max(1, -(-decile * len(sorted_values) // 10)) for decile in deciles]
        assert np.array_equal(actual[:, group], sorted_values[np.subtract(ranks, 1)])


def test_cluster_profiles_have_exact_quartiles_for_stored_centroids(
    spark, tables, warehouse
):
    actual = sorted(
        clusters.cluster_profile_job(spark, tables.dir, warehouse.root).collect()
    )
    vectors = np.array(
        [
            x
            for x in column(tables.rows("point_samples"), "points")
            if x and len(x) == 13
        ],
        float,
    )
    points = vectors[np.isfinite(vectors).all(axis=1)]
    centroids = np.reshape(column(actual, "centre"), (2, 13))
    assert centroids.tolist() == column(
        sorted(warehouse.read("km_profiled").collect()), "centroid"
    )
    cluster_ids = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    for row in actual:
        sorted_values = np.sort(
            points[cluster_ids == row.cluster_id, row.element_no - 1]
        )
        assert row["size"] == len(sorted_values) > 0
        assert [row[name] for name in QUARTILES] == [
            sorted_values[math.ceil(len(sorted_values) * n / 4) - 1] for n in (1, 2, 3)
        ]
    assert_same_rows(
        fetch(warehouse.read("km_profile")), [row.asDict() for row in actual]
    )


def test_empty_cluster_has_null_quantiles_and_approximate_median_is_exact_on_small_input(
    spark,
):
    with make_points(spark, np.array([[1.0], [2.0], [4.0], [8.0]]), 2) as points:
        profile_df = profile_clusters(points, [[0.0], [99.0]], {"middle": 0.5})
        assert AggregateClustering(centre=approximate_median).fit(
            points, 1
        ).first().centroid == [2.0]
    assert sorted(profile_df.collect()) == [(0, 1, 0.0, 4, 2.0), (1, 1, 99.0, 0, None)]


def test_cluster_profile_job_raises_on_too_few_distinct_points(spark, tmp_path):
    with pytest.raises(TooFewPointsError):
        clusters.cluster_profile_job(
            spark, Tables.write(tmp_path, point_samples=[(1, [0.5] * 13)] * 3).dir
        )
