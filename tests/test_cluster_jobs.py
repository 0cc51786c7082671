"""Check that k-means jobs converge and report metrics consistent with the returned centroids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators.kmeans import KMeans, TooFewPointsError
from fitloom.plans import clusters
from tests.support import brute_force as bf
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick
from tests.support.expected import fit_reference_kmeans, samples, squared_distances
from tests.support.tables import Tables


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def check_clusters(
    actual,
    points,
    k,
    cost_col="sse",
    distance_fn=squared_distances,
    centroid_fn=lambda mean: mean,
):
    actual = sorted(actual, key=lambda row: row["cluster_id"])
    centroids = column(actual, "centroid")
    assert column(actual, "cluster_id") == list(range(k)) and centroids == sorted(
        centroids
    )
    distances = distance_fn(points, np.array(centroids))
    assignments = distances.argmin(axis=1)
    assert (
        column(actual, "size") == np.bincount(assignments).tolist()
        and min(column(actual, "size")) > 0
    )
    assert column(actual, cost_col) == pytest.approx(
        np.bincount(assignments, distances.min(axis=1)), 1e-9, 1e-9
    )
    next_centroids = np.array(
        [centroid_fn(points[assignments == i].mean(axis=0)) for i in range(k)]
    )
    [iterations] = set(column(actual, "num_iterations"))
    next_cost = distance_fn(points, next_centroids)[
        np.arange(len(points)), assignments
    ].sum()
    assert 1 <= iterations <= 20
    assert next_cost >= (0.99 if iterations < 20 else 0.85) * sum(
        column(actual, cost_col)
    )


def test_kmeans_fits_two_clusters_and_stores_skipped_row_count(
    spark, tables, warehouse
):
    check_clusters(
        fetch(clusters.kmeans_job(spark, tables.dir, warehouse.root)),
        samples(tables),
        2,
    )
    [summary] = fetch(warehouse.read("km_sample_results", "summary"))
    assert summary["num_rows_skipped"] == len(tables.rows("point_samples")) - len(
        samples(tables)
    )


def test_sweep_returns_clusters_for_every_k(spark, tables):
    clusters_by_k = grouped(fetch(clusters.kmeans_k_sweep(spark, tables.dir)), "k")
    assert sorted(clusters_by_k) == [2, 3, 4, 5, 6]
    for k, actual in clusters_by_k.items():
        check_clusters(actual, samples(tables), k)


def test_kmeans_with_cosine_distance(spark, tables):
    vectors = np.array(
        column(
            bf.filter_valid_vectors(tables.rows("embeddings"), "embedding", 64),
            "embedding",
        )
    )
    actual = fetch(clusters.kmeans_custom_distance(spark, tables.dir))
    assert np.linalg.norm(column(actual, "centroid"), axis=1) == pytest.approx(1)
    unit_vectors = unit(vectors[vectors.any(axis=1)])
    check_clusters(
        actual,
        unit_vectors,
        10,
        "total_distance",
        lambda points, centroids: 1 - points @ centroids.T,
        unit,
    )


def test_seeds_are_distinct_input_points_with_correct_distances(spark, tables):
    points = samples(tables)
    seeds = fetch(clusters.kmeans_seed_centres(spark, tables.dir).orderBy("centre_no"))
    centroids = np.array(column(seeds, "centre"))
    assert (
        column(seeds, "centre_no") == list(range(1, 9))
        and len(np.unique(centroids, axis=0)) == 8
    )
    assert (
        not squared_distances(points, centroids).min(axis=0).any()
        and seeds[0]["distance"] is None
    )
    potentials = np.minimum.accumulate(
        squared_distances(points, centroids), axis=1
    ).sum(axis=0)
    assert column(seeds, "potential") == pytest.approx(potentials)
    pairwise_distances = squared_distances(centroids, centroids)
    assert column(seeds[1:], "distance") == pytest.approx(
        [pairwise_distances[i, :i].min() for i in range(1, 8)]
    )


def test_assigns_samples_using_standardised_features(spark, tables):
    actual = fetch(clusters.kmeans_assign_samples(spark, tables.dir))
    assert_same_rows(pick(actual, "pid", "points"), tables.rows("point_samples"))
    valid_rows = bf.filter_valid_vectors(actual, "points", 13)
    assert (
        len(valid_rows)
        == len(bf.usable(valid_rows, "cluster_id"))
        == len(bf.usable(actual, "cluster_id"))
    )
    points, labels = np.array(column(valid_rows, "points")), np.array(
        column(valid_rows, "cluster_id")
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    assert set(labels) == set(range(5))
    distances = squared_distances(
        points, [points[labels == i].mean(axis=0) for i in range(5)]
    )
    assert (
        distances.min(axis=1).sum()
        >= 0.99 * distances[np.arange(len(points)), labels].sum()
    )


def test_interrupted_run_resumes_with_same_result(
    spark, tables, warehouse, monkeypatch
):
    expected = fit_reference_kmeans(samples(tables))
    original_iterate = KMeans.iterate
    calls = []

    def interrupt_second_iteration(*args):
        calls.append(None)
        if len(calls) == 2:
            raise InterruptedError
        return original_iterate(*args)

    monkeypatch.setattr(KMeans, "iterate", interrupt_second_iteration)
    with pytest.raises(InterruptedError):
        clusters.kmeans_resumable(spark, tables.dir, warehouse.root)
    assert_same_rows(
        fetch(clusters.kmeans_resumable(spark, tables.dir, warehouse.root)), expected
    )
    assert len(calls) == expected[0]["num_iterations"] + 1


def test_too_few_distinct_points(spark, tmp_path):
    input_tables = Tables.write(
        tmp_path, point_samples=[(i, [i % 3 / 10] * 13) for i in range(30)]
    )
    assert set(
        column(fetch(clusters.kmeans_k_sweep(spark, input_tables.dir)), "k")
    ) == {2, 3}
    for job in (clusters.kmeans_seed_centres, clusters.kmeans_assign_samples):
        with pytest.raises(TooFewPointsError):
            job(spark, input_tables.dir)


def test_cosine_distance_treats_scaled_vectors_as_duplicates(spark, tmp_path):
    rows = [
        (i, [float((i + 1) * (1 + dim % 7)) for dim in range(64)], 0) for i in range(30)
    ]
    with pytest.raises(TooFewPointsError):
        clusters.kmeans_custom_distance(
            spark, Tables.write(tmp_path, embeddings=rows).dir, k=2
        )


def test_kmedians_centroids_are_coordinate_wise_medians(spark, tables):
    points = samples(tables)
    actual = sorted(clusters.median_clustering_job(spark, tables.dir).collect())
    centroids = np.array([cluster.centroid for cluster in actual])
    distances = np.abs(points[:, None] - centroids).sum(axis=2)
    assert centroids.tolist() == sorted(centroids.tolist()) and len(actual) == 2
    for cluster, centroid in zip(actual, centroids):
        in_cluster = distances.argmin(axis=1) == cluster.cluster_id
        assert (
            cluster["size"] == in_cluster.sum() > 0
            and (points == centroid).any(axis=0).all()
        )
        assert cluster.total_distance == pytest.approx(
            distances[in_cluster, cluster.cluster_id].sum()
        )
        for side_mask in (points[in_cluster] < centroid, points[in_cluster] > centroid):
            assert side_mask.sum(axis=0).max() <= in_cluster.sum() / 2 + 0.002 * len(
                points
            )


def test_supports_custom_centroid_aggregate(spark, tmp_path):
    table = Tables.write(
        tmp_path,
        point_samples=[(1, [value] * 13) for value in (1.0, 2.0, 9.0, 1e6, 1e6 + 4)],
    )
    df = clusters.median_clustering_job(
        spark, table.dir, centre=lambda values: (F.min(values) + F.max(values)) / 2
    )
    assert [cluster.centroid[0] for cluster in sorted(df.collect())] == [5.0, 1e6 + 2]
