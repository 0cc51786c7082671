"""Streaming (sequential) k-means, which updates centroids in a single pass over the points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.kmeans import KMeans, KMeansState, usable_points
from fitloom.runtime import create_local_dataframe
from fitloom.sources.warehouse import Warehouse
from fitloom.streaming.sinks import for_each_batch

_CENTRES_SCHEMA = "cluster_id int, centroid array<double>, size bigint, weight double, total array<double>, batch_id bigint"


def run_streaming_kmeans(
    stream_df: DataFrame,
    vector_col: str,
    dimension: int,
    k: int,
    warehouse: Warehouse,
    name: str,
    kmeans: KMeans = KMeans(),
    decay: float = 1.0,
) -> DataFrame:
    """Maintain `k` centroids in table `name`, each the weighted mean of its assigned points.

    The first micro-batch runs full k-means; if it has too few distinct points, later batches seed
    the remaining centroids. After that, each batch needs a single pass. The weights of earlier
    points are multiplied by `decay` per batch, so 1 disables decay. The table stores the latest
    batch ID, so replayed batches are not counted twice.
    """

    def update_centroids(batch_df: DataFrame, batch_id: int) -> None:
        stored_clusters = (
            sorted(warehouse.read(name).take(k + 1)) if warehouse.exists(name) else []
        )
        if len(stored_clusters) > k:
            raise ValueError(f"{name} was started with more than {k} clusters")
        if stored_clusters and stored_clusters[0].batch_id >= batch_id:
            return
        with usable_points(batch_df, vector_col, dimension) as points:
            centroids = _seed_missing_centres(
                points, [row.centroid for row in stored_clusters], k, kmeans
            )
            if not len(centroids):
                return
            [batch_stats] = kmeans.tally(points, [KMeansState(centroids)])

        sizes = batch_stats.sizes
        weights = batch_stats.sizes.astype(float)
        sums = batch_stats.sums
        for i, row in enumerate(stored_clusters):
            sizes[i] += row["size"]
            weights[i] += decay * row.weight
            sums[i] += decay * np.array(row.total)
        centroids = kmeans.geometry.recentre(centroids, sums, weights)
        clusters = zip(centroids.tolist(), sizes, weights, sums.tolist())
        rows = [(i, *cluster, batch_id) for i, cluster in enumerate(clusters)]
        warehouse.replace(
            name, create_local_dataframe(warehouse.spark, rows, _CENTRES_SCHEMA)
        )
        warehouse.drop_superseded(name)

    for_each_batch(stream_df, warehouse, name, update_centroids)
    return (
        warehouse.read(name)
        if warehouse.exists(name)
        else create_local_dataframe(warehouse.spark, [], _CENTRES_SCHEMA)
    )


def _seed_missing_centres(
    points: VectorBlocks, existing_centroids: list, k: int, kmeans: KMeans
) -> np.ndarray:
    """Return the existing centroids plus seeds for the missing ones. If none exist, run k-means from the seeds."""
    state = KMeansState(
        kmeans.add_seeds(points, k, np.array(existing_centroids)),
        finished=bool(existing_centroids),
    )
    while len(state.centres) and not state.finished:
        [state] = kmeans.iterate(points, [state])
    return state.centres
