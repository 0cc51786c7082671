"""k-means that checkpoints its state after every iteration, so an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.blocks import VectorBlocks
from fitloom.operators.kmeans import KMeans, KMeansState
from fitloom.runtime import create_local_dataframe
from fitloom.sources.warehouse import Warehouse

_STATE_SCHEMA = (
    "cluster_id int, centroid array<double>, previous_centroid array<double>, size bigint,"
    " num_iterations int, finished boolean"
)


def fit_with_checkpoints(
    kmeans: KMeans,
    points: VectorBlocks,
    get_initial_centres: Callable[[], np.ndarray],
    warehouse: Warehouse,
    name: str,
) -> DataFrame:
    """Resume the unfinished run checkpointed in table `name`, or start a new one, and return its final state.

    `size` is the cluster's point count in the last iteration. The result is empty if there are no points.
    """
    run = _load_unfinished_run(warehouse, name) or KMeansState(get_initial_centres())
    while not run.finished:
        [run] = kmeans.iterate(points, [run])
        clusters = zip(run.centres.tolist(), run.previous.tolist(), run.sizes)
        rows = [
            (cluster_id, *cluster, run.num_iterations, run.finished)
            for cluster_id, cluster in enumerate(clusters)
        ]
        checkpoint = warehouse.replace(
            name,
            create_local_dataframe(
                points.spark, rows if run.sizes.any() else [], _STATE_SCHEMA
            ),
        )
    return checkpoint


def _load_unfinished_run(warehouse: Warehouse, name: str) -> KMeansState | None:
    checkpoint_rows = (
        sorted(warehouse.read(name).collect()) if warehouse.exists(name) else []
    )
    if not checkpoint_rows or checkpoint_rows[0].finished:
        return None
    return KMeansState(
        centres=np.array([row.centroid for row in checkpoint_rows]),
        previous=np.array([row.previous_centroid for row in checkpoint_rows]),
        num_iterations=checkpoint_rows[0].num_iterations,
    )
