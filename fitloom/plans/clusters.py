"""Cluster measurement vectors and embeddings with k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.operators.aggregate_clustering import (
    LOWER_MEDIAN,
    AggregateClustering,
    CentreRule,
)
from fitloom.operators.codebook import ParallelSeeding
from fitloom.operators.kmeans import METHOD_NAME, KMeans, nearest_cluster, usable_points
from fitloom.operators.kmeans_journal import fit_with_checkpoints
from fitloom.operators.models import training_summary
from fitloom.operators.order_statistics import profile_clusters
from fitloom.operators.scaling import ScalingStats, directions
from fitloom.solvers.geometry import (
    MATMUL_EUCLIDEAN,
    SPHERICAL,
    DistanceFunction,
    Geometry,
    manhattan,
)
from fitloom.sources.schemas import EMBEDDING_WIDTH, POINT_WIDTH
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

SAMPLE_CLUSTERS_TABLE = "km_sample_results"


def cluster_samples(
    samples: DataFrame, warehouse: Warehouse, k: int = 2, seed: int = 0
) -> DataFrame:
    """Fit k-means and overwrite the cluster table and its summary, which counts the invalid vectors skipped."""
    with usable_points(samples, "points", POINT_WIDTH) as points:
        clusters = (
            KMeans(seed=seed).fit(points, k).withColumnRenamed("total_distance", "sse")
        )
    summary = training_summary(samples, clusters, METHOD_NAME, rows_used="size")
    return warehouse.replace(SAMPLE_CLUSTERS_TABLE, clusters, summary=summary)


def kmeans_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster the samples using k-means++ initialisation and write one row per cluster."""
    samples = load(spark, data_dir, "point_samples")
    return cluster_samples(samples, Warehouse(spark, output_dir), k, seed)


def kmeans_seed_centres(
    spark: SparkSession, data_dir: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Select well-separated initial centroids and report how each reduces the total squared distance."""
    with usable_points(
        load(spark, data_dir, "point_samples"), "points", POINT_WIDTH
    ) as points:
        return KMeans(seed=seed).seed_report(points, k)


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, max_k: int = 6, seed: int = 0
) -> DataFrame:
    """Fit k-means for every k from 2 to `max_k`, sharing data passes, to help choose the number of clusters."""
    with usable_points(
        load(spark, data_dir, "point_samples"), "points", POINT_WIDTH
    ) as points:
        clusters = KMeans(seed=seed).sweep(points, range(2, max_k + 1))
    return clusters.withColumnRenamed("total_distance", "sse")


def kmeans_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit two clusters, with initial centroids one standard deviation below and above the sample mean.

    Every iteration is checkpointed, so an interrupted job resumes when rerun with the same
    `output_dir`. If the previous run completed, the job starts from scratch.
    """
    samples = load(spark, data_dir, "point_samples")
    warehouse = Warehouse(spark, output_dir)

    def compute_initial_centroids() -> np.ndarray:
        scaling = ScalingStats.fit(samples, "points", POINT_WIDTH)
        return np.array(
            [scaling.mean - scaling.deviation, scaling.mean + scaling.deviation]
        )

    with usable_points(samples, "points", POINT_WIDTH) as points:
        clusters = fit_with_checkpoints(
            KMeans(), points, compute_initial_centroids, warehouse, "km_iterations"
        )
    return clusters.select("cluster_id", "centroid", "size", "num_iterations")


def kmeans_assign_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means on standardised samples and assign each to a cluster using the stored scaling and centroids."""
    samples = load(spark, data_dir, "point_samples")
    warehouse = Warehouse(spark, output_dir)
    scaling = ScalingStats.fit(samples, "points", POINT_WIDTH)
    with usable_points(samples, "points", POINT_WIDTH, scaling.apply) as points:
        clusters = KMeans(seed=seed).fit(points, k)
    stored_clusters = warehouse.replace(
        "km_standardised", clusters, scaling=scaling.to_table(spark)
    )

    cluster_rows = sorted(stored_clusters.take(k))
    scaling = ScalingStats.from_table(warehouse.read("km_standardised", "scaling"))
    cluster_id = nearest_cluster(
        "points", [row.centroid for row in cluster_rows], prepare=scaling.apply
    )
    return samples.withColumns(
        {
            "cluster_id": cluster_id,
            "num_iterations": lit(cluster_rows[0].num_iterations),
        }
    )


def kmeans_custom_distance(
    spark: SparkSession,
    data_dir: str,
    geometry: Geometry = SPHERICAL,
    k: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster unit-normalised embeddings with a custom distance function and centroid update rule."""
    is_nonzero = "array_max(embedding) > 0 OR array_min(embedding) < 0"
    embeddings = load(spark, data_dir, "embeddings").filter(is_nonzero)
    with usable_points(embeddings, "embedding", EMBEDDING_WIDTH, directions) as points:
        return KMeans(geometry, seed=seed).fit(points, k)


def median_clustering_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    distance: DistanceFunction = manhattan,
    centre: CentreRule = LOWER_MEDIAN,
    k: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster the samples with a custom centroid aggregate. The default, the exact median, is robust to outliers."""
    with usable_points(
        load(spark, data_dir, "point_samples"), "points", POINT_WIDTH
    ) as points:
        clusters = AggregateClustering(distance, centre, seed=seed).fit(points, k)
    return Warehouse(spark, output_dir).replace("km_median_results", clusters)


def cluster_profile_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster the samples and profile each stored cluster with the exact quartiles of every feature."""
    warehouse = Warehouse(spark, output_dir)
    with usable_points(
        load(spark, data_dir, "point_samples"), "points", POINT_WIDTH
    ) as points:
        clusters = sorted(
            warehouse.replace("km_profiled", KMeans(seed=seed).fit(points, k)).take(k)
        )
        profile = profile_clusters(points, [cluster.centroid for cluster in clusters])
    return warehouse.replace(
        "km_profile",
        profile.withColumn("num_iterations", lit(clusters[0].num_iterations)),
    )


def vector_codebook_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Quantise the samples to a codebook of `k` vectors in a fixed number of passes, and write each sample's code."""
    samples = load(spark, data_dir, "point_samples")
    return store_codebook(
        samples,
        "pid",
        "points",
        POINT_WIDTH,
        Warehouse(spark, output_dir),
        "sample",
        k,
        seed,
    )


def embedding_codebook_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Quantise the embeddings to a codebook of `k` vectors, whose codes group similar embeddings."""
    embeddings = load(spark, data_dir, "embeddings")
    warehouse = Warehouse(spark, output_dir)
    return store_codebook(
        embeddings,
        "vec_id",
        "embedding",
        EMBEDDING_WIDTH,
        warehouse,
        "embedding",
        k,
        seed,
    )


def store_codebook(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    width: int,
    warehouse: Warehouse,
    prefix: str,
    k: int,
    seed: int,
) -> DataFrame:
    """Overwrite and return `<prefix>_codebook`. Write each row's code to `<prefix>_codes`, or null if unassigned."""
    with usable_points(df, vector_col, width) as points:
        codebook = warehouse.replace(
            f"{prefix}_codebook", ParallelSeeding(seed=seed).codebook(points, k)
        )
    centroids = [row.centre for row in sorted(codebook.take(k))]
    code = (
        nearest_cluster(vector_col, centroids, MATMUL_EUCLIDEAN)
        if centroids
        else lit(None).cast("int")
    )
    warehouse.replace(f"{prefix}_codes", df.select(key_col, code.alias("code")))
    return codebook
