"""Jobs for array math and vector assembly, both row-wise and aggregated across rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, count, expr

from fitloom.functions import arrays
from fitloom.functions.text import coordinate_text
from fitloom.operators.packing import unnest
from fitloom.sources.schemas import EMBEDDING_WIDTH
from fitloom.sources.tables import load


def array_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, mean and sample standard deviation of each row's first array."""
    return load(spark, data_dir, "array_pairs").select(
        "id",
        array_min("array1").alias("min_value"),
        array_max("array1").alias("max_value"),
        arrays.array_mean("array1").alias("mean_value"),
        arrays.array_stddev("array1").alias("stddev_value"),
    )


def array_add_subtract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact element-wise sum and difference of each row's arrays. `status` explains null results."""
    status_expr = """CASE WHEN array1 IS NULL OR array2 IS NULL THEN 'null_array'
                     WHEN array_size(array1) != array_size(array2) THEN 'unequal'
                     ELSE 'ok' END"""
    return load(spark, data_dir, "array_pairs").select(
        "id",
        expr(status_expr).alias("status"),
        arrays.array_add("array1", "array2", "bigint").alias("added"),
        arrays.array_sub("array1", "array2", "bigint").alias("subtracted"),
    )


def array_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all elements of each row's two arrays, using only built-in expressions."""
    total = arrays.array_total("array1", "array2").alias("total")
    return load(spark, data_dir, "array_pairs").select("id", total)


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared Euclidean distance between each row's two arrays."""
    distance = arrays.squared_distance("array1", "array2").alias("distance")
    return load(spark, data_dir, "array_pairs").select("id", distance)


def unnest_in_lockstep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip and explode each row's two arrays into one row per element position."""
    pairs_df = load(spark, data_dir, "array_pairs")
    exploded_df = unnest(
        pairs_df, ["array1", "array2"], keep=["id"], position="element_no"
    )
    return exploded_df.toDF("id", "element_no", "value1", "value2")


def build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each house's features into one array, with a leading 1 for the intercept."""
    features = arrays.feature_vector("tax", "bath", "size").alias("features")
    return load(spark, data_dir, "houses").select("id", "price", features)


def vector_mean_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding centroid for each label, excluding incomplete embeddings."""
    centroid = arrays.vector_mean("embedding", EMBEDDING_WIDTH).alias("centroid")
    return (
        load(spark, data_dir, "embeddings")
        .filter(arrays.is_complete_vector("embedding", EMBEDDING_WIDTH))
        .groupBy("label")
        .agg(count("*").alias("num_rows"), centroid)
    )


def format_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each house's tax and size as a coordinate string, using only built-in expressions."""
    coord = coordinate_text("tax", "size").alias("coord")
    return load(spark, data_dir, "houses").select(coord, "tax", "size")
