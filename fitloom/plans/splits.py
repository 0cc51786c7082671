"""Train/test splits of the patients table: seeded, unseeded and exact-ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.draws import random_uniform
from fitloom.operators.numbering import number_stored
from fitloom.operators.splitting import (
    split_at_random,
    split_by_key,
    split_by_random_column,
    split_exactly,
)
from fitloom.sources.layout import repartition_round_robin
from fitloom.sources.tables import load, series
from fitloom.sources.warehouse import Warehouse

SEEDED_SPLIT_TABLE = "patients_train_test"


def store_seeded_split(
    patients: DataFrame, warehouse: Warehouse, seed: int = 0
) -> DataFrame:
    """Repartition the patients evenly, assign each id to train or test, and overwrite the split table."""
    return warehouse.replace(
        SEEDED_SPLIT_TABLE, split_by_key(repartition_round_robin(patients), "id", seed)
    )


def seeded_split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save a reproducible, approximately 80/20 split that keeps all of a patient's rows in the same set."""
    return store_seeded_split(
        load(spark, data_dir, "patients"), Warehouse(spark, output_dir), seed
    )


def unseeded_split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split rows approximately 80/20 and save the result so that all readers see the same split."""
    # Generate random values after the shuffle so that task retries cannot drop or duplicate rows.
    split_df = split_at_random(
        repartition_round_robin(load(spark, data_dir, "patients"))
    )
    return Warehouse(spark, output_dir).replace("patients_random_split", split_df)


def exact_split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save an exact 80/20 split, assigning the rows with the lowest random values to the training set."""
    split_df = split_exactly(number_stored(load(spark, data_dir, "patients")), seed)
    return Warehouse(spark, output_dir).replace("patients_exact_split", split_df)


def seeded_random_vector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save row ids for the patients and a reproducible uniform random value for each."""
    warehouse = Warehouse(spark, output_dir)
    num_rows = load(spark, data_dir, "patients").count()
    row_ids = warehouse.replace("patient_row_ids", series(spark, 1, num_rows, "row_id"))
    return warehouse.replace(
        "patient_random_numbers", _with_random_column(row_ids, seed)
    )


def random_vector_split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Split rows reproducibly without a key, using the seeded random vector's value for each row number.

    Each value depends only on the row number and seed, so the vector does not need to be stored or joined.
    """
    patients = number_stored(load(spark, data_dir, "patients")).rows.withColumnRenamed(
        "rownum", "row_id"
    )
    split_df = split_by_random_column(_with_random_column(patients, seed))
    return Warehouse(spark, output_dir).replace("patients_row_split", split_df)


def _with_random_column(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("random", random_uniform("row_id", seed, "vector"))
