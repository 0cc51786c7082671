"""Standardize and normalize feature vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.arrays import is_complete_vector, vector_mean
from fitloom.functions.sql_text import quoted
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.covariance import deviations, reciprocal


class ScalingStats(NamedTuple):
    """The mean and population standard deviation of each feature."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector_column: str, width: int) -> ScalingStats:
        """Compute statistics over the complete vectors in one pass. All values are 0 if there are none."""
        variance_exprs = ", ".join(
            f"var_pop({quoted(vector_column)}[{dim}])" for dim in range(width)
        )
        complete_df = df.filter(is_complete_vector(vector_column, width))
        [stats_row] = complete_df.agg(
            vector_mean(vector_column, width), expr(f"array({variance_exprs})")
        ).collect()
        mean, variance = np.nan_to_num(np.array(stats_row, float))
        return cls(mean, deviations(mean, np.diag(variance)))

    @classmethod
    def from_table(cls, df: DataFrame) -> ScalingStats:
        """Load statistics from a DataFrame produced by `to_table`."""
        return cls(*np.array(df.select(*cls._fields).first()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a single-row DataFrame, to be stored with the model that depends on them."""
        row = (self.mean.tolist(), self.deviation.tolist())
        return create_local_dataframe(
            spark, [row], "mean array<double>, deviation array<double>"
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Standardize the rows of a matrix to z-scores, mapping constant features to 0."""
        return (vectors - self.mean) * reciprocal(self.deviation)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row of a matrix to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
