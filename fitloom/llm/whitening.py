"""Whiten embeddings by projecting them onto their leading principal components, scaled to unit variance.

The covariance matrix is never materialized. Each pass over the cached vectors multiplies a narrow
block by X^T X, where X is the centred data, and returns one partial product per task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from fitloom.functions.arrays import is_complete_vector
from fitloom.llm.subspace import NOISE_FLOOR, leading_eigenpairs
from fitloom.operators.blocks import VectorBlocks
from fitloom.runtime import ScratchSpace
from fitloom.solvers.columnar import to_lists, to_matrix


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening transform fitted on `n` distinct vectors.

    The vectors sum to `n * origin + excess`, where `origin` is the mean rounded to integers. This avoids
    precision loss for a large mean and keeps the sum of integer vectors exact. The columns of
    `components` are unit eigenvectors of the population covariance (divisor `n`), sorted by descending
    `variances`, each with its largest-magnitude entry positive. `identity_error` is the maximum absolute
    difference between the whitened covariance and the identity matrix, measured in a separate pass.
    """

    n: int
    origin: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def covers(self, vector_col: str) -> Column:
        """Return true for finite vectors of the fitted dimension, and false or null otherwise."""
        return is_complete_vector(vector_col, len(self.origin))

    def whiten(self, vector_col: str) -> Column:
        """Whiten vectors without a shuffle. Return one double per component, or null if `covers` is not true."""

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            is_missing = vectors.is_null().to_numpy(zero_copy_only=False)
            whitened = np.zeros((len(vectors), len(self.variances)))
            if not is_missing.all():
                whitened[~is_missing] = self.project(
                    to_matrix(vectors, len(self.origin))
                )
            return to_lists(whitened, is_missing)

        valid_vector = when(
            self.covers(vector_col), col(vector_col).cast("array<double>")
        )
        return arrow_udf(whiten_batch, "array<double>")(valid_vector)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.origin - self.excess / self.n) @ (
            self.components / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", k: int = 16, seed: int = 0
) -> WhiteningModel:
    """Fit up to `k` components on the distinct vectors, so duplicates carry no extra weight.

    Vectors that are null, empty, or contain a null or non-finite entry are excluded. Only vectors of the
    most common length are used, with ties going to the longer. Zero-variance directions are dropped,
    so n vectors yield at most n - 1 components and empty input yields none. Components with equal
    variances form an arbitrary orthonormal basis. Other columns are ignored.
    """
    vectors = df.select(col(vector_col).cast("array<double>").alias("x"))
    with ScratchSpace(df.sparkSession) as scratch:
        # Filter after staging to avoid recomputing a derived vector column for each predicate.
        distinct = scratch.stage(vectors.distinct()).filter(
            is_complete_vector("x", size("x"))
        )
        width_counts = distinct.groupBy(size("x").alias("width")).count()
        [most_common] = width_counts.agg(F.max(struct("count", "width"))).first()
        if most_common is None:
            return WhiteningModel(
                0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
            )
        n, width = most_common
        with VectorBlocks(
            distinct.filter(size("x") == width), col("x"), width
        ) as blocks:
            return _fit(blocks, n, k, seed)


def _fit(blocks: VectorBlocks, n: int, k: int, seed: int) -> WhiteningModel:
    origin = np.rint(blocks.total(lambda x: x.sum(axis=0), blocks.width) / n)
    excess = blocks.total(lambda x: (x - origin).sum(axis=0), blocks.width)

    def subtract_mean(x: np.ndarray) -> np.ndarray:
        return x - origin - excess / n

    def covariance_matmul(block: np.ndarray) -> np.ndarray:
        return (
            blocks.total(lambda x: _gram_matmul(subtract_mean(x), block), *block.shape)
            / n
        )

    [total_variance] = blocks.total(lambda x: np.square(subtract_mean(x)).sum(), 1) / n
    variances, components, _ = leading_eigenpairs(
        covariance_matmul, blocks.width, k, seed
    )
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
    )
    mask = variances > NOISE_FLOOR * total_variance
    model = WhiteningModel(
        n,
        origin,
        excess,
        (components * signs)[:, mask],
        variances[mask],
        float(total_variance),
    )
    if not mask.any():
        return model

    identity = np.eye(mask.sum())
    covariance = (
        blocks.total(
            lambda x: _gram_matmul(model.project(x), identity), *identity.shape
        )
        / n
    )
    return replace(model, identity_error=float(np.abs(covariance - identity).max()))


def _gram_matmul(x: np.ndarray, block: np.ndarray) -> np.ndarray:
    return x.T @ (x @ block)
