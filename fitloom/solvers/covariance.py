"""Standard deviations and generalised inverses of covariance matrices accumulated in double precision."""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# A standard deviation below this fraction of the mean is floating-point noise on a constant column.
_CONSTANT_TOLERANCE = 1e-14
# A direction whose eigenvalue in the correlation matrix is below this has lost most of its precision.
_SMALL_EIGENVALUE_THRESHOLD = 1e-10


def deviations(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Return the standard deviations, with exactly 0 for constant columns."""
    std = np.sqrt(np.maximum(np.diagonal(cov, axis1=-2, axis2=-1), 0))
    return np.where(std > _CONSTANT_TOLERANCE * np.abs(mean), std, 0.0)


def reciprocal(values: np.ndarray) -> np.ndarray:
    """Return `1 / values`, with 0 wherever the input is 0."""
    return np.divide(1.0, values, out=np.zeros(np.shape(values)), where=values != 0)


def generalised_inverse(
    mean: np.ndarray, cov: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalised inverse and the rank of each covariance matrix.

    Rank is computed from the correlation matrix, so it is independent of units and row count.
    """
    inverse_scale, eigenvalues, eigenvectors = _principal_axes(mean, cov)
    tolerance = _EPSILON * (
        256 * mean.shape[1] + 4 * np.max(np.abs(mean) * inverse_scale, axis=1)
    )
    truncated_eigenvalues = np.where(eigenvalues > tolerance[:, None], eigenvalues, 0.0)
    whitening = (
        inverse_scale[:, :, None]
        * eigenvectors
        * reciprocal(np.sqrt(truncated_eigenvalues))[:, None, :]
    )
    return whitening @ whitening.mT, np.count_nonzero(truncated_eigenvalues, axis=1)


def preconditioning_basis(mean: np.ndarray, cov: np.ndarray) -> np.ndarray | None:
    """Return a basis for each matrix that isolates every near-singular direction in its own column.

    Re-aggregating in this basis preserves precision in those directions. Well-conditioned matrices
    get the identity, and the result is None if all matrices are well-conditioned.
    """
    inverse_scale, eigenvalues, eigenvectors = _principal_axes(mean, cov)
    is_ill_conditioned = np.count_nonzero(
        eigenvalues > _SMALL_EIGENVALUE_THRESHOLD, axis=1
    ) < np.count_nonzero(inverse_scale, axis=1)
    if not is_ill_conditioned.any():
        return None
    return np.where(
        is_ill_conditioned[:, None, None],
        inverse_scale[:, :, None] * eigenvectors,
        np.eye(mean.shape[1]),
    )


def zero_noise_directions(
    basis: np.ndarray, mean: np.ndarray, cov: np.ndarray, cov_in_basis: np.ndarray
) -> np.ndarray:
    """Zero out the basis vectors whose variance comes only from rounding error in the original columns."""
    magnitudes = np.einsum(
        "gi,gij->gj", np.abs(mean) + deviations(mean, cov), np.abs(basis)
    )
    return basis * (deviations(magnitudes, cov_in_basis) > 0)[:, None, :]


def _principal_axes(
    mean: np.ndarray, cov: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inverse standard deviations, and the eigenvalues and eigenvectors of the correlation matrices."""
    inverse_scale = reciprocal(deviations(mean, cov))
    correlation = cov * inverse_scale[:, :, None] * inverse_scale[:, None, :]
    return inverse_scale, *np.linalg.eigh(
        np.where(np.isfinite(correlation), correlation, 0.0)
    )
