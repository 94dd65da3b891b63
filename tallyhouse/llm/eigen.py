"""Mixed-precision eigendecomposition of a symmetric matrix (Ogita and Aishima, JJIAM 2018 and 2019).

All decompositions run in single precision. Double precision is used only for matrix products, and the refinement
converges quadratically. Eigenvalues closer together than the current error can't be refined this way; their subspace
is shifted to zero and solved separately, where single precision can resolve them.
"""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 30
# Eigenvalues form a cluster when their gaps are within this multiple of the error bound.
_CLUSTER_WIDTH = 30
_MACHINE_EPSILON = np.finfo(np.float64).eps


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace. Raises ``ArithmeticError`` if the refinement doesn't reach machine precision, rather than
    returning a less accurate result.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = (matrix / scale + matrix.T / scale) / 2
    vectors = _compute_float32_eigenvectors(matrix)
    for _ in range(MAX_ITERATIONS):
        values, orth_error, off_diag = _compute_residuals(matrix, vectors)
        norm = np.abs(values).max()
        if max(
            np.abs(orth_error).max(), np.abs(off_diag).max() / norm
        ) <= 8 * _MACHINE_EPSILON * np.sqrt(len(matrix)):
            order = np.argsort(-values, kind="stable")
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))]
            )
            return scale * values[order], (vectors * signs)[:, order]
        clusters = _cluster_eigenvalues(
            values, 2 * (_infinity_norm(off_diag) + norm * _infinity_norm(orth_error))
        )
        vectors = vectors + vectors @ _compute_correction(
            values, orth_error, off_diag, clusters
        )
        for members in (
            np.flatnonzero(clusters == label)
            for label in np.flatnonzero(np.bincount(clusters) > 1)
        ):
            vectors[:, members] = _refine_cluster_basis(
                matrix, vectors[:, members], values[members].mean(), norm
            )
    raise ArithmeticError(
        f"the eigenvectors did not converge in {MAX_ITERATIONS} steps"
    )


def _compute_float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.eigh((matrix / np.abs(matrix).max()).astype(np.float32))[1].astype(
        np.float64
    )


def _compute_residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Rayleigh quotients, the orthonormality error and the off-diagonal residual."""
    orth_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = _symmetrise(vectors.T @ (matrix @ vectors))
    values = projected.diagonal() / (1 - orth_error.diagonal())
    np.fill_diagonal(projected, 0)
    return values, orth_error, projected


def _cluster_eigenvalues(values: np.ndarray, error_bound: float) -> np.ndarray:
    """Return a cluster label per eigenvalue, grouping those too close to resolve at the given error bound."""
    order = np.argsort(values)
    clusters = np.empty(len(values), np.int64)
    clusters[order] = np.cumsum(
        np.diff(values[order], prepend=values[order[0]]) > _CLUSTER_WIDTH * error_bound
    )
    return clusters


def _compute_correction(
    values: np.ndarray,
    orth_error: np.ndarray,
    off_diag: np.ndarray,
    clusters: np.ndarray,
) -> np.ndarray:
    """Return the first-order eigenvector correction. Within a cluster it only restores orthogonality."""
    cross_cluster = clusters != clusters[:, None]
    return np.divide(
        off_diag + values * orth_error,
        values - values[:, None],
        out=orth_error / 2,
        where=cross_cluster,
    )


def _refine_cluster_basis(
    matrix: np.ndarray, basis: np.ndarray, shift: float, norm: float
) -> np.ndarray:
    """Rotate a cluster's basis towards its eigenvectors, unless the residual is already within rounding error."""
    projected = _symmetrise(basis.T @ (matrix @ basis - shift * basis))
    if (
        np.abs(projected - np.diag(projected.diagonal())).max()
        <= 4 * _MACHINE_EPSILON * norm
    ):
        return basis
    rotation = _compute_float32_eigenvectors(projected)
    for _ in range(2):
        rotation = (
            rotation + rotation @ (np.eye(len(rotation)) - rotation.T @ rotation) / 2
        )
    return basis @ rotation


def _symmetrise(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _infinity_norm(matrix: np.ndarray) -> float:
    """Return the maximum absolute row sum, an upper bound on the magnitude of every eigenvalue."""
    return np.abs(matrix).sum(axis=1).max()
