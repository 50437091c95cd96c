"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

See Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", parts I and
II. Each iteration uses matrix products and converges quadratically. The update divides by the
eigenvalue gaps, so eigenvectors with clustered eigenvalues are only orthogonalized. Each cluster
is then solved as a separate subproblem, shifted to zero so that its relative gaps are large.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 30
# Eigenvalues are well separated if their gap exceeds this multiple of the current error.
_GAP_OVER_ERROR = 1e3
_EPSILON = np.finfo(float).eps


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace.
    """
    values, vectors = refine_eigenpairs(matrix, compute_float32_eigenvectors(matrix))
    order = np.argsort(-values, kind="stable")
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))]
    return values[order], (vectors * np.sign(largest_entries))[:, order]


def compute_float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute approximate eigenvectors after scaling the matrix and casting it to float32."""
    return np.linalg.eigh(
        (matrix / _eigenvalue_bound(matrix)).astype(np.float32)
    ).eigenvectors


def refine_eigenpairs(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine approximate eigenvectors to double precision and return eigenvalues and vectors."""
    scale = _eigenvalue_bound(matrix)
    matrix = matrix / scale
    vectors = vectors.astype(float)
    tolerance = 8 * len(matrix) * _EPSILON
    for _ in range(MAX_STEPS):
        ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        coupling = (projected + projected.T) / 2 + ortho_error * values
        np.fill_diagonal(coupling, 0)

        error = np.abs(coupling).max()
        labels = _cluster_eigenvalues(
            values, max(_GAP_OVER_ERROR * error, _EPSILON**0.5)
        )
        separated = labels != labels[:, None]
        correction = np.divide(
            coupling, values - values[:, None], out=ortho_error / 2, where=separated
        )
        vectors += vectors @ correction
        if max(error, np.abs(ortho_error).max()) <= tolerance:
            return values * scale, vectors

        for label in np.flatnonzero(np.bincount(labels) > 1):
            members = labels == label
            vectors[:, members] = _untangle(
                matrix, vectors[:, members], values[members], tolerance
            )
    raise np.linalg.LinAlgError(f"the eigenvectors did not settle in {MAX_STEPS} steps")


def _eigenvalue_bound(matrix: np.ndarray) -> float:
    """Return a positive upper bound on the magnitude of the eigenvalues."""
    return np.linalg.norm(matrix, np.inf) or 1.0


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> np.ndarray:
    order = np.argsort(values)
    labels = np.zeros(len(values), int)
    labels[order[1:]] = np.cumsum(np.diff(values[order]) > max_gap)
    return labels


def _untangle(
    matrix: np.ndarray, basis: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Rotate a cluster's basis into eigenvectors, unless it is already within tolerance."""
    shift = (values.min() + values.max()) / 2
    block = basis.T @ (matrix @ basis - shift * basis)
    if np.abs(np.tril(block, -1)).max() <= tolerance / 2:
        return basis
    return basis @ compute_float32_eigenvectors(block)
