"""Truncated SVD: the top right singular vectors of a distributed sparse matrix, without centring.

MLlib's SVD takes one pass per Lanczos vector, which adds up to hundreds of passes. Subspace iteration updates all
vectors in each pass, and needs only a few when initialized with the exact solution for the highest-norm columns.
"""

from __future__ import annotations

import numpy as np

from opinionflow.ml.matrix import Block
from opinionflow.ml.passes import Iteration, AggregationPass
from opinionflow.ml.solver import ConvergenceError, column_sum_squares, gram_matrix

INITIAL_COLUMNS_PER_VECTOR = 4
OVERSAMPLING_VECTORS = 16
RANDOM_VECTORS = 8
# Converged once the relative gain in the eigenvalue sum and in each leading eigenvalue is within this tolerance.
TOLERANCE, LEADING_VECTORS = 1e-3, 10
EIGENVALUE_TOLERANCE = 1e-10


def _gram(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(float)
    return vectors_f64.T @ vectors_f64


def _projected_gram(block: Block, basis: np.ndarray):
    return (_gram(block.times(basis)),)


def _power_iteration_step(block: Block, basis: np.ndarray):
    projection = block.times(basis)
    return _gram(projection), block.transposed_times(projection)


def _descending_eigenpairs(
    symmetric_matrix: np.ndarray, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    indices = np.flatnonzero(eigenvalues > rtol * eigenvalues[-1])[::-1]
    return eigenvalues[indices], eigenvectors[:, indices]


def _rayleigh_ritz(
    basis_gram: np.ndarray, projected_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values and the coefficients that map the basis to orthonormal Ritz vectors."""
    norms = np.sqrt(basis_gram.diagonal())
    eigenvalues, eigenvectors = _descending_eigenpairs(
        basis_gram / np.outer(norms, norms), 1e-6
    )
    whitening = eigenvectors / np.sqrt(eigenvalues) / norms[:, None]
    ritz_values, rotation = _descending_eigenpairs(
        whitening.T @ projected_gram @ whitening, EIGENVALUE_TOLERANCE
    )
    return ritz_values, whitening @ rotation


def _initialize_basis(sq_norms: np.ndarray, k: int, seed: int) -> Iteration[np.ndarray]:
    top_cols = np.argsort(-sq_norms, kind="stable")[
        : min(INITIAL_COLUMNS_PER_VECTOR * k, np.count_nonzero(sq_norms))
    ]
    (gram,) = yield AggregationPass(gram_matrix, top_cols)
    eigenvectors = _descending_eigenpairs(gram, EIGENVALUE_TOLERANCE)[1][:, :k]
    basis = np.zeros((len(sq_norms), k + RANDOM_VECTORS), np.float32)
    basis[top_cols, : eigenvectors.shape[1]] = eigenvectors
    padding = basis[:, eigenvectors.shape[1] :]
    padding[:] = (
        np.random.default_rng(seed).standard_normal(padding.shape)
        * np.sqrt(sq_norms / sq_norms.sum())[:, None]
    )
    return basis


def compute_truncated_svd(k: int, seed: int, max_passes: int) -> Iteration[np.ndarray]:
    """Return a features x `k` matrix of orthonormal components by descending singular value, zero beyond the rank."""
    (sq_norms,) = yield AggregationPass(column_sum_squares)
    sq_norms[-1] = 0
    components = np.zeros((len(sq_norms) - 1, k))
    if not sq_norms.any():
        return components

    basis = yield from _initialize_basis(sq_norms, k + OVERSAMPLING_VECTORS, seed)
    basis_gram = _gram(basis)
    for _ in range(max_passes):
        projected_gram, next_basis = yield AggregationPass(
            _power_iteration_step, basis, basis.nbytes
        )
        ritz_values, coefficients = _rayleigh_ritz(basis_gram, projected_gram)
        next_basis[-1] = 0
        basis = next_basis @ (coefficients / ritz_values).astype(np.float32)
        basis_gram = _gram(basis)
        # An exact singular vector keeps unit norm; the excess approximates the relative gain in its eigenvalue.
        gains = basis_gram.diagonal()[:k] - 1
        if (
            max(
                np.average(gains, weights=ritz_values[:k]),
                gains[:LEADING_VECTORS].max(),
            )
            <= TOLERANCE
        ):
            break
    else:
        raise ConvergenceError(
            f"the singular vectors did not settle within {max_passes} passes; raise svd_passes"
        )
    (projected_gram,) = yield AggregationPass(_projected_gram, basis, basis.nbytes)
    ritz_vectors = basis[:-1] @ _rayleigh_ritz(basis_gram, projected_gram)[1][:, :k]
    components[:, : ritz_vectors.shape[1]] = ritz_vectors * np.where(
        ritz_vectors.sum(axis=0) < 0, -1, 1
    )
    return components
