"""Tests for the executor-side numerical helpers, using dense NumPy results as the reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from opinionflow.ml.matrix import Block, CooMatrix
from opinionflow.ml.solver import ConvergenceError, Objective, minimize
from opinionflow.ml.svd import compute_truncated_svd
from tests import brute_force


def sparse_matrix(height, width, seed=0):
    """Generate a random matrix whose columns get sparser from left to right, mimicking word frequencies."""
    rng = np.random.default_rng(seed)
    return rng.random((height, width)) * (
        rng.random((height, width)) < 2 / np.arange(2, width + 2) ** 0.8
    )


def run_iteration_locally(x, y, iteration):
    design = np.column_stack([x, np.ones(len(x))])
    blocks = [
        Block(CooMatrix.from_dense(design[rows]), y[rows])
        for rows in (slice(0, None, 2), slice(1, None, 2))
    ]
    sums = None
    while True:
        try:
            block_fn, argument, _ = iteration.send(sums)
        except StopIteration as stop:
            return stop.value
        sums = tuple(map(sum, zip(*[block_fn(block, argument) for block in blocks])))


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 40), st.integers(0, 60), st.integers(1, 3), st.integers(0, 99))
def test_sparse_products_match_dense_products(height, width, num_vectors, seed):
    x = sparse_matrix(height, width, seed)
    rng = np.random.default_rng(seed)
    coo = CooMatrix.from_dense(x)
    right = rng.random((width, num_vectors))
    left = rng.random((height, num_vectors))
    block = Block(coo, np.zeros(height))
    column_indices = rng.permutation(width)[: width // 2]
    np.testing.assert_allclose(coo.times(right), x @ right)
    np.testing.assert_allclose(block.times(right), x @ right, rtol=1e-5)
    np.testing.assert_allclose(
        block.transposed_times(left, power=2), (x**2).T @ left, rtol=1e-5
    )
    np.testing.assert_allclose(
        block.dense_columns(column_indices), x[:, column_indices], rtol=1e-6
    )


@pytest.mark.parametrize("shape", [(60, 300), (500, 80)])
@pytest.mark.parametrize("c", [0.01, 1, 30])
def test_solver_converges_near_the_optimum_for_every_loss(shape, c):
    x = sparse_matrix(*shape)
    rng = np.random.default_rng(1)
    signal = x @ rng.standard_normal(x.shape[1]) + rng.standard_normal(len(x))
    y = (signal > np.quantile(signal, 0.2)).astype(int)
    class_weights = tuple(len(y) / (2 * np.bincount(y)))
    configs = [
        ("hinge", 0),
        ("squared_hinge", 0),
        ("logistic", 0),
        ("logistic", 0.5),
        ("logistic", 1),
    ]
    objectives = [
        Objective(loss, c, l1_ratio, class_weights) for loss, l1_ratio in configs
    ]
    solutions = run_iteration_locally(
        x, y, minimize(objectives, 3e-3, [2_000] * len(configs))
    )
    for (loss, l1_ratio), solution in zip(configs, solutions):
        objective_value = brute_force.objective(
            x, y, solution.weights, solution.intercept, loss, c, l1_ratio
        )
        assert solution.converged
        assert objective_value <= (
            1.05 if loss == "hinge" else 1.01
        ) * brute_force.min_objective(x, y, loss, c, l1_ratio)


@pytest.mark.parametrize(
    ("height", "width", "count"),
    [(400, 900, 20), (30, 200, 40), (200, 12, 20), (9, 5, 3)],
)
def test_truncated_svd_matches_top_singular_values(height, width, count):
    x = sparse_matrix(height, width)
    x[: height // 10, width // 2 :] = 0.1
    components = run_iteration_locally(
        x, np.zeros(height), compute_truncated_svd(count, seed=1, max_passes=50)
    )
    rank = min(np.linalg.matrix_rank(x), count)
    actual = ((x @ components[:, :rank]) ** 2).sum(axis=0)
    expected = np.linalg.svd(x, compute_uv=False)[:rank] ** 2
    np.testing.assert_allclose(
        components.T @ components, np.diag(np.arange(count) < rank), atol=1e-9
    )
    np.testing.assert_allclose(actual[:10], expected[:10], rtol=0.01)
    assert (
        0.99 * expected.sum() <= actual.sum() <= expected.sum() * (1 + 1e-9)
        and (np.diff(actual) <= 0).all()
    )


def test_truncated_svd_raises_when_not_converged():
    with pytest.raises(ConvergenceError):
        run_iteration_locally(
            sparse_matrix(400, 900),
            np.zeros(400),
            compute_truncated_svd(20, seed=1, max_passes=1),
        )
