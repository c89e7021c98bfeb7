"""Fit many regularised linear classifiers on the same rows, sharing every pass over the data.

MLlib has no squared hinge loss and fits one model at a time. Here each model has its own L-BFGS optimiser
(OWL-QN under an L1 penalty; Andrew and Gao, 2007), and one pass evaluates the current weights of all models
as a single matrix product. Passes dominate the cost on a cluster, so the optimiser is preconditioned with
per-feature curvature and the correlations between the largest-norm features. A typical fit takes about ten passes.
"""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np

from opinionflow.ml.matrix import Block
from opinionflow.ml.passes import Iteration, AggregationPass

MAX_CORRELATED_FEATURES = 96
# Add the curvature of this many pseudo-rows to every feature, so updates to rare features do not overshoot.
EXTRA_ROWS = 4
HISTORY_SIZE = 7
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-6
# Hinge loss smoothing is reduced until the relative smoothing gap falls below this multiple of the tolerance.
SMOOTHING_TOLERANCE_FACTOR = 10
MAX_SMOOTHING_GAP = 0.05

# Each step makes many small NumPy calls, so concurrent fits step one at a time to avoid GIL contention.
_step_lock = threading.Lock()


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its pass limit and its result cannot report non-convergence."""


@dataclass(frozen=True)
class Objective:
    """l1_ratio * |w| + (1 - l1_ratio) * w^2 / 2 + c * sum(class weight * loss); the intercept is not penalised.

    The label `positive` is the positive class, and all other labels are negative.
    """

    loss: str
    c: float
    l1_ratio: float
    class_weights: tuple[float, ...]
    positive: int = 1


class Solution(NamedTuple):
    """A model's final coefficients, the number of data passes it used, and whether it converged."""

    weights: np.ndarray
    intercept: float
    passes: int
    converged: bool


class _EvaluatedPoint(NamedTuple):
    """The objective divided by c, evaluated at `weights`: its smoothed `value`, smoothing gap and derivatives."""

    weights: np.ndarray
    value: float
    rounding_gap: float
    gradient: np.ndarray
    curvature: np.ndarray


def _squared_hinge(margins: np.ndarray, _rounding: float):
    slack = np.maximum(1 - margins, 0)
    return slack**2, 0 * margins, 2 * slack, 2 * np.clip(2 - margins, 0.02, 1)


def _hinge(margins: np.ndarray, rounding: float):
    distance = np.abs(1 - margins)
    slack = np.maximum(1 - margins, 0)
    neg_grad = np.minimum(slack / rounding, 1)
    smoothed_loss = neg_grad * (slack - neg_grad * rounding / 2)
    return (
        smoothed_loss,
        slack - smoothed_loss,
        neg_grad,
        1 / (np.maximum(distance, rounding) * (1 + distance**2)),
    )


def _logistic(margins: np.ndarray, _rounding: float):
    exp_term = np.exp(-np.minimum(np.abs(margins), 40))
    neg_grad = np.where(margins > 0, exp_term, 1) / (1 + exp_term)
    return (
        np.log1p(exp_term) + np.maximum(-margins, 0),
        0 * margins,
        neg_grad,
        exp_term / (1 + exp_term) ** 2,
    )


# Each function returns the per-row loss, smoothing gap, negative gradient and smoothed curvature.
LOSSES = {"squared_hinge": _squared_hinge, "hinge": _hinge, "logistic": _logistic}


def _evaluate(
    block: Block, request: tuple[Sequence[Objective], Sequence[float], np.ndarray]
):
    objectives, smoothing_widths, weights = request
    scores = np.ascontiguousarray(block.times(weights).T)
    totals = np.zeros((len(objectives), 2))
    grads = np.empty_like(scores)
    curvatures = np.empty_like(scores)

    @cache
    def get_weights_and_signs(
        class_weights: tuple[float, ...], positive_label: int
    ) -> tuple[np.ndarray, ...]:
        row_weights = np.asarray(class_weights)[block.labels]
        signs = 2 * (block.labels == positive_label).astype(np.float32) - 1
        return row_weights, signs, -row_weights * signs

    for i, (objective, smoothing_width) in enumerate(zip(objectives, smoothing_widths)):
        row_weights, signs, grad_scale = get_weights_and_signs(
            objective.class_weights, objective.positive
        )
        loss, smoothing_gap, neg_grad, curvature = LOSSES[objective.loss](
            scores[i] * signs, smoothing_width
        )
        totals[i] = row_weights @ loss, row_weights @ smoothing_gap
        grads[i], curvatures[i] = grad_scale * neg_grad, row_weights * curvature
    return (
        totals,
        block.transposed_times(grads.T).T,
        block.transposed_times(curvatures.T, power=2).T,
    )


def column_sum_squares(block: Block, _=None):
    """Return the sum of squares of each column."""
    return (block.transposed_times(np.ones((len(block.labels), 1)), power=2)[:, 0],)


def gram_matrix(block: Block, columns: np.ndarray):
    """Return the pairwise dot products of the given columns."""
    dense = block.dense_columns(columns)
    return ((dense.T @ dense).astype(float),)


class _MatrixStats(NamedTuple):
    """Statistics shared by all models: the matrix shape, its largest-norm columns and their cosine similarities."""

    height: float
    width: int
    heavy: np.ndarray
    correlations: np.ndarray


class _Optimizer:
    """The L-BFGS optimiser for one model. `run` yields weights to evaluate and receives the aggregated results."""

    def __init__(self, objective: Objective, stats: _MatrixStats, tolerance: float):
        reg_strength = np.append(np.ones(stats.width - 1), 0.0) / objective.c
        self.l1 = objective.l1_ratio * reg_strength
        self.l2 = (1 - objective.l1_ratio) * reg_strength
        self.sparse = objective.l1_ratio > 0
        self.shape = stats
        self.tolerance = tolerance
        self.extra_share = EXTRA_ROWS * (1 - objective.l1_ratio) / stats.height
        self.weights = np.zeros(stats.width)
        self.rounding = 1.0
        self.steps = deque(maxlen=HISTORY_SIZE)

    def run(self) -> Generator[np.ndarray, tuple, None]:
        point = yield from self._visit(self.weights)
        initial = point.value + point.rounding_gap
        values = [point.value]
        curvature = point.curvature
        for iteration in count(1):
            trial = yield from self._line_search(point, curvature)
            if trial is None and self.steps:
                self.steps.clear()
                continue
            progress = 0.0
            if trial is not None:
                self.steps.append(
                    np.float32(
                        [trial.weights - point.weights, trial.gradient - point.gradient]
                    )
                )
                point, self.weights, curvature = (
                    trial,
                    trial.weights,
                    (curvature + trial.curvature) / 2,
                )
                values.append(point.value)
                # Look back over a third of all iterations, so slow progress is not mistaken for convergence.
                window = max(3, iteration // 3)
                progress = (
                    values[-1 - window] - point.value
                    if len(values) > window
                    else np.inf
                )
            if (
                point.rounding_gap
                > min(SMOOTHING_TOLERANCE_FACTOR * self.tolerance, MAX_SMOOTHING_GAP)
                * point.value
            ):
                if progress < 0.3 * point.rounding_gap:
                    self.rounding /= 4
                    point = yield from self._visit(point.weights)
                    values = [point.value]
            elif (
                progress
                <= self.tolerance * min(point.value, abs(initial - point.value))
                + 0.3 * point.rounding_gap
            ):
                return

    def _visit(
        self, weights: np.ndarray
    ) -> Generator[np.ndarray, tuple, _EvaluatedPoint]:
        (loss, smoothing_gap), grad, curvature = yield weights
        l2_grad = self.l2 * weights
        penalty = (l2_grad * weights / 2 + self.l1 * np.abs(weights)).sum()
        return _EvaluatedPoint(
            weights,
            loss + penalty,
            smoothing_gap,
            grad + l2_grad,
            curvature.astype(float),
        )

    def _line_search(
        self, point: _EvaluatedPoint, curvature: np.ndarray
    ) -> Generator[np.ndarray, tuple, _EvaluatedPoint | None]:
        """Backtrack along the quasi-Newton direction. L1-penalised weights that would change sign are set to 0."""
        grad, orthant = point.gradient, None
        if self.sparse:
            grad_at_zero = grad - np.clip(grad, -self.l1, self.l1)
            grad = np.where(
                point.weights == 0,
                grad_at_zero,
                grad + self.l1 * np.sign(point.weights),
            )
            orthant = np.sign(np.where(point.weights == 0, -grad, point.weights))
        direction = -self._newton_step(point, grad, curvature)
        step_size = 1.0
        while (
            step_size >= MIN_STEP_SIZE
            and -_dot(grad, direction) * step_size > 1e-7 * point.value
        ):
            weights = point.weights + step_size * direction
            if self.sparse:
                weights[:-1] *= weights[:-1] * orthant[:-1] > 0
            trial = yield from self._visit(weights)
            predicted = _dot(grad, point.weights - weights)
            actual = point.value - trial.value
            if actual > SUFFICIENT_DECREASE * max(predicted, 0):
                return trial
            step_size *= (
                np.clip(predicted / (2 * (predicted - actual)), 0.1, 0.5)
                if predicted > actual
                else 0.1
            )
        return None

    def _newton_step(
        self, point: _EvaluatedPoint, grad: np.ndarray, curvature: np.ndarray
    ) -> np.ndarray:
        """Run the L-BFGS two-loop recursion over the free weights (those not held at 0 by the L1 penalty).

        Uses single precision, matching the passes that compute the gradients.
        """
        is_free = (point.weights != 0) | (grad != 0) | (self.l1 == 0)
        history = [pair * is_free for pair in self.steps] if self.sparse else self.steps
        history = [(s, y, s_dot_y) for s, y in history if (s_dot_y := s @ y) > 1e-14]
        q, alphas = grad.astype(np.float32), []
        for s, y, s_dot_y in reversed(history):
            alphas.append(s @ q / s_dot_y)
            q -= alphas[-1] * y
        last_y = history[-1][1] if history else q
        step, preconditioned_y = self._precondition(
            np.stack([q, last_y]), point.weights, curvature, is_free
        )
        if history:
            step *= history[-1][2] / (last_y @ preconditioned_y)
        for (s, y, s_dot_y), alpha in zip(history, reversed(alphas)):
            step += s * (alpha - y @ step / s_dot_y)
        return step

    def _precondition(
        self,
        vectors: np.ndarray,
        weights: np.ndarray,
        curvature: np.ndarray,
        is_free: np.ndarray,
    ):
        """Apply an approximate inverse Hessian. The L1 penalty has no curvature, so a damping term is added for it."""
        top_columns = self.shape.heavy
        ridge = (
            self.l2
            + 0.3 * self.l1
            + self.extra_share * curvature[-1]
            + 1e-4 * curvature
            + 1e-12
        )
        scale = np.sqrt(curvature[top_columns]) * is_free[top_columns]
        damping = self.l1[top_columns] / (np.abs(weights[top_columns]) + 0.01)
        hessian = self.shape.correlations * np.outer(scale, scale) + np.diag(
            ridge[top_columns] + damping
        )
        preconditioned = vectors / (curvature + ridge).astype(vectors.dtype)
        preconditioned[:, top_columns] = np.linalg.solve(
            hessian, vectors[:, top_columns].T
        ).T
        return preconditioned


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without starting BLAS threads, which would contend with those of concurrent fits."""
    return np.einsum("i,i", left, right)


def minimize(
    objectives: Sequence[Objective], tolerance: float, max_passes: Sequence[int]
) -> Iteration[list[Solution]]:
    """Minimise all objectives. A model converges once its recent relative improvement falls below `tolerance`.

    A model that reaches its `max_passes` first is returned with its current weights and marked as not converged.
    """
    (sq_norms,) = yield AggregationPass(column_sum_squares)
    top_columns = np.argsort(-sq_norms, kind="stable")[
        : min(MAX_CORRELATED_FEATURES, np.count_nonzero(sq_norms))
    ]
    (gram,) = yield AggregationPass(gram_matrix, top_columns)
    stats = _MatrixStats(
        sq_norms[-1],
        len(sq_norms),
        top_columns,
        gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())),
    )
    optimizers = [_Optimizer(objective, stats, tolerance) for objective in objectives]
    runs = [optimizer.run() for optimizer in optimizers]
    trials = {i: next(run) for i, run in enumerate(runs)}
    pass_counts = [0] * len(runs)
    while active_models := [i for i in trials if pass_counts[i] < max_passes[i]]:
        points = np.array([trials[i] for i in active_models], np.float32).T
        request = (
            [objectives[i] for i in active_models],
            [optimizers[i].rounding for i in active_models],
            points,
        )
        sums = yield AggregationPass(_evaluate, request, 2 * points.nbytes)
        with _step_lock:
            for i, model_sums in zip(active_models, zip(*sums)):
                pass_counts[i] += 1
                try:
                    trials[i] = runs[i].send(model_sums)
                except StopIteration:
                    del trials[i]
    return [
        Solution(
            optimizer.weights[:-1] + 0.0,
            float(optimizer.weights[-1]),
            pass_counts[i],
            i not in trials,
        )
        for i, optimizer in enumerate(optimizers)
    ]
