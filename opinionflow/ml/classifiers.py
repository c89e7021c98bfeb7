"""Classifier registry, hyperparameters and fitted models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    xxhash64,
)

from opinionflow.functions.binding import large_literal
from opinionflow.ml import encoding
from opinionflow.ml.evaluation import Confusion, count_cells
from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.forest import Forest, RandomForest
from opinionflow.ml.passes import sum_over_batches
from opinionflow.ml.solver import Objective, minimize
from opinionflow.ml.sparse_forest import SparseForest
from opinionflow.ml.training_set import (
    CLASS_WEIGHTS,
    TrainingSet,
    input_columns,
    run_iterations,
)
from opinionflow.settings import require_choice, with_overrides

log = logging.getLogger(__name__)

FINAL_TOLERANCE = 3e-3
MAX_PASSES = 2_000


class ConvergenceSettings(NamedTuple):
    """Solver tolerance and an optional pass limit, applied in addition to each classifier's `max_passes`."""

    tolerance: float = FINAL_TOLERANCE
    passes: int | None = None


@dataclass(frozen=True, eq=False)
class LinearWeights:
    """A fitted linear model that predicts 1 when the weighted feature sum plus the intercept is positive."""

    weights: np.ndarray
    intercept: float
    converged: bool = True

    @staticmethod
    def always(label: int, num_features: int) -> LinearWeights:
        return LinearWeights(np.zeros(num_features), 2.0 * label - 1)

    def predict(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        score = lit(self.intercept)
        if self.weights.any():
            score = encoding.linear_score(
                df.sparkSession, space, self.weights, self.intercept
            )
        return df.withColumn("score", score).withColumn(
            "predicted", (col("score") > 0).cast("int")
        )


@dataclass(frozen=True)
class RandomBaselineModel:
    """A baseline that predicts 0 or 1 with equal probability by hashing the seed and `review_id`."""

    seed: int

    def toss(self) -> Column:
        return (xxhash64(lit(self.seed), "review_id") > 0).cast("int")

    def predict(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        return df.withColumns(
            {"score": 2.0 * self.toss() - 1, "predicted": self.toss()}
        )


@dataclass(frozen=True, eq=False)
class OneVersusRest:
    """A fitted one-vs-rest linear model. `classes` is sorted ascending, and `weights` has one column per class."""

    label_column: str
    label_type: str
    classes: list[Any]
    weights: np.ndarray
    intercepts: list[float]
    converged: bool

    def predict(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        """Add per-class `scores` and the top-scoring class as `predicted`. Ties resolve to the lowest class."""
        scores = encoding.linear_scores(
            df.sparkSession, space, self.weights, self.intercepts
        )
        best_position = array_position("scores", array_max("scores")).cast("int")
        predicted = element_at(
            large_literal(self.classes, f"array<{self.label_type}>"), best_position
        )
        return df.withColumn("scores", scores).withColumn("predicted", predicted)


FittedModel = (
    LinearWeights | OneVersusRest | RandomBaselineModel | Forest | SparseForest
)


def has_converged(model: FittedModel) -> bool:
    """Return False if an iterative fit reached `max_passes` before converging."""
    return model.converged if isinstance(model, LinearWeights | OneVersusRest) else True


class LinearClassifier:
    """Base class for classifiers that produce `LinearWeights`. Use `fit_linear` to fit several together."""

    def fit(self, data: TrainingSet) -> LinearWeights:
        return fit_linear(data, [self])[0]


@dataclass(frozen=True)
class LinearSvm(LinearClassifier):
    """A linear support vector machine, trained for at most `max_passes`. A larger `c` means weaker regularisation."""

    c: float = 1.0
    loss: str = "squared_hinge"
    class_weight: str | None = "balanced"
    max_passes: int = MAX_PASSES

    def __post_init__(self):
        require_choice("loss", self.loss, ("hinge", "squared_hinge"))
        require_choice("class weight", self.class_weight, CLASS_WEIGHTS)
        if self.c <= 0:
            raise ValueError("c must be positive")

    def objective(self, data: TrainingSet) -> Objective:
        return Objective(
            self.loss, self.c, 0.0, tuple(data.class_weights(self.class_weight))
        )


@dataclass(frozen=True)
class LogisticRegression(LinearClassifier):
    """Logistic regression with an elastic-net penalty: `l1_ratio` 0 is ridge and 1 is lasso."""

    c: float = 1.0
    l1_ratio: float = 0.0
    class_weight: str | None = "balanced"
    max_passes: int = MAX_PASSES

    def __post_init__(self):
        require_choice("class weight", self.class_weight, CLASS_WEIGHTS)
        if self.c <= 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError("c must be positive, and l1_ratio between 0 and 1")

    def objective(self, data: TrainingSet) -> Objective:
        return Objective(
            "logistic",
            self.c,
            self.l1_ratio,
            tuple(data.class_weights(self.class_weight)),
        )


@dataclass(frozen=True)
class NaiveBayes(LinearClassifier):
    """Multinomial naive Bayes. Uses only per-class feature sums, so extra candidates need no extra data pass."""

    alpha: float = 1.0
    fit_prior: bool = True

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError("alpha must be positive")

    def log_probabilities(self, data: TrainingSet) -> np.ndarray:
        """Return the smoothed log probability of each feature given each label, with shape (2, num_features)."""
        data.require_non_negative("naive Bayes")
        totals = data.class_sums.sum(axis=1, keepdims=True)
        return np.log(
            (data.class_sums + self.alpha) / (totals + self.alpha * data.space.width)
        )

    def weights(self, data: TrainingSet) -> LinearWeights:
        negative_log_probs, positive_log_probs = self.log_probabilities(data)
        prior_log_odds = (
            float(np.log(data.class_sizes[1] / data.class_sizes[0]))
            if self.fit_prior
            else 0.0
        )
        return LinearWeights(positive_log_probs - negative_log_probs, prior_log_odds)


@dataclass(frozen=True)
class Dummy:
    """A baseline classifier that ignores all features."""

    strategy: str = "most_frequent"
    seed: int = 42

    def __post_init__(self):
        require_choice("strategy", self.strategy, ("most_frequent", "uniform"))

    def fit(self, data: TrainingSet) -> LinearWeights | RandomBaselineModel:
        if self.strategy == "uniform":
            return RandomBaselineModel(self.seed)
        return LinearWeights.always(int(data.class_sizes.argmax()), data.space.width)


Classifier = LinearSvm | LogisticRegression | NaiveBayes | Dummy | RandomForest
CLASSIFIERS = {
    "dummy": Dummy,
    "linear_svc": LinearSvm,
    "logistic_regression": LogisticRegression,
    "multinomial_nb": NaiveBayes,
    "random_forest": RandomForest,
}


def make_classifier(name: str, params: Mapping[str, Any] | None = None) -> Classifier:
    """Create a classifier by name, rejecting unknown names and parameters."""
    require_choice("model", name, CLASSIFIERS)
    return with_overrides(CLASSIFIERS[name](), params)


def fit_linear_sets(
    training_sets: Sequence[TrainingSet],
    classifiers: Sequence[LinearClassifier],
    convergence: ConvergenceSettings = ConvergenceSettings(),
) -> list[list[LinearWeights]]:
    """Fit each classifier on each training set, sharing data passes. Single-class sets always predict that class."""
    two_class_sets = [data for data in training_sets if data.class_sizes.all()]
    iterative = [
        clf for clf in dict.fromkeys(classifiers) if not isinstance(clf, NaiveBayes)
    ]
    pass_limits = [
        min(clf.max_passes, convergence.passes or clf.max_passes) for clf in iterative
    ]
    models = {}
    if iterative:
        objectives_by_set = (
            [clf.objective(data) for clf in iterative] for data in two_class_sets
        )
        solvers = [
            minimize(objectives, convergence.tolerance, pass_limits)
            for objectives in objectives_by_set
        ]
        for data, solutions in zip(
            two_class_sets, run_iterations(two_class_sets, solvers)
        ):
            for clf, solution in zip(iterative, solutions):
                log.debug(
                    "%s took %d passes over %d rows", clf, solution.passes, data.size
                )
                if not solution.converged and solution.passes == clf.max_passes:
                    log.warning("%s did not converge", clf)
                models[data, clf] = LinearWeights(
                    solution.weights, solution.intercept, solution.converged
                )

    def get_model(data: TrainingSet, clf: LinearClassifier) -> LinearWeights:
        if data not in two_class_sets:
            return Dummy().fit(data)
        return clf.weights(data) if isinstance(clf, NaiveBayes) else models[data, clf]

    return [[get_model(data, clf) for clf in classifiers] for data in training_sets]


def fit_linear(
    data: TrainingSet, classifiers: Sequence[LinearClassifier]
) -> list[LinearWeights]:
    """Fit linear classifiers on a single training set. See `fit_linear_sets`."""
    return fit_linear_sets([data], classifiers)[0]


def fit_one_vs_rest(
    data: TrainingSet,
    clf: LinearSvm | LogisticRegression,
    label_column: str,
    label_type: str,
    classes: list[Any],
) -> OneVersusRest:
    """Fit one-vs-rest models, sharing data passes. With more than two classes, only the positive class is weighted."""
    objective = clf.objective(data)
    class_ids = np.arange(len(classes))
    class_weights = [
        np.where((class_ids == i) | (len(classes) == 2), objective.class_weights, 1.0)
        for i in class_ids
    ]
    objectives = [
        replace(objective, class_weights=tuple(class_weights[i]), positive=i)
        for i in class_ids
    ]
    (solutions,) = run_iterations(
        [data], [minimize(objectives, FINAL_TOLERANCE, [clf.max_passes] * len(classes))]
    )
    weights, intercepts, _, converged = zip(*solutions)
    if not all(converged):
        log.warning("%s did not converge for %d classes", clf, converged.count(False))
    return OneVersusRest(
        label_column,
        label_type,
        classes,
        np.stack(weights, axis=1),
        list(intercepts),
        all(converged),
    )


def evaluate_linear_models(
    df: DataFrame,
    spaces: Sequence[FeatureSpace],
    models: Sequence[Sequence[LinearWeights]],
    by_fold: bool = False,
) -> list[list[Confusion]]:
    """Compute a confusion matrix per feature space and model in one pass. With `by_fold`, space i uses only fold i."""
    weight_matrices = [
        np.stack([model.weights for model in space_models], axis=1)
        for space_models in models
    ]
    weights = [
        space.uncompressed_weights(matrix)
        for space, matrix in zip(spaces, weight_matrices)
    ]
    intercepts = [
        np.array([model.intercept for model in space_models]) for space_models in models
    ]
    spaces = [space.uncompressed() for space in spaces]

    def evaluate_batch(batch: pa.RecordBatch) -> tuple:
        counts = []
        for i, space in enumerate(spaces):
            eval_batch = (
                batch.filter(batch["fold"].to_numpy() == i) if by_fold else batch
            )
            scores = space.encode(eval_batch).times(weights[i]) + intercepts[i]
            counts.append(count_cells(eval_batch["label"].to_numpy(), scores > 0))
        return tuple(counts)

    totals = sum_over_batches(
        df.select("label", *["fold"] * by_fold, *input_columns(spaces)), evaluate_batch
    )
    return [[Confusion(*cells) for cells in counts.tolist()] for counts in totals]
