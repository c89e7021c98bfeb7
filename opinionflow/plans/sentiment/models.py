"""Fit individual classifiers on the default features and report their weights, predictions and metrics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from opinionflow.ml.classifiers import (
    MAX_PASSES,
    RandomBaselineModel,
    LinearClassifier,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
    fit_linear,
)
from opinionflow.ml.evaluation import METRICS_SCHEMA, Confusion, confusions
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.forest import RandomForest
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.selection import fit_features
from opinionflow.ml.solver import ConvergenceError
from opinionflow.ml.training_set import TrainingSet
from opinionflow.plans.reviews.split import (
    get_test_rows,
    get_split_labels,
    get_train_rows,
)
from opinionflow.plans.sentiment.dataset import (
    PreprocessingPipeline,
    prepare_model_input,
)
from opinionflow.sources.local import from_columns, from_records
from opinionflow.sources.storage import output_folder

TUNED_NAIVE_BAYES = NaiveBayes(alpha=0.1, fit_prior=False)
INTERCEPT = "(intercept)"


def prepare_default_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    """Return the training set built with the default features, and the test DataFrame."""
    df = prepare_model_input(spark, data_dir, FeatureSettings())
    return fit_features(get_train_rows(df), FeatureSettings()), get_test_rows(df)


def fit_naive_bayes_model(train_set: TrainingSet) -> SentimentModel:
    """Fit the tuned naive Bayes model, which requires only the per-class sums."""
    return SentimentModel(
        train_set.space, TUNED_NAIVE_BAYES.weights(train_set), train_set.means
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return majority-class and uniform random baseline predictions for the test set."""
    df = get_split_labels(spark, data_dir)
    majority_label = (
        get_train_rows(df).agg((2 * F.sum("label") > count("*")).cast("int")).scalar()
    )
    random_label = RandomBaselineModel(seed).toss().alias("uniform_guess")
    return get_test_rows(df).select(
        "review_id", "label", majority_label.alias("most_frequent"), random_label
    )


def naive_bayes_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the tuned multinomial naive Bayes model, save it to `model`, and return its linear weights."""
    train_set, _ = prepare_default_train_test(spark, data_dir)
    fit_naive_bayes_model(train_set).save(
        spark, f"{output_folder(spark, 'naive_bayes', output_dir)}/model"
    )
    negative, positive = TUNED_NAIVE_BAYES.log_probabilities(train_set)
    columns = {
        "log_prob_negative": negative,
        "log_prob_positive": positive,
        "weight": positive - negative,
    }
    schema = "feature string, log_prob_negative double, log_prob_positive double, weight double"
    return from_columns(spark, {"feature": train_set.space.names(), **columns}, schema)


def naive_bayes_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the test reviews with the model in `model_dir`, or with a newly fitted naive Bayes model if omitted."""
    if model_dir:
        model = SentimentModel.load(spark, model_dir)
        test_df = PreprocessingPipeline.of_model(model).test_rows(spark, data_dir)
    else:
        train_set, test_df = prepare_default_train_test(spark, data_dir)
        model = fit_naive_bayes_model(train_set)
    return model.predict(test_df).select("review_id", "label", "score", "predicted")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set confusion matrix and five metrics for the majority-class baseline and naive Bayes."""
    train_set, test_df = prepare_default_train_test(spark, data_dir)
    predictions = (
        fit_naive_bayes_model(train_set)
        .predict(test_df)
        .withColumnRenamed("predicted", "multinomial_nb")
    )
    predictions = predictions.withColumn(
        "most_frequent", lit(int(train_set.class_sizes.argmax()))
    )
    model_names = ["most_frequent", "multinomial_nb"]
    results = [
        {"model": name, **confusion._asdict(), **confusion.metrics()}
        for name, confusion in zip(model_names, confusions(predictions, model_names))
    ]
    confusion_schema = ", ".join(f"{name} bigint" for name in Confusion._fields)
    return from_records(
        spark, results, f"model string, {confusion_schema}, {METRICS_SCHEMA}"
    )


def _fit_classifier_weights(
    spark: SparkSession,
    data_dir: str,
    variant_column: str,
    classifiers: Mapping[str, LinearClassifier],
) -> DataFrame:
    train_set, _ = prepare_default_train_test(spark, data_dir)
    with train_set:
        train_set.require_both_labels()
        fitted_models = fit_linear(train_set, list(classifiers.values()))
    if not all(model.converged for model in fitted_models):
        raise ConvergenceError("the weights did not settle; raise max_passes")
    feature_names = [*train_set.space.names(), INTERCEPT]
    columns = {
        variant_column: [name for name in classifiers for _ in feature_names],
        "feature": feature_names * len(classifiers),
        "weight": np.concatenate(
            [np.append(model.weights, model.intercept) for model in fitted_models]
        ),
    }
    return from_columns(
        spark, columns, f"{variant_column} string, feature string, weight double"
    )


def fit_linear_svm(
    spark: SparkSession, data_dir: str, c: float = 1.0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit class-balanced linear SVMs with hinge and squared hinge loss, and return their weights."""
    classifiers = {
        loss: LinearSvm(c, loss, max_passes=max_passes)
        for loss in ("hinge", "squared_hinge")
    }
    return _fit_classifier_weights(spark, data_dir, "loss", classifiers)


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, c: float = 10.0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit class-balanced logistic regression models with L2 and elastic-net penalties, and return their weights."""
    l1_ratios = {"l2": 0.0, "elastic_net": 0.5}
    classifiers = {
        name: LogisticRegression(c, ratio, max_passes=max_passes)
        for name, ratio in l1_ratios.items()
    }
    return _fit_classifier_weights(spark, data_dir, "penalty", classifiers)


def fit_random_forest(
    spark: SparkSession, data_dir: str, forest: RandomForest = RandomForest()
) -> DataFrame:
    """Train a class-balanced random forest on the selected features and score the test reviews."""
    train_set, test_df = prepare_default_train_test(spark, data_dir)
    with train_set:
        train_set.require_both_labels()
        predictions = forest.fit(train_set).predict(test_df, train_set.space)
    return predictions.select(
        "review_id", "label", col("score").alias("probability"), "predicted"
    )
