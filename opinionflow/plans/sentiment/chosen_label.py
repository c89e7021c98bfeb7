"""Train a binary or multiclass classifier using any review column as the target."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col

from opinionflow.functions.binding import large_literal
from opinionflow.ml.classifiers import fit_one_vs_rest
from opinionflow.ml.evaluation import as_reported, class_metrics
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.selection import fit_features
from opinionflow.plans.reviews.preprocess import (
    PreprocessSettings,
    enrich,
    select_review_columns,
    with_label,
)
from opinionflow.plans.reviews.split import get_test_rows, get_train_rows
from opinionflow.plans.sentiment.dataset import (
    PreprocessingPipeline,
    prepare_model_input,
)
from opinionflow.plans.sentiment.training import TrainingFolder, TrainSettings
from opinionflow.settings import require_choice
from opinionflow.sources.run_log import RunLog, now
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table

# A model stores a weight per feature and class, so columns with higher cardinality are rejected as likely ids.
MAX_CLASSES = 10_000


def _load_targets(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Load the `target` of each review before preprocessing drops any columns."""
    products = read_table(spark, data_dir, "products")
    reviews = with_label(
        select_review_columns(read_table(spark, data_dir, "reviews"), products)
    )
    if label_column not in reviews.columns:
        reviews = enrich(reviews, products, PreprocessSettings(drop=()))
    require_choice("label column", label_column, reviews.drop("review_id").columns)
    return reviews.select("review_id", col(label_column).alias("target"))


def fit_for_target(
    train: DataFrame, label_column: str, settings: TrainSettings
) -> SentimentModel:
    """Select features for `target` and fit a one-vs-rest classifier, excluding rows with a null target."""
    labelled = train.dropna(subset=["target"])
    label_type = train.schema["target"].dataType.simpleString()
    classes = [
        row.target
        for row in labelled.select("target")
        .distinct()
        .orderBy("target")
        .take(MAX_CLASSES + 1)
    ]
    if not 2 <= len(classes) <= MAX_CLASSES:
        raise ValueError(
            f"the train rows must hold from 2 to {MAX_CLASSES} classes of {label_column}"
        )
    class_index = (
        array_position(
            large_literal(classes, f"array<{label_type}>"), col("target")
        ).cast("int")
        - 1
    )
    encoded = (
        labelled.drop(label_column).withColumn("label", class_index).drop("target")
    )
    with fit_features(encoded, settings.features, len(classes)) as data:
        classifier = fit_one_vs_rest(
            data, settings.classifier(), label_column, label_type, classes
        )
    return SentimentModel(
        data.space,
        classifier,
        data.means,
        None,
        asdict(PreprocessingPipeline.for_features(settings.features)),
    )


def train_chosen_label_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label_column: str = "stars",
    settings: TrainSettings = TrainSettings(),
    run_log: str | None = None,
) -> DataFrame:
    """Train, evaluate and save a classifier for `label_column`, which defaults to the star rating.

    The column may be numeric or text. Both it and the sentiment label are excluded from the features. Returns every
    test review with one score per class; rows with a null target are excluded from the metrics.
    """
    require_choice("model", settings.model, ("linear_svc", "logistic_regression"))
    targets = _load_targets(spark, data_dir, label_column)
    start_time = now()
    text_columns = tuple(
        name for name in settings.features.text_columns if name != label_column
    )
    tags = {**settings.tags, "label_column": label_column}
    settings = replace(
        settings,
        features=replace(settings.features, text_columns=text_columns),
        tags=tags,
    )
    dataset = materialize(
        prepare_model_input(spark, data_dir, settings.features).join(
            targets, "review_id"
        )
    )
    model = fit_for_target(get_train_rows(dataset), label_column, settings)

    folder = output_folder(spark, "chosen_label_model", output_dir)
    outputs = TrainingFolder(spark, folder)
    scored = model.predict(get_test_rows(dataset)).select(
        "review_id", "target", "scores", "predicted"
    )
    predictions = outputs.save(model, scored)
    confusion_cells = sorted(
        predictions.dropna(subset=["target"])
        .groupBy("target", "predicted")
        .count()
        .collect()
    )
    metrics = as_reported(
        class_metrics(
            {(target, predicted): count for target, predicted, count in confusion_cells}
        )
    )
    classes = sorted(
        {*model.classifier.classes, *(cell.target for cell in confusion_cells)}
    )
    confusion_matrix = {
        "classes": classes,
        "cells": [cell.asDict() for cell in confusion_cells],
    }
    run = settings.as_run(start_time, metrics, model.classifier)
    outputs.report(run, confusion_matrix, RunLog(spark, run_log or f"{folder}/runs"))
    return predictions
