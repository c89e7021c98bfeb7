"""Train, evaluate, save and log the sentiment classifier."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame, SparkSession

from opinionflow.ml.classifiers import (
    Classifier,
    FittedModel,
    LinearSvm,
    has_converged,
    make_classifier,
)
from opinionflow.ml.evaluation import confusions
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.selection import fit_features
from opinionflow.plans.reviews.split import get_test_rows, get_train_rows
from opinionflow.plans.sentiment.dataset import (
    PreprocessingPipeline,
    prepare_model_input,
)
from opinionflow.session import run_concurrently
from opinionflow.sources.run_log import TRAINING_EXPERIMENT, Run, RunLog, now
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder, write_json

Step = Estimator | Transformer
# Tag for runs with the default features and classifier. Reports use it to find the final model.
FINAL_TAG = {"final": "selectk_5000"}


@dataclass(frozen=True)
class TrainSettings:
    """Training settings: features, model name, hyperparameters, and the run's experiment and tags."""

    features: FeatureSettings = FeatureSettings()
    model: str = "linear_svc"
    params: Mapping[str, Any] = field(default_factory=dict)
    experiment: str = TRAINING_EXPERIMENT
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.classifier()

    def classifier(self) -> Classifier:
        return make_classifier(self.model, self.params)

    def as_run(
        self,
        start_time: datetime,
        metrics: Mapping[str, float],
        fitted_model: FittedModel,
    ) -> Run:
        """Create a run record. Its `converged` parameter is false if fitting was stopped by `max_passes`."""
        features = self.features
        params = {
            "feature_set": features.feature_set,
            "model": self.model,
            "vectorizer": features.vectorizer,
            "max_terms": features.max_terms,
            "scaler": features.scaler,
            "selection": features.selection,
            "n_top_features": features.top_features if features.selects else None,
            "n_components": features.components if features.compresses else None,
            **{
                f"model_{name}": value
                for name, value in asdict(self.classifier()).items()
            },
            "converged": has_converged(fitted_model),
        }
        name = f"{features.feature_set}__{self.model}__{features.vectorizer}"
        is_final = not self.tags and (features, self.classifier()) == (
            FeatureSettings(),
            LinearSvm(),
        )
        return Run(
            self.experiment,
            name,
            start_time,
            params,
            metrics,
            dict(FINAL_TAG if is_final else self.tags),
        )


def fit_model(
    train_df: DataFrame, settings: TrainSettings, steps: Sequence[Step] = ()
) -> SentimentModel:
    """Fit the custom steps, features and classifier on the training set only."""
    fitted_steps = Pipeline(stages=list(steps)).fit(train_df) if steps else None
    if fitted_steps:
        train_df = materialize(fitted_steps.transform(train_df))
    with fit_features(train_df, settings.features) as train_set:
        train_set.require_both_labels()
        pipeline_config = asdict(PreprocessingPipeline.for_features(settings.features))
        return SentimentModel(
            train_set.space,
            settings.classifier().fit(train_set),
            train_set.means,
            fitted_steps,
            pipeline_config,
        )


class TrainingFolder:
    """Stores a training run's artifacts under its run ID, so later runs cannot overwrite them.

    The root directory holds a copy of the latest reports and an `artifacts.json` with the latest artifact paths.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir
        self._run_id = uuid.uuid4().hex
        artifact_names = (
            "model",
            "predictions",
            "metrics.json",
            "confusion_matrix.json",
        )
        self._artifacts = {
            name: f"{output_dir}/trainings/{self._run_id}/{name}"
            for name in artifact_names
        }

    def save(self, model: SentimentModel, predictions: DataFrame) -> DataFrame:
        """Save the model and predictions, and return the predictions read back from storage."""
        return run_concurrently(
            self._spark,
            lambda: write_table(predictions, self._artifacts["predictions"]),
            lambda: model.save(self._spark, self._artifacts["model"]),
        )[0]

    def report(self, run: Run, confusion_matrix: Any, run_log: RunLog) -> None:
        metrics = {
            name: run.params[name] for name in ("vectorizer", "converged")
        } | dict(run.metrics)
        for name, content in {
            "metrics.json": metrics,
            "confusion_matrix.json": confusion_matrix,
        }.items():
            write_json(self._spark, self._artifacts[name], content)
            write_json(self._spark, f"{self._folder}/{name}", content)
        write_json(self._spark, f"{self._folder}/artifacts.json", self._artifacts)
        run_log.append([replace(run, run_id=self._run_id, artifacts=self._artifacts)])


def train_and_test(
    df: DataFrame,
    output_dir: str,
    run_log: RunLog,
    settings: TrainSettings,
    pipeline: PreprocessingPipeline,
) -> DataFrame:
    """Fit and evaluate a model on data preprocessed by `pipeline`, save it as a new run, and return the predictions."""
    outputs = TrainingFolder(df.sparkSession, output_dir)
    start_time = now()
    model = replace(
        fit_model(get_train_rows(df), settings), preparation=asdict(pipeline)
    )
    scored_df = model.predict(get_test_rows(df)).select(
        "review_id", "label", "score", "predicted"
    )
    predictions = outputs.save(model, scored_df)
    (confusion,) = confusions(predictions)
    outputs.report(
        settings.as_run(start_time, confusion.reported(), model.classifier),
        confusion._asdict(),
        run_log,
    )
    return predictions


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainSettings = TrainSettings(),
    run_log: str | None = None,
) -> DataFrame:
    """Train and evaluate the final classifier on text, numeric and categorical features; save the model and metrics.

    The run is logged to the `runs` table in the output directory, unless `run_log` points to a shared table.
    """
    root_dir = output_folder(spark, "sentiment_model", output_dir)
    df = prepare_model_input(spark, data_dir, settings.features)
    runs = RunLog(spark, run_log or f"{root_dir}/runs")
    return train_and_test(
        df,
        root_dir,
        runs,
        settings,
        PreprocessingPipeline.for_features(settings.features),
    )
