"""The fitted feature steps and classifier, bundled into one model for saving, loading and prediction."""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from opinionflow.ml.classifiers import (
    RandomBaselineModel,
    FittedModel,
    LinearWeights,
    OneVersusRest,
)
from opinionflow.ml.feature_space import FeatureSpace, Scaling
from opinionflow.ml.forest import Forest
from opinionflow.ml.sparse_forest import SparseForest
from opinionflow.sources.storage import (
    claim_output_path,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)

SPACE_ARRAYS = ("idf", "selected", "directions")
# Classifiers that are serialised field by field.
NON_MLLIB_CLASSIFIERS = {
    "linear": LinearWeights,
    "one_versus_rest": OneVersusRest,
    "coin_toss": RandomBaselineModel,
    "sparse_forest": SparseForest,
}


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A model that applies optional custom `steps`, then the feature `space`, then the `classifier`.

    `feature_means` holds the training set means, used as the baseline when explaining a review's prediction.
    `preparation` holds the preprocessing settings that turned raw reviews into training rows.
    """

    space: FeatureSpace
    classifier: FittedModel
    feature_means: np.ndarray
    steps: PipelineModel | None = None
    preparation: Mapping[str, Any] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `score` and `predicted` columns. `df` must be preprocessed the same way as the training data."""
        return self.classifier.predict(
            self.steps.transform(df) if self.steps else df, self.space
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON and NumPy arrays. `model.json` is written last and marks the model as complete."""
        space, classifier = self.space, self.classifier
        arrays = {
            name: getattr(space, name)
            for name in SPACE_ARRAYS
            if getattr(space, name) is not None
        }
        if isinstance(classifier, Forest):
            classifier_spec = {"kind": "forest"}
            classifier.trees.write().overwrite().save(
                claim_output_path(spark, f"{path}/forest")
            )
        else:
            (kind,) = [
                name
                for name, cls in NON_MLLIB_CLASSIFIERS.items()
                if isinstance(classifier, cls)
            ]
            classifier_spec = {"kind": kind, **vars(classifier)}
            if "weights" in classifier_spec:
                arrays["weights"] = classifier_spec.pop("weights")
        if self.steps:
            self.steps.write().overwrite().save(
                claim_output_path(spark, f"{path}/steps")
            )
        buffer = io.BytesIO()
        np.savez(buffer, feature_means=self.feature_means, **arrays)
        write_bytes(spark, f"{path}/arrays.npz", buffer.getvalue())
        space_spec = {
            name: getattr(space, name)
            for name in ("terms", "embedding_size", "scalings", "categories")
        }
        metadata = {
            "classifier": classifier_spec,
            "has_steps": bool(self.steps),
            "space": space_spec,
        }
        write_json(
            spark, f"{path}/model.json", {**metadata, "preparation": self.preparation}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> SentimentModel:
        metadata = read_json(spark, f"{path}/model.json")
        arrays = np.load(io.BytesIO(read_bytes(spark, f"{path}/arrays.npz")))
        space_spec = metadata["space"]
        classifier_spec = metadata["classifier"]
        space_spec["scalings"] = {
            column: Scaling(*params)
            for column, params in space_spec["scalings"].items()
        }
        space = FeatureSpace(
            **space_spec, **{name: arrays.get(name) for name in SPACE_ARRAYS}
        )
        if model_cls := NON_MLLIB_CLASSIFIERS.get(classifier_spec.pop("kind")):
            classifier = model_cls(
                **classifier_spec,
                **{name: arrays[name] for name in arrays if name == "weights"},
            )
        else:
            classifier = Forest(RandomForestClassificationModel.load(f"{path}/forest"))
        steps = PipelineModel.load(f"{path}/steps") if metadata["has_steps"] else None
        return SentimentModel(
            space,
            classifier,
            arrays["feature_means"],
            steps,
            metadata.get("preparation", {}),
        )
