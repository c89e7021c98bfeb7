"""Random forests, trained with MLlib when its dense copy of the data is small enough."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from opinionflow.functions.keys import seeded_digest
from opinionflow.ml.encoding import encode_feature_vector
from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.sparse_forest import ColumnarTrainingSet, SparseForest
from opinionflow.ml.training_set import CLASS_WEIGHTS, TrainingSet
from opinionflow.operators.sampling import sample_exactly
from opinionflow.operators.sizing import estimate_shuffle_partitions
from opinionflow.settings import require_choice
from opinionflow.sources.storage import checkpointed

# MLlib stores one bin index per row and feature, so partitions are sized by rows * features.
CELLS_PER_TASK = 64_000_000
MAX_DENSE_CELLS = 4 * CELLS_PER_TASK
MIN_ROWS_PER_TASK = 256


class _LazyForestModel(RandomForestClassificationModel):
    """A forest model that skips PySpark's eager creation of a Python wrapper per tree, which takes seconds."""

    trees = None


class _Learner(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest whose score is the predicted probability of label 1."""

    trees: RandomForestClassificationModel

    def predict(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        scored_df = self.trees.transform(
            df.withColumn("_features", encode_feature_vector(df.sparkSession, space))
        )
        score = vector_to_array("_votes")[1]
        return scored_df.select(
            *df.columns,
            score.alias("score"),
            (score > 0.5).cast("int").alias("predicted"),
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest hyperparameters. Each tree level requires at least one pass over the data.

    MLlib stores rows * (features + trees) four-byte cells regardless of sparsity. Above MAX_DENSE_CELLS, the sparse
    implementation is used with the same hyperparameters. Training uses all rows unless `max_rows` limits it to
    a seeded sample.
    """

    trees: int = 200
    max_features: str = "sqrt"
    max_depth: int = 6
    max_bins: int = 16
    class_weight: str | None = "balanced"
    seed: int = 42
    max_rows: int | None = None

    def __post_init__(self):
        require_choice("class weight", self.class_weight, CLASS_WEIGHTS)
        if self.trees < 1 or self.max_depth < 0 or self.max_bins < 2:
            raise ValueError(
                "a forest needs a tree, two bins and a depth of 0 at least"
            )

    def features_per_split(self, width: int) -> int:
        """Resolve `max_features` (an MLlib strategy name, a count or a fraction) to a number of features."""
        sqrt_width = math.sqrt(width)
        strategy = str(self.max_features).lower()
        subset_sizes = {
            "all": width,
            "sqrt": sqrt_width,
            "log2": math.log2(max(width, 2)),
            "onethird": width / 3,
        }
        subset_sizes["auto"] = sqrt_width if self.trees > 1 else width
        if strategy not in subset_sizes:
            if not 0 < float(strategy) <= (math.inf if strategy.isdigit() else 1):
                raise ValueError(
                    "max_features must be a name, a positive count or a share"
                )
            subset_sizes[strategy] = (
                int(strategy) if strategy.isdigit() else float(strategy) * width
            )
        return min(math.ceil(subset_sizes[strategy]), width)

    def fit(self, data: TrainingSet) -> Forest | SparseForest:
        df = data.rows
        num_rows = min(data.size, self.max_rows or data.size)
        if num_rows < data.size:
            df = sample_exactly(
                df, num_rows, seeded_digest("review_id", f"forest:{self.seed}")
            )
        if num_rows * (data.space.width + self.trees) > MAX_DENSE_CELLS:
            return ColumnarTrainingSet(
                df, data.space, data.class_sizes, data.class_sums, data.signed
            ).grow_forest(
                data.class_weights(self.class_weight),
                self.max_bins,
                trees=self.trees,
                features=self.features_per_split(data.space.width),
                depth=self.max_depth,
                seed=self.seed,
            )
        num_partitions = max(
            num_rows * data.space.width // CELLS_PER_TASK,
            min(estimate_shuffle_partitions(df), num_rows // MIN_ROWS_PER_TASK),
            1,
        )
        # Bootstrap sampling depends on row position within a partition, so sort to make training reproducible.
        partitioned_df = df.repartition(
            num_partitions, "review_id"
        ).sortWithinPartitions("review_id")
        train_df = partitioned_df.select(
            "label",
            get(
                lit(data.class_weights(self.class_weight).tolist()), col("label")
            ).alias("_weight"),
            encode_feature_vector(df.sparkSession, data.space).alias("_features"),
        )
        estimator = _Learner(
            featuresCol="_features",
            weightCol="_weight",
            probabilityCol="_votes",
            rawPredictionCol="",
            predictionCol="",
            numTrees=self.trees,
            featureSubsetStrategy=str(self.max_features),
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return Forest(estimator.fit(checkpointed(train_df)))
