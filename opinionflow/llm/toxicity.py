"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

There is no built-in word list: the lexicon is learned from the labelled texts, regardless of language. Texts are
split into folds and featurized with out-of-fold lexicons, so the trees learn how well the lexicon generalizes to
unseen texts. A holdout split is excluded from tree training and used for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    make_valid_utf8,
    pmod,
    posexplode,
    xxhash64,
)

from opinionflow.llm.arrays import (
    Batches,
    chunk_slices_by_bytes,
    map_batches,
    split_batches,
)
from opinionflow.llm.rows import nest_row, unnest_row
from opinionflow.llm.scratch import ScratchTable
from opinionflow.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    Words,
    extract_dense_features,
)
from opinionflow.operators.sizing import spread
from opinionflow.shipping import make_arrow_udf
from opinionflow.sources.local import from_columns
from opinionflow.sources.storage import read_json, write_json

FOLDS = 10
CALIBRATION_FOLDS = 2
TREE_TASKS = 4
# Expected number of words, out of all those tested, that are flagged as significant (`certain`) by chance.
EXPECTED_FALSE_POSITIVE_WORDS = 0.1
TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Fitting samples at most `max_labelled_rows` labels by seeded hash; scoring has no row limit.

    A word is added to the lexicon if it occurs in at least `min_word_texts` toxic texts and at least
    `min_word_precision` of the texts containing it are toxic. Lexicon size is capped at about `max_lexicon_words`.
    """

    max_labelled_rows: int = 50_000
    max_lexicon_words: int = 20_000
    min_word_texts: int = 2
    min_word_precision: float = 0.75
    trees: int = 15
    depth: int = 3
    learning_rate: float = 0.2
    seed: int = 42


def _build_feature_vector(
    spark: SparkSession, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Build the feature vector column for `text`, using the lexicon at `lexicon_index` for each row."""
    broadcast_lexicons = spark.sparkContext.broadcast(list(lexicons))

    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for chunk in chunk_slices_by_bytes(texts, TEXT_BYTES_PER_BATCH):
            for index in lexicon_indices[chunk].unique().to_pylist():
                rows = chunk.start + np.flatnonzero(
                    lexicon_indices[chunk].to_numpy() == index
                )
                matrix[rows] = extract_dense_features(
                    texts.take(rows), broadcast_lexicons.value[index]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
        )

    return array_to_vector(
        make_arrow_udf(spark, featurize, "array<double>")(
            make_valid_utf8("text"), lexicon_index
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. `stages` holds the trees and calibrator; if it is None, every text scores `base_rate`."""

    lexicon: Lexicon
    stages: PipelineModel | None
    base_rate: float

    def _scored(self, docs: DataFrame) -> DataFrame:
        nested_docs = nest_row(spread(docs), text=col("text"))
        if self.stages is None:
            return nested_docs.withColumn("score", lit(self.base_rate))
        features = _build_feature_vector(docs.sparkSession, [self.lexicon], lit(0))
        return self.stages.transform(nested_docs.withColumn("features", features))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`: the probability that the full `text` is toxic. No other column is read.

        Null texts are scored as empty strings, identical texts get the same score, and empty input gives empty output.
        """
        return unnest_row(self._scored(docs), "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, keeping only the input columns."""
        return unnest_row(self._scored(docs).where(col("score") < threshold))

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.stages is not None:
            self.stages.save(f"{folder}/stages")
        metadata = {
            "lexicon": asdict(self.lexicon),
            "base_rate": self.base_rate,
            "has_stages": self.stages is not None,
        }
        write_json(spark, f"{folder}/toxicity.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        metadata = read_json(spark, f"{folder}/toxicity.json")
        stages = (
            PipelineModel.load(f"{folder}/stages") if metadata["has_stages"] else None
        )
        return cls(Lexicon(**metadata["lexicon"]), stages, metadata["base_rate"])


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return one row per distinct labelled text, with its majority `label` and its `fold`."""
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    sample = valid_labels.orderBy(
        xxhash64(lit(settings.seed), "doc_id"), "toxic"
    ).limit(settings.max_labelled_rows)
    return (
        docs.select("doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.round(avg("toxic")).alias("label"))
        .withColumn("draw", xxhash64(lit(settings.seed), "text"))
        .withColumn("fold", pmod("draw", lit(FOLDS)).cast("int"))
    )


def _count_words(batches: Batches) -> Batches:
    """Yield each word's document frequency per fold: first over all texts, then over toxic texts only."""
    for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        words = Words(batch["text"])
        encoded = words.plain.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        distinct_words = words.once_per_text(np.arange(len(words.text_of)), word_ids)
        fold, label = (
            batch[name].to_numpy()[words.text_of[distinct_words]]
            for name in ("fold", "label")
        )
        bins = word_ids[words.spelling_of[distinct_words]] * 2 * FOLDS + fold
        offsets = np.arange(len(encoded.dictionary) + 1) * 2 * FOLDS
        counts = np.bincount(
            np.append(bins, bins[label == 1] + FOLDS), minlength=offsets[-1]
        ).astype(np.int32)
        yield pa.record_batch(
            [encoded.dictionary, pa.ListArray.from_arrays(offsets, counts)],
            ["word", "counts"],
        )


def _build_lexicons(
    examples: DataFrame, base_rate: float, settings: ToxicitySettings
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon built from all folds.

    A word's evidence is the log-likelihood ratio of its share of toxic texts against the base rate.
    """
    partial_counts = map_batches(
        spread(examples), _count_words, "word string, counts array<int>"
    )
    sums = [F.sum(col("counts")[i]) for i in range(2 * FOLDS)]

    def out_of_fold_counts(fold_counts: list[Column]) -> Column:
        total = sum(fold_counts[1:], fold_counts[0])
        return array(*[total - fold_count for fold_count in fold_counts], total)

    counts = partial_counts.groupBy("word").agg(
        out_of_fold_counts(sums[:FOLDS]), out_of_fold_counts(sums[FOLDS:])
    )
    counts = counts.toDF("word", "texts", "toxic").where(
        col("texts")[FOLDS] >= settings.min_word_texts
    )
    with ScratchTable(counts) as candidates:
        toxic = col("toxic")
        texts = col("texts")[col("without")]
        evidence = toxic * log(toxic / texts / base_rate) + coalesce(
            (texts - toxic) * log((1 - toxic / texts) / (1 - base_rate)), lit(0.0)
        )
        entries = (
            candidates.select(
                "word", "texts", posexplode("toxic").alias("without", "toxic")
            )
            .where(
                (toxic >= settings.min_word_texts)
                & (toxic >= texts * max(settings.min_word_precision, base_rate))
            )
            .select("without", "word", evidence.alias("evidence"))
            .withColumn(
                "certain",
                col("evidence")
                > math.log((candidates.count() + 1) / EXPECTED_FALSE_POSITIVE_WORDS),
            )
            .orderBy(desc("evidence"), "word", "without")
            .limit(settings.max_lexicon_words * (FOLDS + 1))
            .toArrow()
        )
    fold_tables = (
        entries.filter(entries["without"].to_numpy() == fold)
        for fold in range(FOLDS + 1)
    )
    return [
        Lexicon(*table.drop_columns("without").to_pydict().values())
        for table in fold_tables
    ]


def _fit_stages(
    examples: DataFrame, settings: ToxicitySettings
) -> PipelineModel | None:
    # Fixed partitioning and sort order make training reproducible on any cluster.
    examples = examples.repartitionById(
        TREE_TASKS, F.hash("draw")
    ).sortWithinPartitions("draw")
    is_calibration = col("fold") < CALIBRATION_FOLDS
    train_set = examples.where(~is_calibration)
    calibration_set = examples.where(is_calibration)
    if train_set.isEmpty():
        return None
    gbt_model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        maxBins=128,
        minInstancesPerNode=3,
        seed=settings.seed,
    ).fit(train_set)
    # Synthetic anchor rows at both ends keep the curve increasing if the calibration set is single-class or empty.
    anchors = {"probability": [[1.0, 0.0], [0.0, 1.0]], "label": [0.0, 1.0]}
    anchors = from_columns(
        examples.sparkSession, anchors, "probability array<double>, label double"
    )
    points = gbt_model.transform(calibration_set).select(*anchors.columns)
    points = points.union(
        anchors.withColumn("probability", array_to_vector("probability"))
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    ).fit(points)
    return PipelineModel([gbt_model, calibrator])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the `text` of the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null labels, null ids and other columns are ignored. Texts are deduplicated and take their majority label, with
    ties counted as toxic. With only one class, the model scores every text with that label; with no labels, with 0.
    """
    with ScratchTable(_build_training_examples(docs, labels, settings)) as examples:
        base_rate = examples.agg(avg("label")).first()[0] or 0.0
        if base_rate in (0.0, 1.0):
            return ToxicityModel(Lexicon([], [], []), None, base_rate)
        *out_of_fold_lexicons, lexicon = _build_lexicons(examples, base_rate, settings)
        features = _build_feature_vector(
            docs.sparkSession, out_of_fold_lexicons, col("fold")
        ).alias("features")
        with ScratchTable(
            spread(examples).select("draw", "fold", "label", features)
        ) as featurized:
            return ToxicityModel(lexicon, _fit_stages(featurized, settings), base_rate)
