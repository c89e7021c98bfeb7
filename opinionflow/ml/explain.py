"""SHAP values for linear models: each feature contributes weight * (value - training mean).

Nearly all features are absent from a given review and contribute the constant -weight * mean. The non-zero
entries plus one total for the absent features are sufficient, so the full dense matrix is never materialised.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    zip_with,
)

from opinionflow.functions.binding import large_literal
from opinionflow.ml import encoding
from opinionflow.ml.classifiers import LinearWeights
from opinionflow.ml.feature_space import CATEGORY_PREFIX, NUMERIC_PREFIX, TEXT_PREFIX
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.passes import sum_over_batches
from opinionflow.ml.selection import top_k_indices
from opinionflow.sources.local import from_records

ABSENT, BASE = "(absent)", "(base)"
TOP_FEATURES_SCHEMA = """ranking string, feature_rank int, feature string, display_name string, weight double,
    mean_abs_contribution double, mean_contribution double"""
MISCLASSIFICATIONS_SCHEMA = "review_id bigint, feature_rank int, label int, predicted int, feature string, contribution double"


def display_name(feature: str) -> str:
    """Strip the feature type prefix from a feature name."""
    return re.sub(f"^({TEXT_PREFIX}|{NUMERIC_PREFIX}|{CATEGORY_PREFIX})", "", feature)


class LinearExplainer:
    """A SHAP explainer for a fitted linear model. The input must be preprocessed like the training data."""

    def __init__(self, model: SentimentModel, df: DataFrame):
        if not isinstance(model.classifier, LinearWeights):
            raise ValueError("only linear models can be explained")
        self._space = model.space
        self._linear = model.classifier
        self._means = model.feature_means
        self._rows = model.steps.transform(df) if model.steps else df
        self._spark = df.sparkSession
        self._names = model.space.names()

    def contributions(self) -> DataFrame:
        """Return contributions per review: a row per non-zero feature, one for all absent ones and the base value.

        A review's contributions sum to its score.
        """
        weights = self._linear.weights
        expected = self._linear.weights * self._means
        weights_lit, expected_lit = (
            large_literal(array.tolist(), "array<double>")
            for array in (weights, expected)
        )
        names_lit = large_literal(self._names, "array<string>")

        def make_row(feature: Column, value: Column, contribution: Column) -> Column:
            value = value.cast("double").alias("feature_value")
            return struct(
                feature.alias("feature"), value, contribution.alias("contribution")
            )

        def explain_feature(idx: Column, value: Column) -> Column:
            return make_row(
                get(names_lit, idx),
                value,
                get(weights_lit, idx) * value - get(expected_lit, idx),
            )

        all_absent_total = lit(-expected.sum())
        absent_total = aggregate(
            "x.indices", all_absent_total, lambda acc, idx: acc + get(expected_lit, idx)
        )
        base = lit(expected.sum() + self._linear.intercept)
        extra_rows = F.array(
            make_row(lit(ABSENT), lit(None), absent_total),
            make_row(lit(BASE), lit(None), base),
        )
        encoded_df = self._rows.select(
            "review_id",
            encoding.encode_sparse_features(self._spark, self._space).alias("x"),
        )
        return encoded_df.select(
            "review_id",
            inline(
                concat(zip_with("x.indices", "x.values", explain_feature), extra_rows)
            ),
        )

    def top_features(self, k: int) -> DataFrame:
        """Return the top `k` features by mean absolute contribution and by magnitude of the signed mean."""
        space = self._space
        weights = self._linear.weights
        means = self._means

        def aggregate_batch(batch: pa.RecordBatch) -> tuple:
            matrix = space.encode(batch)
            entry_means = means[matrix.columns]
            excess_deviation = np.abs(matrix.values - entry_means) - np.abs(entry_means)
            sums = [
                np.bincount(matrix.columns, values, matrix.width)
                for values in (excess_deviation, matrix.values)
            ]
            return matrix.height, *sums

        num_rows, excess_deviation, totals = sum_over_batches(
            self._rows.select("review_id", *space.input_columns), aggregate_batch
        )
        if not num_rows:
            return from_records(self._spark, [], TOP_FEATURES_SCHEMA)
        mean_abs = np.abs(weights) * (excess_deviation / num_rows + np.abs(means))
        mean_signed = weights * (totals / num_rows - means)
        records = [
            {
                "ranking": ranking,
                "feature_rank": rank,
                "feature": self._names[idx],
                "display_name": display_name(self._names[idx]),
                "weight": weights[idx],
                "mean_abs_contribution": mean_abs[idx],
                "mean_contribution": mean_signed[idx],
            }
            for ranking, importance in (
                ("absolute", mean_abs),
                ("signed", np.abs(mean_signed)),
            )
            for rank, idx in enumerate(
                top_k_indices(importance, self._names, k), start=1
            )
        ]
        return from_records(self._spark, records, TOP_FEATURES_SCHEMA)

    def mistakes(self, max_reviews: int, k: int) -> DataFrame:
        """Return the top `k` contributions, including absent features, for the lowest-ID misclassified reviews."""
        errors_df = self._linear.predict(self._rows, self._space).where(
            col("predicted") != col("label")
        )
        sorted_df = errors_df.select(
            "review_id", "label", "predicted", *self._space.input_columns
        ).orderBy("review_id")
        records = []
        for batch in sorted_df.limit(max_reviews).toArrow().to_batches():
            contributions = self._linear.weights * (
                self._space.encode(batch).to_dense() - self._means
            )
            for review, shap_values in zip(
                batch.select(["review_id", "label", "predicted"]).to_pylist(),
                contributions,
            ):
                records += [
                    {
                        **review,
                        "feature_rank": rank,
                        "feature": self._names[idx],
                        "contribution": shap_values[idx],
                    }
                    for rank, idx in enumerate(
                        top_k_indices(np.abs(shap_values), self._names, k), start=1
                    )
                ]
        return from_records(self._spark, records, MISCLASSIFICATIONS_SCHEMA)
