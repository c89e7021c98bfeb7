"""Compare sentiment model variants on the same train/test split.

Variants reuse shared intermediate results: cleaned rows, fitted features, chi-squared sums and singular
vectors. They are fitted concurrently when there is capacity for their matrices, and sequentially otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from opinionflow.ml.evaluation import METRICS_SCHEMA, Confusion, confusions
from opinionflow.ml.feature_fitting import (
    FEATURE_SETS,
    SCALERS,
    VECTORIZERS,
    FeatureSettings,
)
from opinionflow.ml.selection import fit_feature_variants
from opinionflow.ml.training_set import max_concurrent_sets
from opinionflow.plans.reviews.split import get_test_rows, get_train_rows
from opinionflow.plans.sentiment.dataset import prepare_model_input
from opinionflow.plans.sentiment.training import TrainSettings
from opinionflow.session import map_concurrently
from opinionflow.sources.local import from_records
from opinionflow.sources.run_log import Run, RunLog, now
from opinionflow.sources.storage import fingerprint, output_folder

COMPARED_MODELS = ("dummy", "linear_svc", "random_forest")
SELECTION_VARIANTS = {
    "none": FeatureSettings(selection="none"),
    "selectk_5000": FeatureSettings(selection="select_k_best", top_features=5_000),
    "selectk_15000": FeatureSettings(selection="select_k_best", top_features=15_000),
    "selectk_30000": FeatureSettings(selection="select_k_best", top_features=30_000),
    "svd_100": FeatureSettings(selection="truncated_svd", components=100),
    "svd_200": FeatureSettings(selection="truncated_svd", components=200),
    "svd_300": FeatureSettings(selection="truncated_svd", components=300),
    "both_20k_100": FeatureSettings(
        selection="both", top_features=20_000, components=100
    ),
    "both_30k_200": FeatureSettings(
        selection="both", top_features=30_000, components=200
    ),
}


def compare_variants(
    df: DataFrame, variants: dict[str, TrainSettings], run_log: RunLog
) -> list[dict]:
    """Train and evaluate each variant, then log its run, replacing the variant's previous run in the log."""
    spark, start_time = df.sparkSession, now()
    train_sets = fit_feature_variants(
        get_train_rows(df), [settings.features for settings in variants.values()]
    )

    def evaluate_variant(settings: TrainSettings) -> tuple[Confusion, Run]:
        with train_sets[settings.features] as train_set:
            train_set.require_both_labels()
            fitted_model = settings.classifier().fit(train_set)
        (confusion,) = confusions(
            fitted_model.predict(get_test_rows(df), train_set.space)
        )
        return confusion, settings.as_run(
            start_time, confusion.reported(), fitted_model
        )

    results = map_concurrently(
        spark,
        evaluate_variant,
        variants.values(),
        max_concurrent_sets(train_sets.values()),
    )
    confusion_matrices, runs = (dict(zip(variants, values)) for values in zip(*results))
    run_log.append(
        replace(run, run_id=fingerprint(sorted(run.tags), name))
        for name, run in runs.items()
    )
    return [
        {
            "variant": name,
            "model": settings.model,
            **vars(settings.features),
            "text_features": train_sets[settings.features].space.text_width,
            "test_rows": sum(confusion_matrices[name]),
            **confusion_matrices[name].metrics(),
        }
        for name, settings in variants.items()
    ]


def _run_comparison(
    spark: SparkSession,
    data_dir: str,
    run_log: str | None,
    variants: dict[str, TrainSettings],
    columns: Sequence[str],
) -> DataFrame:
    df = prepare_model_input(
        spark, data_dir, *[settings.features for settings in variants.values()]
    )
    results = compare_variants(
        df, variants, RunLog(spark, output_folder(spark, "runs", run_log))
    )
    return from_records(
        spark, results, ", ".join([*columns, "test_rows bigint", METRICS_SCHEMA])
    )


def compare_models(
    spark: SparkSession, data_dir: str, run_log: str | None = None
) -> DataFrame:
    """Compare three classifiers on text, non-text and combined feature sets."""
    variants = {}
    for feature_set in FEATURE_SETS:
        for model in COMPARED_MODELS:
            name = f"{feature_set}__{model}"
            variants[name] = TrainSettings(
                FeatureSettings(feature_set), model, tags={"models_comparison": name}
            )
    return _run_comparison(
        spark, data_dir, run_log, variants, ["feature_set string", "model string"]
    )


def compare_scalers(
    spark: SparkSession, data_dir: str, run_log: str | None = None
) -> DataFrame:
    """Compare classifier performance across numeric feature scalers."""
    variants = {
        name: TrainSettings(
            FeatureSettings(scaler=name, selection="none"),
            tags={"scalers_comparison": name},
        )
        for name in SCALERS
    }
    return _run_comparison(spark, data_dir, run_log, variants, ["scaler string"])


def compare_vectorizers(
    spark: SparkSession, data_dir: str, run_log: str | None = None
) -> DataFrame:
    """Compare bag-of-words, TF-IDF and mean word vectors as text features."""
    variants = {
        name: TrainSettings(
            FeatureSettings(vectorizer=name, selection="none"),
            tags={"vectorizer_comparison": name},
        )
        for name in VECTORIZERS
    }
    return _run_comparison(
        spark, data_dir, run_log, variants, ["vectorizer string", "text_features int"]
    )


def compare_feature_selection(
    spark: SparkSession, data_dir: str, run_log: str | None = None
) -> DataFrame:
    """Compare nine feature selection and dimensionality reduction configurations."""
    variants = {
        name: TrainSettings(features, tags={"feature_engineering": features.selection})
        for name, features in SELECTION_VARIANTS.items()
    }
    return _run_comparison(spark, data_dir, run_log, variants, ["variant string"])
