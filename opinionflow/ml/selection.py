"""Reduce a fitted feature space with chi-squared feature selection, truncated SVD, or both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from opinionflow.ml.feature_fitting import FeatureSettings, fit_base_spaces
from opinionflow.ml.fits import FitPlan
from opinionflow.ml.svd import compute_truncated_svd
from opinionflow.ml.training_set import (
    TrainingSet,
    run_iterations,
    max_concurrent_sets,
    build_training_sets,
)
from opinionflow.session import map_concurrently


def chi_squared(data: TrainingSet) -> np.ndarray:
    """Return each feature's chi-squared score against the label, treating values as counts; NaN if all are 0."""
    data.require_non_negative("chi-squared selection")
    has_samples = data.class_sizes > 0
    totals = data.class_sums.sum(axis=0)
    expected = np.outer(
        data.class_sizes[has_samples] / max(data.size, 1),
        np.where(totals > 0, totals, np.nan),
    )
    return ((data.class_sums[has_samples] - expected) ** 2 / expected).sum(axis=0)


def top_k_indices(scores: np.ndarray, names: list[str], k: int) -> list[int]:
    """Return the indices of the `k` highest scores, ignoring NaN.

    Scores are compared at 9 significant digits and ties are broken by name, so summation order does not affect ranking.
    """
    indices = np.flatnonzero(~np.isnan(scores))
    if 0 < k < len(indices):
        cutoff = np.partition(scores[indices], -k)[-k]
        indices = indices[scores[indices] >= cutoff - abs(cutoff) * 1e-7]
    ranked = sorted(
        (-float(f"{scores[index]:.8e}"), names[index], index)
        for index in indices.tolist()
    )
    return [index for _, _, index in ranked[:k]]


def select_k_best(data: TrainingSet, k: int) -> TrainingSet:
    """Select the `k` features with the highest chi-squared scores. Requires no pass over the data."""
    indices = np.array(
        sorted(top_k_indices(chi_squared(data), data.space.names(), k)), dtype=int
    )
    return TrainingSet(
        data.rows,
        replace(data.space, selected=indices),
        data.class_sizes,
        data.class_sums[:, indices],
        False,
    )


def fit_svd_components(
    datasets: Sequence[TrainingSet], settings: FeatureSettings
) -> list[np.ndarray]:
    """Return the leading right singular vectors of each training set's feature matrix, as columns."""
    non_empty = [data for data in datasets if data.size]
    iterations = [
        compute_truncated_svd(settings.components, settings.seed, settings.svd_passes)
        for _ in non_empty
    ]
    components_by_set = dict(zip(non_empty, run_iterations(non_empty, iterations)))
    return [
        components_by_set.get(data, np.zeros((data.space.width, settings.components)))
        for data in datasets
    ]


def project(data: TrainingSet, directions: np.ndarray) -> TrainingSet:
    """Return the training set with its features projected onto `directions`."""
    space = replace(data.space, directions=directions)
    return TrainingSet(
        data.rows, space, data.class_sizes, data.class_sums @ directions, True
    )


def narrow(datasets: list[TrainingSet], settings: FeatureSettings) -> list[TrainingSet]:
    """Apply feature selection and SVD projection as configured in `settings`."""
    if settings.selects:
        datasets = [select_k_best(data, settings.top_features) for data in datasets]
    if settings.compresses:
        datasets = list(map(project, datasets, fit_svd_components(datasets, settings)))
    return datasets


def fit_features(
    train_df: DataFrame, settings: FeatureSettings, num_classes: int = 2
) -> TrainingSet:
    """Fit all feature steps on `train_df`, whose `label` column holds zero-based class indices."""
    return narrow(
        build_training_sets(
            train_df, fit_base_spaces(train_df, settings), classes=num_classes
        ),
        settings,
    )[0]


def fit_fold_features(
    df: DataFrame, settings: FeatureSettings, num_folds: int
) -> list[TrainingSet]:
    """Fit all feature steps once per `fold`, holding out that fold's rows."""
    return narrow(
        build_training_sets(
            df, fit_base_spaces(df, settings, fits=FitPlan(num_folds)), folded=True
        ),
        settings,
    )


def fit_feature_variants(
    train_df: DataFrame, variants: Sequence[FeatureSettings]
) -> dict[FeatureSettings, TrainingSet]:
    """Fit the features of several variants, doing shared work once.

    Variants that differ only in their number of components share one SVD and each take its leading components.
    """
    base_selection = (
        "select_k_best" if all(settings.selects for settings in variants) else "none"
    )
    max_top_features = max(settings.top_features for settings in variants)

    def to_group_key(settings: FeatureSettings) -> FeatureSettings:
        return replace(settings, components=0)

    def to_base_settings(settings: FeatureSettings) -> FeatureSettings:
        return replace(
            settings,
            selection=base_selection,
            top_features=max_top_features,
            components=0,
        )

    base_settings = list(dict.fromkeys(map(to_base_settings, variants)))
    base_sets = dict(
        zip(
            base_settings,
            build_training_sets(train_df, fit_base_spaces(train_df, *base_settings)),
        )
    )

    def fit_group(group_key: FeatureSettings) -> dict[FeatureSettings, TrainingSet]:
        group_variants = [
            settings for settings in variants if to_group_key(settings) == group_key
        ]
        data = base_sets[to_base_settings(group_key)]
        data = (
            select_k_best(data, group_key.top_features) if group_key.selects else data
        )
        if not group_key.compresses:
            return dict.fromkeys(group_variants, data)
        (directions,) = fit_svd_components(
            [data], max(group_variants, key=lambda settings: settings.components)
        )
        return {
            settings: project(data, directions[:, : settings.components])
            for settings in group_variants
        }

    group_keys = dict.fromkeys(map(to_group_key, variants))
    results = map_concurrently(
        train_df.sparkSession,
        fit_group,
        group_keys,
        max_concurrent_sets(base_sets.values()),
    )
    return {settings: data for result in results for settings, data in result.items()}
