"""Tests for random forests trained on sparse features. The reviews are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from opinionflow import jobs
from opinionflow.ml import forest
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.matrix import CooMatrix
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.sparse_forest import ROOT, ColumnBlock, SparseColumns, grow
from opinionflow.plans.sentiment.comparisons import compare_variants
from opinionflow.plans.sentiment.training import TrainSettings, fit_model
from opinionflow.sources.local import from_records
from opinionflow.sources.run_log import RunLog
from tests.brute_force import area_under_curve
from tests.support import assert_same_rows, records, run_reference_sql

WEIGHTS = np.array([2.0, 0.7])
SETTINGS = TrainSettings(
    FeatureSettings("text_only"), "random_forest", {"trees": 20, "max_depth": 2}
)


@pytest.fixture
def reviews(spark, monkeypatch):
    """Force the sparse training path and return reviews whose label is determined by a single term."""
    monkeypatch.setattr(forest, "MAX_DENSE_CELLS", 0)
    monkeypatch.delattr(forest, "_Learner")
    rows = [
        {
            "review_id": n,
            "label": n % 2,
            "split": "train" if n % 5 else "test",
            "terms": f"mood{n % 2} word{n % 3}",
        }
        for n in range(200)
    ]
    return from_records(
        spark, rows, "review_id bigint, label int, split string, terms string"
    ).coalesce(1)


def fit_forest(x, y, num_blocks):
    """Fit a forest without feature subsampling and return it with its thresholds and per-tree bootstrap counts."""
    keys = np.random.default_rng(1).integers(2**64, size=len(x), dtype=np.uint64)
    rows = np.array_split(np.arange(len(x)), num_blocks)
    blocks = [
        ColumnBlock(
            SparseColumns(map(CooMatrix.from_dense, np.array_split(x[r], 2))),
            y[r],
            keys[r],
        )
        for r in rows
    ]
    thresholds = [
        SparseColumns([CooMatrix.from_dense(x)]).thresholds(column, 8)
        for column in range(x.shape[1])
    ]
    iteration = grow(thresholds, WEIGHTS, trees=4, features=x.shape[1], depth=3, seed=0)
    agg_pass = next(iteration)
    bootstrap_counts = np.hstack([block.draws(agg_pass.argument) for block in blocks])
    while True:
        try:
            agg_pass = iteration.send(
                tuple(
                    map(
                        sum,
                        zip(
                            *[
                                agg_pass.measure(block, agg_pass.argument)
                                for block in blocks
                            ]
                        ),
                    )
                )
            )
        except StopIteration as stop:
            return stop.value, thresholds, bootstrap_counts


def test_splits_minimize_gini_impurity_regardless_of_partitioning():
    rng = np.random.default_rng(0)
    x = (
        rng.standard_normal((900, 6))
        * (rng.random((900, 6)) < [1, 0.8, 0.5, 0.2, 0.05, 0])
    ).astype(np.float32)
    y = (x.sum(axis=1) + rng.standard_normal(900) > -0.5).astype(int)
    model, thresholds, bootstrap_counts = fit_forest(x, y, 1)
    assert model == fit_forest(x, y, 3)[0] and len(model.splits) > 20
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.1
    )

    def weighted_counts(tree, mask):
        return np.bincount(y[mask], bootstrap_counts[tree, mask], 2) * WEIGHTS

    def impurity(tree, in_node, is_above):
        child_counts = [
            weighted_counts(tree, in_node & mask) for mask in (is_above, ~is_above)
        ]
        return sum(
            counts.prod() / counts.sum() for counts in child_counts if counts.any()
        )

    leaf_ids = np.full(bootstrap_counts.shape, ROOT)
    for tree, leaf, feature, threshold, new_leaf in model.splits:
        in_node, is_above = leaf_ids[tree] == leaf, x[:, feature] > threshold
        min_impurity = min(
            impurity(tree, in_node, values > t)
            for values, candidates in zip(x.T, thresholds)
            for t in candidates
        )
        assert impurity(tree, in_node, is_above) == pytest.approx(min_impurity)
        leaf_ids[tree, in_node & (is_above != (threshold < 0))] = new_leaf
    leaf_counts = np.array(
        [
            [weighted_counts(tree, ids == leaf) for leaf in ids]
            for tree, ids in enumerate(leaf_ids)
        ]
    )
    expected = (leaf_counts[..., 1] / leaf_counts.sum(axis=2)).mean(axis=0)
    assert model.probabilities(CooMatrix.from_dense(x)) == pytest.approx(expected)


def test_full_bootstrap_sample_is_not_recomputed_per_level(monkeypatch):
    rng = np.random.default_rng(0)
    x = (
        rng.random((3000, 40)) * (rng.random((3000, 40)) < np.geomspace(1, 0.001, 40))
    ).astype(np.float32)
    y, calls = (x.sum(axis=1) > 3).astype(int), []

    def spy_draws(block, salts, original_draws=ColumnBlock.draws):
        calls.append(block)
        return original_draws(block, salts)

    expected = fit_forest(x, y, 30)[0]
    monkeypatch.setattr(ColumnBlock, "draws", spy_draws)
    assert fit_forest(x, y, 1)[0] == expected and len(expected.splits) > 20
    # One call for the root node sizes and one for the bootstrap counts that `fit_forest` returns.
    assert len(calls) == 2


def test_compare_variants_fits_large_forests_without_densifying(
    spark, reviews, tmp_path
):
    (result,) = compare_variants(
        reviews, {"forest": SETTINGS}, RunLog(spark, tmp_path / "runs")
    )
    assert (result["test_rows"], result["f1_macro"]) == (40, 1)


def test_large_forest_has_no_row_limit_and_predictions_match_after_reload(
    spark, reviews, tmp_path
):
    assert forest.RandomForest().max_rows is None
    model = fit_model(reviews, SETTINGS)
    model.save(spark, tmp_path)
    assert_same_rows(
        SentimentModel.load(spark, tmp_path).predict(reviews),
        records(model.predict(reviews)),
    )


def test_sparse_forest_auc_is_comparable_to_naive_bayes(spark, data_dir, monkeypatch):
    monkeypatch.setattr(forest, "MAX_DENSE_CELLS", 0)
    actual = jobs.fit_random_forest(spark, data_dir).toArrow()
    baseline = run_reference_sql("naive_bayes_predictions", data_dir)
    labels, probabilities, predicted = (
        actual[name].to_numpy() for name in ("label", "probability", "predicted")
    )
    min_auc = (
        area_under_curve(baseline["label"].to_numpy(), baseline["score"].to_numpy())
        - 0.08
    )
    assert area_under_curve(labels, probabilities) >= min_auc
    assert (predicted == (probabilities > 0.5)).all()
