"""Tests for trained models: agreement with exact dense solutions and save/load round trips."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer

from opinionflow import jobs
from opinionflow.ml import feature_fitting, forest, passes, training_set
from opinionflow.ml.classifiers import LinearSvm, LogisticRegression, fit_linear
from opinionflow.ml.custom_steps import PandasFunctionTransformer
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.selection import fit_features, fit_fold_features
from opinionflow.ml.solver import ConvergenceError
from opinionflow.plans.reviews.split import get_test_rows, get_train_rows
from opinionflow.plans.sentiment.custom_features import example_steps
from opinionflow.plans.sentiment.dataset import prepare_model_input
from opinionflow.plans.sentiment.training import TrainSettings, fit_model
from opinionflow.sources.run_log import RunLog
from tests import brute_force
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    model_inputs,
    records,
    run_reference_sql,
    table_rows,
)


@pytest.fixture(scope="module")
def tiny(tiny_dir):
    """Return the train rows, test rows, their dense feature matrices and the feature names."""
    train, test = model_inputs(tiny_dir)
    return train, test, *brute_force.build_feature_matrices(train, test)


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    return prepare_model_input(
        spark, tiny_dir, FeatureSettings(), FeatureSettings(vectorizer="word2vec")
    )


def score_tolerance(test_rows):
    return 0.02 + len(test_rows) ** -0.5


def collect_column(df, name):
    return np.array([row[name] for row in records(df.orderBy("review_id"))])


@pytest.mark.parametrize(
    ("job", "variants"),
    [
        (
            jobs.fit_linear_svm,
            {"hinge": ("hinge", 1, 0), "squared_hinge": ("squared_hinge", 1, 0)},
        ),
        (
            jobs.fit_logistic_regression,
            {"l2": ("logistic", 10, 0), "elastic_net": ("logistic", 10, 0.5)},
        ),
    ],
)
def test_fitted_weights_are_near_optimal(spark, tiny_dir, tiny, job, variants):
    train, _, x, _, names = tiny
    y = brute_force.labels(train)
    coefficients = {
        (variant, name): weight
        for variant, name, weight in job(spark, tiny_dir).collect()
    }
    assert len(coefficients) == len(variants) * (len(names) + 1)
    for variant, params in variants.items():
        weights = np.array([coefficients[variant, name] for name in names])
        objective_value = brute_force.objective(
            x, y, weights, coefficients[variant, "(intercept)"], *params
        )
        assert objective_value <= (
            1.05 if variant == "hinge" else 1.01
        ) * brute_force.min_objective(x, y, *params)


def test_distributed_fit_recovers_from_executor_loss(spark, rows, tiny, monkeypatch):
    monkeypatch.setattr(training_set, "MIN_ROWS_PER_TASK", 40)
    monkeypatch.setattr(passes, "FAN_IN", 3)
    train, _, x, _, names = tiny
    with fit_features(get_train_rows(rows).repartition(8), FeatureSettings()) as data:

        def tree_sum_after_executor_loss(partial_sums, *args):
            simulate_executor_loss(spark)
            assert partial_sums.getNumPartitions() == 8
            return passes.tree_sum(partial_sums, *args)

        monkeypatch.setattr(training_set, "tree_sum", tree_sum_after_executor_loss)
        models = fit_linear(data, [LinearSvm(), LogisticRegression()])
    for loss, model in zip(("squared_hinge", "logistic"), models):
        weights, y = dict(zip(data.space.names(), model.weights)), brute_force.labels(
            train
        )
        objective_value = brute_force.objective(
            x, y, np.array([weights[n] for n in names]), model.intercept, loss, 1
        )
        assert objective_value <= 1.01 * brute_force.min_objective(x, y, loss, 1)


def test_each_training_run_logs_a_model_that_reproduces_its_predictions(
    spark, tiny_dir, tmp_path
):
    variants = [
        TrainSettings(FeatureSettings(text_columns=("review_text",))),
        TrainSettings(
            FeatureSettings(vectorizer="word2vec", selection="none"),
            params={"max_passes": 2},
        ),
    ]
    predictions = [
        records(jobs.train_sentiment_model(spark, tiny_dir, tmp_path, settings))
        for settings in variants
    ]
    runs = RunLog(spark, tmp_path / "runs").read().orderBy("start_time").collect()
    assert [(run.tags, run.params["converged"]) for run in runs] == [
        ({}, "True"),
        ({}, "False"),
    ]
    for run, expected in zip(runs, predictions):
        assert_same_rows(
            jobs.naive_bayes_predictions(spark, tiny_dir, run.artifacts["model"]),
            expected,
        )


def test_linear_svm_raises_when_not_converged(spark, tiny_dir):
    with pytest.raises(ConvergenceError):
        jobs.fit_linear_svm(spark, tiny_dir, max_passes=2)


def test_star_rating_model_matches_reference_and_reloads(
    spark, tiny_dir, tiny, rows, tmp_path
):
    ratings = {
        row["review_id"]: row["label_rating"] for row in table_rows(tiny_dir, "reviews")
    }
    train, test = (
        [{**row, "label": int(float(ratings[row["review_id"]]))} for row in split]
        for split in tiny[:2]
    )
    x_train, x_test, _ = brute_force.build_feature_matrices(train, test, keep=900)
    y_train = brute_force.labels(train)
    y_test = brute_force.labels(test)
    expected_scores = []
    for stars in range(1, 6):
        sample_weights = np.where(
            y_train == stars, len(y_train) / 5 / (y_train == stars).sum(), 1
        )
        weights, intercept = brute_force.squared_hinge_svm(
            x_train, (y_train == stars).astype(int), 1, sample_weights
        )
        expected_scores.append(x_test @ weights + intercept)
    settings = TrainSettings(FeatureSettings(top_features=900))
    result_df = jobs.train_chosen_label_model(
        spark, tiny_dir, tmp_path, settings=settings
    )
    scores = collect_column(result_df, "scores")
    predicted = collect_column(result_df, "predicted")
    assert (
        list(collect_column(result_df, "target")) == list(y_test)
        and (predicted == scores.argmax(axis=1) + 1).all()
    )
    assert np.abs(scores - np.transpose(expected_scores)).mean() < 0.02
    assert np.mean(predicted == np.argmax(expected_scores, axis=0) + 1) > 0.95
    (run,) = RunLog(spark, tmp_path / "runs").read().collect()
    assert run.metrics["test_f1_macro"] == round(
        brute_force.macro_f1(y_test, predicted), 4
    )
    cells = json.loads((tmp_path / "confusion_matrix.json").read_text())["cells"]
    assert {
        (cell["target"], cell["predicted"]): cell["count"] for cell in cells
    } == Counter(zip(y_test, predicted))
    reloaded_df = SentimentModel.load(spark, run.artifacts["model"]).predict(
        get_test_rows(rows)
    )
    assert list(collect_column(reloaded_df, "predicted")) == list(predicted)


def test_string_label_is_excluded_from_features_and_invalid_labels_are_rejected(
    spark, tiny_dir, tmp_path
):
    result_df = jobs.train_chosen_label_model(spark, tiny_dir, tmp_path, "skin_type")
    model = SentimentModel.load(
        spark, json.loads((tmp_path / "artifacts.json").read_text())["model"]
    )
    assert set(collect_column(result_df, "predicted")) <= set(model.classifier.classes)
    assert not {"skin_type", "label", "target"} & set(model.space.input_columns)
    with pytest.raises(ValueError, match="unknown label column"):
        jobs.train_chosen_label_model(spark, tiny_dir, label_column="absent")
    with pytest.raises(ValueError, match="from 2 to"):
        jobs.train_chosen_label_model(spark, tiny_dir, label_column="primary_category")


def test_feature_selection_handles_high_cardinality_columns(
    spark, tiny_dir, rows, monkeypatch
):
    def run_selection():
        folds_df = get_train_rows(rows).withColumn("fold", rows.review_id % 2)
        fold_sets = fit_fold_features(
            folds_df, FeatureSettings("non_text", top_features=6), 2
        )
        return records(jobs.select_best_features(spark, tiny_dir, 30)), [
            data.space.names() for data in fold_sets
        ]

    scores, names = run_selection()
    monkeypatch.setattr(feature_fitting, "MAX_CATEGORIES", 10)
    distributed_scores, distributed_names = run_selection()
    assert_same_rows(distributed_scores, scores)
    assert distributed_names == names


def test_random_forest_respects_max_rows(rows, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        forest,
        "checkpointed",
        lambda vectors: row_counts.append(vectors.count()) or vectors,
    )
    fit_model(
        get_train_rows(rows),
        TrainSettings(model="random_forest", params={"trees": 2, "max_rows": 50}),
    )
    assert row_counts == [50]


@pytest.mark.parametrize(
    "settings",
    [
        TrainSettings(
            FeatureSettings(vectorizer="word2vec", scaler="robust", selection="none"),
            "logistic_regression",
        ),
        TrainSettings(
            FeatureSettings(
                "text_only", "bow", selection="both", top_features=300, components=20
            )
        ),
        TrainSettings(FeatureSettings("non_text"), "random_forest", {"trees": 5}),
        TrainSettings(model="dummy", params={"strategy": "uniform"}),
    ],
)
def test_save_and_load_preserve_predictions(spark, rows, tmp_path, settings):
    model = fit_model(get_train_rows(rows), settings)
    model.save(spark, tmp_path)
    original_df, reloaded_df = (
        m.predict(get_test_rows(rows))
        for m in (model, SentimentModel.load(spark, tmp_path))
    )
    assert collect_column(reloaded_df, "score") == pytest.approx(
        collect_column(original_df, "score")
    )
    assert set(collect_column(reloaded_df, "predicted")) == {0, 1}


def test_invalid_settings_and_training_data_are_rejected(rows):
    for name in ("feature_set", "vectorizer", "scaler", "selection"):
        with pytest.raises(ValueError, match="unknown"):
            FeatureSettings(**{name: "other"})
    for invalid_kwargs in (
        {"model": "other"},
        {"params": {"gamma": 1}},
        {"params": {"loss": "other"}},
    ):
        with pytest.raises(ValueError, match="unknown"):
            TrainSettings(**invalid_kwargs)
    with pytest.raises(ValueError, match="non-negative"):
        fit_features(get_train_rows(rows), FeatureSettings(scaler="standard"))
    with pytest.raises(ValueError, match="both labels"):
        fit_model(get_train_rows(rows).where("label = 1"), TrainSettings())
    with pytest.raises(ValueError, match="top of a module"):
        PandasFunctionTransformer(lambda values: values, ["price_usd"], "copy")


@pytest.mark.parametrize(
    ("job", "keep"),
    [(jobs.reduce_features_svd, None), (jobs.select_then_reduce_svd, 700)],
)
def test_svd_components_match_top_singular_values(spark, tiny_dir, tiny, job, keep):
    train, test = tiny[:2]
    x_train, x_test, _ = brute_force.build_feature_matrices(train, test, keep=keep)
    df = job(spark, tiny_dir, *[keep] * bool(keep))
    train_svd, test_svd = (
        collect_column(df.where(f"split = '{name}'"), "components")
        for name in ("train", "test")
    )
    actual = (train_svd**2).sum(axis=0)
    expected = np.linalg.svd(x_train, compute_uv=False)[:100] ** 2
    assert (
        0.99 * expected.sum() <= actual.sum() <= expected.sum()
        and (np.diff(actual) <= 0).all()
    )
    assert actual[:10] == pytest.approx(expected[:10], rel=0.01)
    assert (np.linalg.norm(test_svd, axis=1) <= np.linalg.norm(x_test, axis=1)).all()


def test_baselines(spark, data_dir):
    result_df = jobs.baseline_predictions(spark, data_dir)
    predictions = collect_column(result_df, "uniform_guess")
    assert list(collect_column(result_df, "review_id")) == [
        row["review_id"] for row in model_inputs(data_dir)[1]
    ]
    assert set(collect_column(result_df, "most_frequent")) == {1}
    assert abs(predictions.sum() - len(predictions) / 2) <= 2 * len(predictions) ** 0.5


def test_random_forest_auc_is_comparable_to_naive_bayes(spark, data_dir):
    forest_df = jobs.fit_random_forest(spark, data_dir)
    baseline = run_reference_sql("naive_bayes_predictions", data_dir)
    probabilities = collect_column(forest_df, "probability")
    min_auc = (
        brute_force.area_under_curve(
            baseline["label"].to_numpy(), baseline["score"].to_numpy()
        )
        - 0.08
    )
    assert (
        brute_force.area_under_curve(collect_column(forest_df, "label"), probabilities)
        >= min_auc
    )
    assert (collect_column(forest_df, "predicted") == (probabilities > 0.5)).all()


def test_custom_steps_are_fitted_on_train_rows_and_saved_with_the_model(
    spark, tiny_dir, tiny, tmp_path
):
    steps = [
        *example_steps(),
        SQLTransformer(
            statement="SELECT *, length(ingredients) AS recipe_length FROM __THIS__"
        ),
    ]
    result_df = jobs.apply_custom_feature_step(spark, tiny_dir, tmp_path, steps)
    train, test = tiny[:2]
    expected_shares = [
        row["clean_text"].count("NOT_") / len(row["clean_text"].split(" "))
        for row in test
    ]
    assert collect_column(get_test_rows(result_df), "negation_share") == pytest.approx(
        expected_shares
    )
    model = SentimentModel.load(spark, tmp_path / "model")
    prices = [row["price_usd"] for row in train if row["price_usd"] is not None]
    assert json.loads(model.steps.stages[1].getOrDefault("state")) == list(
        np.quantile(prices, [0.25, 0.5, 0.75])
    )
    assert {
        "num__negation_share",
        "cat__price_band_premium",
        "num__recipe_length",
    } <= set(model.space.names())


def test_compare_scalers_matches_reference_and_overwrites_previous_runs(
    spark, tiny_dir, tiny, tmp_path
):
    train, test = tiny[:2]
    jobs.compare_scalers(spark, tiny_dir, tmp_path)
    for row in jobs.compare_scalers(spark, tiny_dir, tmp_path).collect():
        expected_f1 = brute_force.svm_f1(
            train,
            test,
            *brute_force.build_feature_matrices(
                train, test, keep=None, scaler=row.scaler
            )[:2],
        )
        assert (row.test_rows, row.f1_macro) == (
            len(test),
            pytest.approx(expected_f1, abs=score_tolerance(test)),
        )
    report = jobs.run_comparison_report(spark, "unused", source=tmp_path).collect()
    assert sorted(row.variant for row in report) == ["minmax", "robust", "standard"]


def test_compare_vectorizers_matches_reference(spark, tiny_dir, tiny):
    train, test = tiny[:2]
    vectors = {
        row["review_id"]: row["vector"]
        for row in run_reference_sql("mean_word_vectors", tiny_dir).to_pylist()
    }
    vocab_size = run_reference_sql("term_vocabulary", tiny_dir).num_rows
    tabular = brute_force.build_feature_matrices(train, test, 0, keep=None)
    embedded = [
        np.hstack([x, [vectors[row["review_id"]] for row in split]])
        for x, split in zip(tabular, (train, test))
    ]
    inputs = {
        "bow": (
            vocab_size,
            brute_force.build_feature_matrices(train, test, keep=None, tfidf=False),
        ),
        "tfidf": (
            vocab_size,
            brute_force.build_feature_matrices(train, test, keep=None),
        ),
        "word2vec": (300, embedded),
    }
    for row in jobs.compare_vectorizers(spark, tiny_dir).collect():
        num_features, matrices = inputs.pop(row.vectorizer)
        expected_f1 = brute_force.svm_f1(train, test, *matrices[:2])
        assert (row.text_features, row.f1_macro) == (
            num_features,
            pytest.approx(expected_f1, abs=score_tolerance(test)),
        )
    assert not inputs


@pytest.fixture(scope="module")
def sample(data_dir):
    return model_inputs(data_dir)


def test_compare_feature_selection_matches_reference(spark, data_dir, sample):
    train, test = sample
    all_features, top_features = (
        brute_force.build_feature_matrices(train, test, keep=top_k)[:2]
        for top_k in (None, 5_000)
    )
    assert 5_000 < all_features[0].shape[1] < 15_000
    eigenvalues, eigenvectors = np.linalg.eigh(all_features[0] @ all_features[0].T)
    components = all_features[0].T @ (
        eigenvectors[:, :-301:-1] / np.sqrt(eigenvalues[:-301:-1])
    )
    inputs = {"all": all_features, "5000": top_features}
    inputs |= {
        str(rank): [x @ components[:, :rank] for x in all_features]
        for rank in (100, 200, 300)
    }
    expected_f1 = {
        name: brute_force.svm_f1(train, test, *matrices)
        for name, matrices in inputs.items()
    }
    actual_f1 = {
        row.variant: row.f1_macro
        for row in jobs.compare_feature_selection(spark, data_dir).collect()
    }
    assert len(actual_f1) == 9 and actual_f1["selectk_5000"] != actual_f1["none"]
    for variant, f1 in actual_f1.items():
        tolerance = 0.03 if variant.startswith(("svd", "both")) else 0.005
        assert f1 == pytest.approx(
            expected_f1.get(variant.rpartition("_")[2], expected_f1["all"]),
            abs=tolerance,
        )


def test_compare_models_matches_reference(spark, data_dir, sample):
    f1 = {
        (row.feature_set, row.model): row.f1_macro
        for row in jobs.compare_models(spark, data_dir).collect()
    }
    y_test = brute_force.labels(sample[1])
    baseline_f1 = brute_force.macro_f1(y_test, np.ones_like(y_test))
    assert len(f1) == 9
    assert [score for (_, model), score in f1.items() if model == "dummy"] == [
        pytest.approx(baseline_f1)
    ] * 3
    for feature_set in ("text_only", "all_features"):
        assert (
            min(f1[feature_set, "linear_svc"], f1[feature_set, "random_forest"])
            > baseline_f1 + 0.1
        )
    for feature_set, max_terms in (("non_text", 0), ("all_features", 50_000)):
        expected_f1 = brute_force.svm_f1(
            *sample, *brute_force.build_feature_matrices(*sample, max_terms)[:2]
        )
        assert f1[feature_set, "linear_svc"] == pytest.approx(expected_f1, abs=0.01)
