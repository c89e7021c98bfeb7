"""Tests that compare hyperparameter searches with a reference cross-validation implementation."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest

from opinionflow import jobs
from opinionflow.ml.fits import FitPlan
from opinionflow.ml.vocabulary import fit_vocabularies
from opinionflow.plans.sentiment import explanations
from opinionflow.plans.sentiment.explanations import ExplainSettings
from opinionflow.sources.local import from_records
from tests import brute_force
from tests.support import assert_same_rows, records

NAIVE_BAYES_GRID = [
    (10 ** (-3 + 4 * k / 14), fit_prior)
    for k in range(15)
    for fit_prior in (True, False)
]


def fold_scores(rows, fit, candidates):
    """Return macro F1 scores with shape (candidates, folds), refitting the features for each fold."""
    scores = []
    for train, held_out in brute_force.folds(rows):
        x_train, x_held_out, _ = brute_force.build_feature_matrices(
            train, held_out, max_terms=10_000
        )
        models = [
            fit(x_train, brute_force.labels(train), *candidate)
            for candidate in candidates
        ]
        scores.append(
            [
                brute_force.macro_f1(
                    brute_force.labels(held_out), x_held_out @ w + b > 0
                )
                for w, b in models
            ]
        )
    return np.transpose(scores)


@pytest.mark.parametrize("max_terms", [0, 1, 4, 100])
def test_fold_vocabularies_are_exact_when_frequent_terms_are_skewed_to_one_fold(
    spark, max_terms
):
    frequent_terms = " ".join(f"loud{i}" for i in range(40))
    rows = [
        {"fold": 0, "terms": f"{frequent_terms} {frequent_terms}"},
        {"fold": 1, "terms": "x bb  aa żż"},
        {"fold": 2, "terms": "cc bb"},
    ]
    rows.append({"fold": 2, "terms": ""})
    vocabularies = fit_vocabularies(
        from_records(spark, rows, "fold int, terms string"), max_terms, FitPlan(folds=3)
    )
    for fit_idx, vocabulary in enumerate(vocabularies):
        docs = [
            [term for term in row["terms"].split() if len(term) > 1]
            for row in rows
            if row["fold"] != fit_idx
        ]
        term_counts = Counter(sum(docs, []))
        top_terms = sorted(
            sorted(term_counts, key=lambda term: (-term_counts[term], term))[:max_terms]
        )
        idf = [
            np.log((1 + len(docs)) / (1 + sum(term in doc for doc in docs))) + 1
            for term in top_terms
        ]
        assert (vocabulary["term"].to_pylist(), vocabulary["idf"].to_pylist()) == (
            top_terms,
            pytest.approx(idf),
        )


def test_explaining_after_tuning_preprocesses_reviews_once(
    spark, tiny_dir, tmp_path, monkeypatch
):
    settings = ExplainSettings(models=("multinomial_nb",), top_features=3)
    with monkeypatch.context() as patched:
        patched.delattr(explanations.PreprocessingPipeline, "test_rows")
        after_tuning = records(
            jobs.explain_best_models(spark, tiny_dir, tmp_path, settings)
        )
    assert_same_rows(
        jobs.explain_best_models(spark, tiny_dir, tmp_path, settings), after_tuning
    )
