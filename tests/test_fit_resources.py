"""Tests for disk, memory and driver result usage during model fitting. The reviews are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD

from opinionflow.ml import training_set
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.passes import tree_sum
from opinionflow.plans.sentiment.comparisons import compare_variants
from opinionflow.plans.sentiment.training import TrainSettings
from opinionflow.shipping import ship_package
from opinionflow.sources.local import from_records
from opinionflow.sources.run_log import RunLog
from opinionflow.sources.storage import CachedCheckpoint


@pytest.fixture(scope="module")
def reviews(spark):
    rng = np.random.default_rng(0)
    words = ["bad", "dull", "fine", "good", "great"]
    rows = [
        {
            "review_id": i,
            "label": i % 2,
            "split": "train" if i % 5 else "test",
            "terms": " ".join(rng.choice(words[i % 2 :][:4], 4)),
        }
        for i in range(100)
    ]
    return from_records(
        spark, rows, "review_id bigint, label int, split string, terms string"
    ).coalesce(1)


@pytest.fixture
def held(monkeypatch):
    """Record the cache status of every active checkpoint each time a matrix is checkpointed."""
    active_checkpoints, snapshots = {}, []

    class TrackedCheckpoint(CachedCheckpoint):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            active_checkpoints[self] = self.rdd.is_cached
            snapshots.append(list(active_checkpoints.values()))

        def remove(self):
            super().remove()
            del active_checkpoints[self]

    monkeypatch.setattr(training_set, "CachedCheckpoint", TrackedCheckpoint)
    return snapshots


def test_large_variants_run_sequentially_with_one_uncached_checkpoint(
    spark, reviews, held, tmp_path, monkeypatch
):
    variants = {
        selection: TrainSettings(
            FeatureSettings("text_only", selection=selection, components=2)
        )
        for selection in ("none", "truncated_svd")
    }
    concurrent_results = compare_variants(
        reviews, variants, RunLog(spark, tmp_path / "small")
    )
    held.clear()
    monkeypatch.setattr(training_set, "BLOCK_BYTES_PER_CORE", 1)
    assert (
        compare_variants(reviews, variants, RunLog(spark, tmp_path / "large"))
        == concurrent_results
    )
    assert held == [[False]] * 3


@pytest.mark.parametrize("partitions", [8, 20])
def test_tree_sum_collects_one_result_for_any_partition_count(
    spark, monkeypatch, partitions
):
    def spy_collect(rdd, collect=RDD.collect):
        collected.extend(result := collect(rdd))
        return result

    collected = []
    monkeypatch.setattr(RDD, "collect", spy_collect)
    ship_package(spark)
    numbers = spark.sparkContext.parallelize(range(partitions), partitions)
    (total,) = tree_sum(numbers.map(lambda number: (np.full(10_000, number),)), 80_000)
    assert len(collected) == 1 and (total == sum(range(partitions))).all()
