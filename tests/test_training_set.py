"""Tests for the lifecycle of the matrix blocks used in iterative training."""

from __future__ import annotations

from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.passes import AggregationPass
from opinionflow.ml.solver import column_sum_squares
from opinionflow.ml.training_set import run_iterations, build_training_sets
from opinionflow.sources.local import from_records
from opinionflow.sources.storage import matching_paths, shared_folder
from tests.support import simulate_executor_loss


def compute_energies(training_set):
    def single_pass():
        return (yield AggregationPass(column_sum_squares))[0].tolist()

    return run_iterations([training_set], [single_pass()])[0]


def test_checkpointed_blocks_survive_executor_loss_and_are_deleted_on_last_release(
    spark,
):
    def list_checkpoints():
        return set(matching_paths(spark, f"{shared_folder(spark)}/rdd-*"))

    rows = [{"label": 0, "terms": "aa aa"}, {"label": 1, "terms": "aa bb"}]
    (training_set,) = build_training_sets(
        from_records(spark, rows, "label int, terms string"),
        [FeatureSpace(terms=["aa", "bb"])],
    )
    initial_checkpoints = list_checkpoints()
    with training_set:
        with training_set:
            assert compute_energies(training_set) == [5, 1, 2]
        simulate_executor_loss(spark)
        assert len(list_checkpoints() - initial_checkpoints) == 1 and compute_energies(
            training_set
        ) == [5, 1, 2]
    assert not list_checkpoints() - initial_checkpoints
    with training_set:
        assert compute_energies(training_set) == [5, 1, 2]
