"""Labelled rows with their fitted feature space, cached as matrix blocks for iterative fitting."""

from __future__ import annotations

import gc
import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.matrix import Block, CooMatrix
from opinionflow.ml.passes import (
    Iteration,
    AggregationPass,
    Result,
    Sums,
    add,
    map_arrow_partitions,
    sum_over_batches,
    tree_sum,
)
from opinionflow.operators.sizing import limit_partitions
from opinionflow.sources.storage import CachedCheckpoint

CLASS_WEIGHTS = ("balanced", None)
# One Arrow batch. Tasks with fewer rows are dominated by startup overhead.
MIN_ROWS_PER_TASK = 10_000
# Smaller arguments are serialized in the task closure, which is faster than a separate broadcast.
MIN_BROADCAST_BYTES = 2**20
# Block cache budget shared by all concurrently fitted training sets, and the estimated size of one sparse row.
BLOCK_BYTES_PER_CORE = 256 * 2**20
SPARSE_ROW_BYTES = 1_000


class TrainingSet:
    """Training rows paired with a feature space.

    `class_sizes` holds the row counts and `class_sums` the feature sums, both indexed by zero-based label.
    """

    def __init__(
        self,
        df: DataFrame,
        space: FeatureSpace,
        class_sizes: np.ndarray,
        class_sums: np.ndarray,
        signed: bool,
    ):
        self.rows, self.space = df, space
        self.class_sizes = class_sizes
        self.class_sums = class_sums
        self.signed = signed
        self._blocks: CachedCheckpoint | None = None
        self._lock, self._users = threading.Lock(), 0

    def __enter__(self) -> TrainingSet:
        with self._lock:
            self._users += 1
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._users -= 1
        self.release()

    @property
    def size(self) -> int:
        return int(self.class_sizes.sum())

    @property
    def means(self) -> np.ndarray:
        """Mean of each feature over all rows, treating missing entries as 0."""
        return self.class_sums.sum(axis=0) / max(self.size, 1)

    @property
    def cache_share(self) -> float:
        """Estimated fraction of the cluster's block cache budget that this set needs; above 1 if it does not fit."""
        space = self.space
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        row_bytes = (
            SPARSE_ROW_BYTES + 4 * space.embedding_size
            if space.directions is None
            else 4 * (space.width + 1)
        )
        return max(self.size, 1) * row_bytes / (cores * BLOCK_BYTES_PER_CORE)

    def class_weights(self, class_weight: str | None) -> np.ndarray:
        """Return the sample weight per class: 1, or for 'balanced', weights that give every class the same total."""
        balanced = self.size / (len(self.class_sizes) * np.maximum(self.class_sizes, 1))
        return balanced if class_weight == "balanced" else np.ones_like(balanced)

    def require_non_negative(self, method: str) -> None:
        if self.signed:
            raise ValueError(
                f"{method} needs non-negative features; use word counts or TF-IDF with the minmax scaler"
            )

    def require_both_labels(self) -> None:
        if not self.class_sizes.all():
            raise ValueError(
                f"the train rows must hold both labels, but their sizes are {self.class_sizes.tolist()}"
            )

    def release(self) -> None:
        """Free the cached blocks, unless a `with` block still uses them. They are rebuilt on demand."""
        with self._lock:
            if self._blocks is not None and not self._users:
                self._blocks.remove()
                self._blocks = None

    def _cached_blocks(self) -> RDD:
        with self._lock:
            if self._blocks is None:
                self._blocks = CachedCheckpoint(
                    self.rows.sparkSession, self._packed(), cached=self.cache_share <= 1
                )
            return self._blocks.rdd

    def _packed(self) -> RDD:
        return _blocks(
            self._in_tasks(self.rows.select("label", *self.space.input_columns)),
            self.space,
            id(self),
        )

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        return limit_partitions(df, math.ceil(self.size / MIN_ROWS_PER_TASK))


def max_concurrent_sets(datasets: Iterable[TrainingSet]) -> int:
    """Return how many of the training sets fit in the block cache at once, with a minimum of one."""
    return max(
        int(1 / max((dataset.cache_share for dataset in datasets), default=1)), 1
    )


def _blocks(df: DataFrame, space: FeatureSpace, owner: int) -> RDD:
    """Encode each Arrow batch as an (owner, `Block`) pair, appending a column of ones for the intercept."""
    sparse_space = space.uncompressed()
    components = (
        None if space.directions is None else space.directions.astype(np.float32)
    )

    def encode_batch(batch: pa.RecordBatch) -> Block:
        features = sparse_space.encode(batch)
        labels = batch["label"].to_numpy()
        ones = np.ones((len(batch), 1), np.float32)
        if components is None:
            return Block(
                CooMatrix.side_by_side([features, CooMatrix.from_dense(ones)]), labels
            )
        return Block.from_dense(np.hstack([features.times(components), ones]), labels)

    return map_arrow_partitions(
        df, lambda batches: ((owner, encode_batch(batch)) for batch in batches)
    )


def _add_by_owner(left: dict[int, Sums], right: dict[int, Sums]) -> dict[int, Sums]:
    return {
        **left,
        **{
            owner: add(left[owner], sums) if owner in left else sums
            for owner, sums in right.items()
        },
    }


@cache
def _freeze_worker_gc() -> None:
    """Exclude live objects from the worker's per-task GC; scanning imported modules takes longer than a short pass."""
    gc.collect()
    gc.freeze()


def _run_passes(blocks_rdd: RDD, passes: dict[int, AggregationPass]) -> dict[int, Sums]:
    nbytes = sum(agg_pass.size for agg_pass in passes.values())
    broadcast, inline = (
        (blocks_rdd.context.broadcast(passes), None)
        if nbytes >= MIN_BROADCAST_BYTES
        else (None, passes)
    )

    def aggregate_partition(
        partition: Iterator[tuple[int, Block]],
    ) -> list[dict[int, Sums]]:
        _freeze_worker_gc()
        task_passes = inline or broadcast.value
        sums = (
            {owner: task_passes[owner].measure(block, task_passes[owner].argument)}
            for owner, block in partition
        )
        return [reduce(_add_by_owner, sums, {})]

    try:
        return tree_sum(
            blocks_rdd.mapPartitions(aggregate_partition),
            nbytes,
            _add_by_owner,
            len(passes),
        )
    finally:
        if broadcast is not None:
            broadcast.destroy()


def run_iterations(
    datasets: Sequence[TrainingSet], iterations: Sequence[Iteration[Result]]
) -> list[Result]:
    """Run one `Iteration` per training set, such as the folds of a parameter search, and return their results.

    Training sets run in groups sized to fit the block cache. Each group's blocks are freed before the next group
    starts, unless a `with` block still uses them.
    """
    results = []
    group_size = max_concurrent_sets(datasets)
    for start in range(0, len(datasets), group_size):
        with ExitStack() as stack:
            group = [
                stack.enter_context(dataset)
                for dataset in datasets[start : start + group_size]
            ]
            results += _run_iteration_group(
                group, iterations[start : start + group_size]
            )
    return results


def _run_iteration_group(
    datasets: Sequence[TrainingSet], iterations: Sequence[Iteration[Result]]
) -> list[Result]:
    """Run the iterations to completion, batching the next pass of all unfinished ones into a single Spark job."""
    iteration_by_owner = {
        id(dataset): iteration
        for dataset, iteration in zip(datasets, iterations, strict=True)
    }
    results = {}
    sums_by_owner = dict.fromkeys(iteration_by_owner)
    blocks_rdd = None
    while True:
        passes = {}
        for owner, sums in sums_by_owner.items():
            try:
                passes[owner] = iteration_by_owner[owner].send(sums)
            except StopIteration as stop:
                results[owner], blocks_rdd = stop.value, None
        if not passes:
            return [results[id(dataset)] for dataset in datasets]
        if blocks_rdd is None:
            rdds = [
                dataset._cached_blocks()
                for dataset in datasets
                if id(dataset) in passes
            ]
            blocks_rdd = rdds[0].context.union(rdds)
        sums_by_owner = _run_passes(blocks_rdd, passes)


def input_columns(spaces: Sequence[FeatureSpace]) -> list[str]:
    """Return the distinct input columns across all feature spaces."""
    return list(
        dict.fromkeys(column for space in spaces for column in space.input_columns)
    )


def build_training_sets(
    df: DataFrame,
    spaces: Sequence[FeatureSpace],
    folded: bool = False,
    classes: int = 2,
) -> list[TrainingSet]:
    """Build a training set per space, computing all class sums in one pass. If `folded`, set f excludes fold f."""

    def compute_class_stats(batch: pa.RecordBatch) -> Sums:
        sums = []
        for fit, space in enumerate(spaces):
            train_batch = (
                batch.filter(batch["fold"].to_numpy() != fit) if folded else batch
            )
            features, labels = (
                space.encode(train_batch),
                train_batch["label"].to_numpy(),
            )
            class_sums = np.stack(
                [features.column_sums(labels == label) for label in range(classes)]
            )
            sums += [
                np.bincount(labels, minlength=classes),
                class_sums,
                int((features.values < 0).any()),
            ]
        return tuple(sums)

    totals = sum_over_batches(
        df.select("label", *["fold"] * folded, *input_columns(spaces)),
        compute_class_stats,
    )
    return [
        TrainingSet(
            df.where(col("fold") != fit) if folded else df,
            space,
            sizes,
            sums,
            bool(signed),
        )
        for fit, (space, sizes, sums, signed) in enumerate(
            zip(spaces, totals[::3], totals[1::3], totals[2::3])
        )
    ]
