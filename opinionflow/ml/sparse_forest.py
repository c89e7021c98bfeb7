"""Random forests for large sparse datasets, trained from label histograms aggregated in one Spark pass per level.

Only non-zero values are stored and counted; zero counts are derived by subtracting from the leaf size. Counts are
integers and the bootstrap is deterministic per review_id, so the forest does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from opinionflow.ml.encoding import score_rows
from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.matrix import CooMatrix, downcast_indices
from opinionflow.ml.passes import Iteration, AggregationPass, map_arrow_partitions
from opinionflow.ml.training_set import TrainingSet, run_iterations

BATCHES_PER_BLOCK = 5
COMPARISONS_PER_CHUNK = 2**19
MATCHES_PER_CHUNK = 2**14
# As in MLlib, bin edges are quantiles of a sample. The histograms are then built from all rows.
QUANTILE_SAMPLE_SIZE = 10_000
# Each tree's leaf IDs start at ROOT. Out-of-bag rows are in leaf 0.
ROOT = 1
MIN_GAIN = 1e-12
# Maps 16 random bits to a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_TABLE = (
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(9)])
    .searchsorted(range(2**16))
    .astype(np.uint8)
)


class SparseColumns:
    """Vertically stacked matrices in compressed sparse column (CSC) format."""

    def __init__(self, matrices: Iterable[CooMatrix]):
        self.height, parts = 0, []
        for coo in matrices:
            parts.append(
                (
                    downcast_indices(coo.rows + self.height),
                    downcast_indices(coo.columns),
                    coo.values.astype(np.float32),
                )
            )
            self.height = self.height + coo.height
            self.width = coo.width
        rows, columns, values = map(np.concatenate, zip(*parts))
        order = np.argsort(columns, kind="stable")
        self._rows = rows[order]
        self._values = values[order]
        self._starts = np.append(
            0, np.cumsum(np.bincount(columns, minlength=self.width))
        )

    def entries(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of the column's non-zero entries."""
        column_slice = slice(self._starts[column], self._starts[column + 1])
        return self._rows[column_slice], self._values[column_slice]

    def thresholds(self, column: int, max_bins: int) -> np.ndarray:
        """Return the sorted inner edges of at most `max_bins` bins. A very frequent value gets its own bin."""
        _, values = self.entries(column)
        sorted_values = np.sort(
            np.append(values, np.zeros(self.height - len(values), np.float32))
        )
        edges, counts = np.unique(
            sorted_values[np.arange(1, max_bins) * self.height // max_bins],
            return_counts=True,
        )
        return np.union1d(
            edges,
            np.nextafter(
                edges[(counts > 1) & (edges > sorted_values[0])], np.float32(-np.inf)
            ),
        )


class Split(NamedTuple):
    """A leaf split. Rows on the same side of the threshold as 0 stay in `leaf`; the rest move to `new_leaf`."""

    tree: int
    leaf: int
    feature: int
    threshold: float
    new_leaf: int


def _leaves(columns: SparseColumns, trees: int, splits: Sequence[Split]) -> np.ndarray:
    """Return each row's leaf ID in each tree, as a trees x rows array."""

    @cache
    def get_rows_to_move(feature: int, threshold: float) -> np.ndarray:
        rows, values = columns.entries(feature)
        return rows[(values > threshold) != (threshold < 0)]

    max_leaf = max((new_leaf for *_, new_leaf in splits), default=ROOT)
    leaves = np.full((trees, columns.height), ROOT, np.min_scalar_type(max_leaf))
    for tree, leaf, feature, threshold, new_leaf in splits:
        rows, tree_leaves = get_rows_to_move(feature, threshold), leaves[tree]
        tree_leaves[rows[tree_leaves.take(rows) == leaf]] = new_leaf
    return leaves


@dataclass(frozen=True)
class SparseForest:
    """A fitted forest: its splits in creation order, and the weighted fraction of label 1 per tree and leaf."""

    splits: Sequence[Split]
    shares: Sequence[Sequence[float]]

    def probabilities(self, coo: CooMatrix) -> np.ndarray:
        leaves = _leaves(SparseColumns([coo]), len(self.shares), self.splits)
        return sum(
            np.take(probs, tree_leaves - ROOT)
            for probs, tree_leaves in zip(self.shares, leaves)
        ) / len(leaves)

    def predict(self, df: DataFrame, space: FeatureSpace) -> DataFrame:
        scored_df = df.withColumn(
            "score", score_rows(df.sparkSession, space, self.probabilities)
        )
        return scored_df.withColumn("predicted", (col("score") > 0.5).cast("int"))


def _bootstrap_counts(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return _POISSON_TABLE.take((keys * salts >> np.uint64(48)).view(np.int64))


class ColumnBlock(NamedTuple):
    """A columnar block of labelled rows, each with a 64-bit hash key."""

    columns: SparseColumns
    labels: np.ndarray
    keys: np.ndarray

    def draws(self, salts: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count in each tree, as a trees x rows array."""
        return np.stack([_bootstrap_counts(self.keys, salt) for salt in salts])


class _SplitCandidate(NamedTuple):
    """A candidate feature and the leaves that may be split on it."""

    feature: int
    thresholds: np.ndarray
    trees: np.ndarray
    leaves: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.trees) * (len(self.thresholds) + 1) * 2


def _count_bootstrap_labels(block: ColumnBlock, salts: np.ndarray):
    return (
        np.stack(
            [
                np.bincount(block.labels, row_counts, 2)
                for row_counts in block.draws(salts)
            ]
        ),
    )


def _iter_leaf_matches(
    columns: SparseColumns, leaves: np.ndarray, candidates: Sequence[_SplitCandidate]
) -> Iterator[list[tuple]]:
    """Yield chunks of the non-zero entries that fall in each candidate's leaves, given a rows x trees `leaves` array.

    Each chunk item holds a candidate's index, a batch of its rows, their bin indices, and the flat indices of the
    matches in the batch rows x candidate leaves matrix.
    """
    chunk, num_matches = [], 0
    for index, (feature, thresholds, trees, leaf_ids) in enumerate(candidates):
        rows, values = columns.entries(feature)
        batch_size = max(COMPARISONS_PER_CHUNK // max(len(trees), leaves.shape[1]), 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            (matches,) = (
                (
                    leaves.take(batch_rows, 0).take(trees, 1)
                    == leaf_ids.astype(leaves.dtype)
                )
                .ravel()
                .nonzero()
            )
            chunk.append(
                (
                    index,
                    batch_rows,
                    thresholds.searchsorted(values[start : start + batch_size]),
                    matches,
                )
            )
            num_matches += len(matches)
            if num_matches >= MATCHES_PER_CHUNK:
                yield chunk
                chunk, num_matches = [], 0
    if chunk:
        yield chunk


def _count_bins(
    block: ColumnBlock,
    request: tuple[np.ndarray, Sequence[Split], Sequence[_SplitCandidate]],
):
    """Sum the bootstrap counts of non-zero entries by candidate, leaf, bin and label into one flat histogram.

    Most features are rare, so many are batched together. Bootstrap counts are computed only for matching rows.
    """
    salts, splits, candidates = request
    trees = np.concatenate([candidate.trees for candidate in candidates])
    num_nodes, num_cells = np.array(
        [(len(candidate.trees), candidate.cells) for candidate in candidates]
    ).T
    layout = np.stack(
        [
            num_nodes,
            num_nodes.cumsum() - num_nodes,
            num_cells // num_nodes,
            num_cells.cumsum() - num_cells,
        ]
    )
    leaves = _leaves(block.columns, len(salts), splits).T.copy()
    counts = np.zeros(num_cells.sum())
    salts = salts.take(trees)
    for chunk in _iter_leaf_matches(block.columns, leaves, candidates):
        candidate_ids, rows, bins, matches = zip(*chunk)
        num_rows, num_matches = np.array(list(map(len, rows))), list(map(len, matches))
        width, node_offset, cells_per_node, cell_offset = (
            x.repeat(num_matches) for x in layout.take(candidate_ids, 1)
        )
        entry, node = np.divmod(np.concatenate(matches), width)
        entry += (num_rows.cumsum() - num_rows).repeat(num_matches)
        rows = np.concatenate(rows)
        cell = (
            cell_offset
            + node * cells_per_node
            + (2 * np.concatenate(bins) + block.labels.take(rows)).take(entry)
        )
        np.add.at(
            counts,
            cell,
            _bootstrap_counts(
                block.keys.take(rows).take(entry), salts.take(node_offset + node)
            ).astype(float),
        )
    return (counts,)


def _weighted_purity(weighted_counts: np.ndarray) -> np.ndarray:
    """Return leaf weight * (1 - Gini impurity). The last axis holds the weighted count of each label."""
    return (weighted_counts**2).sum(axis=-1) / np.maximum(
        weighted_counts.sum(axis=-1), np.finfo(float).tiny
    )


def _find_best_splits(
    candidate: _SplitCandidate,
    counts: np.ndarray,
    totals: np.ndarray,
    weights: np.ndarray,
):
    """For each of a candidate's leaves, return the best gain, its threshold and the new leaf's label counts."""
    counts = counts.reshape(len(totals), -1, 2).copy()
    counts[:, candidate.thresholds.searchsorted(0)] += totals - counts.sum(axis=1)
    left_counts = counts.cumsum(axis=1)[:, :-1]
    right_counts = totals[:, None] - left_counts
    purities = _weighted_purity(left_counts * weights) + _weighted_purity(
        right_counts * weights
    )
    best = np.arange(len(totals)), purities.argmax(axis=1)
    gains = (purities[best] - _weighted_purity(totals * weights)) / (totals @ weights)
    thresholds = candidate.thresholds[best[1]]
    return (
        gains,
        thresholds,
        np.where(thresholds[:, None] < 0, left_counts[best], right_counts[best]),
    )


def grow(
    thresholds: Sequence[np.ndarray],
    weights: np.ndarray,
    trees: int,
    features: int,
    depth: int,
    seed: int,
) -> Iteration[SparseForest]:
    """Grow a forest from per-feature thresholds and class weights, sampling `features` candidate features per node."""
    rng = np.random.default_rng(seed % 2**64)
    salts = rng.integers(2**64, size=trees, dtype=np.uint64) | np.uint64(1)
    (root_totals,) = yield AggregationPass(_count_bootstrap_labels, salts)
    leaf_totals, splits, frontier = (
        [{ROOT: root} for root in root_totals],
        [],
        [(tree, ROOT) for tree in range(trees)],
    )
    for _ in range(depth):
        nodes, nodes_by_feature = [
            (tree, leaf) for tree, leaf in frontier if leaf_totals[tree][leaf].all()
        ], defaultdict(list)
        for node_id in range(len(nodes)):
            for feature in rng.choice(
                len(thresholds), features, replace=False
            ).tolist():
                nodes_by_feature[feature].append(node_id)
        if not nodes_by_feature:
            break
        node_array, node_totals = np.array(nodes), np.array(
            [leaf_totals[tree][leaf] for tree, leaf in nodes]
        )
        candidates = [
            _SplitCandidate(feature, thresholds[feature], *node_array[ids].T)
            for feature, ids in nodes_by_feature.items()
        ]
        end_offsets = np.cumsum([candidate.cells for candidate in candidates])
        (counts,) = yield AggregationPass(
            _count_bins, (salts, splits, candidates), 8 * int(end_offsets[-1])
        )

        best_splits, frontier = np.zeros((len(nodes), 5)), []
        for candidate, node_ids, histogram in zip(
            candidates, nodes_by_feature.values(), np.split(counts, end_offsets)
        ):
            gains, *split_info = _find_best_splits(
                candidate, histogram, node_totals[node_ids], weights
            )
            proposals = np.column_stack(
                [gains, np.full(len(node_ids), candidate.feature), *split_info]
            )
            best_splits[node_ids] = np.where(
                proposals[:, :1] > best_splits[node_ids, :1],
                proposals,
                best_splits[node_ids],
            )
        for (tree, leaf), (gain, feature, threshold, *moved_counts) in zip(
            nodes, best_splits.tolist()
        ):
            if gain > MIN_GAIN:
                new_leaf = ROOT + len(leaf_totals[tree])
                leaf_totals[tree] |= {
                    leaf: leaf_totals[tree][leaf] - moved_counts,
                    new_leaf: np.array(moved_counts),
                }
                splits.append(Split(tree, leaf, int(feature), threshold, new_leaf))
                frontier += [(tree, leaf), (tree, new_leaf)]
    probs = [
        [
            float(totals[1] * weights[1] / (totals @ weights or 1))
            for totals in leaves.values()
        ]
        for leaves in leaf_totals
    ]
    return SparseForest(splits, probs)


class ColumnarTrainingSet(TrainingSet):
    """A training set stored as `ColumnBlock`s."""

    def grow_forest(
        self, weights: np.ndarray, max_bins: int, **forest_params: int
    ) -> SparseForest:
        """Train a forest on all rows, passing `forest_params` to `grow`."""
        sample_key = xxhash64("review_id", lit("bins"))
        space = self.space
        sampled_df = self.rows.where(
            sample_key % max(self.size // (2 * QUANTILE_SAMPLE_SIZE), 1) == 0
        )
        sample = (
            sampled_df.select("review_id", *space.input_columns)
            .orderBy(sample_key)
            .limit(QUANTILE_SAMPLE_SIZE)
            .toArrow()
        )
        columns = SparseColumns(
            [
                *map(space.encode, sample.to_batches()),
                CooMatrix.from_dense(np.zeros((1, space.width))),
            ]
        )
        thresholds = [
            columns.thresholds(feature, max_bins) for feature in range(space.width)
        ]
        return run_iterations([self], [grow(thresholds, weights, **forest_params)])[0]

    def _packed(self) -> RDD:
        space, dataset_id = self.space, id(self)

        def build_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, ColumnBlock]]:
            while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
                labels, keys = (
                    np.concatenate([batch[name].to_numpy() for batch in chunk])
                    for name in column_names
                )
                yield dataset_id, ColumnBlock(
                    SparseColumns(map(space.encode, chunk)),
                    labels,
                    keys.view(np.uint64),
                )

        column_names = "label", "_key"
        keyed_df = self.rows.withColumn("_key", xxhash64("review_id"))
        return map_arrow_partitions(
            self._in_tasks(keyed_df.select(*column_names, *space.input_columns)),
            build_blocks,
        )
