"""Per-task feature matrices for a batch of rows, and their products with dense matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Rows are bucketed by length, with bucket boundaries growing by this factor to bound the padding.
LENGTH_BUCKET_RATIO = 1.5
CPU_CACHE_ELEMENTS = 2**16
DENSITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: unordered, non-zero (row, column, value) triples."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def from_dense(matrix: np.ndarray) -> CooMatrix:
        rows, columns = np.nonzero(matrix)
        return CooMatrix(*matrix.shape, rows, columns, matrix[rows, columns])

    @staticmethod
    def counting(
        height: int, width: int, rows: np.ndarray, columns: np.ndarray
    ) -> CooMatrix:
        """Build a count matrix from (row, column) pairs, skipping negative column indices."""
        flat_indices, counts = np.unique(
            (rows.astype(np.int64) * width + columns)[columns >= 0], return_counts=True
        )
        return CooMatrix(
            height, width, *np.divmod(flat_indices, max(width, 1)), counts.astype(float)
        )

    @staticmethod
    def side_by_side(matrices: Sequence[CooMatrix]) -> CooMatrix:
        offsets = np.cumsum([0] + [matrix.width for matrix in matrices])
        return CooMatrix(
            matrices[0].height,
            int(offsets[-1]),
            np.concatenate([matrix.rows for matrix in matrices]),
            np.concatenate(
                [matrix.columns + offset for matrix, offset in zip(matrices, offsets)]
            ),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def keep_columns(self, selected: np.ndarray) -> CooMatrix:
        column_map = np.full(self.width, -1)
        column_map[selected] = np.arange(len(selected))
        columns = column_map[self.columns]
        mask = columns >= 0
        return CooMatrix(
            self.height,
            len(selected),
            self.rows[mask],
            columns[mask],
            self.values[mask],
        )

    def to_dense(self, dtype: type = np.float64) -> np.ndarray:
        matrix = np.zeros((self.height, self.width), dtype)
        matrix[self.rows, self.columns] = self.values
        return matrix

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return PaddedRows(self.height, self.rows, self.columns, self.values).times(
            matrix
        )


def downcast_indices(indices: np.ndarray) -> np.ndarray:
    """Cast indices to the smallest dtype that can hold them."""
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


class PaddedRows:
    """Sparse rows bucketed by length and padded, so a matrix product takes only a few batched BLAS calls."""

    def __init__(
        self, height: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ):
        self.height, self.groups = height, []
        order = np.argsort(downcast_indices(rows), kind="stable")
        columns = downcast_indices(columns)[order]
        values = values[order]
        lengths = np.bincount(rows, minlength=height)
        starts = np.cumsum(lengths) - lengths
        bucket_ids = np.ceil(np.log1p(lengths) / np.log(LENGTH_BUCKET_RATIO))
        for bucket_id in np.unique(bucket_ids[lengths > 0]):
            bucket_rows = np.flatnonzero(bucket_ids == bucket_id)
            offsets = np.arange(lengths[bucket_rows].max())
            is_valid = offsets < lengths[bucket_rows, None]
            indices = starts[bucket_rows, None] + offsets * is_valid
            self.groups.append(
                (bucket_rows, columns[indices], values[indices] * is_valid)
            )

    def times(self, matrix: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the rows, raised element-wise to `power`, by a dense matrix."""
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros((self.height, matrix.shape[1]), matrix.dtype)
        for bucket_rows, columns, values in self.groups:
            values = (values if power == 1 else values**power).astype(
                matrix.dtype, copy=False
            )[:, None, :]
            chunk_size = max(
                1, CPU_CACHE_ELEMENTS // max(columns.shape[1] * matrix.shape[1], 1)
            )
            for start in range(0, len(bucket_rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[bucket_rows[chunk]] = (
                    values[chunk] @ matrix.take(columns[chunk], axis=0)
                )[:, 0]
        return product

    def fill(self, dense: np.ndarray, column_map: np.ndarray) -> None:
        """Copy each column c into column `column_map[c]` of `dense`, skipping those mapped to a negative index."""
        for bucket_rows, columns, values in self.groups:
            rows, offsets = np.nonzero((column_map[columns] >= 0) & (values != 0))
            dense[bucket_rows[rows], column_map[columns[rows, offsets]]] = values[
                rows, offsets
            ]


class Block:
    """Labelled rows packed as float32 for repeated matrix products; high-density columns are stored dense."""

    def __init__(self, coo: CooMatrix, labels: np.ndarray):
        self.labels = labels.astype(np.int32)
        is_dense = (
            np.bincount(coo.columns, minlength=coo.width)
            > DENSITY_THRESHOLD * coo.height
        )
        self._dense_columns = np.flatnonzero(is_dense)
        self._dense = coo.keep_columns(self._dense_columns).to_dense(np.float32)
        is_sparse = ~is_dense[coo.columns]
        rows = coo.rows[is_sparse]
        columns = coo.columns[is_sparse]
        values = coo.values[is_sparse].astype(np.float32)
        self._by_row = PaddedRows(coo.height, rows, columns, values)
        self._by_column = PaddedRows(coo.width, columns, rows, values)

    @staticmethod
    def from_dense(matrix: np.ndarray, labels: np.ndarray) -> Block:
        empty = np.zeros(0, int)
        block = Block(CooMatrix(*matrix.shape, empty, empty, empty), labels)
        block._dense_columns, block._dense = np.arange(matrix.shape[1]), matrix.astype(
            np.float32
        )
        return block

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return X @ matrix."""
        return self._by_row.times(matrix) + self._dense @ matrix[self._dense_columns]

    def dense_columns(self, columns: np.ndarray) -> np.ndarray:
        """Return X[:, columns] as a dense array."""
        column_map = np.full(self._by_column.height, -1)
        column_map[columns] = np.arange(len(columns))
        dense = np.zeros((len(self.labels), len(columns)), np.float32)
        is_selected = column_map[self._dense_columns] >= 0
        dense[:, column_map[self._dense_columns][is_selected]] = self._dense[
            :, is_selected
        ]
        self._by_row.fill(dense, column_map)
        return dense

    def transposed_times(self, matrix: np.ndarray, power: int = 1) -> np.ndarray:
        """Return (X ** power).T @ matrix."""
        product = self._by_column.times(matrix, power)
        product[self._dense_columns] = (self._dense**power).T @ matrix
        return product
