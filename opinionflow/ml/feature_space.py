"""Fitted feature spaces and vectorised encoding of Arrow batches.

The size of a fitted space is bounded regardless of data volume, so every task holds a copy and tokens
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opinionflow.ml.matrix import CooMatrix

TERMS, EMBEDDING = "terms", "embedding"
PACKED_DTYPE = np.dtype("<f4")
MISSING_CATEGORY = "unknown"
TEXT_PREFIX = "vec__"
NUMERIC_PREFIX = "num__"
CATEGORY_PREFIX = "cat__"
COMPONENT_PREFIX = "svd__"


class Scaling(NamedTuple):
    """Parameters for scaling a numeric column as (value - center) / spread. Missing values are imputed with `fill`."""

    fill: float
    center: float
    spread: float


def lookup_indices(values: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    """Return each string's index in the vocabulary, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(vocabulary, values.type)).fill_null(-1).to_numpy()
    )


def count_tokens(texts: pa.Array, vocabulary: Sequence[str]) -> CooMatrix:
    """Build a document-term count matrix from space-separated tokens, ignoring those outside the vocabulary."""
    tokens = pc.split_pattern(texts.fill_null(""), " ")
    row_ids = tokens.value_parent_indices().to_numpy()
    return CooMatrix.counting(
        len(tokens),
        len(vocabulary),
        row_ids,
        lookup_indices(tokens.flatten(), vocabulary),
    )


def _flatten_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Flatten list or packed binary embeddings into a 1-D array."""
    if embeddings.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(b"".join(embeddings.to_pylist()), PACKED_DTYPE).astype(
            float
        )
    return embeddings.flatten().to_numpy()


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Concatenated text, numeric and categorical features, filtered to `selected` and projected onto `directions`.

    Text is encoded as term counts, as L2-normalised TF-IDF if `idf` is set, or as an `embedding_size` embedding.
    """

    terms: Sequence[str] = ()
    idf: np.ndarray | None = None
    embedding_size: int = 0
    scalings: Mapping[str, Scaling] = field(default_factory=dict)
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)
    selected: np.ndarray | None = None
    directions: np.ndarray | None = None

    @property
    def input_columns(self) -> list[str]:
        text_cols = [TERMS] * bool(self.terms) + [EMBEDDING] * bool(self.embedding_size)
        return [*text_cols, *self.scalings, *self.categories]

    @property
    def text_width(self) -> int:
        return len(self.terms) + self.embedding_size

    @property
    def width(self) -> int:
        if self.directions is not None:
            return self.directions.shape[1]
        if self.selected is not None:
            return len(self.selected)
        return (
            self.text_width
            + len(self.scalings)
            + sum(map(len, self.categories.values()))
        )

    def names(self) -> list[str]:
        """Return the output feature names in column order."""
        if self.directions is not None:
            return [f"{COMPONENT_PREFIX}{idx}" for idx in range(self.width)]
        names = [
            f"{TEXT_PREFIX}{term}"
            for term in (*self.terms, *range(self.embedding_size))
        ]
        names += [f"{NUMERIC_PREFIX}{column}" for column in self.scalings]
        names += [
            f"{CATEGORY_PREFIX}{column}_{value}"
            for column, values in self.categories.items()
            for value in values
        ]
        return names if self.selected is None else [names[idx] for idx in self.selected]

    def uncompressed(self) -> FeatureSpace:
        return replace(self, directions=None)

    def uncompressed_weights(self, weights: np.ndarray) -> np.ndarray:
        """Map weights back to the `uncompressed` space, where they give the same scores without a projection."""
        return weights if self.directions is None else self.directions @ weights

    def encode(self, batch: pa.RecordBatch) -> CooMatrix:
        """Encode a batch's `input_columns` as a feature matrix. Unknown terms and categories are ignored."""
        matrix = CooMatrix.side_by_side(
            [*self._text(batch), self._numbers(batch), *self._indicators(batch)]
        )
        if self.selected is not None:
            matrix = matrix.keep_columns(self.selected)
        return (
            matrix
            if self.directions is None
            else CooMatrix.from_dense(matrix.times(self.directions))
        )

    def _text(self, batch: pa.RecordBatch) -> list[CooMatrix]:
        if self.embedding_size:
            return [
                CooMatrix.from_dense(
                    _flatten_embeddings(batch[EMBEDDING]).reshape(
                        -1, self.embedding_size
                    )
                )
            ]
        if not self.terms:
            return []
        counts = count_tokens(batch[TERMS], self.terms)
        if self.idf is None:
            return [counts]
        tfidf = counts.values * self.idf[counts.columns]
        norms = np.sqrt(np.bincount(counts.rows, tfidf**2, counts.height))
        return [replace(counts, values=tfidf / norms[counts.rows])]

    def _numbers(self, batch: pa.RecordBatch) -> CooMatrix:
        scaled = np.zeros((batch.num_rows, len(self.scalings)))
        for idx, (column, (fill_value, center, scale)) in enumerate(
            self.scalings.items()
        ):
            values = (
                batch[column]
                .cast(pa.float64(), safe=False)
                .to_numpy(zero_copy_only=False)
            )
            scaled[:, idx] = (
                np.where(np.isfinite(values), values, fill_value) - center
            ) / scale
        return CooMatrix.from_dense(scaled)

    def _indicators(self, batch: pa.RecordBatch) -> list[CooMatrix]:
        row_ids = np.arange(batch.num_rows)
        return [
            CooMatrix.counting(
                len(row_ids),
                len(values),
                row_ids,
                lookup_indices(batch[column].fill_null(MISSING_CATEGORY), values),
            )
            for column, values in self.categories.items()
        ]
