"""Moves between Arrow batches and flat numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from opinionflow.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`mapInArrow` for a function that uses this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries back to back, and the n + 1 offsets between them. Null is empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The stretches of `data` between byte offsets, without copying it."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The n + 1 offsets of n stretches that lie back to back."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges start, start + 1, ... of the given sizes, back to back."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sliding_reduce(
    values: np.ndarray, covered: int, size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """From values that each cover `covered` places to values that cover `size`, by doubling."""
    while covered < size:
        step = min(covered, size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive items in portions of about `limit`. No item is cut, so a portion may be one item larger."""
    firsts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    ]


def chunk_slices_by_bytes(values: pa.Array, limit: int) -> list[slice]:
    return chunk_slices(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Batches:
    """Cut batches down to about `limit` bytes of one column, which bounds the arrays made from them."""
    for batch in batches:
        for portion in chunk_slices_by_bytes(batch[column], limit):
            yield batch[portion]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are one run."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]
