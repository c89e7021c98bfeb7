"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Each shard's VA-file stores the quantile cell of every vector component. Scanning the cells gives lower and upper
bounds on each distance (the negated inner product). Exact vectors are then scored in lower-bound order until no
remaining candidate can beat or tie the k-th result. Each (shard, query block) pair is processed in a task of bounded
size, and the per-shard results are merged; nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from opinionflow.operators.ordering import top_n_per_group
from opinionflow.shipping import ship_package

CELL_BITS = 6
SHARD_COMPONENTS = 1 << 21
MIN_SHARD_VECTORS = 512
BOUNDS_PER_BATCH = 1 << 21
MAX_SCORE = (1 << 63) - 1
SHARD_SCHEMA = """shard int, dimensions int, vec_ids array<bigint>,
    lows array<bigint>, highs array<bigint>, cells binary, vectors array<bigint>"""


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Scaled components are clamped to
    the 64-bit range. Other columns are ignored.
    """
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    return embeddings.where(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("bigint"), vector
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _build_shard_index(rows: pa.Table, cell_bits: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_padded_matrix(rows["vector"])
    sorted_components = np.sort(vectors.T, axis=1)
    lows = sorted_components[:, np.arange(1 << cell_bits) * len(vectors) >> cell_bits]
    highs = lows.copy()
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, components in enumerate(vectors.T):
        cells[:, dimension] = np.searchsorted(lows[dimension], components, "right") - 1
        np.maximum.at(highs[dimension], cells[:, dimension], components)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimensions": pa.array([vectors.shape[1]], pa.int32()),
            "vec_ids": [rows["vec_id"].to_numpy()],
            "lows": [lows.ravel()],
            "highs": [highs.ravel()],
            "cells": [cells.tobytes()],
            "vectors": [vectors.ravel()],
        }
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int, min_groups: int
) -> tuple[DataFrame, int]:
    """Hash-partition by id into groups of about `group_size` components. Return the distinct rows and group count."""
    num_rows, total_size = vectors.agg(count("*"), F.sum(size("vector") + 1)).first()
    num_groups = max(
        math.ceil((total_size or 1) / group_size),
        min(min_groups, num_rows // MIN_SHARD_VECTORS),
    )
    assigned = vectors.select(
        "vec_id",
        "vector",
        pmod(xxhash64("vec_id"), lit(num_groups)).cast("int").alias(group_col),
    )
    return assigned.repartitionById(num_groups, group_col).distinct(), num_groups


def build_approximation_index(
    vectors: DataFrame,
    cell_bits: int = CELL_BITS,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Index the output of `quantize_embeddings`, one row per shard. Persist the index to reuse it across searches.

    Each shard computes its own cells, so nothing is fitted on a sample. Duplicate rows are dropped.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must be from 1 to 8")
    ship_package(vectors.sparkSession)
    sharded, _ = _assign_groups(
        vectors,
        "shard",
        shard_components,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda rows: _build_shard_index(rows, cell_bits), SHARD_SCHEMA
    )


def _saturate_bounds(bounds: np.ndarray) -> np.ndarray:
    return np.where(np.isinf(bounds), bounds, bounds.clip(-MAX_SCORE, MAX_SCORE))


def _saturated_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products with arbitrary-precision integers to avoid overflow, then clamp to +/-MAX_SCORE."""
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


class _Shard:
    def __init__(self, row: pa.Table):
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        self.ids = read_array("vec_ids")
        self.dimensions = row["dimensions"][0].as_py()
        self.vectors = read_array("vectors").reshape(-1, self.dimensions)
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(
            -1, self.dimensions
        )
        lows, highs = (
            read_array(name).reshape(self.dimensions, -1).astype(float)
            for name in ("lows", "highs")
        )
        magnitudes = np.maximum(abs(lows), abs(highs))
        self.largest = magnitudes.max(axis=1)
        # Widen the cells by more than the worst-case floating-point summation error, so bounds hold for any integers.
        tolerance = 4 * self.dimensions * np.finfo(float).eps * magnitudes
        self.centres = ((lows + highs) / 2)[np.arange(self.dimensions), cells]
        self.radii = ((highs - lows) / 2 + tolerance)[np.arange(self.dimensions), cells]

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        midpoint = -queries.astype(float) @ self.centres.T
        radius = abs(queries.astype(float)) @ self.radii.T
        return midpoint - radius, midpoint + radius

    def nearest(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the k nearest vectors among those with finite bounds."""
        kth = min(k, len(upper)) - 1
        inner_products = np.matmul
        if abs(query.astype(float)) @ self.largest > MAX_SCORE / 2:
            lower = _saturate_bounds(lower)
            upper = _saturate_bounds(upper)
            inner_products = _saturated_products
        candidates = np.flatnonzero(
            lower <= min(np.partition(upper, kth)[kth], np.finfo(float).max)
        )
        candidates = candidates[np.argsort(lower[candidates])]
        top_ids = np.empty(0, np.int64)
        distances = np.empty(0, np.int64)
        batch_size = k
        while len(candidates) and (
            len(top_ids) < k or lower[candidates[0]] <= distances[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            top_ids = np.append(top_ids, self.ids[batch])
            distances = np.append(
                distances, -inner_products(self.vectors[batch], query)
            )
            order = np.lexsort((top_ids, distances))[:k]
            top_ids = top_ids[order]
            distances = distances[order]
        return top_ids, -distances


def _search_shard(
    shard_row: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard_row) and len(queries):
        shard = _Shard(shard_row)
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_padded_matrix(queries["vector"], shard.dimensions)[
            :, : shard.dimensions
        ]
        batch_size = max(BOUNDS_PER_BATCH // len(shard.ids), 1)
        for start in range(0, len(query_matrix), batch_size):
            batch = query_matrix[start : start + batch_size]
            for query_id, query, lower, upper in zip(
                query_ids[start:], batch, *shard.distance_bounds(batch)
            ):
                if skip_own_id:
                    self_matches = slice(
                        shard.ids.searchsorted(query_id),
                        shard.ids.searchsorted(query_id, "right"),
                    )
                    lower[self_matches] = upper[self_matches] = np.inf
                ids, scores = shard.nearest(query, lower, upper, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top-k inner products in a persisted index: `query_id`, `rank` (1-based), `vec_id`, `score`.

    `queries` is the output of `quantize_embeddings`. Ties are broken by the smaller `vec_id`, and a query with fewer
    than k candidates returns them all. Shorter vectors are zero-padded. Duplicate rows are dropped, and different
    queries with the same id share one result list. Scores are exact within +/-MAX_SCORE and are clamped to that range.
    The result is empty if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(index.sparkSession)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_blocks, num_blocks = _assign_groups(queries, "block", block_components, 1)
    shard = col("shard").cast("bigint")
    block = col("block").cast("bigint")
    index_tiles = index.withColumn(
        "tile",
        explode(sequence(shard, lit(num_blocks * num_shards - 1), lit(num_shards))),
    )
    query_tiles = query_blocks.withColumn(
        "tile", explode(sequence(block * num_shards, (block + 1) * num_shards - 1))
    )
    # Tiles are compute-heavy for their size in bytes, so set the task count explicitly instead of relying on AQE.
    num_tasks = min(
        num_blocks * num_shards, 64 * index.sparkSession.sparkContext.defaultParallelism
    )
    tiles = (
        index_tiles.repartition(num_tasks, "tile")
        .groupBy("tile")
        .cogroup(query_tiles.repartition(num_tasks, "tile").groupBy("tile"))
    )
    shard_results = tiles.applyInArrow(
        lambda shard_row, query_rows: _search_shard(
            shard_row, query_rows, k, skip_own_id
        ),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
