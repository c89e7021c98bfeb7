from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from opinionflow.llm.jobs import TOP_INNER_PRODUCTS_SQL, top_inner_products
from opinionflow.llm.scratch import materialize
from opinionflow.llm.vector_search import (
    MAX_SCORE,
    _Shard,
    build_approximation_index,
    quantize_embeddings,
    search,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def quantize_component(x):
    return min(max(math.floor(256 * float(np.float32(x))), -(2**63)), 2**63 - 1)


def score(left, right):
    return min(max(sum(x * y for x, y in zip(left, right)), -MAX_SCORE), MAX_SCORE)


def brute_force_knn(rows, k):
    vectors = {vec_id: list(map(quantize_component, vector)) for vec_id, vector in rows}
    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -distance}
        for query_id, query in vectors.items()
        for rank, (distance, vec_id) in enumerate(
            sorted((-score(query, v), i) for i, v in vectors.items() if i != query_id)[
                :k
            ],
            1,
        )
    ]


def run_search(spark, rows, k, **index_options):
    vectors = quantize_embeddings(
        with_conflicting_columns(table(spark, rows, SCHEMA)), 256
    )
    return search(
        materialize(build_approximation_index(vectors, **index_options)),
        vectors,
        k,
        skip_own_id=True,
        block_components=900,
    )


@pytest.mark.parametrize("cell_bits", [1, 6])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, cell_bits):
    random_vectors = np.random.default_rng(1).normal(size=(200, 8)).tolist()
    edge_case_vectors = [
        [0.0] * 8,
        [],
        [1.5, -2.0],
        [0.3] * 11,
        [2e6] * 8,
        [2e6] * 7 + [2e6 + 1],
        [-2e6] * 8,
    ]
    overflow_vectors = [
        [1e7],
        [1e9, -1e9, 0.5],
        [1e9, 1e9, 0.5],
        [3e38],
        [-3e38, 3e38],
        *([n * 1e15] * 8 for n in range(1, 9)),
    ]
    valid_rows = list(
        enumerate(
            [
                *random_vectors,
                *[random_vectors[0]] * 100,
                *edge_case_vectors,
                *overflow_vectors,
            ],
            -20,
        )
    )
    invalid_rows = [
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [math.inf]),
        (904, [-math.inf]),
    ]
    invalid_rows.append((None, [1.0]))
    result_df = run_search(
        spark,
        valid_rows + valid_rows[:5] + invalid_rows,
        5,
        cell_bits=cell_bits,
        shard_components=900,
    )
    assert_same_rows(result_df, brute_force_knn(valid_rows, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(vec_id, [vec_id - 1.0, 0.5]) for vec_id in range(count)]
    assert_same_rows(run_search(spark, rows, 5), brute_force_knn(rows, 5))


def test_cell_bounds_contain_exact_distances_and_prune_most_vectors(spark):
    rows = enumerate(np.random.default_rng(2).normal(size=(1000, 32)).tolist())
    shard = _Shard(
        build_approximation_index(
            quantize_embeddings(table(spark, rows, SCHEMA), 256)
        ).toArrow()
    )
    lower, upper = shard.distance_bounds(shard.vectors[:20])
    exact = -shard.vectors[:20] @ shard.vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (lower <= np.sort(exact)[:, 4:5]).mean() < 0.05


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            top_inner_products(spark, data_dir),
            connection.sql(TOP_INNER_PRODUCTS_SQL).arrow().read_all(),
        )
