from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from opinionflow.llm.anchors import find_close_pairs, nearest_anchors, compute_syndromes
from opinionflow.llm.components import connected_components
from opinionflow.llm.simhash import drop_near_duplicates, near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    nulls_last,
    random_text,
    table,
)
from tests.support import assert_same_rows, simulate_executor_loss, records

BASE_TEXT = random_text(1, 600)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "TWO\twords",
    *(f"{BASE_TEXT} {random_text(n, n % 4)}" for n in range(40)),
    *[random_text(2, 50)] * 30,
]
ROWS = [
    *enumerate([*TEXTS, random_text(3, 30_000)], -5),
    (-5, None),
    (-2, "one"),
    (None, BASE_TEXT),
    (None, "only without an id"),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = groups_of(
        distinct,
        [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2],
    )
    assert max(map(len, components.values())) > 5
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (
                    other_id
                    for other_id, other_hash in fingerprints
                    if other_hash in components[fingerprint]
                ),
                key=nulls_last,
            ),
        }
        for doc_id, fingerprint in fingerprints
    ]


def test_every_fingerprint_is_within_one_bit_of_an_anchor():
    fingerprints = np.random.default_rng(0).integers(0, 1 << 64, 5000, np.uint64)
    assert (
        not compute_syndromes(nearest_anchors(fingerprints)).any()
        and np.bitwise_count(nearest_anchors(fingerprints) ^ fingerprints).max() == 1
    )


@pytest.mark.parametrize(
    ("distance", "rows_per_cell"), [(1, 10**6), (2, 10**6), (2, 150), (3, 10**6)]
)
def test_close_pairs_match_brute_force(spark, distance, rows_per_cell):
    rng = random.Random(distance)
    fingerprints = [0, (1 << 64) - 1, 0x123456789ABCDEF0]
    for _ in range(1200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    result_df = find_close_pairs(
        table(spark, zip(signed.values()), "fingerprint bigint"),
        distance,
        rows_per_cell,
    )
    expected_pairs = [
        (signed[a], signed[b])
        for a, b in combinations(sorted(signed), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected_pairs)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 200)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    components = groups_of({node for edge in edges for node in edge}, edges)
    result_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        result_df,
        [
            {"node": node, "root": min(components[node])}
            for node in components
            if node != min(components[node])
        ],
    )


def test_document_components_match_brute_force_after_executor_loss(
    spark, expected, as_if_large
):
    result_df = near_duplicate_components(make_documents(spark, ROWS))
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_deduplication_keeps_one_row_per_component(spark, expected):
    deduplicated = records(drop_near_duplicates(make_documents(spark, ROWS)))
    component_ids = {row["component_id"] for row in expected}
    assert (
        len(deduplicated) == len(component_ids)
        and {row["doc_id"] for row in deduplicated} == component_ids
        and preserves_conflicting_columns(deduplicated)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
