from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from opinionflow.llm import repeats, suffix_order
from opinionflow.llm.jobs import repeated_passages
from opinionflow.llm.repeats import _minimizer_runs, remove_repeats
from opinionflow.llm.suffix_array import (
    BLOCKS_SCHEMA,
    SuffixOrder,
    SortSettings,
    SuffixSorter,
    BlockedText,
    _build_messages,
)
from opinionflow.llm.suffix_order import unpack, unpack_ascending
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    nulls_last,
    random_text,
    table,
)
from tests.support import assert_same_rows, simulate_executor_loss, records, table_rows


def brute_force_repeats(rows, window):
    """Return the removed spans and retained bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed)
        ]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return results


def assert_matches_brute_force(result_df, rows, window):
    actual = records(result_df)
    expected = brute_force_repeats(rows, window)
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert all(
        (row["removed_spans"], row["kept_bytes"]) == expected[row["doc_id"]]
        for row in actual
    )


def test_adjacent_windows_share_a_minimizer():
    text = random_text(0, 20_000)
    (runs,) = _minimizer_runs(100, [pa.record_batch({"document": [1], "text": [text]})])
    starts = runs["start"].to_numpy()
    ends = runs["end"].to_numpy()
    assert len(runs) < len(text.encode()) / 20
    assert [*starts, len(text.encode()) - 99] == [0, *(ends - 99)]


def test_partitioning_packs_runs_and_avoids_skew_from_hot_minimizers():
    texts = [f"{random_text(i % 990, 30)} {random_text(1000, 25)}" for i in range(1000)]
    doc_keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    batches = pa.table({"document": doc_keys, "text": texts}).to_batches(50)
    runs = pa.Table.from_batches(_minimizer_runs(100, batches)).to_pylist()
    occurrences = Counter()
    for run in runs:
        occurrences[run["minimizer"]] += run["places"]
    packed_runs = pa.Table.from_batches(repeats._partition_runs(100, 30, batches))
    partitions = [
        packed_runs.filter(packed_runs["share"].to_numpy() == partition_id)
        for partition_id in range(30)
    ]
    sizes = [sum(map(len, partition["runs"].to_pylist())) for partition in partitions]
    assert len(packed_runs) < len(runs) / 50 and max(sizes) < 2 * np.mean(sizes)
    actual = [
        tuple(run.values())
        for partition in partitions
        for run in repeats._find_candidate_runs(partition).to_pylist()
    ]
    assert sorted(actual) == sorted(
        tuple(run.values())[2:] for run in runs if occurrences[run["minimizer"]] > 1
    )


@pytest.mark.parametrize(
    "width, rank_width, depth", [(1, 4, 100), (3, 3, 32), (3, 5, 10), (9, 2, 6)]
)
@pytest.mark.parametrize("residues", [(0, 1, 2), (0,), (0, 2), (1,)])
def test_merge_sorts_each_suffix_once_and_ranks_by_prefix(
    monkeypatch, width, rank_width, depth, residues
):
    rng = random.Random(depth)
    order = SuffixOrder(width, depth, rank_width)
    sorted_row_counts = []
    alphabet = [bytes(rng.choices(b"\0\1\xff", k=width)) for _ in range(9)]
    phrases = [
        b"".join(rng.choices(alphabet, k=rng.randint(1, depth))) for _ in range(5)
    ]
    text = b"".join(rng.choices(phrases, k=150))
    size = len(text) // width

    def dense_ranks(starts, prefix_length):
        prefixes = [text[start * width :][: prefix_length * width] for start in starts]
        return list(
            map(
                {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}.get,
                prefixes,
            )
        )

    def count_and_sort(columns, sort=suffix_order.sort_keys):
        sorted_row_counts.append(len(columns[0]))
        return sort(columns)

    sample_ranks = dense_ranks(
        [start for start in range(size) if start % 3], 3 * order.sample_depth
    )
    suffix_mask = [
        start <= size - depth and start % 3 in residues for start in range(size)
    ]
    block = {
        "block": 0,
        "size": size,
        "symbols": text,
        "wanted": np.packbits(suffix_mask).tobytes(),
    }
    block["ranks"] = b"".join(rank.to_bytes(rank_width) for rank in sample_ranks)
    no_splitters = SimpleNamespace(value=np.empty((0, order.prefix_bytes), np.uint8))
    messages = pa.Table.from_batches(
        _build_messages(
            order, no_splitters, range(1), [pa.RecordBatch.from_pylist([block])]
        )
    )
    monkeypatch.setattr(suffix_order, "sort_keys", count_and_sort)
    (starts,), ranks = order.rank(messages)
    assert ranks.tolist() == dense_ranks(starts, depth)
    assert sum(sorted_row_counts) == len(starts) == sum(suffix_mask)


def test_suffix_ranks_match_prefix_order_across_three_recursion_levels(spark):
    rng, depth = random.Random(0), 53
    phrases = [bytes(rng.choices(b"\0\1\xff", k=rng.randint(5, 70))) for _ in range(5)]
    texts = [
        b"".join(rng.choices(phrases, k=30)) + b"\0" * (200 + extra)
        for extra in range(3)
    ]
    suffix_masks = [
        np.packbits(np.arange(len(text)) <= len(text) - depth).tobytes()
        for text in texts
    ]
    blocks = table(
        spark, zip(range(3), map(len, texts), texts, suffix_masks), BLOCKS_SCHEMA
    )
    size = sum(map(len, texts))
    sorter = SuffixSorter(size, SortSettings(range_suffixes=700, direct_depth=1))
    ranked = []
    for row in records(sorter.ranks(BlockedText(blocks, 1, size), depth).rows):
        for start, rank in zip(
            unpack_ascending(row["positions"]), unpack(row["ranks"])
        ):
            ranked.append(
                ((row["bucket"], rank), texts[row["block"]][start : start + depth])
            )
    prefixes = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    assert len(ranked) == len(prefixes) and len(dict(ranked)) == len(
        set(prefixes)
    ) < len(prefixes)
    assert [prefix for _, prefix in sorted(set(ranked))] == sorted(set(prefixes))


@pytest.mark.parametrize("depth", [41, 100])
def test_finds_suffixes_inside_long_repeats_without_merging_them(
    spark, monkeypatch, depth
):
    rng, merge_sizes = random.Random(depth), []
    phrases = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(90, 900))) for _ in range(6)
    ]

    def make_block():
        text = b"".join(
            phrase[rng.randint(0, 30) :] for phrase in rng.choices(phrases, k=8)
        )
        return text, [
            start <= len(text) - depth and rng.random() > 0.01
            for start in range(len(text))
        ]

    def record_size_and_sort(
        sorter, text, order, *args, sort=SuffixSorter._sample_sort
    ):
        merge_sizes.extend([text.size] * bool(order.rank_width))
        return sort(sorter, text, order, *args)

    blocks = [make_block() for _ in range(9)]
    seen = set()
    expected = []
    for block_id, (text, suffix_mask) in enumerate(blocks):
        for start in np.flatnonzero(suffix_mask):
            expected += [(block_id, start)] * (text[start : start + depth] in seen)
            seen.add(text[start : start + depth])
    rows = [
        (block_id, len(text), text, np.packbits(suffix_mask).tobytes())
        for block_id, (text, suffix_mask) in enumerate(blocks)
    ]
    text = BlockedText(
        table(spark, rows, BLOCKS_SCHEMA), 1, sum(row[1] for row in rows)
    )
    monkeypatch.setattr(SuffixSorter, "_sample_sort", record_size_and_sort)
    actual = records(
        SuffixSorter(text.size, SortSettings(range_suffixes=4000))
        .repeats(text, depth)
        .rows
    )
    assert (
        sorted(
            (row["block"], start)
            for row in actual
            for start in unpack_ascending(row["positions"])
        )
        == expected
    )
    assert max(merge_sizes) < 0.7 * text.size


def test_edge_cases_match_brute_force_after_executor_loss(spark, as_if_large):
    shared_text = random_text(1, 70)
    long_text = random_text(2, 15_000)
    ascii_text = random_text(3, 200).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n + 10, n)} {shared_text} {random_text(n + 50, 20)}"
            for n in range(25)
        ),
        *[shared_text] * 20,
        *(
            ascii_text,
            f"<{ascii_text[:99]}>",
            f"<{ascii_text[200:300]}>",
            ascii_text[400:460],
            ascii_text[460:520],
        ),
        *(
            "b" * 100,
            "c" * 101,
            "de" * 51,
            "fg" * 50 + "f",
            "\0" * 5000,
            ascii_text[500:600] + ascii_text[700:800],
        ),
        *(long_text, f"{long_text[:70_000]}!{long_text[70_000:]}"),
    ]
    rows = [
        *enumerate(texts, -4),
        (10, texts[14]),
        (3, texts[7]),
        (None, f"{shared_text} and more"),
    ]
    result_df = remove_repeats(make_documents(spark, reversed(rows)))
    simulate_executor_loss(spark)
    assert_matches_brute_force(result_df, rows, 100)


@pytest.mark.parametrize("window", [3, 12])
def test_short_windows_match_brute_force_with_multiple_passes(spark, window):
    rng = random.Random(window)
    alphabet = "ab" if window > 5 else "abcdefghijklmnopé"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    settings = SortSettings(
        range_suffixes=300, min_pass_bytes=1, shuffle_ratio=window / 2
    )
    assert_matches_brute_force(
        remove_repeats(make_documents(spark, rows), window, settings), rows, window
    )


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 90)), (2, None)]])
def test_tables_without_repeats(spark, rows):
    assert_matches_brute_force(remove_repeats(make_documents(spark, rows)), rows, 100)


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(tiny_dir, "documents")]
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force_repeats(rows, 100).items():
        n_removed = sum(span["end"] - span["start"] for span in spans)
        sizes = {
            "n_bytes": len(kept_bytes) + n_removed,
            "n_removed": n_removed,
            "n_spans": len(spans),
        }
        expected.append(
            {
                "doc_id": doc_id,
                **sizes,
                "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
            }
        )
    assert_same_rows(repeated_passages(spark, tiny_dir), expected)
