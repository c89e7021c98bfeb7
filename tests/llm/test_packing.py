from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opinionflow.llm.jobs import packed_pieces
from opinionflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from opinionflow.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import add_file, assert_same_rows, records


def brute_force_best_fit(lengths, capacity):
    """Return the sorted sequence lengths from a naive best-fit decreasing that scans all sequences for each piece."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        best_length = max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        )
        if best_length:
            seq_lengths.remove(best_length)
        seq_lengths.append(best_length + length)
    return sorted(seq_lengths)


def assert_valid_packing(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert sorted(seq_lengths.values()) == brute_force_best_fit(
        [row["length"] for row in rows], capacity
    )


@given(
    st.sampled_from([1, 7, 16, 50]).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_batched_best_fit_matches_brute_force(case):
    (capacity, lengths), seq_lengths = case, Counter()
    for placement in best_fit_decreasing(Counter(lengths), capacity):
        for index in range(placement.end_piece - placement.first_piece):
            seq_lengths[
                placement.first_sequence + index // placement.each
            ] += placement.length
    assert sorted(seq_lengths.values()) == brute_force_best_fit(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 1024).tolist(), 1)
    )
    assert len(list(best_fit_decreasing(counts, 1024))) < 10_000


def test_split_pack_and_assemble_is_lossless_for_edge_cases(spark, either_size):
    sizes = [*range(70), *[5] * 300, 32, 64, 1000]
    rows = [
        (doc_id, np.arange(doc_id, doc_id + size, dtype="<u4").tobytes())
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[40], (None, rows[9][1]), (999, None)]
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(spark, rows, "doc_id bigint, ids binary")), 32
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 32)
    actual = records(packed_df)
    assert_valid_packing(actual, 32)
    assert (
        preserves_conflicting_columns(actual)
        and sum(row["length"] for row in actual) == sum(sizes) + 49
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    for row in actual:
        original = dict(rows)[row["doc_id"]][4 * row["start"] :][: 4 * row["length"]]
        assert (
            sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
            == original
        )
        assert row["piece"] == 0 or row["length"] == 32


def test_empty_table_and_invalid_piece_lengths(spark):
    assert pack_pieces(
        split_into_pieces(table(spark, [], "doc_id bigint, ids binary"), 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id int, piece int, length int",
            ),
            8,
        )


def test_job_matches_reference_tokenization_and_packing(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 23 * n) for n in range(60)),
        " a" * 1023,
        " a" * 1024,
    ]
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            length_and_checksum = {
                "length": end - start,
                "ids_crc32": zlib.crc32(token_ids[start:end]),
            }
            expected.append(
                {
                    "doc_id": doc_id,
                    "piece": piece,
                    "start": start,
                    **length_and_checksum,
                }
            )
    input_dir = add_file(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    actual = records(packed_pieces(spark, input_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_valid_packing(actual, 1024)
