from __future__ import annotations

import heapq
import json
import zlib
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

from opinionflow.llm import tokenizing
from opinionflow.llm.arrays import sizes_to_offsets
from opinionflow.llm.huffman import HuffmanCode, compute_code_lengths
from opinionflow.llm.jobs import token_file_index
from opinionflow.llm.token_files import read_token_files, write_token_files
from opinionflow.llm.tokenizing import TextEncoder, tokenize, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    nulls_last,
    random_text,
    table,
)
from tests.support import assert_same_rows, records, table_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r.,'  ́\x85\x1cΣİ😀a1A-",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def load_encoder(name):
    return TextEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets)[1:-1]]


def expected_rows(rows):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        ids = [
            *load_reference_tokenizer(TOKENIZERS[0])
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": np.array(ids, "<u4").tobytes(),
        }
        start += len(ids)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert load_encoder(name).is_wordwise
    assert encode_texts(load_encoder(name), texts) == [
        load_reference_tokenizer(name).encode(t or "", add_special_tokens=False).ids
        for t in texts
    ]


def test_plain_words_skip_normalization_without_changing_token_ids():
    letters = [
        letter
        for letter in map(chr, range(0x500))
        if tokenizing.PLAIN_WORD.fullmatch(letter)
    ]
    words = [
        f"{space}{first}{second}"
        for space in ("", " ")
        for first in letters
        for second in ("", *letters[::7])
    ]
    reference = load_reference_tokenizer("word_bpe_49k.json")
    encoder = TextEncoder(load_reference_tokenizer("word_bpe_49k.json").to_str())
    encoder.tokenizer.normalizer = Replace(Regex("."), "?")
    assert encode_texts(encoder, words) == [
        reference.encode(word, add_special_tokens=False).ids for word in words
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(load_reference_tokenizer(TOKENIZERS[1]).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    text = "one, two.\nthree"
    assert not encoder.is_wordwise and encode_texts(encoder, [text]) == [
        encoder.tokenizer.encode(text).ids
    ]


def test_worker_releases_memory_after_tokenizing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenizing, "release_memory", (tmp_path / "released").touch)
    docs = spark.range(1, numPartitions=1).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert (
        len(tokenizing.tokenize(docs, tokenizer_path(TOKENIZERS[0]), 2).collect()) == 1
    )
    assert (tmp_path / "released").exists()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    for text in (random_text(0, 200), random_text(1, 200), random_text(0, 300)):
        assert encode_texts(load_encoder(TOKENIZERS[1]), [text]) == [
            load_reference_tokenizer(TOKENIZERS[1]).encode(text).ids
        ]
        assert len(load_encoder(TOKENIZERS[1]).words) <= 300


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_huffman_codes_are_optimal(counts):
    valid_lengths = [
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-bits for bits in lengths) <= 1
    ]
    assert tuple(compute_code_lengths(np.array(counts), 3)) in valid_lengths
    assert compute_code_lengths(np.array(counts), 3) @ counts == min(
        np.array(valid_lengths) @ counts
    )
    heap, unconstrained_cost = sorted(counts), 0
    while len(heap) > 1:
        unconstrained_cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(np.array(counts), 8) @ counts == unconstrained_cost


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=40), max_size=8),
    st.sampled_from([6, 18]),
)
def test_blocks_decode_independently_from_bit_offsets(sequences, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = np.array(sum(sequences, []), np.uint32)
    sizes = np.array(list(map(len, sequences)), np.int64)
    data, _, offsets = code.encode(ids, sizes_to_offsets(sizes))
    assert code.lengths.max() == max_bits
    assert (
        code.decode(
            data, offsets[sizes_to_offsets(sizes)[:-1][sizes > 0]], sizes[sizes > 0]
        )
        == ids
    ).all()
    assert (
        code.decode(data, offsets[::-3], np.ones_like(offsets[::-3])) == ids[::-3]
    ).all()


def test_edge_cases_round_trip_and_output_is_independent_of_partitioning(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n) for n in range(200)),
        random_text(0, 60_000),
    ]
    rows = [*enumerate(texts, -9), (-6, "one"), (None, "x")]
    tokens = tokenize(
        make_documents(spark, reversed(rows)), tokenizer_path(TOKENIZERS[0]), 2
    )
    manifest = write_token_files(tokens, tmp_path / "first", block_ids=7)
    assert len(manifest["files"]) > 1
    assert_same_rows(
        read_token_files(spark, tmp_path / "first"), list(expected_rows(rows))
    )
    assert (
        write_token_files(
            tokens.repartition(2), f"file:{tmp_path}/second run", block_ids=7
        )
        == manifest
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, b"\7\0\0\0" * 9), (2, b"")]])
def test_round_trip_with_at_most_one_distinct_token_id(spark, tmp_path, rows):
    write_token_files(table(spark, rows, "doc_id bigint, ids binary"), tmp_path)
    actual = records(read_token_files(spark, tmp_path))
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (doc_id, ids or b"") for doc_id, ids in rows
    ]


def test_job_indexes_written_files_and_reader_detects_corruption(
    spark, tiny_dir, tmp_path
):
    expected = list(
        expected_rows(
            (row["doc_id"], row["text"]) for row in table_rows(tiny_dir, "documents")
        )
    )
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert_same_rows(token_file_index(spark, tiny_dir, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        token_file_index(spark, tiny_dir, str(tmp_path))
    file = min(tmp_path.glob("*.huf"))
    file.write_bytes(
        file.read_bytes()[:-9] + b"made up!!"
    )  # Deliberately corrupted for the test.
    with pytest.raises(PythonException, match="damaged frame"):
        read_token_files(spark, tmp_path).collect()
