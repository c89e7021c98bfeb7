"""Tokenize full texts using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from opinionflow.llm.arrays import (
    Batches,
    chunk_slices_by_bytes,
    array_from_bytes,
    flatten_bytes,
    map_batches,
    split_batches,
)
from opinionflow.operators.sizing import spread
from opinionflow.shipping import release_memory

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 8 << 20
UNCACHED_BYTES_PER_BATCH = 32 << 10
MAX_REMEMBERED_BYTES = 48 << 20

# Normalizer and pre-tokenizer configs (in tokenizer file format) that never merge text across `find_word_boundaries`.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOWER_CASE_WORDS = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, WHITESPACE_NORMALIZER, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [WORD_SPLIT, {**BYTE_LEVEL, "use_regex": False}],
    },
)
WORDWISE_STEPS = [(None, {**BYTE_LEVEL, "use_regex": True}), LOWER_CASE_WORDS]
# Precomposed lowercase letters. LOWER_CASE_WORDS neither changes nor splits them, and strips the leading space.
PLAIN_WORD = re.compile(r" ?[a-zß-öø-ÿά-ώа-џ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries in UTF-8 text, for byte offsets 0 to len(data) inclusive.

    A boundary falls before a space adjacent to a visible ASCII character, before a line feed that follows one, and
    before a period or comma that follows a lowercase ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    previous, current = data[:-2], data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (current == ord(" ")) & (is_visible[:-2] | is_visible[2:])
        | (current == ord("\n")) & is_visible[:-2]
        | ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    return is_boundary


class TextEncoder:
    """Tokenizer wrapper that caches token ids per distinct word, with the same output as tokenizing full texts.

    Texts are split into words only for tokenizers where this is known to be safe; otherwise they are encoded whole.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.definition = definition
        steps = config["normalizer"], config["pre_tokenizer"]
        self.knows_plain_words = steps == LOWER_CASE_WORDS and all(
            re.search(r"[<>\[\]|]", token["content"])
            for token in config["added_tokens"]
        )
        self.is_wordwise = steps in WORDWISE_STEPS and not any(
            re.search(r"[\s.,]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def plain_tokenizer(self) -> Tokenizer:
        """A fast-path tokenizer that skips the steps that are no-ops for a PLAIN_WORD."""
        tokenizer = Tokenizer(self.tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the n + 1 offsets that delimit them."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            find_word_boundaries(data)
            if self.is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(array_from_bytes(data, word_offsets, pa.string()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch's dictionary to avoid building a hash table over the entire cache.
        encoded = words.dictionary_encode()
        batch_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = [
            self._ask(new_words[chunk])
            for chunk in chunk_slices_by_bytes(new_words, UNCACHED_BYTES_PER_BATCH)
        ]
        self.words, self.word_ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.word_ids, *new_ids])
        batch_word_ids = self.word_ids.take(cache_indices)
        if self.words.nbytes + self.word_ids.nbytes > MAX_REMEMBERED_BYTES:
            self.words, self.word_ids = encoded.dictionary, batch_word_ids
        return batch_word_ids.take(encoded.indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.cast(pa.binary()).to_pylist()
        ]
        is_plain = np.array(
            [
                self.knows_plain_words and bool(PLAIN_WORD.fullmatch(word))
                for word in decoded
            ],
            bool,
        )
        encodings = self.tokenizer.encode_batch_fast(
            list(compress(decoded, ~is_plain)), add_special_tokens=False
        )
        if plain_words := [word.lstrip(" ") for word in compress(decoded, is_plain)]:
            encodings += self.plain_tokenizer.encode_batch_fast(
                plain_words, add_special_tokens=False
            )
        ids = pa.array([encoding.ids for encoding in encodings], self.word_ids.type)
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Return `doc_id` and `ids` for each row: the full text's token ids followed by `eos_id`, as little-endian uint32.

    A null or empty text yields only the EOS id. Other columns are ignored. The tokenizer file is read on the driver
    and broadcast, so executors do not need a local copy.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def encode_batches(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                ID_TYPE, copy=False
            )
            byte_offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
            yield pa.record_batch(
                [batch["doc_id"], array_from_bytes(ids_with_eos, byte_offsets)],
                ["doc_id", "ids"],
            )
        release_memory()

    texts = spread(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
        )
    )
    return map_batches(texts, encode_batches, "doc_id bigint, ids binary")
