"""Vectorized, lexicon-based cleaning of an Arrow batch of lowercase texts, with no Python loop over rows or words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opinionflow.functions.text import APOSTROPHES, NEGATION_PREFIX, NEGATORS

TEXT_BYTES_PER_CHUNK = 256 * 2**10

# RE2 equivalents of the patterns in `functions.text`; RE2 does not support lookbehind.
_WHITE, _WORD = r"\t-\r\x{85}\pZ", r"\pL\pN_"
_MARKUP_PATTERNS = ("<[^>]+>", rf"(?:https?://|www\.)[^{_WHITE}]+")
_NEGATION_PATTERN = f"(^|[^{_WORD}])(?:{NEGATORS})[{_WHITE}]+([{_WORD}]+)"


def _letter_mask(data: np.ndarray) -> np.ndarray:
    return (data >= ord("a")) & (data <= ord("z"))


def _letter_or_inner_apostrophe_mask(data: np.ndarray) -> np.ndarray:
    mask = _letter_mask(data)
    for utf8_bytes in (list(apostrophe.encode()) for apostrophe in APOSTROPHES):
        starts = 1 + np.flatnonzero(data[1 : -len(utf8_bytes)] == utf8_bytes[0])
        spans = starts[
            _letter_mask(data[starts - 1])
            & _letter_mask(data[starts + len(utf8_bytes)]),
            None,
        ] + np.arange(len(utf8_bytes))
        mask[spans[(data[spans] == utf8_bytes).all(axis=1)]] = True
    return mask


def _runs(
    texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts wherever their byte mask changes; return the segments, their row indices and their mask values."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    mask = mask_fn(np.frombuffer(data, np.uint8))
    is_boundary = np.diff(mask, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return (
        segments,
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))),
        mask[boundaries[:-1]],
    )


def _replace_words(words: pa.Array, lookup: pa.RecordBatch) -> pa.Array:
    return pc.coalesce(lookup[1].take(pc.index_in(words, lookup[0])), words)


def _concat_by_row(
    segments: pa.Array, row_indices: np.ndarray, num_rows: int, separator: str
) -> pa.Array:
    """Concatenate segments into one string per row. The segments must be sorted by row index."""
    segments_by_row = pa.LargeListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), segments
    )
    return pc.binary_join(segments_by_row, pa.scalar(separator, segments.type))


def clean_batch(
    texts: pa.Array,
    expansions: pa.RecordBatch,
    base_forms: pa.RecordBatch,
    min_length: int,
) -> pa.Array:
    """Clean space-terminated texts using two (word, replacement) lookups; an empty replacement drops the word.

    Intermediate arrays are many times larger than the input, so texts are processed in chunks. Each chunk
    rebuilds the lookup hash tables, so the chunk size is at least the combined size of the lookups.
    """
    chunk_bytes = max(TEXT_BYTES_PER_CHUNK, expansions.nbytes + base_forms.nbytes)
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    chunk_bounds = pairwise(
        [0, *(1 + np.flatnonzero(np.diff(chunk_ids))).tolist(), len(texts)]
    )
    return pa.concat_arrays(
        [
            _clean(texts[start:end], expansions, base_forms, min_length)
            for start, end in chunk_bounds
        ]
    )


def _clean(
    texts: pa.Array,
    expansions: pa.RecordBatch,
    base_forms: pa.RecordBatch,
    min_length: int,
) -> pa.Array:
    segments, row_indices, _ = _runs(
        texts.cast(pa.large_string()), _letter_or_inner_apostrophe_mask
    )
    expanded = _concat_by_row(
        _replace_words(segments, expansions), row_indices, len(texts), ""
    )
    for pattern in _MARKUP_PATTERNS:
        expanded = pc.replace_substring_regex(expanded, pattern, " ")
    # Delimit negated words with tabs so that they end up at the odd indices after splitting.
    expanded = pc.replace_substring(expanded, "\t", " ")
    parts = pc.split_pattern(
        pc.replace_substring_regex(
            expanded, _NEGATION_PATTERN, f"\\1\t{NEGATION_PREFIX}\\2\t"
        ),
        "\t",
    )
    part_rows = parts.value_parent_indices().to_numpy()
    is_negated = (
        np.arange(len(part_rows)) - parts.offsets.to_numpy()[part_rows]
    ) % 2 == 1

    words, part_indices, is_word = _runs(
        parts.flatten().filter(~is_negated), _letter_mask
    )
    is_word &= pc.binary_length(words).to_numpy() >= min_length
    tokens = pa.concat_arrays(
        [
            _replace_words(words.filter(is_word), base_forms),
            parts.flatten().filter(is_negated),
        ]
    )
    row_indices = np.concatenate(
        [part_rows[~is_negated][part_indices[is_word]], part_rows[is_negated]]
    )
    sort_indices = np.argsort(row_indices, kind="stable")
    sort_indices = sort_indices[pc.binary_length(tokens).to_numpy()[sort_indices] > 0]
    return _concat_by_row(
        tokens.take(sort_indices), row_indices[sort_indices], len(texts), " "
    ).cast(texts.type)
