"""A canonical, length-limited Huffman code over token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from opinionflow.llm.arrays import sizes_to_offsets

# A code must fit in a byte-aligned 32-bit read, in which up to 7 bits may precede it.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough to tell {len(used_ids)} ids apart"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass
class HuffmanCode:
    """A canonical Huffman code defined by each id's code length. Codes are ordered by length, then by id."""

    lengths: np.ndarray

    @cached_property
    def table_bits(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of lookup table entries that each id's code covers."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self.table_bits - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, entry_counts = self._layout
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(entry_counts)[:-1].astype(np.uint64) << (
            64 - self.table_bits
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The lookup table mapping each pattern of `table_bits` bits to the id whose code is its prefix."""
        ids, entry_counts = self._layout
        return np.repeat(ids.astype(np.uint32), entry_counts)

    def encode(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the documents delimited by `doc_offsets`, starting each on a byte boundary.

        Returns the encoded bytes, the byte offsets of the document boundaries, and the bit offset of every id.
        """
        unpadded_offsets = sizes_to_offsets(self.lengths[ids])
        byte_offsets = sizes_to_offsets(-(-np.diff(unpadded_offsets[doc_offsets]) // 8))
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[doc_offsets])[:-1],
            np.diff(doc_offsets),
        )
        # A code starts in one 32-bit word and may end in the next.
        word_indices = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), group_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = word_pairs >> 32
        words[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks from their bit offsets and sizes. Vectorized across blocks, with one table lookup per id."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = checkpoints[longest_first].astype(np.int64)
        output_offsets = sizes_to_offsets(block_sizes)[longest_first]
        ids = np.empty(block_sizes.sum(), np.uint32)
        for step, num_active in enumerate(
            len(block_sizes) - np.cumsum(np.bincount(block_sizes))[:-1]
        ):
            cursors = bit_offsets[:num_active]
            decoded_ids = self._table[
                (windows[cursors >> 3] << (cursors & 7).astype(np.uint32))
                >> (32 - self.table_bits)
            ]
            ids[output_offsets[:num_active] + step] = decoded_ids
            cursors += self.lengths[decoded_ids]
        return ids
