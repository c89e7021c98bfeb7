"""In-memory sorting and ranking routines that each suffix sort task runs on its partition.

Byte strings are stored as columns of big-endian words, which preserve sort order and are much faster to move.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from opinionflow.llm.arrays import ragged_range

# {1, 2} is a difference cover modulo 3: a shift of at most 2 moves any two residues into it. For each residue compared
# with residue 0, this gives the shift and whether each suffix moves to its first (0) or second (1) sampled position.
COVER_SHIFTS = {1: (1, (0, 1)), 2: (2, (1, 1))}

# A column of words and the word size in bytes.
Words = tuple[np.ndarray, int]


def word_sizes(size: int) -> list[int]:
    return [min(8, size - offset) for offset in range(0, size, 8)]


def gather_bytes(
    data: np.ndarray, width: int, positions: np.ndarray, size: int
) -> np.ndarray:
    """Concatenate the `size` bytes starting at each position, with positions counted in `width`-byte symbols."""
    count = max((len(data) - size) // width + 1, 0)
    return np.ndarray(count, f"V{size}", data, 0, (width,))[positions].view(np.uint8)


class Symbols:
    """A buffer of `width`-byte symbols that can be read as words from any symbol position."""

    def __init__(self, data: np.ndarray, width: int):
        self._padded = np.append(data, np.zeros(8, np.uint8))
        self.width = width
        self._count = len(data) // width

    def words(
        self, positions: np.ndarray | None, size: int, byte_offset: int = 0
    ) -> list[Words]:
        """Read `size` bytes as word columns, starting `byte_offset` into each symbol at `positions` (all if None)."""
        columns = []
        for word_index, word_size in enumerate(word_sizes(size)):
            unaligned = np.ndarray(
                self._count,
                "<u8",
                self._padded,
                byte_offset + 8 * word_index,
                (self.width,),
            )
            words = (
                unaligned.copy() if positions is None else unaligned[positions]
            ).byteswap(inplace=True)
            if word_size < 8:
                words >>= 64 - 8 * word_size
            columns.append((words, word_size))
        return columns


def pack_key_columns(parts: Iterable[Words]) -> list[np.ndarray]:
    """Pack a composite key into as few 64-bit columns as possible. May modify the input arrays in place."""
    columns, free_bytes = [], 0
    for values, size in parts:
        if size > free_bytes:
            columns.append(values)
            free_bytes = 8 - size
        else:
            columns[-1] <<= 8 * size
            columns[-1] |= values
            free_bytes -= size
    return columns


def _bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _argsort_within_groups(
    values: np.ndarray, group_sizes: np.ndarray, value_bits: int
) -> np.ndarray:
    """Argsort within consecutive groups. Values in a group must differ only in their lowest `value_bits` bits."""
    group_ids = np.repeat(np.arange(len(group_sizes), dtype=np.uint64), group_sizes)
    rows = np.arange(len(values), dtype=np.uint64)
    row_bits = len(values).bit_length()

    def argsort_packed(keys: np.ndarray) -> np.ndarray:
        return np.sort(keys << row_bits | rows).view(np.int64) & ((1 << row_bits) - 1)

    if len(group_sizes).bit_length() + value_bits + row_bits <= 64:
        return argsort_packed(
            group_ids << value_bits | values & ((1 << value_bits) - 1)
        )
    value_order = np.argsort(values)
    return value_order[argsort_packed(group_ids[value_order])]


def sort_keys(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and a mask of the sorted keys that differ from their predecessor.

    The leading bits are sorted with the row index packed into the low bits, which is much faster than an argsort. The
    remaining bits are sorted only within tied groups whose keys are not all equal.
    """
    leading = columns[0] - columns[0].min(initial=~np.uint64(0))
    remaining = columns[1:]
    row_bits = len(columns[0]).bit_length()
    key_bits = _bit_length(leading)
    if remaining and key_bits + (next_bits := _bit_length(remaining[0])) <= 64:
        leading = leading << next_bits | remaining[0]
        remaining = remaining[1:]
        key_bits = key_bits + next_bits
    truncated_bits = max(key_bits + row_bits - 64, 0)
    values = leading >> truncated_bits
    values <<= row_bits
    values |= np.arange(len(values), dtype=np.uint64)
    values.sort()
    order = values.view(np.int64) & ((1 << row_bits) - 1)
    is_new = np.ones(len(values), bool)
    values >>= row_bits
    is_new[1:] = values[1:] != values[:-1]
    for column in [leading, *remaining] if truncated_bits else remaining:
        values = column.take(order)
        splits = np.flatnonzero((values[1:] != values[:-1]) & ~is_new[1:])
        if len(splits):
            group_bounds = np.flatnonzero(np.append(is_new, True))
            groups_to_sort = np.flatnonzero(
                np.bincount(np.searchsorted(group_bounds, splits, "right") - 1)
            )
            group_sizes = (
                group_bounds[groups_to_sort + 1] - group_bounds[groups_to_sort]
            )
            indices = ragged_range(group_bounds[groups_to_sort], group_sizes)
            key_bits = _bit_length(values[splits] ^ values[splits + 1])
            sorted_indices = indices[
                _argsort_within_groups(values[indices], group_sizes, key_bits)
            ]
            order[indices], values[indices] = (
                order[sorted_indices],
                values[sorted_indices],
            )
            is_new[1:] |= values[1:] != values[:-1]
    return order, is_new


def rank_distinct_keys(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key in sorted order, and the zero-based dense rank of every key."""
    order, is_new = sort_keys(columns)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return order.compress(is_new), ranks


def _search_sorted_keys(
    keys: Sequence[np.ndarray], wanted: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left insertion point of each `wanted` key in the sorted `keys`, and the indices of those found.

    Columns after the first are searched 32 bits at a time, prefixed with the start index of the current tie group.
    """
    insertion_points = keys[0].searchsorted(wanted[0])
    if not len(keys[0]):
        return insertion_points, insertion_points[:0]
    sorted_keys = keys[0]
    rows = np.arange(len(keys[0]), dtype=np.uint64)
    matches = np.flatnonzero(
        sorted_keys.take(insertion_points, mode="clip") == wanted[0]
    )
    for column, values in zip(keys[1:], wanted[1:]):
        for shift in (
            (32, 0) if max(column.max(), values.max(initial=0)) >> 32 else (0,)
        ):
            group_starts = np.maximum.accumulate(
                rows * np.append(True, sorted_keys[1:] != sorted_keys[:-1])
            )
            sorted_keys = group_starts << 32 | column >> shift & 0xFFFFFFFF
            query_keys = (
                insertion_points[matches].astype(np.uint64) << 32
                | values[matches] >> shift & 0xFFFFFFFF
            )
            insertion_points[matches] = indices = sorted_keys.searchsorted(query_keys)
            matches = matches.compress(
                sorted_keys.take(indices, mode="clip") == query_keys
            )
    return insertion_points, matches


def merge_ranks(
    heads: Symbols, ranks: Symbols, tails: Symbols, residues: np.ndarray
) -> np.ndarray:
    """Compute dense ranks across the suffixes of all three residues (the DC3 merge step).

    For each suffix, `heads` holds its first two symbols, `ranks` the ranks of its first two sampled suffixes, and
    `tails` the trailing prefix symbols those ranks do not cover. Sampled and unsampled suffixes are each sorted once
    and deduplicated, then merged by counting, per residue, the sampled suffixes smaller than each unsampled one.
    """

    def build_sort_key(
        rows: np.ndarray, shift: int, rank_index: int
    ) -> list[np.ndarray]:
        rank_words = ranks.words(rows, ranks.width // 2, rank_index * ranks.width // 2)
        return pack_key_columns(
            [
                *heads.words(rows, shift * heads.width // 2),
                *rank_words,
                *tails.words(rows, tails.width),
            ]
        )

    all_sampled = np.flatnonzero(residues != 0)
    all_unsampled = np.flatnonzero(residues == 0)
    sampled, sampled_ranks = rank_distinct_keys(build_sort_key(all_sampled, 0, 0))
    unsampled, unsampled_ranks = rank_distinct_keys(build_sort_key(all_unsampled, 1, 0))
    sampled = all_sampled[sampled]
    unsampled = all_unsampled[unsampled]
    num_smaller = np.zeros(len(unsampled), np.intp)
    is_new = np.ones(len(unsampled), bool)
    for residue, (shift, rank_indices) in COVER_SHIFTS.items():
        residue_rows = sampled.compress(residues[sampled] == residue)
        insertion_points, matches = _search_sorted_keys(
            build_sort_key(residue_rows, shift, rank_indices[1]),
            build_sort_key(unsampled, shift, rank_indices[0]),
        )
        num_smaller += insertion_points
        is_new[matches] = False
    insertion_counts = np.bincount(num_smaller[is_new], minlength=len(sampled) + 1)[:-1]
    merged = np.empty(len(residues), np.int32)
    merged[all_sampled] = (np.cumsum(insertion_counts + 1, dtype=np.int32) - 1).take(
        sampled_ranks
    )
    merged[all_unsampled] = (
        (num_smaller + np.cumsum(is_new) - is_new)
        .astype(np.int32)
        .take(unsampled_ranks)
    )
    return merged


def pack(numbers: np.ndarray) -> bytes:
    """Encode integers below 2 ** 32 as consecutive byte planes, so that Spark's codecs compress small values well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def unpack(packed: bytes) -> np.ndarray:
    byte0, byte1, byte2, byte3 = (
        np.frombuffer(packed, np.uint8).reshape(4, -1).astype(np.uint32)
    )
    return byte0 | byte1 << 8 | byte2 << 16 | byte3 << 24


def pack_ascending(numbers: np.ndarray) -> bytes:
    deltas = numbers.copy()
    deltas[1:] -= numbers[:-1]
    return pack(deltas)


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.int32)
