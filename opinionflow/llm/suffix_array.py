"""Distributed suffix sorting with the DC3 difference-cover algorithm (Kärkkäinen and Sanders; Kulla and Sanders).

1. Sort the triples at positions 1 and 2 modulo 3 and replace each with its rank (its lexicographic name).
2. Recursively rank the suffixes of the reduced text, which gives the ranks of the sampled suffixes.
3. Merge all suffixes, comparing each by two symbols and the ranks of two sampled suffixes.
4. Compare adjacent suffixes and mark those with equal prefixes as repeats of the first occurrence.

Suffixes are ordered by their first `depth` symbols, and ties are exact. Each level needs a third of its parent's depth,
so the recursion ends after a few levels regardless of repeat length. Comparisons never rely on hashing.

Merging is the most expensive step. When only repeats are requested, suffixes that the deepest level places inside a
longer repeat are pruned before merging. The first occurrence of equal suffixes is never pruned.

A text is stored as a table of blocks. Every sort is a sample sort: each block sends one packed message (a row of
`parcels`) to each prefix range, and a task ranks the range and replies to the blocks. To handle skew, each splitter
gets a dedicated equality bucket, which needs no sorting and is salted by block; every frequent prefix is a splitter.
Ranges are sorted in multiple passes if a single pass would shuffle too much data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from opinionflow.llm.arrays import (
    Batches,
    sizes_to_offsets,
    array_from_bytes,
    map_batches,
    sliding_reduce,
)
from opinionflow.llm.scratch import ScratchTable
from opinionflow.llm.suffix_order import (
    Symbols,
    gather_bytes,
    rank_distinct_keys,
    pack_key_columns,
    merge_ranks,
    pack,
    pack_ascending,
    unpack,
    unpack_ascending,
)

SAMPLES_PER_RANGE = 32
MAX_SAMPLES = 1_000_000
MIN_RANGE_SUFFIXES = 1 << 14
RANGES_PER_TASK = 4
TIES_PER_BATCH = 1 << 16
# At recursion level 2, each symbol represents a triple of triples.
NINE_GRAM_SIZE = 3 * 3
BLOCKS_SCHEMA = "block bigint, size bigint, symbols binary, wanted binary"
RANKS_SCHEMA = "positions binary, ranks binary, names bigint"
REPEATS_SCHEMA = "positions binary, first binary"
MESSAGES_SCHEMA = "task int, bucket int, salt bigint, block bigint, positions binary"


@dataclass(frozen=True)
class SortSettings:
    """Performance tuning options that do not affect the result.

    Each task ranks about `range_suffixes` suffixes. Prefixes of up to `direct_depth` symbols are sorted without
    recursion. The shuffle budget per pass is about `shuffle_ratio` times the text size, and at least `min_pass_bytes`.
    """

    range_suffixes: int = 1 << 19
    direct_depth: int = 10
    shuffle_ratio: float = 6.0
    min_pass_bytes: int = 128 << 20


@dataclass(frozen=True)
class BlockedText:
    """A text of about `size` big-endian symbols of `width` bytes each, split into blocks.

    Each block's `wanted` bitmask selects the suffixes to sort. `steps` run lazily on the worker that reads `stored`.
    """

    stored: DataFrame
    width: int
    size: int
    steps: tuple[Callable[[Batches], Batches], ...] = ()

    def map(self, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
        steps = (*self.steps, function)
        return map_batches(
            self.stored,
            lambda source: reduce(lambda batches, step: step(batches), steps, source),
            schema,
        )

    def blocks(self) -> DataFrame:
        return self.map(iter, BLOCKS_SCHEMA) if self.steps else self.stored


@dataclass(frozen=True)
class SuffixOrder:
    """Suffix ordering at one level: compares `depth` symbols, using sample ranks of `rank_width` bytes if nonzero.

    Without sample ranks, records may also carry `beyond` lookahead symbols after the prefix, and `starts`, the byte
    offsets in the original text (-1 unless the suffix is marked `inner`). Neither field is part of the sort key.
    """

    width: int
    depth: int
    rank_width: int = 0
    beyond: int = 0

    @property
    def sample_depth(self) -> int:
        """Number of triples used to rank sampled suffixes: the most that fit in the prefix after any shift."""
        return (self.depth - 2) // 3

    @property
    def prefix_bytes(self) -> int:
        return self.depth * self.width

    @property
    def fields(self) -> dict[str, int]:
        """Byte size of each field in a suffix record, which holds the full prefix or the inputs to `merge_ranks`."""
        if self.beyond:
            return {
                "heads": self.prefix_bytes,
                "beyond": self.beyond * self.width,
                "starts": 4,
            }
        if not self.rank_width:
            return {"heads": self.prefix_bytes}
        tail_bytes = (self.depth - 3 * self.sample_depth) * self.width
        return {
            "heads": 2 * self.width,
            "ranks": 2 * self.rank_width,
            "tails": tail_bytes,
        }

    def records(
        self, block: Mapping[str, Any], positions: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build the records for the suffixes at `positions`, in columnar form because similar bytes compress faster."""
        symbols = block["symbols"]
        field_sizes = self.fields
        records = {
            "heads": gather_bytes(symbols, self.width, positions, field_sizes["heads"])
        }
        if self.rank_width:
            records["ranks"] = gather_bytes(
                block["ranks"],
                self.rank_width,
                2 * positions // 3,
                field_sizes["ranks"],
            )
            records["tails"] = gather_bytes(
                symbols,
                self.width,
                positions + 3 * self.sample_depth,
                field_sizes["tails"],
            )
        if self.beyond:
            padded = np.pad(symbols, (0, field_sizes["beyond"]))
            records["beyond"] = gather_bytes(
                padded, self.width, positions + self.depth, field_sizes["beyond"]
            )
            is_inner = np.unpackbits(block["inner"]).take(positions)
            starts = np.where(
                is_inner, _nine_gram_starts(positions, block["text_size"]), -1
            )
            records["starts"] = starts.astype("<i4", copy=False).view(np.uint8)
        return records

    def rank(self, parcels: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the suffix positions of each message and their dense ranks across the whole bucket."""
        positions = list(map(unpack_ascending, parcels["positions"].to_pylist()))
        if parcels["bucket"][0].as_py() % 2:
            return positions, np.zeros(sum(map(len, positions)), np.int32)
        if not self.rank_width:
            prefixes = Symbols(_field_bytes(parcels, "heads"), self.prefix_bytes)
            return (
                positions,
                rank_distinct_keys(
                    pack_key_columns(prefixes.words(None, self.prefix_bytes))
                )[1],
            )
        fields = [
            Symbols(_field_bytes(parcels, name), size)
            for name, size in self.fields.items()
        ]
        starts = np.concatenate(positions)
        return positions, merge_ranks(
            *fields, (starts - starts // 3 * 3).astype(np.uint8)
        )


BucketReducer = Callable[[pa.Table, SuffixOrder], pa.Table]


def _field_bytes(parcels: pa.Table, name: str) -> np.ndarray:
    """Concatenate one binary field across all messages. Zero-copy unless the column has multiple chunks."""
    parts = []
    for chunk in filter(len, parcels[name].cast(pa.large_binary()).chunks):
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
        parts.append(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]])
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _unwrap_scalar(value: pa.Scalar) -> Any:
    return (
        np.frombuffer(value.as_buffer(), np.uint8)
        if isinstance(value, pa.BinaryScalar)
        else value.as_py()
    )


def _blocks(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: _unwrap_scalar(batch[name][row]) for name in batch.column_names
            }


def _selection_mask(block: Mapping[str, Any]) -> np.ndarray:
    return np.unpackbits(block["wanted"], count=block["size"]).view(bool)


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Pad to a multiple of 3 and return the values at positions 1 modulo 3, followed by those at 2 modulo 3."""
    values = np.pad(values, (0, -len(values) % 3))
    return np.append(values[1::3], values[2::3])


def _sampled_triples(width: int, reach: int, batches: Batches) -> Batches:
    """Yield each block's triples at positions 1 modulo 3, followed by those at 2 modulo 3.

    The output mask selects the first `reach` triples of every sampled suffix that a selected suffix depends on.
    """
    for block in _blocks(batches):
        num_triples = -(-block["size"] // 3)
        symbols = np.pad(
            block["symbols"], (0, (3 * num_triples + 2 - block["size"]) * width)
        )
        is_selected = np.pad(
            _selection_mask(block), (3 * reach - 1, 3 * num_triples - block["size"])
        )
        is_required = sliding_reduce(is_selected, 1, 3 * reach, np.logical_or)
        yield pa.record_batch(
            {
                "block": [block["block"]],
                "size": [2 * num_triples],
                "symbols": [
                    b"".join(
                        symbols[residue * width :][: 3 * num_triples * width]
                        for residue in (1, 2)
                    )
                ],
                "wanted": [np.packbits(_take_sample_positions(is_required)).tobytes()],
            }
        )


def _build_triple_text(text: BlockedText, reach: int = 1) -> BlockedText:
    steps = (*text.steps, partial(_sampled_triples, text.width, reach))
    return BlockedText(text.stored, 3 * text.width, 2 * text.size // 3, steps)


def _nine_gram_starts(positions: np.ndarray, block_size: int) -> np.ndarray:
    """Map positions at recursion level 2 to byte offsets in the original block."""
    num_triples = -(-block_size // 3)
    starts = positions.astype(np.int32)
    for midpoint in (-(-2 * num_triples // 3), num_triples):
        starts = 3 * starts + 1 - (starts >= midpoint) * np.int32(3 * midpoint - 1)
    return starts


def _mark_inner_nine_grams(batches: Batches) -> Batches:
    """Yield each block's `inner` bitmask, which marks the level-2 symbols whose nine suffixes are all selected."""
    for block in _blocks(batches):
        is_inner = sliding_reduce(
            np.pad(_selection_mask(block), (0, NINE_GRAM_SIZE - 1)),
            1,
            NINE_GRAM_SIZE,
            np.logical_and,
        )
        inner_mask = np.packbits(
            _take_sample_positions(_take_sample_positions(is_inner))
        ).tobytes()
        yield pa.record_batch(
            {
                "block": [block["block"]],
                "text_size": [block["size"]],
                "inner": [inner_mask],
            }
        )


def _sample_prefixes(order: SuffixOrder, rate: float, batches: Batches) -> Batches:
    for block in _blocks(batches):
        positions = np.flatnonzero(_selection_mask(block))
        rng = np.random.default_rng(block["block"])
        sampled = rng.choice(positions, rng.binomial(len(positions), rate))
        prefixes = [
            block["symbols"][start : start + order.prefix_bytes].tobytes()
            for start in sampled * order.width
        ]
        yield pa.record_batch([pa.array(prefixes, pa.binary())], ["prefix"])


def _assign_buckets(
    block: Mapping[str, Any], order: SuffixOrder, splitters: np.ndarray, ranges: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected positions within `ranges` sorted by bucket, plus the ids and sizes of non-empty buckets.

    Range r consists of bucket 2r (prefixes between splitters r - 1 and r) and bucket 2r + 1 (equal to splitter r).
    """
    key_bytes = min(order.prefix_bytes, 8)
    range_offset = max(ranges.start - 1, 0)
    splitters = splitters[range_offset : ranges.stop]
    (keys,) = pack_key_columns(
        Symbols(block["symbols"], order.width).words(None, key_bytes)
    )
    (splitter_keys,) = pack_key_columns(
        Symbols(splitters.ravel(), order.prefix_bytes).words(None, key_bytes)
    )
    splitter_keys = np.append(splitter_keys, ~np.uint64(0))
    is_candidate = (keys >= (splitter_keys[0] if ranges.start else 0)) & (
        keys <= splitter_keys[ranges[-1] - range_offset]
    )
    positions = np.flatnonzero(is_candidate & _selection_mask(block))
    keys = keys.take(positions)
    range_indices = np.searchsorted(splitter_keys, keys)
    # Use the smallest dtype, since NumPy radix-sorts 8-bit and 16-bit integers.
    buckets = 2 * range_indices.astype(np.min_scalar_type(2 * len(splitter_keys)))
    ties = np.flatnonzero(splitter_keys.take(range_indices) == keys)
    full_splitters = splitters.view(f"S{order.prefix_bytes}").ravel()
    for start in range(0, len(ties), TIES_PER_BATCH):
        tie_batch = ties[start : start + TIES_PER_BATCH]
        prefixes = gather_bytes(
            block["symbols"], order.width, positions[tie_batch], order.prefix_bytes
        ).view(full_splitters.dtype)
        buckets[tie_batch] = np.searchsorted(
            full_splitters, prefixes
        ) + np.searchsorted(full_splitters, prefixes, "right")
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_ids = np.arange(2 * ranges.start, 2 * ranges.stop + 1)
    bounds = buckets.searchsorted(
        (bucket_ids - 2 * range_offset).astype(buckets.dtype), sorter=bucket_order
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    return (
        positions.take(bucket_order[bounds[0] : bounds[-1]]),
        bucket_ids[non_empty],
        np.diff(bounds)[non_empty],
    )


def _build_messages(
    order: SuffixOrder, splitters: Broadcast, ranges: range, batches: Batches
) -> Batches:
    for block in _blocks(batches):
        positions, buckets, sizes = _assign_buckets(
            block, order, splitters.value, ranges
        )
        is_tie = buckets % 2 == 1
        records, bounds = order.records(
            block, positions[np.repeat(~is_tie, sizes)]
        ), sizes_to_offsets(sizes * ~is_tie)
        packed = [
            pack_ascending(positions[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        yield pa.record_batch(
            {
                "task": (
                    (buckets // 2 + is_tie * hash((block["block"],))) % len(ranges)
                ).astype(np.int32),
                "bucket": buckets.astype(np.int32),
                "salt": np.where(is_tie, block["block"], 0),
                "block": np.full(len(buckets), block["block"]),
                "positions": pa.array(packed, pa.binary()),
                **{
                    name: array_from_bytes(records[name], bounds * size)
                    for name, size in order.fields.items()
                },
            }
        )


def _count_from_earlier_blocks(parcels: pa.Table) -> np.ndarray:
    """For each message in a bucket, count the messages with a lower block id."""
    return parcels["block"].to_numpy().argsort().argsort()


def _is_duplicate_suffix(
    parcels: pa.Table, order: SuffixOrder, ranks: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Flag inner suffixes that follow the first inner suffix of the same rank and match its lookahead symbols."""
    is_duplicate = np.zeros(len(ranks), bool)
    if parcels["bucket"][0].as_py() % 2:
        return is_duplicate
    position_keys = np.repeat(
        _count_from_earlier_blocks(parcels) << 32, np.diff(bounds)
    ) | _field_bytes(parcels, "starts").view("<i4")
    inner_rows = np.flatnonzero(position_keys >= 0)
    min_keys = np.full(ranks.max() + 1, len(parcels) << 32)
    position_keys = position_keys.take(inner_rows)
    ranks = ranks.take(inner_rows).astype(np.intp)
    np.minimum.at(min_keys, ranks, position_keys)
    is_first = min_keys.take(ranks) == position_keys
    first_row_by_rank = np.empty_like(min_keys)
    first_row_by_rank[ranks.compress(is_first)] = inner_rows.compress(is_first)
    candidate_rows = inner_rows.compress(~is_first)
    first_rows = first_row_by_rank.take(ranks.compress(~is_first))
    lookahead = Symbols(_field_bytes(parcels, "beyond"), order.fields["beyond"])
    column_pairs = zip(
        *(
            pack_key_columns(lookahead.words(rows, lookahead.width))
            for rows in (candidate_rows, first_rows)
        )
    )
    is_duplicate[candidate_rows] = np.logical_and.reduce(
        [left == right for left, right in column_pairs]
    )
    return is_duplicate


def _rank_bucket(parcels: pa.Table, order: SuffixOrder) -> pa.Table:
    """Return each message's bucket-local ranks, the distinct rank count (`names`) and, with lookahead, `copies`."""
    positions, ranks = order.rank(parcels)
    bounds = sizes_to_offsets(list(map(len, positions)))
    packed = [pack(ranks[start:end]) for start, end in pairwise(bounds)]
    replies = parcels.select(["bucket", "block", "positions"]).append_column(
        "ranks", [packed]
    )
    replies = replies.append_column(
        "names", [np.full(len(parcels), ranks.max() + 1, np.int64)]
    )
    if not order.beyond:
        return replies
    duplicate_masks = np.split(
        _is_duplicate_suffix(parcels, order, ranks, bounds), bounds[1:]
    )
    return replies.append_column(
        "copies",
        [list(map(pack_ascending, map(np.compress, duplicate_masks, positions)))],
    )


def _deselect_duplicates(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Deselect the suffixes inside a block's duplicate 9-grams (`copies`) and append their count and positions."""
    (block_row,) = _blocks(block.to_batches())
    is_repeat = np.zeros(block_row["size"], bool)
    duplicates = np.concatenate(
        [np.empty(0, np.int32), *map(unpack_ascending, replies["copies"].to_pylist())]
    )
    is_repeat[_nine_gram_starts(duplicates, block_row["size"])] = True
    is_repeat = sliding_reduce(
        np.pad(is_repeat, (NINE_GRAM_SIZE - 1, 0)), 1, NINE_GRAM_SIZE, np.logical_or
    )
    selection_mask = np.packbits(_selection_mask(block_row) & ~is_repeat).tobytes()
    repeats = np.flatnonzero(is_repeat)
    block = block.drop_columns("wanted").append_column("wanted", [[selection_mask]])
    return block.append_column("discarded", [[len(repeats)]]).append_column(
        "repeats", [[pack_ascending(repeats)]]
    )


def _find_bucket_repeats(parcels: pa.Table, order: SuffixOrder) -> pa.Table:
    """Return each message's positions whose prefix matches that of the preceding suffix in the suffix array.

    In an equality bucket, each block's `first` position is left unresolved, since an earlier block may also match.
    """
    positions, ranks = order.rank(parcels)
    sizes = list(map(len, positions))
    min_keys = np.full(ranks.max() + 1, len(parcels) << 32)
    position_keys = np.repeat(
        _count_from_earlier_blocks(parcels) << 32, sizes
    ) | np.concatenate(positions)
    ranks = ranks.astype(np.intp)
    np.minimum.at(min_keys, ranks, position_keys)
    repeat_masks = np.split(min_keys.take(ranks) < position_keys, np.cumsum(sizes))
    repeats = [
        pack_ascending(starts.compress(is_repeat))
        for starts, is_repeat in zip(positions, repeat_masks)
    ]
    replies = parcels.select(["bucket", "block"]).append_column("positions", [repeats])
    return replies.append_column(
        "first", [[pack_ascending(starts[:1]) for starts in positions]]
    )


def _gather_global_ranks(
    replies: pa.Table, size: int, rank_offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the global rank of each position in a block, encoded as `width` big-endian bytes."""
    ranks = np.zeros(size, "<u4" if width <= 4 else "<u8")
    for bucket, positions, local_ranks in zip(
        *(replies[name].to_pylist() for name in ("bucket", "positions", "ranks"))
    ):
        ranks.put(
            unpack_ascending(positions),
            unpack(local_ranks) + ranks.dtype.type(rank_offsets[bucket]),
        )
    low_bytes = np.dtype(
        {
            "names": ["rank"],
            "formats": [f"V{width}"],
            "offsets": [ranks.itemsize - width],
        }
    )
    return np.ascontiguousarray(ranks.byteswap(inplace=True).view(low_bytes)["rank"])


def _with_rank_symbols(block: pa.Table, ranks: Callable[[int], np.ndarray]) -> pa.Table:
    return block.append_column("symbols", [[ranks(block["size"][0].as_py()).tobytes()]])


def _with_sample_ranks(block: pa.Table, ranks: Callable[[int], np.ndarray]) -> pa.Table:
    num_triples = -(-block["size"][0].as_py() // 3)
    interleaved_ranks = np.stack(np.split(ranks(2 * num_triples), 2), axis=1)
    return block.append_column("ranks", [[interleaved_ranks.tobytes()]])


def _merge_repeats(
    sorted_replies: ScratchTable, *known_repeats: DataFrame
) -> ScratchTable:
    """Union the per-bucket repeats, the cross-block repeats in equality buckets, and `known_repeats`."""
    with sorted_replies as replies_df:
        ties_df = replies_df.where(col("bucket") % 2 == 1)
        first_block_df = broadcast(
            ties_df.groupBy("bucket").agg(F.min("block").alias("earliest"))
        )
        cross_block_df = (
            ties_df.join(first_block_df, "bucket")
            .where(col("block") > col("earliest"))
            .select("block", "first")
        )
        return ScratchTable(
            reduce(
                DataFrame.union,
                [cross_block_df, *known_repeats],
                replies_df.select("block", "positions"),
            )
        )


class SuffixSorter:
    """Runs each level of a suffix sort, deleting intermediate tables as soon as they are consumed."""

    def __init__(self, text_bytes: int, settings: SortSettings):
        self._settings = settings
        self._pass_bytes = max(
            settings.shuffle_ratio * text_bytes, settings.min_pass_bytes
        )

    def ranks(self, text: BlockedText, depth: int) -> ScratchTable:
        """Return packed `positions` and bucket-local `ranks` per bucket and block. Bucket ids follow sort order."""
        return self._sort(text, depth, _rank_bucket, RANKS_SCHEMA)

    def repeats(self, text: BlockedText, depth: int) -> ScratchTable:
        """Return `block` and packed `positions` of selected suffixes whose prefix matches an earlier selected one."""
        depths = [depth]
        while not self._is_direct(depths[-1]):
            depths.append(SuffixOrder(text.width, depths[-1]).sample_depth)
        if text.width > 1 or len(depths) != 3:
            return _merge_repeats(
                self._sort(text, depth, _find_bucket_repeats, REPEATS_SCHEMA)
            )
        nine_gram_ranks = self._rank_nines(
            text, depths[2], math.ceil((depth + NINE_GRAM_SIZE - 1) / NINE_GRAM_SIZE)
        )
        cogrouped = (
            text.blocks()
            .groupBy("block")
            .cogroup(nine_gram_ranks.rows.select("block", "copies").groupBy("block"))
        )
        schema = f"{BLOCKS_SCHEMA}, discarded bigint, repeats binary"
        with ScratchTable(
            cogrouped.applyInArrow(_deselect_duplicates, schema)
        ) as blocks_df:
            num_pruned = blocks_df.agg(F.sum("discarded")).first()[0] or 0
            pruned_text = BlockedText(
                blocks_df.drop("discarded", "repeats"), 1, text.size - num_pruned
            )
            sample_ranks = self._merge(
                _build_triple_text(pruned_text),
                depths[1],
                nine_gram_ranks,
                _rank_bucket,
                RANKS_SCHEMA,
            )
            replies = self._merge(
                pruned_text, depth, sample_ranks, _find_bucket_repeats, REPEATS_SCHEMA
            )
            return _merge_repeats(replies, blocks_df.select("block", "repeats"))

    def _is_direct(self, depth: int) -> bool:
        return (
            depth <= self._settings.direct_depth
            or not SuffixOrder(1, depth).sample_depth
        )

    def _sort(
        self, text: BlockedText, depth: int, reducer: BucketReducer, result_schema: str
    ) -> ScratchTable:
        order = SuffixOrder(text.width, depth)
        if self._is_direct(depth):
            return self._sample_sort(text, order, reducer, result_schema)
        return self._merge(
            text,
            depth,
            self._rank_sample(text, order.sample_depth),
            reducer,
            result_schema,
        )

    def _merge(
        self,
        text: BlockedText,
        depth: int,
        sample_ranks: ScratchTable,
        reducer: BucketReducer,
        result_schema: str,
    ) -> ScratchTable:
        ranked_blocks, rank_width = self._deliver(
            sample_ranks, text, _with_sample_ranks, "ranks"
        )
        merge_order = SuffixOrder(text.width, depth, rank_width)
        with ranked_blocks as blocks_df:
            return self._sample_sort(
                BlockedText(blocks_df, text.width, text.size),
                merge_order,
                reducer,
                result_schema,
            )

    def _rank_sample(self, text: BlockedText, depth: int) -> ScratchTable:
        """Replace the sampled triples with their ranks, then rank the suffixes of the reduced text."""
        sample = _build_triple_text(text)
        if text.width == 1:
            # Use 3-byte triples directly: they already sort correctly and are no wider than a rank would be.
            return self.ranks(sample, depth)
        reduced_blocks, width = self._name(
            _build_triple_text(text, depth), sample.blocks().drop("symbols")
        )
        with reduced_blocks as blocks_df:
            return self.ranks(BlockedText(blocks_df, width, sample.size), depth)

    def _rank_nines(self, text: BlockedText, depth: int, reach: int) -> ScratchTable:
        """Return level-2 `ranks` of a byte text, plus `copies`: suffixes matching an earlier one on `reach` symbols."""
        sample = _build_triple_text(_build_triple_text(text))
        inner_mask_df = map_batches(
            text.blocks().drop("symbols"),
            _mark_inner_nine_grams,
            "block bigint, text_size bigint, inner binary",
        )
        reduced_blocks, width = self._name(
            _build_triple_text(_build_triple_text(text), reach),
            sample.blocks().drop("symbols").join(inner_mask_df, "block"),
        )
        order = SuffixOrder(width, depth, beyond=reach - depth)
        with reduced_blocks as blocks_df:
            return self._sample_sort(
                BlockedText(blocks_df, width, sample.size),
                order,
                _rank_bucket,
                f"{RANKS_SCHEMA}, copies binary",
            )

    def _name(
        self, triples: BlockedText, blocks_df: DataFrame
    ) -> tuple[ScratchTable, int]:
        return self._deliver(
            self.ranks(triples, 1),
            BlockedText(blocks_df, 0, triples.size),
            _with_rank_symbols,
            "symbols",
        )

    def _splitters(self, text: BlockedText, order: SuffixOrder) -> np.ndarray:
        parallelism = min(
            text.stored.sparkSession.sparkContext.defaultParallelism,
            text.size // MIN_RANGE_SUFFIXES,
        )
        num_ranges = max(
            math.ceil(text.size / self._settings.range_suffixes), parallelism, 1
        )
        rate = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES, text.size) / max(
            text.size, 1
        )
        unranked_text = replace(text, stored=text.stored.drop("ranks"))
        sample_df = unranked_text.map(
            partial(_sample_prefixes, order, rate), "prefix binary"
        )
        prefixes = sample_df.toArrow()["prefix"].sort()
        step = max(len(prefixes) // num_ranges, 1)
        splitters = prefixes[step - 1 :: step].unique().to_pylist()
        return np.frombuffer(b"".join(splitters), np.uint8).reshape(
            -1, order.prefix_bytes
        )

    def _sample_sort(
        self,
        text: BlockedText,
        order: SuffixOrder,
        reducer: BucketReducer,
        result_schema: str,
    ) -> ScratchTable:
        sc = text.stored.sparkSession.sparkContext
        splitters = self._splitters(text, order)
        splitters_bc = sc.broadcast(splitters)
        ranges = range(len(splitters) + 1)
        num_cores = sc.defaultParallelism
        ranges_per_pass = math.ceil(
            len(ranges) / self._passes(text.size * sum(order.fields.values()))
        )
        schema = ", ".join(
            [MESSAGES_SCHEMA, *(f"{name} binary" for name in order.fields)]
        )

        def sort_ranges(pass_ranges: range) -> DataFrame:
            messages_df = text.map(
                partial(_build_messages, order, splitters_bc, pass_ranges), schema
            )
            num_partitions = min(
                len(pass_ranges),
                num_cores * math.ceil(len(pass_ranges) / num_cores / RANGES_PER_TASK),
            )
            buckets = messages_df.repartitionById(num_partitions, "task").groupBy(
                "task", "bucket", "salt"
            )
            return buckets.applyInArrow(
                lambda bucket: reducer(bucket, order),
                f"bucket int, block bigint, {result_schema}",
            )

        return ScratchTable(
            *(
                sort_ranges(ranges[start : start + ranges_per_pass])
                for start in ranges[::ranges_per_pass]
            )
        )

    def _deliver(
        self,
        replies: ScratchTable,
        text: BlockedText,
        attach_ranks: Callable[..., pa.Table],
        column: str,
    ) -> tuple[ScratchTable, int]:
        """Join the ranks back to their blocks as a new column. Return the blocks and the rank width in bytes."""
        with replies as replies_df:
            buckets, distinct_counts = (
                values.to_numpy()
                for values in replies_df.groupBy("bucket")
                .max("names")
                .toArrow()
                .columns
            )
            rank_offsets = sizes_to_offsets(
                np.bincount(buckets, distinct_counts).astype(np.int64)
            )
            width = max(-(-int(rank_offsets[-1]).bit_length() // 8), 1)
            offsets_bc = replies_df.sparkSession.sparkContext.broadcast(rank_offsets)
            num_passes = self._passes(2 * width * text.size)

            def add_global_ranks(block: pa.Table, block_replies: pa.Table) -> pa.Table:
                return attach_ranks(
                    block,
                    lambda size: _gather_global_ranks(
                        block_replies, size, offsets_bc.value, width
                    ),
                )

            schema = text.blocks().withColumn(column, lit(None).cast("binary")).schema
            pass_col = pmod(xxhash64("block"), lit(num_passes))
            pass_dfs = []
            for pass_id in range(num_passes):
                stored_df, pass_replies_df = text.stored.where(
                    pass_col == pass_id
                ), replies_df.where(pass_col == pass_id)
                blocks_df = replace(text, stored=stored_df).blocks()
                pass_dfs.append(
                    blocks_df.groupBy("block")
                    .cogroup(pass_replies_df.groupBy("block"))
                    .applyInArrow(add_global_ranks, schema)
                )
            return ScratchTable(*pass_dfs), width

    def _passes(self, shuffled_bytes: int) -> int:
        return max(math.ceil(shuffled_bytes / self._pass_bytes), 1)
