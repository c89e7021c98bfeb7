"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., 2012).

The anchors are the codewords of a radius-1 covering code: the Hamming code on bits 1 to 63, with bit 0 unconstrained.
Each fingerprint is assigned to an anchor within one bit of it (build side) and probes every anchor within
1 + distance bits (probe side). A close pair can therefore be found at either fingerprint's assigned anchor. At most
64 distinct fingerprints are assigned to an anchor, so comparisons per fingerprint are bounded regardless of skew.

At distance 2, a fingerprint probes about 680 anchors. To reduce shuffle volume, anchors with the same leading bits
share a bucket (the `district` column). A fingerprint is sent once to each bucket it probes and expanded locally to
that bucket's anchors.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from opinionflow.functions.binding import large_literal
from opinionflow.llm.arrays import chunk_slices, ragged_range
from opinionflow.shipping import ship_package

COVERING_RADIUS = 1
MAX_DISTANCE = 3
# Parity check j covers the bits whose index has bit j set, so the syndrome is the index of the bit to flip.
PARITY_CHECKS = np.array(
    [sum(1 << bit for bit in range(64) if bit >> check & 1) for check in range(6)],
    np.uint64,
)

MIN_DISTRICT_BITS, MAX_DISTRICT_BITS = 8, 20
ANCHORS_PER_BUCKET = 8192
ROWS_PER_CELL = 2_000_000
PROBES_PER_BATCH = 1 << 18


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    parities = [
        np.bitwise_count(words & mask).astype(np.uint64) & 1 for mask in PARITY_CHECKS
    ]
    return reduce(add, (parity << bit for bit, parity in enumerate(parities)))


def nearest_anchors(words: np.ndarray) -> np.ndarray:
    syndromes = compute_syndromes(words)
    return words ^ ((syndromes > 0).astype(np.uint64) << syndromes)


def _routing_key(words: np.ndarray, bucket: int, district_bits: int) -> np.ndarray:
    """Encode the leading bits and syndrome that an XOR offset needs to map each word to an anchor in `bucket`."""
    return ((words >> (64 - district_bits)) ^ bucket) << 6 | compute_syndromes(words)


@cache
def _probe_offsets(distance: int, district_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all XOR offsets with at most COVERING_RADIUS + distance set bits and their routing keys, sorted by key."""
    flips = (
        bits
        for count in range(COVERING_RADIUS + distance + 1)
        for bits in combinations(range(64), count)
    )
    offsets = np.fromiter((sum(1 << bit for bit in bits) for bits in flips), np.uint64)
    routing_keys = _routing_key(offsets, 0, district_bits)
    order = np.argsort(routing_keys)
    return offsets[order], routing_keys[order]


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and match count of each target in a sorted array."""
    starts = np.searchsorted(sorted_values, targets)
    return starts, np.searchsorted(sorted_values, targets, "right") - starts


def _compare_per_anchor(cell: pa.Table, distance: int, district_bits: int) -> pa.Table:
    words = cell["fingerprint"].to_numpy().view(np.uint64)
    is_build_side = cell["at_home"].to_numpy()
    build_anchors = nearest_anchors(words[is_build_side])
    probe_words = words[~is_build_side]
    build_words = words[is_build_side][np.argsort(build_anchors)]
    build_anchors = np.sort(build_anchors)
    offsets, keys = _probe_offsets(distance, district_bits)
    starts, probe_counts = _find_equal_ranges(
        keys, _routing_key(probe_words, cell["district"][0].as_py(), district_bits)
    )
    pairs = [np.empty((2, 0), np.uint64)]
    for chunk in (
        chunk_slices(probe_counts, PROBES_PER_BATCH) if len(build_anchors) else []
    ):
        probes = np.repeat(probe_words[chunk], probe_counts[chunk])
        probe_anchors = (
            probes ^ offsets[ragged_range(starts[chunk], probe_counts[chunk])]
        )
        is_hit = (
            build_anchors.take(
                np.searchsorted(build_anchors, probe_anchors), mode="clip"
            )
            == probe_anchors
        )
        hit_starts, hit_counts = _find_equal_ranges(
            build_anchors, probe_anchors[is_hit]
        )
        probes = np.repeat(probes[is_hit], hit_counts)
        candidates = build_words[ragged_range(hit_starts, hit_counts)]
        is_close_pair = (candidates < probes) & (
            np.bitwise_count(candidates ^ probes) <= distance
        )
        pairs.append(np.stack([candidates[is_close_pair], probes[is_close_pair]]))
    return pa.table(list(np.hstack(pairs).view(np.int64)), ["a", "b"])


def _replicate_to_buckets(
    fingerprints: DataFrame, distance: int, district_bits: int
) -> DataFrame:
    """Emit each fingerprint once for its assigned bucket (`at_home` is true) and once for each bucket it probes."""
    fingerprint = col("fingerprint")
    masks = enumerate(PARITY_CHECKS.view(np.int64).tolist())
    syndrome = reduce(
        add,
        (
            shiftleft(bit_count(fingerprint.bitwiseAND(mask)) % 2, bit)
            for bit, mask in masks
        ),
    )
    flip_mask = get(
        large_literal(
            [0, *(1 << bit for bit in range(1, 63)), -(1 << 63)], "array<bigint>"
        ),
        syndrome,
    )
    keys = np.unique(_probe_offsets(distance, district_bits)[1])
    bucket_offsets = large_literal(
        [(keys[keys % 64 == s] >> 6).tolist() for s in range(64)], "array<array<int>>"
    )

    def get_bucket(anchor: Column) -> Column:
        return shiftrightunsigned(anchor, 64 - district_bits).cast("int")

    build_df = fingerprints.select(
        fingerprint, get_bucket(fingerprint.bitwiseXOR(flip_mask)), lit(True)
    )
    probe_df = fingerprints.select(
        fingerprint, explode(get(bucket_offsets, syndrome)).alias("move")
    )
    probe_df = probe_df.select(
        fingerprint, get_bucket(fingerprint).bitwiseXOR(col("move")), lit(False)
    )
    return build_df.union(probe_df).toDF("fingerprint", "district", "at_home")


def _split_skewed_buckets(df: DataFrame, rows_per_cell: int) -> DataFrame:
    """Split each skewed bucket into a grid in which every pair of build and probe rows shares exactly one `cell`."""
    is_build_side = col("at_home")
    sides = {"height": is_build_side, "width": ~is_build_side}
    dimensions = [
        greatest(ceil(count_if(side) / rows_per_cell), lit(1))
        for side in sides.values()
    ]
    grids_df = (
        df.groupBy("district")
        .agg(*dimensions)
        .toDF("district", *sides)
        .where("height * width > 1")
    )
    height, width = (coalesce(name, lit(1)) for name in sides)
    row, column = (pmod(xxhash64("fingerprint"), size) for size in (height, width))
    cells = when(is_build_side, sequence(row * width, row * width + width - 1))
    cells = cells.otherwise(sequence(column, height * width - 1, width))
    return df.join(broadcast(grids_df), "district", "left").select(
        *df.columns, explode(cells).alias("cell")
    )


def find_close_pairs(
    fingerprints: DataFrame, distance: int, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return the unique pairs (`a`, `b`) of `fingerprint` values that differ in at most `distance` bits.

    The input must be a materialized table of distinct, non-null values. The only broadcast table has one row per
    skewed bucket, and there are at most 2 ** MAX_DISTRICT_BITS buckets.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(
            f"distance must be from 0 to {MAX_DISTANCE}; beyond that there are too many anchors to visit"
        )
    ship_package(fingerprints.sparkSession)
    required_bits = (fingerprints.count() // ANCHORS_PER_BUCKET).bit_length()
    district_bits = min(max(required_bits, MIN_DISTRICT_BITS), MAX_DISTRICT_BITS)
    cells = _split_skewed_buckets(
        _replicate_to_buckets(fingerprints, distance, district_bits), rows_per_cell
    ).groupBy("district", "cell")
    return cells.applyInArrow(
        lambda cell: _compare_per_anchor(cell, distance, district_bits),
        "a bigint, b bigint",
    )
