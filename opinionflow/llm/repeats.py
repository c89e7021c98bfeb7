"""Exact substring deduplication using a suffix array over the corpus (Lee et al., 2022).

A window is a substring of `min_bytes` bytes within one document. A byte is removed if it is covered by a window that
also occurs earlier. Sorting a suffix costs far more than scanning a byte, so two lossless steps reduce the input first:

- Identical windows have the same minimizer, so only passages of windows with a repeated minimizer are sorted.
- Only the first occurrence of identical passages is sorted; later occurrences are duplicates in their entirety.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from opinionflow.llm.arrays import (
    Batches,
    sizes_to_offsets,
    chunk_slices_by_bytes,
    array_from_bytes,
    flatten_bytes,
    map_batches,
    merge_spans,
    ragged_range,
    sliding_reduce,
    split_batches,
)
from opinionflow.llm.rows import nest_row, document_key, unnest_row
from opinionflow.llm.scratch import ScratchTable, materialize
from opinionflow.llm.suffix_array import (
    BLOCKS_SCHEMA,
    SortSettings,
    SuffixSorter,
    BlockedText,
)
from opinionflow.llm.suffix_order import sort_keys, unpack_ascending
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import spread
from opinionflow.shipping import make_arrow_udf

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
RUN_DTYPE = np.dtype(
    [
        ("minimizer", "<u8"),
        ("document", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("is_repeated", "?"),
    ]
)
TEXT_BYTES_PER_BATCH = 1 << 20
TEXT_BYTES_PER_BUCKET = 1 << 23
BUCKETS_PER_TASK = 4
WINDOWS_PER_BATCH = 1 << 16
PASSAGE_WINDOWS = 1 << 16
BLOCK_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * HASH_MULTIPLIER + right


def _find_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the windows where the minimizer position changes, and those minimizers' hashes.

    A window's minimizer is its leftmost k-gram with the smallest hash, where k is half the window length.
    """
    k = (window + 1) // 2
    starts = []
    hashes = []
    last_position = -1
    word_bytes = min(k, 8)
    positions = np.arange(WINDOWS_PER_BATCH + window, dtype=np.uint64)
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        chunk = data[offset : offset + WINDOWS_PER_BATCH + window - 1]
        words = np.ndarray(
            len(chunk) - word_bytes + 1, "<u8", np.pad(chunk, (0, 8)), strides=(1,)
        ) << (64 - 8 * word_bytes)
        kgram_hashes = sliding_reduce(words, word_bytes, k, _combine_hashes)
        kgram_hashes ^= kgram_hashes >> 32
        kgram_hashes *= HASH_MULTIPLIER
        tagged_hashes = (
            kgram_hashes & ~np.uint64(0xFFFFFFFF) | positions[: len(kgram_hashes)]
        )
        argmins = sliding_reduce(tagged_hashes, 1, window - k + 1, np.minimum).astype(
            np.uint32
        )
        changes = np.flatnonzero(
            np.append(
                offset + int(argmins[0]) != last_position, argmins[1:] != argmins[:-1]
            )
        )
        starts.append(offset + changes)
        hashes.append(kgram_hashes[argmins[changes]])
        last_position = offset + int(argmins[-1])
    return np.concatenate(starts), np.concatenate(hashes)


def _minimizer_runs(window: int, batches: Batches) -> Batches:
    """Yield runs of windows that share a minimizer, with their byte span and its occurrence count there (`places`)."""
    for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        data, bounds = flatten_bytes(batch["text"])
        if np.diff(bounds).max() < window:
            continue
        (starts, hashes), num_windows = (
            _find_minimizers(data, window),
            len(data) - window + 1,
        )
        doc_starts = bounds[bounds < num_windows]
        insert_idx = starts.searchsorted(doc_starts, "right")
        starts = np.insert(starts, insert_idx, doc_starts)
        hashes = np.insert(hashes, insert_idx, hashes[insert_idx - 1])
        row_idx = np.repeat(np.arange(len(batch)), np.diff(starts.searchsorted(bounds)))
        ends = np.minimum(
            np.append(starts[1:], num_windows) + window - 1, bounds[row_idx + 1]
        )
        valid_idx = np.flatnonzero(ends - starts >= window)
        row_idx = row_idx[valid_idx]
        starts = starts[valid_idx]
        ends = ends[valid_idx]
        hashes = hashes[valid_idx].view(np.int64)
        run_bounds = np.flatnonzero(
            np.r_[
                True, (hashes[1:] != hashes[:-1]) | (row_idx[1:] != row_idx[:-1]), True
            ]
        )
        first_idx = run_bounds[:-1]
        last_idx = run_bounds[1:] - 1
        yield pa.record_batch(
            {
                "minimizer": hashes[first_idx],
                "places": np.diff(run_bounds).astype(np.int32),
                "document": batch["document"].take(row_idx[first_idx]),
                "start": (starts - bounds[row_idx])[first_idx].astype(np.int32),
                "end": (ends - bounds[row_idx])[last_idx].astype(np.int32),
            }
        )


def _is_repeated(is_new: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted keys that occur more than once, given whether each differs from its predecessor."""
    return ~(is_new & np.append(is_new[1:], True))


def _partition_runs(window: int, shares: int, batches: Batches) -> Batches:
    """Hash-partition runs by minimizer into one binary payload per bucket (`share`), which shuffles far faster than rows.

    When a minimizer already repeats locally, its bucket needs only one of its runs. The rest are partitioned by
    document so that a frequent minimizer does not cause skew.
    """
    run_batches = _minimizer_runs(window, batches)
    while chunk := list(
        islice(run_batches, TEXT_BYTES_PER_BUCKET // TEXT_BYTES_PER_BATCH)
    ):
        minimizers, occurrences, *spans = (
            column.to_numpy() for column in pa.concat_batches(chunk).columns
        )
        runs = np.empty(len(occurrences), RUN_DTYPE)
        for name, values in zip(RUN_DTYPE.names, [minimizers, *spans, occurrences > 1]):
            runs[name] = values
        order, is_new = sort_keys([minimizers.view(np.uint64)])
        runs["is_repeated"][order[_is_repeated(is_new)]] = True
        partition_keys = minimizers.copy()
        duplicate_idx = order[~is_new]
        partition_keys[duplicate_idx] = runs["document"][duplicate_idx]
        buckets = ((partition_keys >> 32) % shares).astype(np.min_scalar_type(shares))
        sizes = np.bincount(buckets)
        packed = runs.view(f"V{RUN_DTYPE.itemsize}").take(
            np.argsort(buckets, kind="stable")
        )
        payloads = array_from_bytes(
            packed.view(np.uint8),
            sizes_to_offsets(sizes[sizes > 0]) * RUN_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {"share": np.flatnonzero(sizes).astype(np.int32), "runs": payloads}
        )


def _find_candidate_runs(parcels: pa.Table) -> pa.Table:
    """Return the runs in one bucket whose minimizer occurs more than once."""
    runs = flatten_bytes(parcels["runs"].combine_chunks())[0].view(RUN_DTYPE)
    order, is_new = sort_keys([runs["minimizer"].copy()])
    is_candidate = runs["is_repeated"].copy()
    is_candidate[order[_is_repeated(is_new)]] = True
    candidate_idx = np.flatnonzero(is_candidate)
    return pa.table(
        {name: runs[name][candidate_idx] for name in ("document", "start", "end")}
    )


def _merge_batch_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans into maximal spans and return their row indices and text-relative starts and ends."""
    row_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Leave a gap after each text so that spans from adjacent texts are not merged.
    text_offsets = bounds + np.arange(len(bounds))
    sizes = np.diff(bounds)
    endpoints = (
        np.minimum(endpoint.to_numpy(), sizes[row_idx])
        for endpoint in spans.flatten().flatten()
    )
    starts, ends = merge_spans(
        *(text_offsets[row_idx] + endpoint for endpoint in endpoints)
    )
    row_idx = np.searchsorted(text_offsets, starts, "right") - 1
    return row_idx, starts - text_offsets[row_idx], ends - text_offsets[row_idx]


def _extract_passages(window: int, batches: Batches) -> Batches:
    """Yield the text of the spans as overlapping passages of bounded length. Each window is in exactly one passage."""
    for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        data, bounds = flatten_bytes(batch["text"])
        row_idx, starts, ends = _merge_batch_spans(batch["spans"], bounds)
        passage_counts = np.maximum((ends - starts - window) // PASSAGE_WINDOWS + 1, 0)
        row_idx, starts, ends = np.repeat(
            [row_idx, starts, ends], passage_counts, axis=1
        )
        starts += ragged_range(0, passage_counts) * PASSAGE_WINDOWS
        sizes = np.minimum(ends - starts, PASSAGE_WINDOWS + window - 1)
        passages = array_from_bytes(
            data[ragged_range(bounds[row_idx] + starts, sizes)], sizes_to_offsets(sizes)
        )
        yield pa.record_batch(
            [batch["key"].take(row_idx), starts, passages], ["key", "start", "passage"]
        )


def _collect_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Collect the distinct spans per document. Their count is bounded by its length, even with duplicate rows."""
    return spans.groupBy(key_col).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> ScratchTable:
    """Return each `passage` that may contain a repeated window, with its document `key` and `start` offset."""
    texts = docs.select(document_key().alias("key"), "text").withColumn(
        "document", xxhash64("key")
    )
    num_buckets = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1
    num_tasks = max(
        num_buckets // BUCKETS_PER_TASK,
        min(num_buckets, docs.sparkSession.sparkContext.defaultParallelism),
    )
    payloads = map_batches(
        spread(texts.drop("key")),
        partial(_partition_runs, window, num_buckets),
        "share int, runs binary",
    )
    by_bucket = payloads.repartitionById(num_tasks, "share").groupBy("share")
    candidate_runs = by_bucket.applyInArrow(
        _find_candidate_runs, "document bigint, start int, end int"
    )
    with ScratchTable(_collect_spans(candidate_runs, "document")) as spans:
        schema = f"key {KEY_TYPE}, start bigint, passage binary"
        return ScratchTable(
            map_batches(
                texts.join(spans, "document"),
                partial(_extract_passages, window),
                schema,
            )
        )


def _pack_blocks(window: int, batches: Batches) -> Batches:
    """Concatenate sorted passages into blocks. The `wanted` bitmap marks suffixes whose window fits in their passage."""
    for batch_idx, batch in enumerate(split_batches(batches, "passage", BLOCK_BYTES)):
        data, bounds = flatten_bytes(batch["passage"])
        is_window_start = np.ones(len(data), bool)
        is_window_start[bounds[1:, None] - np.arange(1, window)] = False
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | batch_idx],
                "size": [len(data)],
                "symbols": [data.tobytes()],
                "wanted": [np.packbits(is_window_start).tobytes()],
                "origins": pa.ListArray.from_arrays([0, len(batch)], batch["origin"]),
                "offsets": [bounds[:-1]],
            }
        )


def _locate_repeats(block: pa.Table, repeats: pa.Table, window: int) -> pa.Table:
    """Map the positions of a block's repeated windows back to document spans."""
    positions = np.concatenate(
        [
            np.empty(0, np.int64),
            *map(unpack_ascending, repeats["positions"].to_pylist()),
        ]
    )
    is_repeat = np.zeros(positions.max(initial=0) + 2, bool)
    is_repeat[positions] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    offsets = block["offsets"][0].values.to_numpy()
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    key, passage_start = block["origins"][0].values.take(passage_idx).flatten()
    shift = passage_start.to_numpy() - offsets[passage_idx]
    return pa.table(
        [key, starts + shift, ends + shift + window - 1], ["key", "start", "end"]
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, settings: SortSettings
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) that cover exactly the repeated windows."""
    with _find_candidate_passages(docs, window) as candidates:
        passages = candidates.withColumns(
            {"origin": struct("key", "start"), "digest": sha2("passage", 256)}
        )
        first_occurrences = passages.groupBy("digest").agg(
            F.min("origin").alias("earliest")
        )
        passages = lookup_join(
            passages, first_occurrences, ["digest"], row_id=["origin"]
        )
        end = (col("start") + length("passage")).alias("end")
        duplicate_spans = materialize(
            passages.where(col("origin") > col("earliest")).select("key", "start", end)
        )
        originals = passages.where(col("origin") == col("earliest")).select(
            "origin", "passage"
        )
        # Number the blocks in corpus order so that a lower position always means an earlier window.
        sorted_passages = (
            originals.repartitionByRange("origin")
            .dropDuplicates(["origin"])
            .sortWithinPartitions("origin")
        )
        schema = f"{BLOCKS_SCHEMA}, origins array<struct<key: {KEY_TYPE}, start: bigint>>, offsets array<bigint>"
        blocks_table = ScratchTable(
            map_batches(sorted_passages, partial(_pack_blocks, window), schema)
        )
    with blocks_table as blocks:
        size = blocks.agg(F.sum("size")).first()[0]
        if size is None:
            return duplicate_spans
        with SuffixSorter(size, settings).repeats(
            BlockedText(blocks.drop("origins", "offsets"), 1, size), window
        ) as repeats:
            by_block = (
                blocks.select("block", "origins", "offsets")
                .groupBy("block")
                .cogroup(repeats.groupBy("block"))
            )
            window_spans = by_block.applyInArrow(
                lambda block, block_repeats: _locate_repeats(
                    block, block_repeats, window
                ),
                f"key {KEY_TYPE}, start bigint, end bigint",
            )
            return duplicate_spans.union(materialize(window_spans))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk_slice in chunk_slices_by_bytes(texts, TEXT_BYTES_PER_BATCH):
        data, bounds = flatten_bytes(texts[chunk_slice])
        row_idx, starts, ends = _merge_batch_spans(spans[chunk_slice], bounds)
        span_bounds = np.searchsorted(row_idx, np.arange(len(bounds)))
        removed_spans = pa.ListArray.from_arrays(
            span_bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        remaining_data = np.delete(
            data, ragged_range(bounds[row_idx] + starts, ends - starts)
        )
        kept_bytes = array_from_bytes(
            remaining_data, bounds - sizes_to_offsets(ends - starts)[span_bounds]
        )
        results.append(
            pa.StructArray.from_arrays(
                [removed_spans, kept_bytes], ["removed_spans", "kept_bytes"]
            )
        )
    return pa.concat_arrays(results)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, settings: SortSettings = SortSettings()
) -> DataFrame:
    """Deduplicate substrings of `text`, adding `removed_spans` (maximal half-open UTF-8 byte ranges) and `kept_bytes`.

    Occurrences are ordered by `doc_id`, nulls last, then by start offset, and may overlap. Windows are matched against
    the input, not the text left after removal. A span boundary may split a character, so `kept_bytes` is binary.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as one document and get the
    same result; different texts with the same ID are ordered by hash. Other columns are preserved unless an output
    column has the same name. Empty input produces an empty result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    spans = _collect_spans(_find_repeated_spans(docs, min_bytes, settings), "key")
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_spans,
        f"removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    docs_with_spans = nest_row(docs, key=document_key()).join(spans, "key", "left")
    deduplicated = docs_with_spans.select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    ).select("row", "cut.*")
    return unnest_row(deduplicated, "removed_spans", "kept_bytes")
