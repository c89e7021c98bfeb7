"""Read and write binary token id files, compressed with a single Huffman code built from corpus-wide frequencies.

All integers are little-endian. The file header is:

    "TOKHUF01", uint32 ids per block, uint32 number of code lengths, and a one-byte code length per id.

The header is followed by frames, each containing complete documents:

    uint64 counts of documents, blocks and payload bytes, uint32 CRC-32 of the rest of the frame;
    int64 id per document; int64 token count per document; int64 payload bit offset per block; one flag byte per
    document (1 if its id is null); the payload.

Each document starts a new block, and each block can be decoded independently from its bit offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from opinionflow.llm.arrays import (
    Batches,
    sizes_to_offsets,
    array_from_bytes,
    flatten_bytes,
    map_batches,
    ragged_range,
    split_batches,
)
from opinionflow.llm.huffman import MAX_CODE_BITS, HuffmanCode, compute_code_lengths
from opinionflow.llm.scratch import ScratchTable
from opinionflow.llm.shards import (
    PendingFile,
    read_manifest_files,
    create_output_folder,
    open_file,
    compute_range_bounds,
    range_partition_and_sort,
    write_manifest,
)
from opinionflow.llm.tokenizing import ID_TYPE

MAGIC = b"TOKHUF01"
FILE_HEADER = struct.Struct("<8sII")
FRAME_HEADER = struct.Struct("<QQQI")
FRAME_BYTES = 2 << 20
ID_BYTES_PER_BATCH = 1 << 20


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "ids", ID_BYTES_PER_BATCH):
        ids = flatten_bytes(batch["ids"])[0].view(ID_TYPE)
        if ids.max(initial=0) >> MAX_CODE_BITS:
            raise ValueError(f"token ids must be below 2 ** {MAX_CODE_BITS}")
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    yield pa.record_batch([np.flatnonzero(counts), counts[counts > 0]], ["id", "count"])


def count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id in the `ids` column. Return a vocabulary-sized array indexed by id."""
    partial_counts_df = map_batches(
        tokens_df.select("ids"), _count_ids, "id bigint, count bigint"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("id").sum("count").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _blocks(doc_sizes: np.ndarray, block_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block count of each document and the token offset of each block within its document."""
    block_counts = -(-doc_sizes // block_ids)
    return block_counts, ragged_range(0, block_counts) * block_ids


def _encode(code: HuffmanCode, block_ids: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids", ID_BYTES_PER_BATCH):
        data, bounds = flatten_bytes(batch["ids"])
        bounds //= ID_TYPE.itemsize
        payload, byte_bounds, bit_offsets = code.encode(data.view(ID_TYPE), bounds)
        block_counts, block_starts = _blocks(np.diff(bounds), block_ids)
        checkpoints = bit_offsets[
            np.repeat(bounds[:-1], block_counts) + block_starts
        ] - np.repeat(8 * byte_bounds[:-1], block_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "checkpoints": pa.ListArray.from_arrays(
                    sizes_to_offsets(block_counts), checkpoints
                ),
                "payload": array_from_bytes(payload, byte_bounds),
            }
        )


def _build_frame(documents: pa.RecordBatch) -> bytes:
    payload, bounds = flatten_bytes(documents["payload"])
    doc_ids = documents["doc_id"]
    checkpoints = documents["checkpoints"]
    bit_offsets = checkpoints.flatten().to_numpy() + np.repeat(
        8 * bounds[:-1], checkpoints.value_lengths().to_numpy()
    )
    metadata = np.concatenate(
        [doc_ids.fill_null(0), documents["size"], bit_offsets]
    ).astype("<i8")
    body = b"".join(
        [metadata, doc_ids.is_null().to_numpy(zero_copy_only=False), payload]
    )
    return (
        FRAME_HEADER.pack(
            len(documents), len(bit_offsets), len(payload), zlib.crc32(body)
        )
        + body
    )


def _write_range(folder: str, header: bytes, batches: Batches) -> Batches:
    file, num_docs, num_tokens = None, 0, 0
    for batch in split_batches(batches, "payload", FRAME_BYTES):
        if file is None:
            file = PendingFile(
                folder, f"tokens-{batch['key_range'][0].as_py():06d}.huf"
            )
            file.write(header)
        file.write(_build_frame(batch))
        num_docs = num_docs + len(batch)
        num_tokens = num_tokens + batch["size"].sum().as_py()
    if file is not None:
        yield pa.RecordBatch.from_pylist(
            [{**file.commit(), "documents": num_docs, "tokens": num_tokens}]
        )


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    *,
    max_bits: int = 18,
    block_ids: int = 256,
    file_ids: int = 1 << 28,
) -> dict[str, Any]:
    """Write the `doc_id` and `ids` columns produced by `tokenize` in ascending `doc_id` order and return the manifest.

    Documents are encoded before sorting, so only compressed ids are shuffled. Each file holds complete documents, up
    to about `file_ids` tokens. Every row is written: null `ids` become empty documents, duplicates are kept, ties on
    `doc_id` are ordered by encoded bytes, and a null `doc_id` sorts last. Empty input produces no token files. Other
    columns are ignored.
    """
    folder = create_output_folder(folder)
    size_col = coalesce(length("ids"), lit(0)).alias("bytes")
    with ScratchTable(
        tokens_df.select(col("doc_id").cast("bigint").alias("doc_id"), "ids", size_col)
    ) as staged_df:
        code = HuffmanCode(compute_code_lengths(count_token_ids(staged_df), max_bits))
        bounds = compute_range_bounds(
            staged_df.select("doc_id", "bytes"), file_ids * ID_TYPE.itemsize
        )
        encoded_df = map_batches(
            staged_df,
            partial(_encode, code, block_ids),
            "doc_id bigint, size bigint, checkpoints array<bigint>, payload binary",
        )
        header = (
            FILE_HEADER.pack(MAGIC, block_ids, len(code.lengths))
            + code.lengths.tobytes()
        )
        entries = map_batches(
            range_partition_and_sort(encoded_df, "doc_id", bounds, "payload", "size"),
            partial(_write_range, folder, header),
            "name string, bytes bigint, sha256 string, documents bigint, tokens bigint",
        ).toArrow()
    entries = entries.sort_by("name")
    entries = entries.append_column(
        "start", [sizes_to_offsets(entries["tokens"].to_numpy())[:-1]]
    )
    manifest = {"format": MAGIC.decode(), "files": entries.to_pylist()}
    write_manifest(folder, manifest)
    return manifest


def _read_file(
    path: str, expected_size: int, token_offset: int
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        if file.size() != expected_size:
            raise ValueError(f"{path} does not have the size that the manifest states")
        magic, block_ids, vocab_size = FILE_HEADER.unpack(file.read(FILE_HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8))
        while frame_header := file.read(FRAME_HEADER.size):
            num_docs, num_blocks, payload_bytes, checksum = FRAME_HEADER.unpack(
                frame_header
            )
            metadata_bytes = 8 * (2 * num_docs + num_blocks)
            body = np.frombuffer(
                file.read(
                    min(metadata_bytes + num_docs + payload_bytes, expected_size)
                ),
                np.uint8,
            )
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{path} has a damaged frame")
            metadata, null_mask, payload = np.split(
                body, [metadata_bytes, metadata_bytes + num_docs]
            )
            doc_ids, doc_sizes, checkpoints = np.split(
                metadata.view("<i8"), [num_docs, 2 * num_docs]
            )
            block_counts, block_starts = _blocks(doc_sizes, block_ids)
            ids = code.decode(
                payload,
                checkpoints,
                np.minimum(
                    np.repeat(doc_sizes, block_counts) - block_starts, block_ids
                ),
            )
            bounds = sizes_to_offsets(doc_sizes)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=null_mask.view(bool)),
                    "start": token_offset + bounds[:-1],
                    "n_tokens": doc_sizes,
                    "ids": array_from_bytes(
                        ids.astype(ID_TYPE, copy=False), bounds * ID_TYPE.itemsize
                    ),
                }
            )
            token_offset += len(ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (token offset across all files), `n_tokens` and `ids`.

    The read fails if a file is missing, truncated or corrupt.
    """

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(entry["path"], entry["bytes"], entry["start"])

    files_df = read_manifest_files(spark, folder, "bytes bigint, start bigint")
    return map_batches(
        files_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
