"""Read and write byte-for-byte reproducible WARC 1.1 archives of web pages.

Records are range-partitioned and sorted by `page_id`. Each is a separate gzip member, and a range rolls over to a new
file when the next member would exceed the size limit. All headers, record ids and digests are generated from the rows.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from opinionflow.llm.arrays import Batches, map_batches, split_batches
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
from opinionflow.operators.joins import lookup_join

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 31
HEADER_BYTES = 500
READ_BYTES = 16 << 10
PAYLOAD_BYTES_PER_BATCH = 4 << 20
IDENTITY_COLUMNS = ("page_id", "url", "digest")
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class WarcSettings:
    """WARC writer settings. `file_bytes` is the compressed size per file, `range_bytes` the uncompressed size per task.

    Pages have no timestamp, so every record uses `date`.
    """

    file_bytes: int = 1_000_000_000
    range_bytes: int = 4_000_000_000
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def _sha256(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or DEFAULT_TARGET_URI, safe=string.punctuation)


def _encode_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + HEADER_TERMINATOR


def _build_gzip_member(
    fields: Mapping[str, Any], block: bytes, settings: WarcSettings
) -> bytes:
    fields = {
        **fields,
        "WARC-Date": settings.date,
        "WARC-Block-Digest": _sha256(block),
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(settings.compression_level, wbits=GZIP_WBITS)
    return (
        compressor.compress(_encode_header(VERSION, fields) + block + HEADER_TERMINATOR)
        + compressor.flush()
    )


def _build_warcinfo_member(filename: str, settings: WarcSettings) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(settings.date, filename),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: opinionflow\r\nformat: WARC File Format 1.1\r\n", settings
    )


def _build_page_member(
    page: Mapping[str, Any],
    occurrence: int,
    original: tuple | None,
    settings: WarcSettings,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            settings.date, *itemgetter(*IDENTITY_COLUMNS)(page), occurrence
        ),
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return _build_gzip_member(fields, http_header + page["payload"], settings)
    page_id, url, _ = original
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(settings.date, *original, 0),
        "WARC-Refers-To-Target-URI": _target_uri(url),
        "WARC-Refers-To-Date": settings.date,
        "WARC-Refers-To-Page-ID": page_id,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member({**fields, **revisit_fields}, http_header, settings)


def _iter_page_members(
    rows: Iterable[Mapping[str, Any]], settings: WarcSettings
) -> Iterator[bytes]:
    """Yield a gzip member per sorted page. A null-payload row identifies the original for the same-key rows after it."""
    get_key = itemgetter(*IDENTITY_COLUMNS)
    for key, group in groupby(rows, get_key):
        original, occurrence = None, 0
        for row in group:
            if row["payload"] is None:
                original = get_key(row["original"])
            else:
                yield _build_page_member(
                    row,
                    occurrence,
                    None if (key, occurrence) == (original, 0) else original,
                    settings,
                )
                occurrence += 1


def _write_range(folder: str, settings: WarcSettings, batches: Batches) -> Batches:
    rows = chain.from_iterable(
        batch.to_pylist()
        for batch in split_batches(batches, "payload", PAYLOAD_BYTES_PER_BATCH)
    )
    for key_range, pages in groupby(rows, itemgetter("key_range")):
        members = _iter_page_members(pages, settings)
        member, entries = next(members), []
        while member:
            file = PendingFile(
                folder, f"pages-{key_range:06d}-{len(entries):05d}.warc.gz"
            )
            num_records = 0
            file.write(_build_warcinfo_member(file.name, settings))
            while member and (
                num_records == 0 or file.size + len(member) <= settings.file_bytes
            ):
                file.write(member)
                member = next(members, None)
                num_records = num_records + 1
            entries.append({**file.commit(), "records": num_records})
        yield pa.RecordBatch.from_pylist(entries)


def _find_duplicate_payloads(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return every page whose payload occurs more than once, with that payload's first page as `original`."""
    eligible = index.where(col("bytes") >= min_bytes)
    first_page = F.min(
        struct(col("page_id").isNull().alias("no_id"), *IDENTITY_COLUMNS)
    ).alias("original")
    duplicates = (
        eligible.groupBy("digest")
        .agg(first_page, count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    return lookup_join(
        eligible, duplicates, ["digest"], row_id=IDENTITY_COLUMNS, how="inner"
    ).select(*IDENTITY_COLUMNS, "original")


def write_warc(
    pages: DataFrame, folder: str, settings: WarcSettings = WarcSettings()
) -> dict[str, Any]:
    """Write rows of `page_id`, `url` and `html` as WARC files in a new folder, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets a response record and the
    rest get revisit records, with ties broken by URL. Every row produces a record, including duplicate rows. Null html
    becomes an empty payload, a null URL becomes about:blank, and null ids sort last. Characters that are invalid in a
    URL are percent-encoded. A record larger than `file_bytes` gets its own file. Empty input produces no WARC files.
    Other columns are ignored.
    """
    folder = create_output_folder(folder)
    payload = coalesce("html", lit("")).cast("binary")
    key_cols = col("page_id").cast("bigint"), "url", sha2(payload, 256)
    rows = pages.select(*key_cols, payload).toDF(*IDENTITY_COLUMNS, "payload")
    with ScratchTable(
        rows.select(*IDENTITY_COLUMNS, length("payload").cast("bigint").alias("bytes"))
    ) as index:
        bounds = compute_range_bounds(
            index.select("page_id", col("bytes") + HEADER_BYTES), settings.range_bytes
        )
        # Union and sort the references to originals with the pages; a join would shuffle the payloads a second time.
        combined = rows.unionByName(
            _find_duplicate_payloads(index, settings.min_revisit_bytes),
            allowMissingColumns=True,
        )
        entries = map_batches(
            range_partition_and_sort(
                combined, "page_id", bounds, "url", "digest", "payload"
            ),
            partial(_write_range, folder, settings),
            "name string, bytes bigint, sha256 string, records bigint",
        ).toArrow()
    manifest = {"format": VERSION, "files": entries.sort_by("name").to_pylist()}
    write_manifest(folder, manifest)
    return manifest


def _read_gzip_members(path: str, expected_sha256: str) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member in a file, then verify the file's checksum."""
    digest = hashlib.sha256()
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    offset = 0
    with open_file(path) as file:
        for chunk in iter(partial(file.read, PAYLOAD_BYTES_PER_BATCH), b""):
            digest.update(chunk)
            chunk_offset, consumed = file.tell() - len(chunk), 0
            while compressed := chunk[consumed : consumed + READ_BYTES]:
                parts.append(decompressor.decompress(compressed))
                consumed += len(compressed) - len(decompressor.unused_data)
                if decompressor.eof:
                    yield offset, b"".join(parts)
                    decompressor, parts, offset = (
                        zlib.decompressobj(GZIP_WBITS),
                        [],
                        chunk_offset + consumed,
                    )
    if digest.hexdigest() != expected_sha256:
        raise ValueError(f"{path} does not have the digest that the manifest states")


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _read_file(file: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
    for offset, record in _read_gzip_members(file["path"], file["sha256"]):
        fields, body = _split_header(record)
        if fields["WARC-Type"] == "warcinfo":
            continue
        http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
        is_response = fields["WARC-Type"] == "response"
        if is_response and _sha256(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(f"{file['path']} has a damaged record at byte {offset}")
        page_id = fields.get("WARC-Page-ID")
        refers_to = fields.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if is_response else None,
            "file": file["name"],
            "offset": offset,
        }


def _read_files(batches: Batches) -> Batches:
    records, batch_bytes = [], 0
    for record in chain.from_iterable(
        _read_file(file) for batch in batches for file in batch.to_pylist()
    ):
        records.append(record)
        batch_bytes += HEADER_BYTES + len(record["payload"] or b"")
        if batch_bytes >= PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per archived page, with the columns of RECORD_SCHEMA. A missing or corrupt file fails the read.

    A revisit record has the size and digest of the full payload, the original page id in `refers_to`, and a null
    `payload`. `file` and `offset` locate the record's gzip member.
    """
    files = read_manifest_files(spark, folder, "name string, sha256 string")
    return map_batches(files, _read_files, from_arrow_schema(RECORD_SCHEMA))
