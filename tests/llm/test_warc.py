from __future__ import annotations

import gzip
import hashlib
import zlib
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from opinionflow.llm.jobs import web_archive_index
from opinionflow.llm.warc import WarcSettings, read_warc, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    nulls_last,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, table_rows

REPORT = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
SETTINGS = WarcSettings(file_bytes=6000)
# The pages and URLs are synthetic; some mimic WARC record headers.
HTML = [
    *EDGE_CASE_TEXTS,
    *["é" * 50, "x" * 99, "\r\n\r\nWARC/1.1\r\n" * 9] * 3,
    *(random_text(n % 90, 60) for n in range(300)),
]
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(HTML, -3)
    ),
    *((page_id, None, random_text(5, 60)) for page_id in range(400, 550)),
    *[(600, "https://example.org/a b\r\nWARC-Type: é", random_text(600, 60))] * 2,
    (601, "", random_text(601, 5000)),
    (None, None, random_text(5, 60)),
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def expected_report(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: nulls_last(row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload and len(payload) >= 100
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield dict(
            zip(
                REPORT,
                (
                    page_id,
                    len(payload),
                    hashlib.sha256(payload).hexdigest(),
                    *type_and_ref,
                ),
            )
        )


def parse_warc_records(content):
    while content:
        raw_headers, content = content.removeprefix(b"WARC/1.1\r\n").split(
            b"\r\n\r\n", 1
        )
        headers = BytesHeaderParser().parsebytes(raw_headers)
        size = int(headers["Content-Length"])
        assert content[size : size + 4] == b"\r\n\r\n"
        yield headers, content[:size]
        content = content[size + 4 :]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return archive_dir, write_warc(make_pages(spark, ROWS), archive_dir, SETTINGS)


def test_round_trip_with_revisits(spark, archive):
    actual = records(read_warc(spark, archive[0]).orderBy("file", "offset"))
    assert [{name: row[name] for name in REPORT} for row in actual] == list(
        expected_report(ROWS)
    )
    assert {row["payload"] for row in actual} - {None} == {
        (html or "").encode() for *_, html in ROWS
    }
    for row in actual[::20]:
        member = zlib.decompressobj(31).decompress(
            (archive[0] / row["file"]).read_bytes()[row["offset"] :]
        )
        assert [
            headers["WARC-Record-ID"] for headers, _ in parse_warc_records(member)
        ] == [row["record_id"]]


def test_files_are_well_formed_rolled_by_size_and_listed_in_manifest(archive):
    (archive_dir, manifest), headers_by_id = archive, {}
    assert {path.name for path in archive_dir.iterdir()} == {
        "manifest.json",
        *(file["name"] for file in manifest["files"]),
    }
    assert len({file["name"].split("-")[1] for file in manifest["files"]}) > 3
    for file in manifest["files"]:
        content = (archive_dir / file["name"]).read_bytes()
        warcinfo, *page_records = parse_warc_records(gzip.decompress(content))
        assert len(content) == file["bytes"] and (
            len(content) <= SETTINGS.file_bytes or len(page_records) == 1
        )
        assert (
            warcinfo[0]["WARC-Type"] == "warcinfo"
            and len(page_records) == file["records"]
        )
        for headers, block in page_records:
            assert (
                headers["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )
            headers_by_id[headers["WARC-Record-ID"]] = headers
    assert len(headers_by_id) == len(ROWS)
    for headers in headers_by_id.values():
        original = headers_by_id[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        assert (
            original["WARC-Type"] == "response"
            and original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
        )


def test_output_is_independent_of_row_order_and_partitioning(
    spark, archive, tmp_path, as_if_large
):
    assert (
        write_warc(make_pages(spark, reversed(ROWS)).repartition(5), tmp_path, SETTINGS)
        == archive[1]
    )


def test_reader_handles_large_page_ignores_orphaned_temp_file_and_detects_corruption(
    spark, tmp_path
):
    html = random_text(0, 20_000) * 60
    (file,) = write_warc(make_pages(spark, [(1, "u", html)]), tmp_path)["files"]
    (tmp_path / f".{file['name']}.lost.open").write_bytes(b"half a file")
    assert [row["payload"] for row in records(read_warc(spark, tmp_path))] == [
        html.encode()
    ]
    (tmp_path / file["name"]).write_bytes((tmp_path / file["name"]).read_bytes()[:-20])
    with pytest.raises(PythonException, match="digest that the manifest states"):
        read_warc(spark, tmp_path).collect()


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(make_pages(spark, []), tmp_path)["files"] == []
        and read_warc(spark, tmp_path).isEmpty()
    )


def test_job_returns_expected_report(spark, tiny_dir):
    rows = [tuple(row.values()) for row in table_rows(tiny_dir, "pages")]
    assert_same_rows(
        web_archive_index(spark, tiny_dir).select(REPORT), list(expected_report(rows))
    )
