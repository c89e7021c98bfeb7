"""Tests that page text is duplicated per request only in the history log. The requests, pages and model are fake."""

from __future__ import annotations

import json
import random

import pytest

from opinionflow import jobs
from opinionflow.plans.topics import summaries
from opinionflow.sources.language_models import Reply
from tests.support import add_file, at, table_rows

TEXTS = {
    f"https://{name}.example": f"This page tells all about {name} and how it is grown."
    for name in ("rye", "tea")
}


@pytest.mark.parametrize(
    "job", [jobs.topic_service_end_to_end, jobs.summarize_with_language_model]
)
def test_only_history_log_stores_page_text_per_request(
    spark, tmp_path, monkeypatch, job
):
    def model(messages):
        return Reply("noted", 1, 1)

    def spy_materialize(df, materialize=summaries.materialize):
        schemas.append(df.schema)
        return materialize(df)

    model.name, schemas, url_lists = (
        "constant",
        [],
        [list(TEXTS), [*reversed(TEXTS), "https://gone.example"]],
    )
    fetches = [
        {"fetch_id": i, "url": url, "fetched_at": at(), "html": f"<p>{text}</p>"}
        for i, (url, text) in enumerate(TEXTS.items())
    ]
    base_request = {"app_id": 1, "requested_at": at(hours=1), "n_sources": 3}
    requests = [
        {
            **base_request,
            "request_id": i,
            "topic": f"crop {i}",
            "results": [{"href": url} for url in urls],
        }
        for i, urls in enumerate(url_lists)
    ]
    add_file(tmp_path, "page_fetches", fetches)
    monkeypatch.setattr(summaries, "materialize", spy_materialize)
    job(spark, add_file(tmp_path, "topic_requests", requests), tmp_path / "out", model)

    assert not [
        schema
        for schema in schemas
        if "request_id" in schema.names and "source_text" in schema.json()
    ]
    payloads = [
        json.loads(row["payload"])
        for row in table_rows(tmp_path / "out", "history_log")
    ]
    assert {payload["request_id"]: payload["context_docs"] for payload in payloads} == {
        i: [{"title": url, "url": url, "text": TEXTS[url]} for url in urls[:2]]
        for i, urls in enumerate(url_lists)
    }


def test_requests_sharing_large_pages_are_stored_compactly(
    spark, tmp_path, monkeypatch, as_if_large
):
    def model(messages):
        return Reply("noted", 1, 1)

    def spy_materialize(df, materialize=summaries.materialize):
        schemas.append(df.schema.json())
        return materialize(df)

    texts = {
        f"https://{i}.example": random.Random(i).randbytes(20_000).hex()
        for i in range(3)
    }
    model.name, schemas, url_lists = (
        "constant",
        [],
        [[list(texts)[i % 3]] for i in range(90)],
    )
    fetches = [
        {"fetch_id": i, "url": url, "fetched_at": at(), "html": f"<p>{text}</p>"}
        for i, (url, text) in enumerate(texts.items())
    ]
    base_request = {"app_id": 1, "requested_at": at(hours=1), "n_sources": 3}
    requests = [
        {
            **base_request,
            "request_id": i,
            "topic": f"crop {i % 3}",
            "results": [{"href": url} for url in urls],
        }
        for i, urls in enumerate(url_lists)
    ]
    add_file(tmp_path, "page_fetches", fetches)
    monkeypatch.setattr(summaries, "materialize", spy_materialize)
    jobs.summarize_with_language_model(
        spark, add_file(tmp_path, "topic_requests", requests), tmp_path / "out", model
    )

    entries = {
        row["entry_id"]: json.loads(row["payload"])
        for row in table_rows(tmp_path / "out", "history_log")
    }
    assert {
        entry_id: payload["context_docs"] for entry_id, payload in entries.items()
    } == {
        i: [{"title": url, "url": url, "text": texts[url]} for url in urls]
        for i, urls in enumerate(url_lists, 1)
    }
    assert not [
        schema for schema in schemas if '"snippet"' in schema or '"readable"' in schema
    ]
    stored_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "out" / "history_log.parquet").glob("*.parquet")
    )
    assert stored_bytes < len(url_lists) * 40_000 / 4
