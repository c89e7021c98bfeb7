"""Tests for summaries, caches, history and chat. All pages, payloads and chat turns built here are synthetic."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import flatten, pandas_udf, raise_error, when

from opinionflow import jobs
from opinionflow.functions.html import extract_main_text
from tests import brute_force
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    records,
    run_reference_sql,
    table_rows,
)

OUTCOMES = {True: "hit", False: "miss"}
PAYLOADS = [
    "{}",
    json.dumps(
        {
            "context_docs": [
                {"text": "😍" * 20_001},
                {"title": "", "url": "u", "text": "x" * 20_000},
            ]
        }
    ),
    json.dumps(
        {
            "context_docs": [{"title": "%s", "text": "y" * 2_001}, None, 5] * 9,
            "topic": "t" * 45,
        }
    ),
    '{"topic": "cut off',
    *(
        "[]",
        "[{}]",
        "null",
        "",
        "5",
        '"{}"',
        "{} tail",
        "{}, {}",
        "{}]",
        "{'topic': 'a'}",
        '{"llm_seconds": NaN}',
    ),
    ' \n{"topic": 5, "summary": ["a"], "cache_hit": "true", "original_chars": "7", "summary_chars": 1.5} ',
    '{"sources": {"url": "u"}, "tokens": [1], "context_docs": "x", "llm_seconds": "0.1", "errors_count": true}',
    '{"sources": [{"url": 1, "chars": null}, {"title": "\\u017c\\n", "chars": 4}]}',
    '{"tokens": {"é": 1, "Z": 2, "a": "x"}}',
    '{"llm_seconds": 0, "total_seconds": 2e-1, "cache_hit": true, "sources_count": 0, "sources": [{}], "Topic": "no"}',
    '{"topic": "first", "topic": "last", "original_chars": 4, "summary_chars": 6, "unknown": {"a": [1]}}',
    *[
        json.dumps({"timestamp": f"2024-03-01T10:00:00{suffix}"})
        for suffix in (".5+02:00", "Z", "")
    ],
    '{"topic": "a"}, {"_end_of_document": 1}',
    '{"sources": [{"url": "first", "url": "last"}]}',
    *[json.dumps({"timestamp": invalid}) for invalid in ("2024-02-30T10:00:00Z", 7)],
]


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def assert_chosen_from(selected, candidates, min_count, max_count):
    assert selected == [sentence for sentence in candidates if sentence in selected]
    assert min(min_count, len(candidates)) <= len(selected) <= max_count


def test_document_summaries_are_extractive(spark, data_dir):
    documents = {
        row["doc_id"]: row["text"] for row in table_rows(data_dir, "documents")
    }
    summary_by_text = {}
    actual = records(jobs.summarize_documents(spark, data_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(documents)
    for row in actual:
        text = re.sub(
            f"[{brute_force.WHITESPACE}]+", " ", documents[row["doc_id"]] or ""
        ).strip(" ")
        candidates = brute_force.distinct_sentences(text)
        assert_chosen_from(row["summary"], candidates, 5, 8)
        assert (row["original_chars"], row["sentence_count"]) == (
            len(text),
            len(candidates),
        )
        assert row["summary_chars"] == len(" ".join(row["summary"]))
        assert summary_by_text.setdefault(text, row["summary"]) == row["summary"]


def test_summarizes_empty_and_wordless_documents(spark, tmp_path):
    texts = [None, " \n", "A. A.\xa0A.", "1. 2. 3. 4. 5. 6. 7. 8. 9."]
    add_file(
        tmp_path,
        "documents",
        [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    summaries = [
        row.summary
        for row in jobs.summarize_documents(spark, tmp_path).orderBy("doc_id").collect()
    ]
    assert summaries == [[], [], ["A."], ["1.", "2.", "3.", "4.", "5.", "6."]]


def test_results_are_appended_to_existing_history(spark, tiny_dir, tmp_path):
    existing = table_rows(tiny_dir, "history_log")
    add_file(tmp_path, "history_log", existing)
    succeeded_df = jobs.summarize_topics(spark, tiny_dir, tmp_path).where(
        "error IS NULL"
    )
    ids = sorted(row["entry_id"] for row in table_rows(tmp_path, "history_log"))
    last_idx = len(existing) - 1
    assert ids[last_idx:] == list(
        range(ids[last_idx], ids[last_idx] + succeeded_df.count() + 1)
    ) and len(ids) > len(existing)


def test_service_rerun_preserves_event_ids_and_history(
    spark, tiny_dir, tmp_path, as_if_large
):
    def run():
        jobs.topic_service_end_to_end(spark, tiny_dir, tmp_path)
        return [
            table_rows(tmp_path, table) for table in ("metric_events", "history_log")
        ]

    for first, second in zip(run(), run()):
        assert_same_rows(second, first)


def test_text_is_extracted_only_on_cache_miss(spark, tmp_path):
    pages = {
        "good": ["first", "only hit", "only hit"],
        "broken": ["<p>"] * 6 + ["mended"],
        "unwanted": ["only hit"],
    }
    downloads = [
        {"url": url, "fetched_at": at(days=day), "html": html}
        for url in pages
        for day, html in enumerate(pages[url])
    ]
    add_file(
        tmp_path,
        "page_fetches",
        [{**row, "fetch_id": i} for i, row in enumerate(downloads)],
    )
    request = {"topic": "t", "results": [{"href": "good"}, {"href": "broken"}]}
    add_file(
        tmp_path,
        "topic_requests",
        [{**request, "request_id": n, "requested_at": at(days=n)} for n in range(7)],
    )

    def extract(html):
        return when(html == "only hit", raise_error("extracted needlessly")).otherwise(
            extract_main_text(html)
        )

    actual = (
        jobs.scrape_cache_replay(spark, tmp_path, extract=extract)
        .orderBy("source_no", "request_id")
        .collect()
    )
    expected = [
        ("miss", None),
        *[("hit", None)] * 6,
        *[("miss", "no_text")] * 6,
        ("miss", None),
    ]
    assert [(row.outcome, row.error) for row in actual] == expected


def test_note_and_combine_steps_are_pluggable(spark, tiny_dir):
    first_word_udf = pandas_udf(
        lambda texts: texts.str.split(" ").str[:1], "array<string>"
    )
    actual = records(
        jobs.summarize_topics(
            spark, tiny_dir, note=first_word_udf, combine=flatten
        ).where("error IS NULL")
    )
    sources = group_rows(
        run_reference_sql("gather_topic_sources", tiny_dir).to_pylist(),
        "request_id",
        "source_no",
    )
    for row in actual:
        assert row["summary"] == [
            s["source_text"].split(" ")[0]
            for s in sources[row["request_id"]]
            if not s["error"]
        ]


def test_stale_pages_are_listed_for_download(spark, data_dir, tmp_path):
    stale_urls = {
        row.url
        for row in jobs.scrape_cache_lookup(spark, data_dir, tmp_path).collect()
        if row.status != "hit"
    }
    assert {
        row.url for row in spark.read.parquet(f"{tmp_path}/downloads").collect()
    } == stale_urls


def test_cached_texts_are_reused_until_they_expire(spark, tmp_path):
    search_results = [{"href": url} for url in "abc"]
    add_file(
        tmp_path,
        "topic_requests",
        [
            {
                "request_id": 1,
                "requested_at": at(),
                "topic": "t",
                "results": search_results,
            }
        ],
    )

    def run(day, **pages):
        downloads = [
            {
                "fetch_id": 10 * day + i,
                "url": url,
                "fetched_at": at(days=day),
                "html": html,
            }
            for i, (url, html) in enumerate(pages.items())
        ]
        result_df = jobs.cached_page_texts(
            spark, add_file(tmp_path, "page_fetches", downloads), tmp_path / "out"
        )
        return [
            (row.outcome, row.page_text) for row in result_df.orderBy("url").collect()
        ]

    assert run(0, a="old a", b=None) == [
        ("miss", "old a"),
        ("miss", None),
        ("miss", None),
    ]
    assert run(6, a="new a", b="old b") == [
        ("hit", "old a"),
        ("miss", "old b"),
        ("miss", None),
    ]
    assert run(7, b=None) == [("miss", "new a"), ("hit", "old b"), ("miss", None)]
    assert run(13, unwanted="text") == [
        ("hit", "new a"),
        ("miss", None),
        ("miss", None),
    ]
