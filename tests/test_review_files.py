"""Tests for reading and writing review files. The malformed records and invalid bytes are synthetic."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from opinionflow import jobs
from opinionflow.plans.reviews.clean import CleanSettings
from opinionflow.plans.reviews.preprocess import PreprocessSettings
from opinionflow.plans.reviews.split import SplitSettings
from opinionflow.sources.review_files import COLUMN_TYPES
from opinionflow.sources.sinks import read_csv
from tests import brute_force
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    records,
    run_reference_sql,
    table_rows,
)

FILES = {
    "reviews_1.csv": (
        b'\xef\xbb\xbf,LABEL-rating,review_text\r\n0, 5 ,"a, ""b""\r\n\r\nc\\"\r\n\r\n1,4.5,NA\r\n2,3.0\r\n'
    ),
    "reviews_2.csv": b'\nextra,review_text,"",price_usd\nx," padded ",9,"NaN"\nx,too,1,2.5,\n,,,\n""\nx,5" tall,1e,.5',
    "reviews_3.csv": b',review_text\n0,\xff\xe2\x82 \xf0\x9f\x98\n0,same\n0,same\n1,"'
    + b'long ""x"", ' * 9_000
    + b'"',
    "reviews_4.csv": b",review_text\n",
    "reviews_5.csv": b"",
    "reviews_6 b%.csv": b"review_text\nodd name",
    "Reviews_7.csv": b"review_text\nwrong case",
    "reviews_8.csv.tmp": b"review_text\nhalf an upload",
    "reviews-9.csv": b"review_text\nno underscore",
}


def make_file_rows(contents):
    return [
        {"file_name": name, "modified_at": at(), "content": content}
        for name, content in contents.items()
    ]


def test_ingested_sample_files_match_csv_module(spark, data_dir):
    expected = brute_force.review_records(
        table_rows(data_dir, "raw_files"), COLUMN_TYPES
    )
    assert_same_rows(jobs.ingest_review_files(spark, data_dir), expected)


def test_invalid_bytes_become_replacement_characters(spark, tmp_path):
    rng = random.Random(8)
    lines = [
        b"a"
        + bytes(rng.choices(b"a\x80\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5", k=6))
        for _ in range(500)
    ]
    files = make_file_rows({"reviews_1.csv": b"\n".join([b"review_text", *lines])})
    ingested_df = jobs.ingest_review_files(
        spark, add_file(tmp_path, "raw_files", files)
    )
    assert_same_rows(ingested_df, brute_force.review_records(files, COLUMN_TYPES))


def test_processed_reviews_round_trip_through_csv(spark, tiny_dir, tmp_path):
    processed_df = jobs.preprocess_reviews(spark, tiny_dir, tmp_path)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/reviews", processed_df.schema),
        records(processed_df),
    )
    assert_same_rows(
        json.loads((tmp_path / "row_counts.json").read_text()),
        run_reference_sql("preprocess_row_audit", tiny_dir),
    )


def test_preprocessing_columns_are_configurable(spark, tmp_path):
    add_file(
        tmp_path,
        "products",
        [{"product_id": name, "brand_name": "same"} for name in "AB"],
    )
    rows = [(1, "A", "title"), (2, "B", "title"), (3, "A", None)]
    reviews = [
        {"review_id": n, "label_rating": "5", "product_id": p, "review_title": title}
        for n, p, title in rows
    ]
    settings = PreprocessSettings(
        ("product_id", "absent"),
        ("review_title", "absent"),
        ("author_id",),
        ("absent",),
    )
    (row,) = records(
        jobs.preprocess_reviews(
            spark, add_file(tmp_path, "reviews", reviews), settings=settings
        )
    )
    assert "product_id" not in row
    assert (row["review_id"], row["stars"], row["author_id"], row["skin_tone"]) == (
        1,
        5,
        "unknown",
        None,
    )


def test_split_writes_all_rows_and_reports_split_sizes(spark, tiny_dir, tmp_path):
    split_rows = records(
        jobs.split_reviews(
            spark, tiny_dir, tmp_path, SplitSettings(0.5, 7, "skin_type")
        )
    )
    written = {
        name: records(spark.read.parquet(f"{tmp_path}/reviews/split={name}"))
        for name in ("train", "test")
    }
    assert_same_rows(
        written["train"] + written["test"],
        run_reference_sql("preprocess_reviews", tiny_dir),
    )
    for skin_type in {row["skin_type"] for row in written["test"]}:
        train_count, test_count = (
            sum(row["skin_type"] == skin_type for row in rows)
            for rows in written.values()
        )
        assert test_count - train_count in (0, 1)
    labels = [row["label"] for row in split_rows if row["split"] == "test"]
    report = json.loads((tmp_path / "sizes.json").read_text())["test"]
    assert (report["rows"], report["positive_share"]) == (
        len(written["test"]),
        pytest.approx(np.mean(labels)),
    )


def test_unstratified_split_has_exact_sizes(spark, data_dir):
    ordered = brute_force.shuffle_by_seed(
        records(jobs.split_reviews_unstratified(spark, data_dir))
    )
    row_count = run_reference_sql("preprocess_reviews", data_dir).num_rows
    assert [row["split"] for row in ordered] == ["test"] * -(-row_count // 5) + [
        "train"
    ] * (4 * row_count // 5)


def test_samples_have_exact_sizes_and_preserve_label_distribution(spark, data_dir):
    sampled = records(jobs.sample_reviews(spark, data_dir, 2_000))
    all_rows = run_reference_sql("split_reviews", data_dir).to_pylist()
    assert all(row in all_rows for row in sampled)
    for split in ("train", "test"):
        sample, population = (
            [row["label"] for row in rows if row["split"] == split]
            for rows in (sampled, all_rows)
        )
        assert (
            len(sample) == min(2_000, len(population))
            and abs(np.mean(sample) - np.mean(population)) < 0.02
        )


def test_text_cleaning_preserves_other_columns(spark, tiny_dir, tmp_path):
    jobs.clean_review_text(
        spark, tiny_dir, tmp_path, CleanSettings(("review_title",), 5)
    )
    lexicon = {entry["word"]: entry for entry in table_rows(tiny_dir, "lexicon")}
    processed = run_reference_sql("preprocess_reviews", tiny_dir).to_pylist()
    expected = [
        {**row, "review_title": brute_force.clean(row["review_title"], lexicon, 5)}
        for row in processed
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/reviews").drop("split"), expected)
