"""Tests for peak and retained memory usage in Python workers. The texts are synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from opinionflow import shipping
from opinionflow.ml import passes
from opinionflow.operators.text_batches import clean_batch
from opinionflow.operators.text_cleaning import TextCleaner
from opinionflow.sources.local import from_records
from tests.support import physical_plan, records


def test_cleaning_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_memory(num_rows):
        texts = pa.array(["the creams work " * 100] * num_rows)
        tracemalloc.start()
        try:
            cleaned = clean_batch(texts, base_forms[:0], base_forms, 2)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert cleaned.to_pylist() == [" ".join(["cream work"] * 100)] * num_rows
        return peak_bytes

    base_forms = pa.record_batch(
        {"word": ["the", "creams"], "base_form": ["", "cream"]}
    )
    assert measure_peak_memory(4_000) < 1.5 * measure_peak_memory(400)


def test_single_worker_cleans_all_columns(spark):
    entries = [
        {"word": "creams", "expansion": None, "lemma": "cream", "is_stop": False}
    ]
    lexicon_df = from_records(
        spark, entries, "word string, expansion string, lemma string, is_stop boolean"
    )
    rows = [
        {"id": 1, "text": "Good creams", "title": None},
        {"id": 2, "text": None, "title": "Wow!"},
    ]
    input_df = from_records(spark, rows, "id int, text string, title string").coalesce(
        1
    )
    cleaned_df = TextCleaner(lexicon_df).clean(input_df, ["text", "title"], "id")
    assert physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert records(cleaned_df) == [
        {"id": 1, "text": "good cream", "title": ""},
        {"id": 2, "text": "", "title": "wow"},
    ]


def test_worker_releases_memory_after_batch(spark, tmp_path, monkeypatch):
    def identity(values: pa.Array) -> pa.Array:
        return values

    monkeypatch.setattr(shipping, "release_memory", (tmp_path / "released").touch)
    result_df = spark.range(2, numPartitions=1).select(
        shipping.make_arrow_udf(spark, identity, "bigint")("id").alias("id")
    )
    assert (
        records(result_df) == [{"id": 0}, {"id": 1}]
        and (tmp_path / "released").exists()
    )


def test_worker_releases_memory_after_partition_aggregation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(passes, "release_memory", (tmp_path / "released").touch)
    assert passes.sum_over_batches(
        spark.range(5, numPartitions=1), lambda batch: (len(batch),)
    ) == (5,)
    assert (tmp_path / "released").exists()
