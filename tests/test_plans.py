"""Tests for query plan properties that matter at scale, and for the shared storage directory."""

from __future__ import annotations

import json
import re
from types import SimpleNamespace

import pytest

from opinionflow import jobs
from opinionflow.plans.reviews.preprocess import get_processed_reviews
from opinionflow.plans.topics.sources import extract_referenced_pages
from opinionflow.session import session_settings
from opinionflow.sources.local import from_records
from opinionflow.sources.storage import materialize, shared_folder
from opinionflow.sources.tables import SCHEMAS, read_table
from tests.support import add_file, assert_same_rows, physical_plan, run_reference_sql


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_shuffles(df):
    return len(re.findall(r"Exchange (?:hash|range|Single)", physical_plan(df)))


def test_preprocessing_shuffles_once_and_prunes_the_scan(spark, tiny_dir):
    processed_df = get_processed_reviews(spark, tiny_dir)
    assert count_shuffles(processed_df) == 1
    assert "IsNotNull(review_text)" in physical_plan(
        processed_df
    ) and "author_id" not in physical_plan(processed_df)


def test_review_text_is_scanned_and_deduplicated_once_with_large_catalogue(
    spark, tiny_dir, as_if_large
):
    plan = physical_plan(get_processed_reviews(spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*review_text", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*review_text", plan)) == 1


def test_page_extraction_does_not_shuffle_html(spark, tiny_dir, as_if_large):
    fetches_df = read_table(spark, tiny_dir, "page_fetches")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        plan = physical_plan(
            extract_referenced_pages(fetches_df.select("fetch_id").limit(3), fetches_df)
        )
    assert (
        "Exchange" not in plan[plan.rindex("regexp_replace") : plan.index("FileScan")]
    )


def test_large_catalogue_is_not_broadcast(spark, tiny_dir, as_if_large):
    assert re.search(
        r"SortMergeJoin \[product_id#\d+, _salt",
        physical_plan(get_processed_reviews(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (jobs.error_alerts, "EqualTo(metric,errors)", "llm_seconds"),
        (jobs.latency_quantiles, "EqualTo(metric,llm_seconds)", "outcome"),
        (jobs.cv_score_medians, "EqualTo(experiment,hyperparameter_tuning)", "params"),
    ],
)
def test_filters_and_projections_are_pushed_down(spark, tiny_dir, job, pushed, unread):
    plan = physical_plan(job(spark, tiny_dir))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.tfidf_vectors,
        jobs.shap_contributions,
        jobs.stratified_folds,
        jobs.summarize_documents,
    ],
)
def test_no_shuffle_after_fitting(spark, tiny_dir, job):
    assert count_shuffles(job(spark, tiny_dir)) == 0


def test_intermediate_tables_are_written_to_shared_storage(spark):
    materialized_df = materialize(from_records(spark, [{"id": 1}], "id int"))
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_unmanaged_directory_is_not_overwritten(spark, tiny_dir, tmp_path):
    (tmp_path / "reviews").mkdir()
    (tmp_path / "reviews" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        jobs.preprocess_reviews(spark, tiny_dir, tmp_path)
    assert (tmp_path / "reviews" / "mine.txt").read_text() == "keep"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.parse_history, 0),
        (jobs.search_cache_replay, 0),
        (jobs.error_alerts_stream, 0),
        (jobs.tfidf_vectors, 0),
        (jobs.preprocess_row_audit, 4),
        (jobs.housing_describe, 14),
    ],
)
def test_empty_input_preserves_output_schema(spark, tiny_dir, tmp_path, job, rows):
    for table in SCHEMAS:
        add_file(tmp_path, table, [])
    result_df = job(spark, tmp_path)
    assert (result_df.count(), result_df.dtypes) == (rows, job(spark, tiny_dir).dtypes)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (
            jobs.raw_column_profile,
            {
                "ratings": "raw_rating_distribution",
                "row_nulls": "raw_row_null_distribution",
            },
        ),
        (
            jobs.processed_column_profile,
            {"classes": "class_summary", "histograms": "class_density_histograms"},
        ),
        (
            jobs.tuning_pivot_report,
            {
                "score_spreads": "cv_score_medians",
                "best_methods": "best_method_per_model",
            },
        ),
    ],
)
def test_reports_write_secondary_tables(spark, tiny_dir, tmp_path, job, tables):
    job(spark, tiny_dir, tmp_path)
    for table, query_name in tables.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}"),
            run_reference_sql(query_name, tiny_dir),
        )
