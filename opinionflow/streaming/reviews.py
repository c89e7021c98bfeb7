"""Streaming jobs that incrementally preprocess reviews and score review files as they land."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from opinionflow.functions.keys import content_digest
from opinionflow.ml.model import SentimentModel
from opinionflow.plans.reviews import preprocess
from opinionflow.plans.reviews.preprocess import PreprocessSettings
from opinionflow.plans.sentiment.dataset import PreprocessingPipeline
from opinionflow.plans.sentiment.models import (
    prepare_default_train_test,
    fit_naive_bayes_model,
)
from opinionflow.sources.landing import stream_folder
from opinionflow.sources.local import from_records
from opinionflow.sources.merge_table import MergeTable, hash_bucket
from opinionflow.sources.review_files import (
    REVIEW_FILES,
    valid_records,
    parse_review_files,
)
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import exists, output_folder, read_json_or_none
from opinionflow.sources.tables import SCHEMAS, read_table, stream_table
from opinionflow.streaming.runner import StreamSettings, cached, run_stream

PREDICTIONS_SCHEMA = (
    "file_name string, row_index bigint, product_id string, score double, predicted int"
)


def _with_content_key(
    reviews: DataFrame, products: DataFrame, settings: PreprocessSettings
) -> DataFrame:
    """Preprocess reviews and add a `content_key` hash, computed before nulls are filled."""
    unfilled_df = preprocess.preprocess(
        reviews, products, replace(settings, fill_unknown=(), fill_empty=())
    )
    # Product columns are determined by product_id, so hashing them would be redundant work.
    redundant_cols = (
        products.drop("product_id").columns
        if "product_id" in unfilled_df.columns
        else []
    )
    content_key = content_digest(
        *unfilled_df.drop("review_id", *redundant_cols).columns
    )
    return preprocess.fill_nulls(
        unfilled_df.withColumn("content_key", content_key), settings
    )


def preprocess_reviews_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Upsert incoming reviews into the processed review table, deduplicating by content.

    Each batch is compared only with the content keys and review IDs in its hash buckets. A review is written
    only if it is new or has a lower ID than its stored duplicate.
    """
    folder = output_folder(spark, "processed_reviews", output_dir)
    products = read_table(spark, data_dir, "products")
    schema = _with_content_key(
        from_records(spark, [], SCHEMAS["reviews"]), products, settings
    ).schema
    table = MergeTable(
        spark,
        f"{folder}/reviews",
        schema,
        ["content_key"],
        hash_bucket("content_key", stream.buckets),
    )

    def upsert_reviews(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_with_content_key(batch_df, products, settings)) as incoming_df:
            existing_df = table.read_near(incoming_df).select(
                "content_key", col("review_id").alias("stored_id")
            )
            # An inner join lets Spark broadcast a small batch, whereas an outer join would shuffle the table.
            duplicates_df = existing_df.join(incoming_df, "content_key").where(
                col("stored_id") <= col("review_id")
            )
            table.merge(
                batch_id,
                incoming_df.join(
                    duplicates_df.select("content_key"), "content_key", "left_anti"
                ),
            )

    run_stream(
        stream_table(spark, data_dir, "reviews", stream.files_per_batch),
        upsert_reviews,
        folder,
        stream,
    )
    return table.read().drop("content_key")


def score_files(
    files: DataFrame, products: DataFrame, lexicon: DataFrame, model: SentimentModel
) -> DataFrame:
    """Score all complete records in the review files, regardless of star rating. Runs inference only."""
    pipeline = PreprocessingPipeline.of_model(model)
    settings = replace(
        pipeline.preprocess, drop=tuple(set(pipeline.preprocess.drop) - {"product_id"})
    )
    records = valid_records(parse_review_files(files)).withColumn(
        "review_id", struct("file_name", "position")
    )
    labelled_df = preprocess.with_label(
        preprocess.select_review_columns(records, products)
    )
    complete_df = labelled_df.where(
        preprocess.has_required_values(labelled_df, settings)
    )
    enriched_df = preprocess.fill_nulls(
        preprocess.enrich(complete_df, products, settings), settings
    )
    scored_df = model.predict(pipeline.with_text_inputs(enriched_df, lexicon))
    return scored_df.select(
        "file_name", "row_index", "product_id", "score", "predicted"
    )


def score_review_files_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    model_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Predict the sentiment of the reviews in newly landed CSV files with a saved model.

    Files are read from `landing_dir` if given, otherwise from the `raw_files` table. Without a `model_dir`, the
    first run fits and saves a naive Bayes model on the reviews table. Writes are idempotent: each batch overwrites
    its own partition of `predictions`, so replaying a batch after a restart creates no duplicates.
    """
    folder = output_folder(spark, "scored_reviews", output_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        if read_json_or_none(spark, f"{model_dir}/model.json") is None:
            fit_naive_bayes_model(prepare_default_train_test(spark, data_dir)[0]).save(
                spark, model_dir
            )
    model = SentimentModel.load(spark, model_dir)
    products = read_table(spark, data_dir, "products")
    lexicon = read_table(spark, data_dir, "lexicon")
    predictions_path = f"{folder}/predictions"

    def write_predictions(files: DataFrame, batch_id: int) -> None:
        write_table(
            score_files(files, products, lexicon, model),
            f"{predictions_path}/batch={batch_id}",
        )

    if landing_dir:
        files = stream_folder(spark, landing_dir, REVIEW_FILES, stream.files_per_batch)
    else:
        files = stream_table(spark, data_dir, "raw_files", stream.files_per_batch)
    run_stream(files, write_predictions, folder, stream)
    if not exists(spark, predictions_path):
        return from_records(spark, [], PREDICTIONS_SCHEMA)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(predictions_path).drop("batch")
