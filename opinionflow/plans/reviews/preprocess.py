"""Join raw reviews to the product catalogue, then label, deduplicate and fill nulls for downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, length, lit, struct, when

from opinionflow.functions.numbers import parse_integer, replace_nan_with_null
from opinionflow.functions.text import caps_ratio, null_to_empty
from opinionflow.operators.joins import lookup_join
from opinionflow.session import run_concurrently
from opinionflow.sources.sinks import write_csv
from opinionflow.sources.storage import materialize, output_folder, write_json
from opinionflow.sources.tables import read_table

log = logging.getLogger(__name__)

NEGATIVE_STARS = (1, 2, 3)
POSITIVE_STARS = (4, 5)
UNKNOWN = "unknown"


@dataclass(frozen=True)
class PreprocessSettings:
    """Columns to drop, require and fill. Columns missing from the input are ignored."""

    drop: tuple[str, ...] = (
        "author_id",
        "stars",
        "helpfulness",
        "total_feedback_count",
        "total_neg_feedback_count",
        "total_pos_feedback_count",
        "submission_time",
        "variation_desc",
        "value_price_usd",
        "sale_price_usd",
        "child_max_price",
        "child_min_price",
    )
    require: tuple[str, ...] = ("review_text", "product_id")
    fill_unknown: tuple[str, ...] = (
        "skin_tone",
        "eye_color",
        "skin_type",
        "hair_color",
        "tertiary_category",
        "variation_type",
        "variation_value",
        "size_label",
    )
    fill_empty: tuple[str, ...] = ("review_title", "highlights", "ingredients")


def select_review_columns(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Parse the rating string into `stars` and drop the stale, denormalized product columns."""
    if "label_rating" in reviews.columns:
        reviews = reviews.withColumn("label_rating", parse_integer(col("label_rating")))
    product_columns = [name for name in products.columns if name != "product_id"]
    return replace_nan_with_null(
        reviews.withColumnRenamed("label_rating", "stars").drop(*product_columns)
    )


def with_products(
    reviews: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Left join reviews to products on `product_id`. Unmatched reviews get null product columns."""
    joined = lookup_join(
        reviews,
        replace_nan_with_null(products),
        ["product_id"],
        row_id=["review_id"],
        key_source=key_source,
    )
    return joined.select(
        *reviews.columns, *[name for name in products.columns if name != "product_id"]
    )


def with_label(reviews: DataFrame) -> DataFrame:
    """Add `label`: 0 for one to three stars, 1 for four or five, and null otherwise."""
    stars = col("stars")
    return reviews.withColumn(
        "label",
        when(stars.isin(*NEGATIVE_STARS), 0).when(stars.isin(*POSITIVE_STARS), 1),
    )


def enrich(
    reviews: DataFrame,
    products: DataFrame,
    settings: PreprocessSettings,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add product columns and text features to labelled reviews, and drop the columns in `settings.drop`."""
    text = null_to_empty("review_text")
    joined = with_products(
        reviews, products.drop(*(set(settings.drop) - {"product_id"})), key_source
    )
    return joined.select(
        *[name for name in joined.columns if name != "label"],
        "label",
        length(text).alias("review_text_length"),
        text.contains("!").cast("int").alias("has_exclamation"),
        caps_ratio(text).alias("caps_ratio"),
    ).drop(*settings.drop)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    dedup_columns = [name for name in df.columns if name != "review_id"]
    grouped = df.groupBy(*dedup_columns).agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("copies")
    )
    return grouped.select("copies", *df.columns)


def deduplicate_reviews(
    reviews: DataFrame, products: DataFrame, settings: PreprocessSettings
) -> DataFrame:
    """Enrich and deduplicate reviews, keeping each group's lowest `review_id` and its row count in `copies`."""
    labelled = with_label(select_review_columns(reviews, products))
    if {"product_id", "review_text"} & set(settings.drop):
        return _deduplicate_with_counts(enrich(labelled, products, settings))
    # The added columns depend only on the product id and the text, so deduplicate first to avoid shuffling them.
    # Count frequent join keys on the raw reviews to avoid running the deduplication twice.
    return enrich(
        _deduplicate_with_counts(labelled.drop(*settings.drop)),
        products,
        settings,
        key_source=reviews,
    )


def has_required_values(df: DataFrame, settings: PreprocessSettings) -> Column:
    """Return a predicate that is true when all required columns present in `df` are non-null."""
    not_null_checks = [
        col(name).isNotNull() for name in settings.require if name in df.columns
    ]
    return reduce(and_, not_null_checks, lit(True))


def fill_nulls(df: DataFrame, settings: PreprocessSettings) -> DataFrame:
    """Fill nulls in the configured columns with 'unknown' or the empty string."""
    defaults = {
        **dict.fromkeys(settings.fill_unknown, UNKNOWN),
        **dict.fromkeys(settings.fill_empty, ""),
    }
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def get_valid_reviews(
    deduplicated: DataFrame, settings: PreprocessSettings
) -> DataFrame:
    """Filter deduplicated reviews to those with a label and all required values, then fill nulls."""
    valid = deduplicated.where(
        col("label").isNotNull() & has_required_values(deduplicated, settings)
    )
    return fill_nulls(valid.drop("copies"), settings)


def preprocess(
    reviews: DataFrame,
    products: DataFrame,
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Build the processed reviews as a lazy plan with one shuffle."""
    return get_valid_reviews(deduplicate_reviews(reviews, products, settings), settings)


def audit_row_counts(
    deduplicated: DataFrame, settings: PreprocessSettings
) -> DataFrame:
    """Count the rows remaining after each step, by class, in one pass over the deduplicated reviews."""
    has_label = col("label").isNotNull()
    steps = {
        "loaded": col("copies"),
        "deduplicated": lit(1),
        "labelled": has_label.cast("int"),
        "complete": (has_label & has_required_values(deduplicated, settings)).cast(
            "int"
        ),
    }
    counts_by_label = deduplicated.groupBy("label").agg(
        *[F.sum(count).alias(step) for step, count in steps.items()]
    )

    def sum_where(expression: str, alias: str, condition: str = "true") -> Column:
        return expr(f"coalesce(sum({expression}) FILTER (WHERE {condition}), 0)").alias(
            alias
        )

    audit_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            sum_where(step, "row_count"),
            sum_where(f"{previous_step} - {step}", "removed_rows"),
            sum_where(step, "negative_rows", "label = 0"),
            sum_where(step, "positive_rows", "label = 1"),
            sum_where(step, "unlabelled_rows", "label IS NULL"),
        )
        for step_no, (step, previous_step) in enumerate(
            zip(steps, ["loaded", *steps]), start=1
        )
    ]
    return counts_by_label.agg(array(*audit_structs).alias("steps")).select(
        inline("steps")
    )


def report_row_counts(
    deduplicated: DataFrame, settings: PreprocessSettings, path: str
) -> None:
    """Log the four audit rows and write them as JSON."""
    steps = [row.asDict() for row in audit_row_counts(deduplicated, settings).collect()]
    for step in steps:
        log.info("%(step)s: %(row_count)d rows, %(removed_rows)d removed", step)
    write_json(deduplicated.sparkSession, path, steps)


def save_processed(
    reviews: DataFrame,
    products: DataFrame,
    folder: str,
    settings: PreprocessSettings,
    writer: Callable[[DataFrame, str], object],
) -> DataFrame:
    """Preprocess the reviews once, `write` them to `reviews`, and report the row counts to `row_counts.json`."""
    deduplicated = materialize(deduplicate_reviews(reviews, products, settings))
    processed = get_valid_reviews(deduplicated, settings)
    run_concurrently(
        reviews.sparkSession,
        lambda: writer(processed, f"{folder}/reviews"),
        lambda: report_row_counts(deduplicated, settings, f"{folder}/row_counts.json"),
    )
    return processed


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(
        spark, data_dir, "products"
    )


def get_processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess reviews with the default settings for downstream jobs, without writing any output."""
    return preprocess(*_read_inputs(spark, data_dir))


def preprocess_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Join, label and deduplicate reviews, fill nulls, and write the result as CSV along with per-step row counts."""
    folder = output_folder(spark, "preprocess_reviews", output_dir)
    return save_processed(*_read_inputs(spark, data_dir), folder, settings, write_csv)


def preprocess_row_audit(
    spark: SparkSession,
    data_dir: str,
    settings: PreprocessSettings = PreprocessSettings(),
) -> DataFrame:
    """Return the number of rows removed by each preprocessing step and the remaining class counts."""
    return audit_row_counts(
        deduplicate_reviews(*_read_inputs(spark, data_dir), settings), settings
    )
