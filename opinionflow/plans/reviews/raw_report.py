"""Profile the raw reviews before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from opinionflow.functions.numbers import (
    parse_integer,
    percentage,
    replace_nan_with_null,
)
from opinionflow.operators import profiling
from opinionflow.operators.ordering import global_window
from opinionflow.operators.sizing import spread
from opinionflow.plans.reviews.preprocess import select_review_columns, with_products
from opinionflow.sources.sinks import write_tables
from opinionflow.sources.storage import output_folder
from opinionflow.sources.tables import read_table

ID_COLUMNS = (
    "review_id",
    "author_id",
    "product_id",
    "brand_id",
    "product_name",
    "brand_name",
    "variation_desc",
)
TEXT_LENGTH_THRESHOLD = 50
SPARSE_ROW_NULL_THRESHOLD = 32


def build_raw_view(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Parse star ratings and join product columns, without dropping rows or filling nulls."""
    return with_products(select_review_columns(reviews, products), products)


def profile_raw_columns(raw_view: DataFrame) -> DataFrame:
    """Return the role and null statistics of each column in the raw view."""
    profile = profiling.profile_columns(
        raw_view, "stars", ID_COLUMNS, TEXT_LENGTH_THRESHOLD
    )
    null_pct = percentage(col("null_count"), col("row_count"))
    return profile.select(
        "column_name",
        "column_role",
        "null_count",
        null_pct.alias("null_pct"),
        "mean_length",
    )


def rating_counts(reviews: DataFrame) -> DataFrame:
    """Return the count and percentage of all reviews per star rating. Each distinct rating string is parsed once."""
    stars = parse_integer(col("label_rating")).alias("stars")
    counts = (
        reviews.groupBy("label_rating")
        .count()
        .groupBy(stars)
        .agg(F.sum("count").alias("row_count"))
    )
    total_rows = reviews.agg(count("*")).scalar()
    return counts.dropna(subset=["stars"]).withColumn(
        "pct", percentage(col("row_count"), total_rows)
    )


def null_counts_per_row(raw_view: DataFrame) -> DataFrame:
    """Count rows by their number of null columns, including how many have a null `stars` or `product_id`."""
    counts = raw_view.groupBy(
        profiling.count_null_columns(raw_view).alias("null_columns")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("stars").isNull()).alias("null_stars_rows"),
        count_if(col("product_id").isNull()).alias("null_product_rows"),
    )
    return counts.select(
        "null_columns",
        "row_count",
        percentage(col("row_count"), F.sum("row_count").over(global_window())).alias(
            "pct"
        ),
        (col("null_columns") >= SPARSE_ROW_NULL_THRESHOLD).alias("is_sparse"),
        "null_stars_rows",
        "null_product_rows",
    )


def write_raw_report(
    reviews: DataFrame, products: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the three tables of the raw-data report, and return them by name."""
    raw_view = build_raw_view(reviews, products)
    tables = {
        "columns": profile_raw_columns(raw_view),
        "ratings": rating_counts(reviews),
        "row_nulls": null_counts_per_row(raw_view),
    }
    return write_tables(tables, folder)


def raw_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full raw-data report and return each column's role and null statistics."""
    reviews = read_table(spark, data_dir, "reviews")
    products = read_table(spark, data_dir, "products")
    return write_raw_report(
        reviews, products, output_folder(spark, "raw_report", output_dir)
    )["columns"]


def raw_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of raw star ratings, including out-of-range values."""
    return rating_counts(read_table(spark, data_dir, "reviews"))


def raw_row_null_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by their number of null columns to help detect malformed and unmatched rows."""
    reviews = read_table(spark, data_dir, "reviews")
    products = read_table(spark, data_dir, "products")
    return null_counts_per_row(build_raw_view(reviews, products))


def approx_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the raw review columns in one pass using fixed-size sketches."""
    reviews = replace_nan_with_null(spread(read_table(spark, data_dir, "reviews")))
    return profiling.approximate_profile(
        reviews, set(profiling.numeric_columns(reviews)) - {"review_id"}
    )
