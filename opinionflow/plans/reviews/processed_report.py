"""Profile the processed reviews and measure how their features correlate with sentiment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    try_divide,
    when,
)

from opinionflow.functions.numbers import percentage
from opinionflow.functions.text import extract_matches
from opinionflow.operators import profiling
from opinionflow.operators.ordering import global_window, top_n_per_group
from opinionflow.operators.quantiles import quantiles_from_counts
from opinionflow.plans.reviews.preprocess import get_processed_reviews
from opinionflow.session import map_concurrently
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder

ID_COLUMNS = ("product_id", "brand_id", "product_name", "brand_name")
MEASURES = (
    "loves_count",
    "rating",
    "review_count",
    "price_usd",
    "child_count",
    "review_text_length",
    "caps_ratio",
)
FLAGS = (
    "limited_edition",
    "is_new",
    "online_only",
    "out_of_stock",
    "store_exclusive",
    "has_exclamation",
)
HISTOGRAM_FEATURES = ("review_text_length", "caps_ratio", "loves_count", "price_usd")
MAIN_CATEGORIES = ("skin_tone", "skin_type", "primary_category", "secondary_category")
SEGMENT_DIMENSIONS = ("secondary_category", "is_new")

TEXT_LENGTH_THRESHOLD = 15
HISTOGRAM_BINS = 50
TOP_VALUES = 5
TOP_WORDS = 20
# Token pattern for word counts: a negated word, or three or more letters.
WORD_PATTERN = "not_[a-z]+|[a-z]{3,}"


def profile_processed_columns(reviews: DataFrame) -> DataFrame:
    """Profile each column's role and missing values. Distinct counts are computed only for categorical columns."""
    normalized = reviews.drop("review_id").replace("", None)
    profile = materialize(
        profiling.profile_columns(
            normalized, "label", ID_COLUMNS, TEXT_LENGTH_THRESHOLD
        )
    )
    is_categorical = col("column_role") == "categorical"
    categorical_cols = [
        row.column_name for row in profile.where(is_categorical).collect()
    ]
    distinct_count = lit(None).cast("bigint")
    if categorical_cols:
        values = (
            profiling.unpivot_columns(
                normalized, [], categorical_cols, "column_name", "string"
            )
            .dropna()
            .distinct()
        )
        profile = profile.join(
            values.groupBy("column_name").count(), "column_name", "left"
        )
        distinct_count = when(is_categorical, coalesce("count", lit(0)))
    return profile.select(
        "column_name",
        "column_role",
        col("null_count").alias("missing_count"),
        percentage(col("null_count"), col("row_count")).alias("missing_pct"),
        "mean_length",
        distinct_count.alias("distinct_count"),
    )


def classes(reviews: DataFrame) -> DataFrame:
    """Compute summary statistics for each label from its text length frequencies."""
    length_counts = reviews.groupBy(
        "label", col("review_text_length").alias("value")
    ).agg(count("*").alias("count"), F.sum("has_exclamation").alias("exclaiming"))
    row_count = F.sum("count")
    summary = quantiles_from_counts(
        length_counts,
        ["label"],
        {"median_length": 0.5},
        row_count.alias("row_count"),
        (F.sum(col("value") * col("count")) / row_count).alias("mean_length"),
        F.max("value").alias("max_length"),
        percentage(F.sum("exclaiming"), row_count).alias("exclamation_pct"),
    )
    total_rows = F.sum("row_count").over(global_window())
    num_classes = count("*").over(global_window())
    return summary.select(
        "label",
        "row_count",
        percentage(col("row_count"), total_rows).alias("pct"),
        (total_rows / (num_classes * col("row_count"))).alias("balanced_weight"),
        "mean_length",
        "median_length",
        "max_length",
        "exclamation_pct",
    )


def measure_correlations(reviews: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the numeric features."""
    return profiling.correlations(reviews, list(combinations(sorted(MEASURES), 2)))


def sentiment_correlations(reviews: DataFrame) -> DataFrame:
    """Rank numeric and flag features by their correlation with the label, most negative first."""
    correlations = profiling.correlations(
        reviews, [(feature, "label") for feature in MEASURES + FLAGS]
    )
    window = global_window().orderBy(
        F.round("correlation", 9).asc_nulls_last(), "feature_a"
    )
    rank = row_number().over(window).alias("correlation_rank")
    return correlations.select(
        col("feature_a").alias("feature"), "pair_rows", "correlation", rank
    )


def density_histograms(reviews: DataFrame) -> DataFrame:
    """Compute a histogram per feature and label, each binned over its own range and normalized to unit area."""
    values = profiling.unpivot_columns(
        reviews, ["label"], HISTOGRAM_FEATURES, "feature", "double"
    )
    bins = profiling.histogram(
        values, ["feature", "label"], HISTOGRAM_BINS, padding=0.5
    )
    density = try_divide("row_count", col("value_count") * col("bin_width"))
    return bins.withColumn("density", density).drop("value_count")


def commonest_values(reviews: DataFrame) -> DataFrame:
    """Return the most frequent values of the main categorical columns, with their percentage of all rows."""
    values = profiling.unpivot_columns(
        reviews, [], MAIN_CATEGORIES, "column_name", "string"
    )
    counts = materialize(values.groupBy("column_name", "value").count())
    total_rows = (
        counts.where(col("column_name") == MAIN_CATEGORIES[0])
        .agg(F.sum("count"))
        .scalar()
    )
    return top_n_per_group(
        counts.dropna(),
        ["column_name"],
        [desc("count"), "value"],
        TOP_VALUES,
        "value_rank",
    ).select(
        "column_name",
        "value_rank",
        col("value").alias("category"),
        col("count").alias("row_count"),
        percentage(col("count"), total_rows).alias("pct"),
    )


def top_words_by_label(reviews: DataFrame) -> DataFrame:
    """Return the most frequent words for each label."""
    words = reviews.select(
        "label",
        explode(extract_matches(lower("review_text"), WORD_PATTERN)).alias("word"),
    )
    counts = words.groupBy("label", "word").agg(count("*").alias("occurrences"))
    ranked = top_n_per_group(
        counts, ["label"], [desc("occurrences"), "word"], TOP_WORDS, "word_rank"
    )
    return ranked.select("label", "word_rank", "word", "occurrences")


def segment_rates(reviews: DataFrame) -> DataFrame:
    """Compute the positive review rate for each segment, alongside the overall rate."""
    values = profiling.unpivot_columns(
        reviews, ["label"], SEGMENT_DIMENSIONS, "dimension", "string"
    )
    counts = materialize(
        values.groupBy("dimension", col("value").alias("segment")).agg(
            count("*").alias("row_count"), F.sum("label").alias("positives")
        )
    )
    overall_rate = counts.agg(F.sum("positives") / F.sum("row_count")).scalar()
    rates = {
        "positive_rate": col("positives") / col("row_count"),
        "overall_rate": overall_rate,
    }
    return counts.dropna(subset=["segment"]).withColumns(rates).drop("positives")


REPORT_TABLES = {
    "columns": profile_processed_columns,
    "classes": classes,
    "feature_correlations": measure_correlations,
    "label_correlations": sentiment_correlations,
    "histograms": density_histograms,
    "top_values": commonest_values,
    "top_words": top_words_by_label,
    "segment_rates": segment_rates,
}


def write_processed_report(reviews: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all report tables and return them by name. `reviews` should be processed and materialized."""

    def write_report_table(name: str) -> DataFrame:
        return write_table(REPORT_TABLES[name](reviews), f"{folder}/{name}")

    return dict(
        zip(
            REPORT_TABLES,
            map_concurrently(reviews.sparkSession, write_report_table, REPORT_TABLES),
        )
    )


def processed_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full processed-data report and return the column roles, missing counts and distinct counts."""
    folder = output_folder(spark, "processed_report", output_dir)
    return write_processed_report(
        materialize(get_processed_reviews(spark, data_dir)), folder
    )["columns"]


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sentiment class: size, balanced class weight, text length and exclamation rate."""
    return classes(get_processed_reviews(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to help identify redundant numeric features."""
    return measure_correlations(get_processed_reviews(spark, data_dir))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric and flag features by their correlation with sentiment."""
    return sentiment_correlations(get_processed_reviews(spark, data_dir))


def class_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of four numeric features between the sentiment classes."""
    return density_histograms(
        materialize(
            get_processed_reviews(spark, data_dir).select("label", *HISTOGRAM_FEATURES)
        )
    )


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each main categorical column."""
    return commonest_values(get_processed_reviews(spark, data_dir))


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in each sentiment class, before text cleaning."""
    return top_words_by_label(get_processed_reviews(spark, data_dir))


def positive_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive review rate by product category and by the `is_new` flag."""
    return segment_rates(get_processed_reviews(spark, data_dir))
