"""Clean the train and test sets: full cleaning for bag-of-words features, light cleaning for word embeddings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opinionflow.operators.text_cleaning import TextCleaner, clean_lightly
from opinionflow.plans.reviews.preprocess import get_processed_reviews
from opinionflow.plans.reviews.split import with_split, write_splits
from opinionflow.session import run_concurrently
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table


@dataclass(frozen=True)
class CleanSettings:
    """The text columns to clean and the minimum token length to keep."""

    text_columns: tuple[str, ...] = ("review_text", "review_title")
    min_token_length: int = 2


def _texts(df: DataFrame, settings: CleanSettings, prefix: str) -> DataFrame:
    renamed_cols = [
        col(name).alias(prefix + name.removeprefix("review_"))
        for name in settings.text_columns
    ]
    return df.select("review_id", *renamed_cols)


def clean_review_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Normalise texts and titles for bag-of-words features: contractions, markup, negations, stop words and lemmas."""
    reviews_df, cleaner = run_concurrently(
        spark,
        lambda: with_split(materialize(get_processed_reviews(spark, data_dir))),
        lambda: TextCleaner(
            read_table(spark, data_dir, "lexicon"), settings.min_token_length
        ),
    )
    cleaned_df = cleaner.clean(reviews_df, settings.text_columns, "review_id")
    output_path = output_folder(spark, "clean_review_text", output_dir)
    return _texts(
        write_splits(cleaned_df, f"{output_path}/reviews"), settings, "clean_"
    )


def clean_review_text_light(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Strip markup and punctuation from texts and titles for word embeddings, keeping stop words and inflections."""
    cleaned_df = clean_lightly(
        with_split(materialize(get_processed_reviews(spark, data_dir))),
        settings.text_columns,
    )
    output_path = output_folder(spark, "clean_review_text_light", output_dir)
    return _texts(
        write_splits(cleaned_df, f"{output_path}/reviews"), settings, "light_"
    )
