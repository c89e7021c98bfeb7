"""Prepare the cleaned reviews and train/test split used as input by every model job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from opinionflow.functions.text import light_clean
from opinionflow.ml.embeddings import with_embedding
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.feature_space import TERMS
from opinionflow.ml.model import SentimentModel
from opinionflow.operators.text_cleaning import TextCleaner
from opinionflow.plans.reviews.clean import CleanSettings
from opinionflow.plans.reviews.preprocess import PreprocessSettings, preprocess
from opinionflow.plans.reviews.split import get_test_rows, with_split
from opinionflow.settings import with_overrides
from opinionflow.sources.storage import materialize
from opinionflow.sources.tables import read_table


def with_mean_vector(
    reviews: DataFrame,
    lexicon: DataFrame,
    text_columns: Sequence[str],
    packed: bool = False,
) -> DataFrame:
    """Add `embedding` and `known_tokens` columns computed from the lightly cleaned, concatenated text columns."""
    tokens = concat_ws(" ", *map(light_clean, text_columns))
    return with_embedding(reviews, tokens, lexicon, "review_id", packed=packed)


@dataclass(frozen=True)
class PreprocessingPipeline:
    """Preprocessing steps that transform raw reviews into model input. They are saved with the model.

    `cleaned_columns` are cleaned in place. `text_columns` produce `terms` and, if `embeds` is set, an `embedding`.
    """

    text_columns: Sequence[str] = FeatureSettings.text_columns
    cleaned_columns: Sequence[str] = CleanSettings.text_columns
    min_token_length: int = CleanSettings.min_token_length
    has_terms: bool = True
    embeds: bool = False
    preprocess: PreprocessSettings = PreprocessSettings()

    @staticmethod
    def for_features(*variants: FeatureSettings) -> PreprocessingPipeline:
        """Build a pipeline for the text inputs required by any variant, with default preprocessing and cleaning."""
        columns = variants[0].text_columns
        vectorizers = {
            variant.vectorizer
            for variant in variants
            if variant.feature_set != "non_text"
        }
        needs_terms = bool(vectorizers - {"word2vec"})
        needs_embedding = "word2vec" in vectorizers
        return PreprocessingPipeline(
            columns, columns, has_terms=needs_terms, embeds=needs_embedding
        )

    @staticmethod
    def of_model(model: SentimentModel) -> PreprocessingPipeline:
        return with_overrides(PreprocessingPipeline(), model.preparation)

    def with_text_inputs(
        self, processed_df: DataFrame, lexicon: DataFrame
    ) -> DataFrame:
        df = processed_df
        if self.embeds:
            df = with_mean_vector(df, lexicon, self.text_columns, packed=True).drop(
                "known_tokens"
            )
        if self.has_terms:
            cleaned_df = TextCleaner(lexicon, self.min_token_length).clean(
                df, self.cleaned_columns, "review_id"
            )
            df = cleaned_df.withColumn(
                TERMS, FeatureSettings(text_columns=self.text_columns).document_terms()
            )
        return df

    def rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the reviews table and apply the preprocessing steps."""
        reviews, products, lexicon = (
            read_table(spark, data_dir, name)
            for name in ("reviews", "products", "lexicon")
        )
        return self.with_text_inputs(
            preprocess(reviews, products, self.preprocess), lexicon
        )

    def test_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return get_test_rows(with_split(materialize(self.rows(spark, data_dir))))


def prepare_model_input(
    spark: SparkSession,
    data_dir: str,
    *variants: FeatureSettings,
    keep_all: bool = False,
) -> DataFrame:
    """Return the processed reviews with a `split` column and the text inputs required by any variant.

    The data is materialized once so that each of the many fitting passes reads only the columns it needs.
    Columns not used for features are dropped unless `keep_all` is set.
    """
    settings = variants[0]
    df = PreprocessingPipeline.for_features(*variants).rows(spark, data_dir)
    unused_columns = [*settings.excluded, *settings.text_columns]
    if all(variant.feature_set == "text_only" for variant in variants):
        unused_columns += chain(*settings.tabular_columns(df))
    return with_split(materialize(df if keep_all else df.drop(*unused_columns)))
