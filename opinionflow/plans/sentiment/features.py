"""Feature engineering outputs as DataFrames. Each step is fitted on the training set and applied to both splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnan,
    lit,
    when,
)

from opinionflow.functions.binding import large_literal
from opinionflow.functions.numbers import is_finite
from opinionflow.ml import encoding, tabular
from opinionflow.ml.explain import display_name
from opinionflow.ml.feature_fitting import SCALERS, FeatureSettings, fit_base_spaces
from opinionflow.ml.feature_space import (
    CATEGORY_PREFIX,
    MISSING_CATEGORY,
    NUMERIC_PREFIX,
    TEXT_PREFIX,
)
from opinionflow.ml.selection import top_k_indices, chi_squared, fit_features
from opinionflow.ml.training_set import build_training_sets
from opinionflow.ml.vocabulary import fit_vocabularies
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_row_number
from opinionflow.operators.profiling import unpivot_columns
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.plans.reviews.preprocess import get_processed_reviews
from opinionflow.plans.reviews.split import get_train_rows
from opinionflow.plans.sentiment.dataset import prepare_model_input, with_mean_vector
from opinionflow.session import run_concurrently
from opinionflow.sources.local import from_columns, from_records
from opinionflow.sources.tables import read_table

DEFAULTS = FeatureSettings()
TEXT_ONLY = FeatureSettings(feature_set="text_only")
NON_TEXT = FeatureSettings(feature_set="non_text")
ROW_COLUMNS = ["review_id", "split", "label"]
SCALING_TYPE = "struct<fill: double, center: double, spread: double>"


def term_weights(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per review and vocabulary `term`, with the term count or TF-IDF as `weight`."""
    (space,) = fit_base_spaces(
        get_train_rows(df), replace(settings, feature_set="text_only")
    )
    encoded_df = df.select(
        *ROW_COLUMNS, encoding.encode_sparse_features(df.sparkSession, space).alias("x")
    )
    entries = encoded_df.select(
        *ROW_COLUMNS,
        inline(arrays_zip("x.indices", "x.values")).alias("index", "weight"),
    )
    term = get(large_literal(space.terms, "array<string>"), col("index"))
    return entries.select(*ROW_COLUMNS, term.alias("term"), "weight")


def scaled_values(df: DataFrame, scalers: Sequence[str]) -> DataFrame:
    """Return one row per review and numeric `feature`, with its `imputed` value and one column per scaler."""
    columns = DEFAULTS.tabular_columns(df)[0]
    params = {
        name: fits[0]
        for name, fits in tabular.scalings(get_train_rows(df), columns, scalers).items()
    }
    params_df = from_records(
        df.sparkSession,
        [
            {"feature": name, **{scaler: params[scaler][name] for scaler in scalers}}
            for name in params[scalers[0]]
        ],
        "feature string, "
        + ", ".join(f"{scaler} {SCALING_TYPE}" for scaler in scalers),
    )
    imputed = when(is_finite("value"), col("value")).otherwise(col(scalers[0]).fill)
    scaled_columns = [
        ((imputed - col(name).center) / col(name).spread).alias(name)
        for name in scalers
    ]
    values = unpivot_columns(df, ROW_COLUMNS, columns, "feature", "double").join(
        broadcast(params_df), "feature"
    )
    return values.select(
        *ROW_COLUMNS, "feature", imputed.alias("imputed"), *scaled_columns
    )


def one_hot_encode(df: DataFrame) -> DataFrame:
    """Return one row per review and categorical column, with the `category` and its one-hot index (`slot`).

    Categories unseen in training are dropped. The lookup stays in a DataFrame, so it supports any cardinality.
    """
    columns = DEFAULTS.tabular_columns(df)[1]
    categories = materialize_if_large(
        tabular.categories(get_train_rows(df), columns).drop("fit")
    )
    indexed_df = with_row_number(
        categories,
        [],
        [array_position(lit(columns), col("column_name")), "category"],
        "slot",
    )
    slot_lookup = indexed_df.withColumn("slot", (col("slot") - 1).cast("int"))
    values = unpivot_columns(df, ROW_COLUMNS, columns, "column_name", "string")
    values = values.withColumn("category", coalesce("value", lit(MISSING_CATEGORY)))
    encoded_df = lookup_join(
        values,
        slot_lookup,
        ["column_name", "category"],
        row_id=["review_id"],
        how="inner",
    )
    return encoded_df.select(*ROW_COLUMNS, "column_name", "category", "slot")


def build_feature_matrix(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return the non-zero matrix entries for the feature set, with each `feature` name prefixed by its block."""

    def format_block(
        entries: DataFrame, prefix: str, name: Column | str, value: Column
    ) -> DataFrame:
        feature = concat(lit(prefix), name)
        return entries.select(
            *ROW_COLUMNS, feature.alias("feature"), value.alias("feature_value")
        )

    def build_text() -> DataFrame:
        return format_block(
            term_weights(df, settings), TEXT_PREFIX, "term", col("weight")
        )

    def build_numeric() -> DataFrame:
        value = col(settings.scaler)
        return format_block(
            scaled_values(df, [settings.scaler]).where(value != 0),
            NUMERIC_PREFIX,
            "feature",
            value,
        )

    def build_one_hot() -> DataFrame:
        return format_block(
            one_hot_encode(df),
            CATEGORY_PREFIX,
            concat_ws("_", "column_name", "category"),
            lit(1.0),
        )

    builders = {
        "text_only": [build_text],
        "non_text": [build_numeric, build_one_hot],
        "all_features": [build_text, build_numeric, build_one_hot],
    }
    return reduce(
        DataFrame.union,
        run_concurrently(df.sparkSession, *builders[settings.feature_set]),
    )


def term_vocabulary(
    spark: SparkSession, data_dir: str, max_terms: int = DEFAULTS.max_terms
) -> DataFrame:
    """Return the most frequent terms in the cleaned training reviews, with counts and inverse document frequencies."""
    (vocabulary,) = fit_vocabularies(
        get_train_rows(prepare_model_input(spark, data_dir, TEXT_ONLY)), max_terms
    )
    columns = {
        "term_index": np.arange(vocabulary.num_rows),
        **dict(zip(vocabulary.column_names, vocabulary.columns)),
    }
    return from_columns(
        spark,
        columns,
        "term string, term_index int, total_count bigint, doc_count bigint, idf double",
    )


def bag_of_words_vectors(
    spark: SparkSession, data_dir: str, max_terms: int = DEFAULTS.max_terms
) -> DataFrame:
    """Return vocabulary term counts, with one row per review and term."""
    settings = replace(TEXT_ONLY, vectorizer="bow", max_terms=max_terms)
    counts = term_weights(prepare_model_input(spark, data_dir, settings), settings)
    return counts.select(
        "review_id", "split", "term", col("weight").cast("bigint").alias("term_count")
    )


def tfidf_vectors(
    spark: SparkSession, data_dir: str, max_terms: int = DEFAULTS.max_terms
) -> DataFrame:
    """Return L2-normalized TF-IDF vectors, with one row per review and term."""
    return term_weights(
        prepare_model_input(spark, data_dir, TEXT_ONLY),
        replace(TEXT_ONLY, max_terms=max_terms),
    ).drop("label")


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's mean pretrained word vector, or a zero vector if it has no in-vocabulary tokens."""
    lexicon = read_table(spark, data_dir, "lexicon")
    df = with_mean_vector(
        get_processed_reviews(spark, data_dir), lexicon, DEFAULTS.text_columns
    )
    return df.select("review_id", "known_tokens", col("embedding").alias("vector"))


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the training set median and apply each of the three scalers."""
    return scaled_values(prepare_model_input(spark, data_dir, NON_TEXT), SCALERS).drop(
        "label"
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns in sparse format. Categories unseen in training produce no row."""
    return one_hot_encode(prepare_model_input(spark, data_dir, NON_TEXT)).drop("label")


def assemble_feature_matrix(
    spark: SparkSession, data_dir: str, feature_set: str = "all_features"
) -> DataFrame:
    """Build a named sparse matrix of text, numeric and categorical features, or a 'text_only' or 'non_text' subset."""
    settings = FeatureSettings(feature_set=feature_set)
    return build_feature_matrix(
        prepare_model_input(spark, data_dir, settings), settings
    )


def select_best_features(
    spark: SparkSession, data_dir: str, count: int = DEFAULTS.top_features
) -> DataFrame:
    """Compute each feature's chi-squared score against the label and flag the top `count` (default 5,000)."""
    settings = FeatureSettings(top_features=count)
    train_df = get_train_rows(prepare_model_input(spark, data_dir, settings))
    (train_set,) = build_training_sets(train_df, fit_base_spaces(train_df, settings))
    names = train_set.space.names()
    scores = chi_squared(train_set)
    columns = {
        "feature": names,
        "display_name": list(map(display_name, names)),
        "chi2": scores,
        "selected": np.isin(np.arange(len(names)), top_k_indices(scores, names, count)),
    }
    scores_df = from_columns(
        spark,
        columns,
        "feature string, display_name string, chi2 double, selected boolean",
    )
    scores_df = scores_df.where(~isnan("chi2"))
    if sum(map(len, train_set.space.categories.values())) != count:
        return scores_df
    # Categories may have been pruned to the selection candidates. Score the rest without collecting to the driver.
    pruned_df = tabular.score_categories(
        train_df, list(train_set.space.categories)
    ).join(broadcast(scores_df), "feature", "anti")
    return scores_df.union(
        pruned_df.select(
            "feature", concat_ws("_", "column_name", "category"), "chi2", lit(False)
        )
    )


def _compute_components(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    df = prepare_model_input(spark, data_dir, settings)
    space = fit_features(get_train_rows(df), settings).space
    return df.select(
        "review_id", "split", encoding.components(spark, space).alias("components")
    )


def reduce_features_svd(
    spark: SparkSession, data_dir: str, components: int = DEFAULTS.components
) -> DataFrame:
    """Reduce the sparse feature matrix to dense components (default 100) using truncated SVD."""
    return _compute_components(
        spark,
        data_dir,
        FeatureSettings(selection="truncated_svd", components=components),
    )


def select_then_reduce_svd(
    spark: SparkSession,
    data_dir: str,
    count: int = 20_000,
    components: int = DEFAULTS.components,
) -> DataFrame:
    """Select the top `count` features by chi-squared score, then reduce them to dense SVD components (default 100)."""
    return _compute_components(
        spark,
        data_dir,
        FeatureSettings(selection="both", top_features=count, components=components),
    )
