"""Feature settings and the steps that fit feature spaces on the training data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from opinionflow.functions import text
from opinionflow.ml import tabular
from opinionflow.ml.feature_space import EMBEDDING, TERMS, FeatureSpace
from opinionflow.ml.fits import FitPlan
from opinionflow.ml.vocabulary import fit_vocabularies
from opinionflow.operators.profiling import numeric_columns, string_columns
from opinionflow.session import map_concurrently
from opinionflow.settings import require_choice

FEATURE_SETS = ("text_only", "non_text", "all_features")
VECTORIZERS = ("bow", "tfidf", "word2vec")
SCALERS = ("minmax", "standard", "robust")
SELECTIONS = ("none", "select_k_best", "truncated_svd", "both")

METADATA_COLUMNS = ("review_id", "label", "split", "fold")
MAX_CATEGORIES = 1_000_000


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for feature extraction, feature selection and dimensionality reduction on a reviews table.

    Truncated SVD fails if it does not converge within `svd_passes`.
    """

    feature_set: str = "all_features"
    vectorizer: str = "tfidf"
    max_terms: int = 50_000
    scaler: str = "minmax"
    selection: str = "select_k_best"
    top_features: int = 5_000
    components: int = 100
    svd_passes: int = 50
    seed: int = 42
    text_columns: tuple[str, ...] = ("review_text", "review_title")
    excluded: tuple[str, ...] = (
        "product_id",
        "brand_id",
        "product_name",
        "brand_name",
        "highlights",
        "ingredients",
        "primary_category",
        "size_label",
        "variation_value",
    )

    def __post_init__(self):
        require_choice("feature set", self.feature_set, FEATURE_SETS)
        require_choice("vectorizer", self.vectorizer, VECTORIZERS)
        require_choice("scaler", self.scaler, SCALERS)
        require_choice("selection", self.selection, SELECTIONS)

    @property
    def selects(self) -> bool:
        return self.selection in ("select_k_best", "both")

    @property
    def compresses(self) -> bool:
        return self.selection in ("truncated_svd", "both")

    def tabular_columns(self, df: DataFrame) -> tuple[list[str], list[str]]:
        """Infer the numeric and categorical feature columns from the schema."""
        candidates_df = df.drop(
            *METADATA_COLUMNS, TERMS, *self.text_columns, *self.excluded
        )
        return numeric_columns(candidates_df), string_columns(candidates_df)

    def document_terms(self) -> Column:
        """Return the terms of a row's cleaned text as one string, much cheaper to store and transfer than an array."""
        return text.terms(concat_ws(" ", *self.text_columns))


# Each step returns a subset of FeatureSpace fields per fit. Steps that compare equal produce identical results.


@dataclass(frozen=True)
class _VocabularyStep:
    max_terms: int

    def learn(self, df: DataFrame, fits: FitPlan) -> list[dict]:
        vocabularies = fit_vocabularies(df, self.max_terms, fits)
        return [
            {"terms": vocab["term"].to_pylist(), "idf": vocab["idf"].to_numpy()}
            for vocab in vocabularies
        ]


@dataclass(frozen=True)
class _EmbeddingStep:
    def learn(self, df: DataFrame, fits: FitPlan) -> list[dict]:
        return [
            {"embedding_size": df.schema[EMBEDDING].metadata["size"]}
            for _ in fits.numbers
        ]


@dataclass(frozen=True)
class _NumericStep:
    columns: tuple[str, ...]
    scaler: str

    def learn(self, df: DataFrame, fits: FitPlan) -> list[dict]:
        return [
            {"scalings": params}
            for params in tabular.scalings(df, self.columns, [self.scaler], fits)[
                self.scaler
            ]
        ]


@dataclass(frozen=True)
class _CategoricalStep:
    """Collects categories. If only `selected` features are kept, oversized results are prefiltered on the cluster."""

    columns: tuple[str, ...]
    selected: int | None

    def learn(self, df: DataFrame, fits: FitPlan) -> list[dict]:
        max_rows = MAX_CATEGORIES * len(fits.numbers)
        category_table = (
            tabular.categories(df, self.columns, fits).limit(max_rows + 1).toArrow()
        )
        if category_table.num_rows > max_rows:
            if self.selected is None:
                raise ValueError(
                    f"a model cannot hold over {MAX_CATEGORIES} categories; select among the features"
                )
            category_table = tabular.select_top_categories(
                df, self.columns, self.selected, fits
            ).toArrow()
        categories_by_fit = [
            {column: [] for column in self.columns} for _ in fits.numbers
        ]
        for fit_idx, column, category in zip(
            *category_table.sort_by("category").to_pydict().values()
        ):
            categories_by_fit[fit_idx][column].append(category)
        return [{"categories": categories} for categories in categories_by_fit]


def _build_steps(
    df: DataFrame, settings: FeatureSettings
) -> list[_VocabularyStep | _EmbeddingStep | _NumericStep | _CategoricalStep]:
    numeric_cols, categorical_cols = (
        ([], [])
        if settings.feature_set == "text_only"
        else settings.tabular_columns(df)
    )
    steps = []
    if settings.feature_set != "non_text":
        steps.append(
            _EmbeddingStep()
            if settings.vectorizer == "word2vec"
            else _VocabularyStep(settings.max_terms)
        )
    if numeric_cols:
        steps.append(_NumericStep(tuple(numeric_cols), settings.scaler))
    if categorical_cols:
        steps.append(
            _CategoricalStep(
                tuple(categorical_cols),
                settings.top_features if settings.selects else None,
            )
        )
    return steps


def fit_base_spaces(
    df: DataFrame, *variants: FeatureSettings, fits: FitPlan = FitPlan()
) -> list[FeatureSpace]:
    """Return one feature space per variant and fit, before feature selection and dimensionality reduction.

    Steps are deduplicated across variants and fitted concurrently.
    """
    steps_by_variant = [_build_steps(df, settings) for settings in variants]
    unique_steps = list(
        dict.fromkeys(step for steps in steps_by_variant for step in steps)
    )
    fitted = dict(
        zip(
            unique_steps,
            map_concurrently(
                df.sparkSession, lambda step: step.learn(df, fits), unique_steps
            ),
        )
    )
    spaces = []
    for settings, steps in zip(variants, steps_by_variant):
        for fit_idx in fits.numbers:
            space = FeatureSpace(
                **{
                    name: value
                    for step in steps
                    for name, value in fitted[step][fit_idx].items()
                }
            )
            spaces.append(
                replace(space, idf=None) if settings.vectorizer == "bow" else space
            )
    return spaces
