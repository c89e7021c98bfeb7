"""Explain model predictions and misclassifications using feature contributions."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, lit

from opinionflow.functions.text import strip_whitespace
from opinionflow.ml.explain import LinearExplainer
from opinionflow.ml.model import SentimentModel
from opinionflow.ml.search import METHODS
from opinionflow.operators.profiling import histogram
from opinionflow.operators.text_cleaning import TextCleaner
from opinionflow.plans.reviews.clean import CleanSettings
from opinionflow.plans.reviews.split import draw_sample
from opinionflow.plans.reviews.split import get_test_rows
from opinionflow.plans.sentiment.dataset import (
    PreprocessingPipeline,
    prepare_model_input,
)
from opinionflow.plans.sentiment.models import (
    prepare_default_train_test,
    fit_naive_bayes_model,
)
from opinionflow.plans.sentiment.tuning import (
    SHORT_NAMES,
    TuneSettings,
    tune,
    tuning_folder,
)
from opinionflow.session import map_concurrently
from opinionflow.settings import require_choice
from opinionflow.sources.run_log import TUNING_EXPERIMENT, Run, RunLog, latest_run
from opinionflow.sources.sinks import write_tables
from opinionflow.sources.storage import materialize
from opinionflow.sources.tables import read_table

SPREAD_BINS = 20


@dataclass(frozen=True)
class ExplainSettings:
    """Explanation settings: the tuned models to explain, output limits and an optional test sample size."""

    models: tuple[str, ...] = tuple(SHORT_NAMES)
    method: str = "grid_search"
    top_features: int = 20
    mistakes: int = 5
    features_per_mistake: int = 15
    sample_size: int | None = None
    seed: int = 42
    experiment: str = TUNING_EXPERIMENT

    def __post_init__(self):
        require_choice("search method", self.method, METHODS)
        for model in self.models:
            require_choice("model", model, SHORT_NAMES)

    def best_run(
        self, run_log: RunLog, model: str, models_under: str = ""
    ) -> Run | None:
        """Return the model's latest best run whose saved model path starts with `models_under`."""
        best_runs = run_log.search(
            self.experiment, model=model, method=self.method, is_best="true"
        )
        return latest_run(
            best_runs.where(col("artifacts")["model"].startswith(models_under))
        )


class ReviewTextLookup:
    """Looks up the original and cleaned text for a small set of reviews, cleaning only the requested rows."""

    def __init__(
        self,
        reviews: DataFrame,
        lexicon: DataFrame,
        settings: CleanSettings = CleanSettings(),
    ):
        self._columns = list(settings.text_columns)
        self._texts = reviews.select("review_id", *self._columns).fillna("")
        self._cleaner = TextCleaner(lexicon, settings.min_token_length)

    def add_to(self, misclassified: DataFrame) -> DataFrame:
        review_ids = {
            row.review_id for row in misclassified.select("review_id").collect()
        }
        full_text = strip_whitespace(concat_ws(" ", *self._columns))
        texts = self._texts.where(col("review_id").isin(review_ids)).withColumn(
            "original_text", full_text
        )
        texts = self._cleaner.clean(texts, self._columns, "review_id").withColumn(
            "cleaned_text", full_text
        )
        detail_columns = (
            "label",
            "predicted",
            "original_text",
            "cleaned_text",
            "feature",
            "contribution",
        )
        return misclassified.join(texts, "review_id").select(
            "review_id", "feature_rank", *detail_columns
        )


def explain(
    prepare_inputs: Callable[
        [PreprocessingPipeline], tuple[DataFrame, ReviewTextLookup]
    ],
    output_dir: str,
    run_log: RunLog,
    settings: ExplainSettings,
    models_under: str = "",
) -> DataFrame:
    """Write top features and misclassifications for each model's latest best run, and log both as run artifacts.

    `prepare_inputs` returns the test set and review text lookup for a saved model's preprocessing pipeline.
    """
    spark = run_log.spark
    inputs_lock = threading.Lock()

    @cache
    def get_inputs(
        pipeline: PreprocessingPipeline,
    ) -> tuple[DataFrame, ReviewTextLookup]:
        df, text_lookup = prepare_inputs(pipeline)
        return (
            df
            if settings.sample_size is None
            else draw_sample(df, settings.sample_size, settings.seed)
        ), text_lookup

    def explain_model(model: str) -> DataFrame:
        run = settings.best_run(run_log, model, models_under)
        if run is None:
            raise LookupError(
                f"{run_log.path} holds no best run of {model} by {settings.method}"
            )
        saved_model = SentimentModel.load(spark, run.artifacts["model"])
        with inputs_lock:
            test_df, text_lookup = get_inputs(
                PreprocessingPipeline.of_model(saved_model)
            )
        explainer = LinearExplainer(saved_model, test_df)
        top_features = explainer.top_features(settings.top_features)
        misclassified = text_lookup.add_to(
            explainer.mistakes(settings.mistakes, settings.features_per_mistake)
        )
        tables = {
            "top_features": top_features.coalesce(1),
            "misclassified": misclassified,
        }
        target = f"{output_dir}/{model}__{settings.method}"
        write_tables(tables, target)
        run_log.append(
            [
                replace(
                    run,
                    artifacts={
                        **run.artifacts,
                        **{name: f"{target}/{name}" for name in tables},
                    },
                )
            ]
        )
        return top_features.withColumns(
            {"model": lit(model), "best_params": lit(run.params["candidate"])}
        )

    all_top_features = reduce(
        DataFrame.union, map_concurrently(spark, explain_model, settings.models)
    )
    return all_top_features.where(col("ranking") == "absolute").select(
        "model",
        "feature_rank",
        "best_params",
        "feature",
        "weight",
        "mean_abs_contribution",
        "mean_contribution",
    )


def _texts(
    spark: SparkSession, data_dir: str, settings: CleanSettings = CleanSettings()
) -> ReviewTextLookup:
    return ReviewTextLookup(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "lexicon"),
        settings,
    )


def _build_naive_bayes_explainer(spark: SparkSession, data_dir: str) -> LinearExplainer:
    train_set, test_df = prepare_default_train_test(spark, data_dir)
    return LinearExplainer(fit_naive_bayes_model(train_set), test_df)


def explain_best_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ExplainSettings = ExplainSettings(),
    run_log: str | None = None,
) -> DataFrame:
    """Load the tuned models and report the features that drive their predictions and misclassifications.

    `output_dir` is the tuning job's output directory. Models without a logged best run are tuned first.
    """
    tuning_dir = tuning_folder(spark, data_dir, output_dir)
    runs = RunLog(spark, run_log or f"{tuning_dir}/runs")
    untuned_models = tuple(
        model for model in settings.models if settings.best_run(runs, model) is None
    )
    tune_settings = TuneSettings(
        models=untuned_models,
        methods=(settings.method,),
        experiment=settings.experiment,
    )
    test_dfs = {}
    if untuned_models:
        df = prepare_model_input(spark, data_dir, tune_settings.features)
        tune(df, f"{tuning_dir}/{settings.method}", runs, tune_settings)
        test_dfs[PreprocessingPipeline.for_features(tune_settings.features)] = (
            get_test_rows(df)
        )

    def prepare_inputs(
        pipeline: PreprocessingPipeline,
    ) -> tuple[DataFrame, ReviewTextLookup]:
        clean_settings = CleanSettings(min_token_length=pipeline.min_token_length)
        test_df = (
            test_dfs[pipeline]
            if pipeline in test_dfs
            else pipeline.test_rows(spark, data_dir)
        )
        return test_df, _texts(spark, data_dir, clean_settings)

    return explain(prepare_inputs, f"{tuning_dir}/explanations", runs, settings)


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test review's naive Bayes score into additive feature contributions."""
    return _build_naive_bayes_explainer(spark, data_dir).contributions()


def shap_top_features(
    spark: SparkSession, data_dir: str, count: int = ExplainSettings.top_features
) -> DataFrame:
    """Rank the naive Bayes model's top features by absolute and signed contribution."""
    return (
        _build_naive_bayes_explainer(spark, data_dir).top_features(count).drop("weight")
    )


def shap_value_spread(
    spark: SparkSession, data_dir: str, count: int = ExplainSettings.top_features
) -> DataFrame:
    """Return each top feature's contribution histogram over the test reviews containing it (beeswarm plot data)."""
    explainer = _build_naive_bayes_explainer(spark, data_dir)
    top_df = (
        explainer.top_features(count)
        .where(col("ranking") == "absolute")
        .select("feature", "feature_rank")
    )
    values = (
        explainer.contributions()
        .join(broadcast(top_df), "feature")
        .withColumnRenamed("contribution", "value")
    )
    group_keys = ["feature_rank", "feature"]
    return histogram(
        materialize(values.select(*group_keys, "value")), group_keys, SPREAD_BINS
    ).drop("value_count")


def misclassified_examples(
    spark: SparkSession, data_dir: str, settings: ExplainSettings = ExplainSettings()
) -> DataFrame:
    """Return the first test reviews (default five) misclassified by naive Bayes, with text and top contributions."""
    misclassified = _build_naive_bayes_explainer(spark, data_dir).mistakes(
        settings.mistakes, settings.features_per_mistake
    )
    return _texts(spark, data_dir).add_to(misclassified)
