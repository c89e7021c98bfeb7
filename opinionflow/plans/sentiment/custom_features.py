"""Model training with user-defined feature steps, including two example steps."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from opinionflow.functions.text import NEGATION_PREFIX
from opinionflow.ml.custom_steps import FunctionEstimator, PandasFunctionTransformer
from opinionflow.ml.model import SentimentModel
from opinionflow.operators.quantiles import QUARTILES, exact_quantiles
from opinionflow.plans.reviews.split import get_train_rows
from opinionflow.plans.sentiment.dataset import prepare_model_input
from opinionflow.plans.sentiment.training import Step, TrainSettings, fit_model
from opinionflow.sources.storage import output_folder

PRICE_BANDS = ("budget", "lower", "upper", "premium")


def negation_share(cleaned: pd.Series) -> pd.Series:
    """Return the fraction of negated tokens in each cleaned text."""
    return cleaned.str.count(NEGATION_PREFIX) / (cleaned.str.count(" ") + 1)


def fit_price_quartiles(train: DataFrame) -> list[float | None]:
    """Compute the exact price quartiles of the training set."""
    return list(exact_quantiles(train, [], "price_usd", QUARTILES).first())


def add_price_band(rows: DataFrame, quartiles: list[float | None]) -> DataFrame:
    """Add a `price_band` column that bins each price by the training set quartiles."""
    band_index = sum(
        (col("price_usd") > lit(quartile)).cast("int") for quartile in quartiles
    )
    return rows.withColumn("price_band", get(lit(list(PRICE_BANDS)), band_index))


def example_steps() -> list[Step]:
    """Return two example steps: a row-wise transformer and an estimator that requires fitting."""
    return [
        PandasFunctionTransformer(negation_share, ["review_text"], "negation_share"),
        FunctionEstimator(fit_price_quartiles, add_price_band),
    ]


def apply_custom_feature_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[Step] | None = None,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Fit custom steps and the classifier on the training set, save them as one model, then reload and apply it.

    Steps receive all processed columns, with the text already cleaned. The result contains, for each review,
    the columns added by the steps and the prediction that uses them.
    """
    path = f"{output_folder(spark, 'custom_model', output_dir)}/model"
    df = prepare_model_input(spark, data_dir, settings.features, keep_all=True)
    fit_model(
        get_train_rows(df), settings, example_steps() if steps is None else steps
    ).save(spark, path)
    predictions = SentimentModel.load(spark, path).predict(df)
    return predictions.select(
        "review_id", "split", "label", *predictions.drop(*df.columns).columns
    )
