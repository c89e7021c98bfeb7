"""Fit categories and scaling parameters for tabular columns from their value counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from opinionflow.functions.numbers import is_finite
from opinionflow.ml.feature_space import CATEGORY_PREFIX, MISSING_CATEGORY, Scaling
from opinionflow.ml.fits import FitPlan
from opinionflow.operators.profiling import unpivot_columns
from opinionflow.operators.quantiles import QUARTILES, quantiles_from_counts
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.sources.local import from_records
from opinionflow.sources.storage import materialize

MEDIANS_SCHEMA = "fit int, column_name string, median double, low double, high double"


def _unpivot_with_fold(
    df: DataFrame, columns: Sequence[str], data_type: str, fits: FitPlan
) -> DataFrame:
    return unpivot_columns(
        df.select(fits.fold(), *columns), ["fold"], columns, "column_name", data_type
    )


def _value_counts(long_df: DataFrame, fits: FitPlan) -> DataFrame:
    """Return value counts as (column_name, value, fit, count) rows."""
    counts_df = long_df.groupBy("column_name", "value").agg(
        fits.counts().alias("counts")
    )
    return counts_df.select(
        "column_name", "value", posexplode("counts").alias("fit", "count")
    ).where("count > 0")


def categories(
    df: DataFrame, columns: Sequence[str], fits: FitPlan = FitPlan()
) -> DataFrame:
    """Return the distinct values seen by each fit as (fit, column_name, category) rows."""
    counts_df = _value_counts(
        _unpivot_with_fold(df, columns, "string", fits).fillna(
            {"value": MISSING_CATEGORY}
        ),
        fits,
    )
    return counts_df.select("fit", "column_name", col("value").alias("category"))


def score_categories(
    df: DataFrame, columns: Sequence[str], fits: FitPlan = FitPlan()
) -> DataFrame:
    """Return the `categories` rows with their `feature` name and `chi2` score against the label."""
    class_sizes = dict(
        df.select(fits.fold(), "label").groupBy("label").agg(fits.counts()).collect()
    )
    long_df = unpivot_columns(
        df.select(fits.fold(), "label", *columns),
        ["fold", "label"],
        columns,
        "column_name",
        "string",
    )
    label_aggs = {
        f"label{label}": fits.counts(col("label") == label) for label in class_sizes
    }
    counts_df = (
        long_df.groupBy(
            "column_name", coalesce("value", lit(MISSING_CATEGORY)).alias("category")
        )
        .agg(
            fits.counts().alias("totals"),
            *[agg_expr.alias(name) for name, agg_expr in label_aggs.items()],
        )
        .select("*", posexplode("totals").alias("fit", "total"))
        .where(col("total") > 0)
    )
    fit, chi2 = col("fit"), lit(0.0)
    total_rows = lit(
        [
            float(sum(sizes[fit_id] for sizes in class_sizes.values()))
            for fit_id in fits.numbers
        ]
    )[fit]
    for name, label_counts in zip(label_aggs, class_sizes.values()):
        expected = lit(list(map(float, label_counts)))[fit] / total_rows * col("total")
        chi2 += coalesce(
            try_divide((col(name)[fit] - expected) ** 2, expected), lit(0.0)
        )
    feature = concat(lit(CATEGORY_PREFIX), "column_name", lit("_"), "category")
    return counts_df.select(
        "fit", "column_name", "category", feature.alias("feature"), chi2.alias("chi2")
    )


def select_top_categories(
    df: DataFrame, columns: Sequence[str], k: int, fits: FitPlan = FitPlan()
) -> DataFrame:
    """Return the top `k` categories per fit, ranked as in feature selection, so no others could be selected."""
    scores_df = materialize(score_categories(df, columns, fits))
    sort_keys = format_string("%.8e", "chi2").cast("double").desc(), "feature"
    top_dfs = [
        scores_df.where(col("fit") == fit).orderBy(*sort_keys).limit(k)
        for fit in fits.numbers
    ]
    return reduce(DataFrame.union, top_dfs).select("fit", "column_name", "category")


def _compute_medians(counts_df: DataFrame) -> list[dict]:
    """Compute the median, minimum and maximum of the non-null values per fit and column."""
    min_max_aggs = F.min("value").alias("low"), F.max("value").alias("high")
    medians_df = quantiles_from_counts(
        counts_df.dropna(), ["fit", "column_name"], {"median": 0.5}, *min_max_aggs
    )
    return medians_df.toArrow().to_pylist()


def _with_imputed_statistics(medians: list[dict], counts_df: DataFrame) -> list[dict]:
    """Add the mean, standard deviation and quartiles, computed after imputing nulls with the median."""
    medians_df = from_records(counts_df.sparkSession, medians, MEDIANS_SCHEMA)
    imputed_df = (
        counts_df.join(broadcast(medians_df), ["fit", "column_name"])
        .groupBy(*medians_df.columns, coalesce("value", "median").alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    # Centring on the median avoids catastrophic cancellation, as it is within one standard deviation of the mean.
    offset = col("value") - col("median")
    moment1, moment2 = (
        F.sum(col("count") * offset**power) / F.sum("count") for power in (1, 2)
    )
    mean_std_aggs = (col("median") + moment1).alias("mean"), sqrt(
        moment2 - moment1**2
    ).alias("deviation")
    return (
        quantiles_from_counts(imputed_df, medians_df.columns, QUARTILES, *mean_std_aggs)
        .toArrow()
        .to_pylist()
    )


def _build_scaling(scaler: str, stats: dict) -> Scaling:
    if scaler == "minmax":
        center = stats["low"]
        scale = stats["high"] - stats["low"]
    elif scaler == "standard":
        center, scale = stats["mean"], stats["deviation"]
    else:
        center = stats["median"]
        scale = stats["q75"] - stats["q25"]
    return Scaling(stats["median"], center, scale or 1.0)


def scalings(
    df: DataFrame,
    columns: Sequence[str],
    scalers: Sequence[str],
    fits: FitPlan = FitPlan(),
) -> dict[str, list[dict[str, Scaling]]]:
    """Compute a `Scaling` per scaler and fit for every column with at least one finite value."""
    long_df = _unpivot_with_fold(df, columns, "double", fits).withColumn(
        "value", when(is_finite("value"), col("value"))
    )
    counts_df = materialize_if_large(_value_counts(long_df, fits))
    column_stats = _compute_medians(counts_df)
    if set(scalers) != {"minmax"}:
        column_stats = _with_imputed_statistics(column_stats, counts_df)
    fitted = {scaler: [{} for _ in fits.numbers] for scaler in scalers}
    for stats in sorted(
        column_stats, key=lambda row: columns.index(row["column_name"])
    ):
        for scaler in scalers:
            fitted[scaler][stats["fit"]][stats["column_name"]] = _build_scaling(
                scaler, stats
            )
    return fitted
