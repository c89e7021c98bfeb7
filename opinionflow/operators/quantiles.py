"""Exact quantiles computed without collecting a group's values into a single buffer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from opinionflow.operators.ordering import with_running_aggregates
from opinionflow.operators.sizing import materialize_if_large

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct non-null value per group, returning (keys, value, count) rows."""
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .count()
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate `value_counts` output to one row per group, with a column per quantile plus any `extra_aggs`.

    Quantile p is linearly interpolated at the 0-based position p * (n - 1) of the sorted values.
    Spark's `percentile` collects all distinct values of a group in one buffer; this function instead uses
    cumulative counts to find the two values around each position.
    """
    counts_df = materialize_if_large(counts_df)
    cumulative_df = with_running_aggregates(
        counts_df,
        keys,
        ["value"],
        sums={"_through": col("count")},
        totals={"_n": col("count")},
    )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("_n") - 1)
        lower = F.min(when(col("_through") > floor(position), col("value"))).cast(
            "double"
        )
        upper = F.min(when(col("_through") > ceil(position), col("value"))).cast(
            "double"
        )
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    return cumulative_df.groupBy(*keys).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()],
        *extra_aggs,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of `value_col` for each group with at least one non-null value."""
    return quantiles_from_counts(value_counts(df, keys, value_col), keys, probabilities)
