"""Column statistics, correlations and histograms, all using map-side aggregation before any shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType

from opinionflow.operators.quantiles import QUARTILES, exact_quantiles

# 2^14 HyperLogLog registers give a relative error of 0.8%; the quantile accuracy limits rank error to 0.05%.
SKETCH_REGISTER_BITS = 14
QUANTILE_ACCURACY = 2_000


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    data_type: str,
) -> DataFrame:
    """Unpivot `columns` to long format: `id_cols`, the column name in `variable_col`, and its `value`."""
    cast_df = df.selectExpr(
        *[f"`{id_}`" for id_ in id_cols],
        *[f"CAST(`{c}` AS {data_type}) AS `{c}`" for c in columns],
    )
    return cast_df.unpivot(list(id_cols), list(columns), variable_col, "value")


def _aggregate_per_column(
    df: DataFrame, statistics: dict[str, dict[str, str]]
) -> DataFrame:
    """Evaluate SQL aggregates, keyed by column and statistic name, in a single pass."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()],
        )
        for column, agg_exprs in statistics.items()
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_columns(
    df: DataFrame,
    target_col: str,
    id_cols: Collection[str],
    text_length_threshold: float,
) -> DataFrame:
    """Return each column's inferred role, `null_count`, `row_count` and, for strings, `mean_length`.

    Numeric columns are 'boolean' if they contain only 0 and 1, otherwise 'numeric'. Other columns are 'text'
    if their mean length exceeds `text_length_threshold`, otherwise 'categorical'.
    """
    numeric_cols = numeric_columns(df)
    string_cols = string_columns(df)
    profile_df = _aggregate_per_column(
        df,
        {
            column: {
                "row_count": "count(*)",
                "null_count": f"count(*) - count(`{column}`)",
                "mean_length": (
                    f"avg(length(`{column}`))"
                    if column in string_cols
                    else "double(NULL)"
                ),
                "beyond_flags": (
                    f"bool_or(`{column}` NOT IN (0, 1))"
                    if column in numeric_cols
                    else "boolean(NULL)"
                ),
            }
            for column in df.columns
        },
    )
    column_name = col("column_name")
    role = (
        when(column_name == target_col, "target")
        .when(column_name.isin(list(id_cols)), "id")
        .when(col("beyond_flags"), "numeric")
        .when(column_name.isin(numeric_cols), "boolean")
        .when(col("mean_length") > text_length_threshold, "text")
        .otherwise("categorical")
    )
    return profile_df.select(
        column_name, role.alias("column_role"), "null_count", "row_count", "mean_length"
    )


def approximate_profile(df: DataFrame, quantile_columns: Collection[str]) -> DataFrame:
    """Return each column's exact non-null `filled_count`, HyperLogLog `distinct_estimate` and approximate quartiles."""
    probabilities = ", ".join(map(str, QUARTILES.values()))

    def build_agg_exprs(column: str) -> dict[str, str]:
        hash_sql = f"IF(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
        quartiles_sql = f"percentile_approx(double(`{column}`), array({probabilities}), {QUANTILE_ACCURACY})"
        return {
            "filled_count": f"count(`{column}`)",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_REGISTER_BITS}))",
            "quartiles": (
                quartiles_sql
                if column in quantile_columns
                else "CAST(NULL AS array<double>)"
            ),
        }

    profile_df = _aggregate_per_column(
        df, {column: build_agg_exprs(column) for column in df.columns}
    )
    return profile_df.withColumns(
        {name: get("quartiles", i) for i, name in enumerate(QUARTILES)}
    ).drop("quartiles")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    aggregates = {
        "value_count": "count",
        "mean_value": "avg",
        "std_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    stats_df = _aggregate_per_column(
        df,
        {
            column: {
                name: f"{sql}(double(`{column}`))" for name, sql in aggregates.items()
            }
            for column in columns
        },
    )
    values_df = unpivot_columns(df, [], columns, "column_name", "double")
    quartiles_df = exact_quantiles(values_df, ["column_name"], "value", QUARTILES)
    return stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def count_null_columns(df: DataFrame) -> Column:
    """Return an expression that counts the null columns in each row of `df`."""
    return expr(" + ".join(f"int(`{column}` IS NULL)" for column in df.columns))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the `pair_rows` rows where both are non-null.

    The `correlation` is null if either column is constant on those rows.
    """
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)")
        .dropna()
        .groupBy("pair_no")
        .agg(
            count("*").alias("pair_rows"),
            when(has_variance, coefficient).alias("correlation"),
        )
    )
    pair_names = array(
        *[
            struct(lit(a).alias("feature_a"), lit(b).alias("feature_b"))
            for a, b in pairs
        ]
    )
    pairs_df = df.sparkSession.range(1).select(
        posexplode(pair_names).alias("pair_no", "pair")
    )
    return pairs_df.join(correlations_df, "pair_no", "left").select(
        "pair.*", coalesce("pair_rows", lit(0)).alias("pair_rows"), "correlation"
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    num_bins: int,
    *,
    series: tuple[str, Sequence] | None = None,
    padding: float = 0.0,
) -> DataFrame:
    """Count the `value` column in equal-width bins between each group's min and max, including empty bins.

    `series` gives a column and its values, which are counted separately over the same bins. A group with one
    distinct value has its range extended by `padding` on both sides; without padding it falls in the last bin.
    The result contains the keys, the series, bin_no, bin_start, bin_width, row_count and the group's value_count.
    Each group is a chart panel, so `keys` must have a low, fixed cardinality.
    """
    keys = list(keys)
    value = col("value")
    low = col("low")
    high = col("high")
    df = df.where(value.isNotNull())
    range_padding = when(F.min(value) == F.max(value), padding).otherwise(0.0)
    ranges_df = df.groupBy(*keys).agg(
        (F.min(value) - range_padding).alias("low"),
        (F.max(value) + range_padding).alias("high"),
        count("*").alias("value_count"),
    )
    bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    bin_keys = [*keys, "bin_no"]
    if series:
        bins_df = bins_df.withColumn(series[0], explode(lit(list(series[1]))))
        bin_keys = [*keys, series[0], "bin_no"]
    bin_no = least(
        floor(try_divide((value - low) * num_bins, high - low)), lit(num_bins - 1)
    ).cast("int")
    counts_df = (
        df.join(broadcast(ranges_df), keys)
        .withColumn("bin_no", bin_no)
        .groupBy(*bin_keys)
        .count()
    )
    bin_width = (high - low) / num_bins
    return bins_df.join(counts_df, bin_keys, "left").select(
        *bin_keys,
        (low + col("bin_no") * bin_width).alias("bin_start"),
        bin_width.alias("bin_width"),
        coalesce("count", lit(0)).alias("row_count"),
        "value_count",
    )
