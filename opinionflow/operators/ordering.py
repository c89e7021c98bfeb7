"""Skew-resistant row numbering, running aggregates and top-N selection over ordered groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from opinionflow.functions.binding import with_computed_column
from opinionflow.operators.sizing import is_broadcastable, estimate_shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 16_000
SAMPLES_PER_SLICE = 20


def descending_nulls_last(column: Column) -> list[Column]:
    """Return ascending sort keys that order a numeric column descending, with nulls last."""
    return [column.isNull(), -column]


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on small, fixed-size aggregates, such as one row per class."""
    return Window.partitionBy()


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    map-side, so a hot group shuffles only a few rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group; see `with_running_aggregates`."""
    return with_running_aggregates(df, keys, order_by, sums={output_col: lit(1)})


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` (including the current row), running `maxima` (excluding it) and group `totals`.

    `order_by` lists ascending sort keys that must be unique within a group. A plain window would sort each
    group in one task, so hot groups are range-partitioned into roughly equal slices using sampled keys. Each
    slice is aggregated independently, then combined with a one-row-per-slice summary of the preceding slices.
    A large `df` is scanned several times, so it should be materialized.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    group_key = _as_struct(keys or [lit(0)])
    sort_key = struct(group_key.alias("group"), _as_struct(order_by).alias("order"))
    input_df = df.withColumns({**sums, **maxima, **totals})
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundaries = (
        None if is_broadcastable(df) else _find_hot_group_boundaries(df, sort_key)
    )
    if boundaries is None:
        return input_df.withColumns(
            _build_window_aggregates(
                sums, maxima, totals, running_window.partitionBy(*keys)
            )
        )

    input_df = _with_slice(
        input_df.withColumn("_group", group_key), sort_key, *boundaries
    )
    partial_df = input_df.withColumns(
        _build_window_aggregates(
            sums, maxima, totals, running_window.partitionBy("_group", "_slice")
        )
    )
    slice_summary_df = (
        input_df.where(col("_slice").isNotNull())
        .groupBy("_group", "_slice")
        .agg(
            *[F.sum(name).alias(name) for name in (*sums, *totals)],
            *[F.max(name).alias(name) for name in maxima],
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = slice_summary_df.withColumns(
        _build_window_aggregates(sums, maxima, totals, preceding_window)
    ).select("_group", "_slice", struct(*sums, *maxima, *totals).alias("_carry"))
    carry = col("_carry")
    return (
        partial_df.join(broadcast(carry_df), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: coalesce(col(name) + carry[name], col(name), carry[name])
                for name in sums
            }
        )
        .withColumns({name: greatest(col(name), carry[name]) for name in maxima})
        .withColumns({name: coalesce(carry[name], col(name)) for name in totals})
        .drop("_group", "_slice", "_carry")
    )


def _as_struct(columns: Sequence[Column | str]) -> Column:
    exprs = [col(column) if isinstance(column, str) else column for column in columns]
    return struct(*[column.alias(f"k{index}") for index, column in enumerate(exprs)])


def _build_window_aggregates(sums, maxima, totals, window) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{name: F.sum(name).over(window) for name in sums},
        **{name: F.max(name).over(preceding_window) for name in maxima},
        **{name: F.sum(name).over(full_window) for name in totals},
    }


def _find_hot_group_boundaries(
    df: DataFrame, sort_key: Column
) -> tuple[Column, int] | None:
    """Return a sorted array of evenly spaced boundaries in hot groups and its length, or None if no group is hot.

    The boundaries are literals in the query plan, so a retried task assigns every row to the same slice.
    """
    sample_size = (
        min(SLICES_PER_TASK * estimate_shuffle_partitions(df), MAX_SLICES)
        * SAMPLES_PER_SLICE
    )
    # Downsample first; otherwise every task would send a full-size sample to the top-k.
    sort_keys_df = df.select(sort_key.alias("place"))
    stride = max(df.count() // sample_size, 1)
    sample_df = (
        sort_keys_df.where(xxhash64("place") % stride == 0)
        .orderBy(xxhash64("place"))
        .limit(sample_size)
    )

    def is_boundary(candidate: Column, index: Column) -> Column:
        neighbour = get("sample", index - SAMPLES_PER_SLICE // 2)
        return (index % SAMPLES_PER_SLICE == 0) & (
            neighbour["group"] == candidate["group"]
        )

    sorted_sample_df = sample_df.agg(sort_array(collect_list("place")).alias("sample"))
    boundary_keys = F.filter("sample", is_boundary)
    boundaries_json, num_boundaries = sorted_sample_df.select(
        to_json(boundary_keys), size(boundary_keys)
    ).first()
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sample_df.schema["place"].dataType))
    )
    return (boundaries, num_boundaries) if num_boundaries else None


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add `_slice`: the number of boundaries at or before the row's sort key, or null if its group has none."""
    # Unroll the binary search into one projection per step so that Spark can generate code for it.
    index = col("_passed")
    search_df = df.withColumns({"_place": sort_key, "_passed": lit(0)})
    for step in (2**power for power in reversed(range(num_boundaries.bit_length()))):
        should_advance = get(boundaries, index + (step - 1)) <= col("_place")
        search_df = search_df.withColumn(
            "_passed", when(should_advance, index + step).otherwise(index)
        )
    is_hot_group = (get(boundaries, index - 1)["group"] == col("_group")) | (
        get(boundaries, index)["group"] == col("_group")
    )
    return with_computed_column(search_df, "_slice", when(is_hot_group, index)).drop(
        "_place", "_passed"
    )
