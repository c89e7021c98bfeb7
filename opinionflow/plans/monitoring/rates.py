"""Counters, sliding-window rates and latency quantiles from the service's metric events.

Events are pre-aggregated per minute, so sliding windows fan out per-minute rows rather than raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from opinionflow.functions.numbers import is_finite
from opinionflow.functions.text import null_to_empty
from opinionflow.sources.tables import read_table

RANGE_MINUTES = 5
RATE_LABELS = ("metric", "layer", "outcome", "kind")
# Upper bounds of the latency histogram buckets, in seconds.
LATENCY_BOUNDS = (0.1, 0.3, 0.5, 1, 2, 5, 10, 20, 30, 60)
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95}


def to_epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch, independent of time zone."""
    return floor(unix_seconds(timestamp) / 60)


def from_epoch_minute(minute: Column | str) -> Column:
    """Convert an epoch minute from `to_epoch_minute` to the timestamp at the start of that minute."""
    return timestamp_seconds(
        lit(60) * (col(minute) if isinstance(minute, str) else minute)
    )


def is_counter_event() -> Column:
    """Return a predicate that matches cache events and errors."""
    return col("metric").isin("cache_events", "errors")


def is_latency_event() -> Column:
    """Return a predicate that matches model latency events with a finite value."""
    return (col("metric") == "llm_seconds") & is_finite("llm_seconds")


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Select the event key columns and `columns`, dropping duplicates. Redelivered rows match in all columns."""
    return events_df.select("event_id", "app_id", "event_time", *columns).distinct()


def sliding_sums(
    per_minute_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    range_minutes: int,
) -> DataFrame:
    """Sum per-minute values over sliding windows of `range_minutes`; the output `minute` is the window end."""
    window_ends = explode(sequence(col("minute") + 1, col("minute") + range_minutes))
    return (
        per_minute_df.withColumn("minute", window_ends)
        .groupBy(*keys, "minute")
        .agg(*[F.sum(c).alias(c) for c in value_cols])
    )


def window_counts(
    events_df: DataFrame, range_minutes: int = RANGE_MINUTES
) -> DataFrame:
    """Count cache and error events by app, window and labels. The input must already be deduplicated."""
    is_error = col("metric") == "errors"
    labelled_df = events_df.withColumns(
        {
            "layer": null_to_empty(when(~is_error, col("layer"))),
            "outcome": null_to_empty(when(~is_error, col("outcome"))),
            "kind": null_to_empty(when(is_error, col("kind"))),
            "minute": to_epoch_minute("event_time"),
        }
    )
    keys = ["app_id", *RATE_LABELS]
    per_minute_df = labelled_df.groupBy(*keys, "minute").agg(
        F.count("*").alias("event_count")
    )
    windowed_df = sliding_sums(per_minute_df, keys, ["event_count"], range_minutes)
    return windowed_df.select(
        "app_id",
        from_epoch_minute("minute").alias("window_end"),
        *RATE_LABELS,
        "event_count",
    )


def with_rate(counts_df: DataFrame, range_minutes: int = RANGE_MINUTES) -> DataFrame:
    """Add the `per_minute` event rate to the result of `window_counts`."""
    return counts_df.withColumn("per_minute", col("event_count") / range_minutes)


def histogram_quantile(
    probability: float, cumulative_counts: Column, total: Column
) -> Column:
    """Interpolate a quantile in the first bucket whose cumulative count reaches its rank, or return the last bound."""
    rank = probability * total
    bounds = lit([0.0, *map(float, LATENCY_BOUNDS)])
    counts = concat(lit([0]), cumulative_counts)
    bucket_index = size(F.filter(cumulative_counts, lambda count: count < rank))
    lower = get(bounds, bucket_index)
    upper = get(bounds, bucket_index + 1)
    lower_count = get(counts, bucket_index)
    upper_count = get(counts, bucket_index + 1)
    return coalesce(
        lower + (upper - lower) * (rank - lower_count) / (upper_count - lower_count),
        lower,
    )


def service_totals(events_df: DataFrame) -> DataFrame:
    """Compute all counters and the cumulative latency histogram per app from a deduplicated batch or stream."""

    def build_sample(
        series: str, labels: Column | str, amount: Column | float = 1.0
    ) -> Column:
        amount = lit(amount).cast("double")
        return struct(
            lit(series).alias("series"),
            lit(labels).alias("labels"),
            amount.alias("amount"),
        )

    seconds = col("llm_seconds")
    metric = col("metric")
    histogram = array(
        *[
            build_sample("llm_seconds_bucket", str(bound), seconds <= bound)
            for bound in LATENCY_BOUNDS
        ],
        build_sample("llm_seconds_bucket", "+Inf"),
        build_sample("llm_seconds_count", ""),
        build_sample("llm_seconds_sum", "", seconds),
    )
    cache_labels = concat_ws("/", null_to_empty("layer"), null_to_empty("outcome"))
    samples = (
        when(
            metric == "cache_events",
            array(build_sample("cache_events_total", cache_labels)),
        )
        .when(
            metric == "errors",
            array(build_sample("errors_total", null_to_empty("kind"))),
        )
        .when(is_latency_event(), histogram)
    )
    samples_df = events_df.select("app_id", inline(samples))
    return samples_df.groupBy("app_id", "series", "labels").agg(
        F.sum("amount").alias("total")
    )


def service_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each app's cache counters, error counters and latency histogram from all events."""
    return service_totals(
        deduplicate_events(
            read_table(spark, data_dir, "metric_events"), *RATE_LABELS, "llm_seconds"
        )
    )


def event_rates(
    spark: SparkSession, data_dir: str, range_minutes: int = RANGE_MINUTES
) -> DataFrame:
    """Compute cache hits, cache misses and errors per minute over a sliding window (five minutes by default)."""
    events_df = deduplicate_events(
        read_table(spark, data_dir, "metric_events").where(is_counter_event()),
        *RATE_LABELS,
    )
    return with_rate(window_counts(events_df, range_minutes), range_minutes)


def latency_quantiles(
    spark: SparkSession, data_dir: str, range_minutes: int = RANGE_MINUTES
) -> DataFrame:
    """Estimate each app's p50 and p95 model latency from histogram buckets, over a window that slides every minute."""
    latency_df = deduplicate_events(
        read_table(spark, data_dir, "metric_events").where(is_latency_event()),
        "llm_seconds",
    )
    buckets = {f"bucket_{index}": bound for index, bound in enumerate(LATENCY_BOUNDS)}
    per_minute_df = latency_df.groupBy(
        "app_id", to_epoch_minute("event_time").alias("minute")
    ).agg(
        F.count("*").alias("observations"),
        *[
            count_if(col("llm_seconds") <= bound).alias(name)
            for name, bound in buckets.items()
        ],
    )
    windowed_df = sliding_sums(
        per_minute_df, ["app_id"], ["observations", *buckets], range_minutes
    )
    cumulative_counts = array(*buckets)
    total = col("observations")
    quantiles = [
        histogram_quantile(p, cumulative_counts, total).alias(name)
        for name, p in LATENCY_QUANTILES.items()
    ]
    return windowed_df.select(
        "app_id", from_epoch_minute("minute").alias("window_end"), total, *quantiles
    )
