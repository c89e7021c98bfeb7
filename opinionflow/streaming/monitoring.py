"""Streaming counters, rates and alerts computed from the service's metric events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_micros

from opinionflow.plans.monitoring import rates
from opinionflow.plans.monitoring.alerts import (
    AlertRule,
    count_errors_per_minute,
    find_state_changes,
)
from opinionflow.sources.merge_table import PARTITION, MergeTable
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import output_folder
from opinionflow.sources.tables import stream_table
from opinionflow.streaming.runner import StreamSettings, cached, run_stream

MAX_DELAY_MINUTES = 10
MINUTES_PER_DAY = 24 * 60

TOTALS_SCHEMA = "app_id bigint, series string, labels string, total double"
RATES_SCHEMA = """app_id bigint, window_end timestamp, metric string, layer string, outcome string, kind string,
    event_count bigint, per_minute double"""
CHANGES_SCHEMA = "app_id bigint, changed_at timestamp, from_state string, to_state string, error_count bigint"
ERRORS_SCHEMA = "app_id bigint, minute bigint, errors bigint"
MIN_MINUTE = -(2**62)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ID. No watermark is set, as it would drop valid events when files arrive out of order."""
    return events.dropDuplicates(["event_id"])


def _day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _is_on_time(max_delay_minutes: int) -> Column:
    return (
        unix_micros("received_at") - unix_micros("event_time")
        <= max_delay_minutes * 60_000_000
    )


def _accumulate_totals(
    existing_df: DataFrame, batch_df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Return updated running totals for only the keys present in the batch."""
    matched_df = existing_df.join(batch_df, keys, "left_semi").select(*batch_df.columns)
    return (
        batch_df.union(matched_df).groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    )


def monitor_service_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update each app's cache counters, error counters and latency histogram.

    Duplicates are dropped however late they arrive, so all event IDs stay in the state store, partitioned by ID.
    """
    folder = output_folder(spark, "monitor_service", output_dir)
    table = MergeTable(
        spark, f"{folder}/totals", TOTALS_SCHEMA, ["app_id", "series", "labels"]
    )
    events = stream_table(spark, data_dir, "metric_events", stream.files_per_batch)
    totals = rates.service_totals(
        _deduplicate_events(
            events.where(rates.is_counter_event() | rates.is_latency_event())
        )
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch_df)

    run_stream(
        totals, upsert_totals, folder, stream, output_mode="update", growing_state=True
    )
    return table.read()


def event_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    range_minutes: int = rates.RANGE_MINUTES,
    max_delay_minutes: int = MAX_DELAY_MINUTES,
) -> DataFrame:
    """Update sliding-window cache and error rates, routing events over `max_delay_minutes` late to `late_events`."""
    folder = output_folder(spark, "event_rates", output_dir)
    keys = ["app_id", "window_end", *rates.RATE_LABELS]
    table = MergeTable(
        spark,
        f"{folder}/rates",
        RATES_SCHEMA,
        keys,
        _day(rates.to_epoch_minute("window_end")),
    )
    is_on_time = _is_on_time(max_delay_minutes)

    def upsert_rates(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events:
            write_table(
                events.where(~is_on_time), f"{folder}/late_events/batch={batch_id}"
            )
            counts = rates.window_counts(
                events.where(is_on_time & rates.is_counter_event()), range_minutes
            )
            totals = _accumulate_totals(
                table.read_near(counts), counts, keys, "event_count"
            )
            table.merge(batch_id, rates.with_rate(totals, range_minutes))

    events = stream_table(spark, data_dir, "metric_events", stream.files_per_batch)
    run_stream(
        _deduplicate_events(events), upsert_rates, folder, stream, growing_state=True
    )
    return table.read()


class AlertTracker:
    """Counts errors per minute and emits alert state transitions once the allowed lateness has passed.

    Pending and firing states are derived from the last few minutes of stored counts, so they survive restarts. If an
    out-of-order file has events for minutes that were already emitted, those minutes are re-evaluated and corrected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule,
        max_delay_minutes: int = MAX_DELAY_MINUTES,
    ):
        change_day = _day(rates.to_epoch_minute("changed_at"))
        error_day = _day(col("minute"))
        self.changes = MergeTable(
            spark,
            f"{folder}/alerts",
            CHANGES_SCHEMA,
            ["app_id", "changed_at"],
            change_day,
        )
        self._errors = MergeTable(
            spark,
            f"{folder}/error_counts",
            ERRORS_SCHEMA,
            ["app_id", "minute"],
            error_day,
        )
        self._rule = rule
        self._max_delay_minutes = max_delay_minutes

    def count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch's error counts, and record the latest arrival time and the minute range pending evaluation."""
        with cached(batch_df) as events:
            counts = count_errors_per_minute(
                events.where(_is_on_time(self._max_delay_minutes))
            )
            (latest_arrival,) = events.agg(
                F.max(rates.to_epoch_minute("received_at"))
            ).first()
            if latest_arrival is None:
                return
            first_minute, last_minute = counts.agg(
                F.min("minute"), F.max("minute")
            ).first()
            metadata = self._errors.notes()
            is_evaluated = metadata.get("batch") == self.changes.notes().get("batch")
            self._errors.merge(
                batch_id,
                _accumulate_totals(
                    self._errors.read_near(counts), counts, self._errors.keys, "errors"
                ),
                batch=batch_id,
                arrived=max(latest_arrival, metadata.get("arrived", latest_arrival)),
                first_new=min(
                    {
                        first_minute,
                        None if is_evaluated else metadata["first_new"],
                        latest_arrival,
                    }
                    - {None}
                ),
                last_error=max(
                    {last_minute, metadata.get("last_error"), MIN_MINUTE} - {None}
                ),
            )

    def announce(self, input_ends: bool = False) -> None:
        """Merge state transitions into the alert table. With `input_ends`, evaluate until every app is 'ok'."""
        metadata = self._errors.notes()
        lookback = self._rule.memory_minutes
        if not metadata:
            return
        high_water_mark = self.changes.notes().get("settled_minute", MIN_MINUTE)
        cutoff = (
            metadata["last_error"] + lookback + 1
            if input_ends
            else metadata["arrived"] - self._max_delay_minutes
        )
        start = min(high_water_mark + 1, metadata["first_new"])
        end = max(high_water_mark, cutoff)
        partition_filter = col(PARTITION) >= (start - lookback) // MINUTES_PER_DAY
        errors = self._errors.read(partition_filter).where(
            col("minute") >= start - lookback
        )
        emitted = self.changes.read(partition_filter).where(
            rates.to_epoch_minute("changed_at") >= start
        )
        computed = find_state_changes(errors, self._rule).where(
            col("minute").between(start, end)
        )
        with cached(
            computed.withColumn("changed_at", rates.from_epoch_minute("minute")).select(
                *emitted.columns
            )
        ) as changes:
            upserts = changes.subtract(emitted)
            deletes = emitted.join(changes, self.changes.keys, "left_anti")
            self.changes.merge(
                None, upserts, deletes, settled_minute=end, batch=metadata["batch"]
            )


def error_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    rule: AlertRule = AlertRule(),
    input_ends: bool = False,
) -> DataFrame:
    """Fire and resolve error-rate alerts from the event stream, emitting each state transition once.

    A backlog is fully counted before any transitions are emitted, so its file order does not matter.
    Alerts still active at the end of the input carry over to the next run with the same `output_dir`. With
    `input_ends`, or without an `output_dir` to resume from, evaluation continues until all alerts are resolved.
    """
    folder = output_folder(spark, "error_alerts", output_dir)
    tracker = AlertTracker(spark, folder, rule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tracker.count(batch_df, batch_id)
        if stream.interval_seconds is not None:
            tracker.announce()

    events = stream_table(spark, data_dir, "metric_events", stream.files_per_batch)
    events = events.select("event_id", "app_id", "event_time", "received_at", "metric")
    # Non-error events only advance the latest arrival time, so they need no deduplication state.
    is_error = col("metric") == "errors"
    deduplicated_df = _deduplicate_events(events.where(is_error)).union(
        events.where(~is_error)
    )
    run_stream(deduplicated_df, process_batch, folder, stream, growing_state=True)
    tracker.announce(input_ends or output_dir is None)
    return tracker.changes.read()
