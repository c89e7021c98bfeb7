"""Error-rate alerting: an alert fires once the rate has exceeded a threshold for a minimum duration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from opinionflow.operators.ordering import with_row_number
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.plans.monitoring.rates import (
    RANGE_MINUTES,
    to_epoch_minute,
    from_epoch_minute,
    deduplicate_events,
    sliding_sums,
)
from opinionflow.sources.tables import read_table


@dataclass(frozen=True)
class AlertRule:
    """Alert when the errors per second over `range_minutes` stay above `threshold` for `hold_minutes`."""

    threshold: float = 0.05
    range_minutes: int = RANGE_MINUTES
    hold_minutes: int = 2

    def __post_init__(self):
        if self.threshold < 0 or self.range_minutes < 1 or self.hold_minutes < 0:
            raise ValueError(
                "threshold and holding time must not be negative, and the range must be positive"
            )

    @property
    def memory_minutes(self) -> int:
        """The lookback period, in minutes, within which errors can still affect a state transition."""
        return self.range_minutes + self.hold_minutes + 1


def count_errors_per_minute(events_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into (app_id, minute, errors) rows."""
    errors_df = events_df.where(col("metric") == "errors")
    return errors_df.groupBy(
        "app_id", to_epoch_minute("event_time").alias("minute")
    ).agg(count("*").alias("errors"))


def evaluate_rule(per_minute_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute `rate` and `breach` for each minute whose window contains errors; omitted minutes are not breaches."""
    windowed_df = sliding_sums(
        per_minute_df, ["app_id"], ["errors"], rule.range_minutes
    )
    rate = col("errors") / (60 * rule.range_minutes)
    return windowed_df.withColumns({"rate": rate, "breach": rate > rule.threshold})


def find_alert_periods(per_minute_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return one row per run of consecutive breaches."""
    breaches_df = materialize_if_large(
        evaluate_rule(per_minute_df, rule).where("breach")
    )
    numbered_df = with_row_number(breaches_df, ["app_id"], ["minute"], "breach_no")
    first_minute = F.min("minute")
    last_minute = F.max("minute")
    firing_minute = first_minute + rule.hold_minutes
    periods_df = numbered_df.groupBy(
        "app_id", (col("minute") - col("breach_no")).alias("run")
    ).agg(
        from_epoch_minute(first_minute).alias("pending_at"),
        when(firing_minute <= last_minute, from_epoch_minute(firing_minute)).alias(
            "fired_at"
        ),
        from_epoch_minute(last_minute + 1).alias("resolved_at"),
        F.max("rate").alias("peak_rate"),
    )
    return periods_df.drop("run")


def find_state_changes(per_minute_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return an (app_id, minute, from_state, to_state, error_count) row for each alert state transition.

    The state at a given minute depends only on the last `hold_minutes` + 1 evaluations. Each breach is
    exploded to the few minutes it can affect, which avoids an ordered scan of each app's history.
    """
    hold_minutes = rule.hold_minutes
    age = col("age")
    ages = sequence(lit(0), when(col("breach"), hold_minutes + 1).otherwise(0))
    evaluations_df = evaluate_rule(per_minute_df, rule).withColumn("age", explode(ages))

    def get_state(minutes_ago: int) -> Column:
        is_breached = bool_or(col("breach") & (age == minutes_ago))
        is_firing = (
            count_if(
                col("breach") & age.between(minutes_ago, minutes_ago + hold_minutes)
            )
            > hold_minutes
        )
        return when(is_firing, "firing").when(is_breached, "pending").otherwise("ok")

    states_df = evaluations_df.groupBy(
        "app_id", (col("minute") + age).alias("minute")
    ).agg(
        get_state(1).alias("from_state"),
        get_state(0).alias("to_state"),
        F.sum(when(age == 0, col("errors")).otherwise(0)).alias("error_count"),
    )
    return states_df.where(col("from_state") != col("to_state"))


def error_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return each period in which an app's error rate exceeded the threshold, and whether the alert fired."""
    return find_alert_periods(
        count_errors_per_minute(
            deduplicate_events(read_table(spark, data_dir, "metric_events"), "metric")
        ),
        rule,
    )
