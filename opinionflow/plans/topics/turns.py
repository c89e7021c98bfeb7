"""Per-turn model response times within each topic of a chat session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from opinionflow.functions.numbers import nan_to_null
from opinionflow.operators.ordering import with_running_aggregates
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.sources.tables import read_table


def select_turns_and_resets(chat_events: DataFrame) -> DataFrame:
    """Select reset events and messages that have a response time. Resets are returned with null `llm_seconds`."""
    seconds = when(col("event_type") == "message", nan_to_null("llm_seconds"))
    filtered = chat_events.where(seconds.isNotNull() | (col("event_type") == "reset"))
    return filtered.select(
        "event_id", "session_id", "event_time", seconds.alias("llm_seconds")
    )


def number_turns(events: DataFrame) -> DataFrame:
    """Add `topic_no` and `turn_no` to the output of `select_turns_and_resets`. Expects complete, deduplicated sessions."""
    order_by = [unix_micros("event_time"), "event_id"]
    is_turn = col("llm_seconds").isNotNull().cast("int")
    topics = with_running_aggregates(
        events, ["session_id"], order_by, sums={"resets": 1 - is_turn}
    )
    turns = with_running_aggregates(
        topics, ["session_id", "resets"], order_by, sums={"turn_no": is_turn}
    )
    topic_no = (col("resets") + 1).cast("int").alias("topic_no")
    return turns.select(*events.columns, topic_no, col("turn_no").cast("int"))


def drop_resets(numbered_events: DataFrame) -> DataFrame:
    """Drop reset events, leaving only the numbered turns."""
    turns = numbered_events.dropna(subset=["llm_seconds"])
    return turns.select("event_id", "session_id", "topic_no", "turn_no", "llm_seconds")


def session_turn_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response times of all historical chat sessions, numbered by topic and turn, as a batch job."""
    events = select_turns_and_resets(
        read_table(spark, data_dir, "chat_events")
    ).distinct()
    return drop_resets(number_turns(materialize_if_large(events)))
