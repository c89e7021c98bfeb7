"""Reports on the service's saved query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, try_subtract, when

from opinionflow.functions import json_values
from opinionflow.functions.numbers import ratio_or_zero
from opinionflow.functions.text import truncate_text
from opinionflow.operators.ordering import with_row_number, top_n_per_group
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.sources import history
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table

# Maximum number of queries and maximum label length for the chart and the list.
CHART_QUERIES, CHART_LABEL_CHARS = 15, 24
LIST_QUERIES, LIST_LABEL_CHARS = 10, 44
# Model answers faster than this are assumed to be cache hits.
CACHED_ANSWER_SECONDS = 0.3


def _entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return history.parse_entries(read_table(spark, data_dir, "history_log"), columns)


def parse_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved JSON results into typed, nested rows and write malformed entries to `quarantine`."""
    entries = materialize(
        history.read_entries(read_table(spark, data_dir, "history_log"))
    )
    write_table(
        history.unreadable_entries(entries),
        f"{output_folder(spark, 'parse_history', output_dir)}/quarantine",
    )
    return history.readable_entries(entries)


def history_query_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model latency and summary compression ratio per query, numbered within each installation."""
    columns = ("topic", "llm_seconds", "cache_hit", "original_chars", "summary_chars")
    entries = materialize_if_large(_entries(spark, data_dir, *columns))
    compression = ratio_or_zero("summary_chars", "original_chars").alias("compression")
    numbered = with_row_number(entries, ["app_id"], ["entry_id"], "query_no")
    return numbered.select("entry_id", "app_id", "query_no", *columns, compression)


def recent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's latest queries with truncated labels and counts of successful and failed sources."""
    entries = _entries(
        spark, data_dir, "topic", "sources_count", "errors_count", "llm_seconds"
    )
    topic = col("topic")
    return top_n_per_group(
        entries, ["app_id"], [desc("entry_id")], CHART_QUERIES, "recency"
    ).select(
        "app_id",
        "recency",
        "entry_id",
        truncate_text(topic, CHART_LABEL_CHARS).alias("chart_label"),
        when(
            col("recency") <= LIST_QUERIES, truncate_text(topic, LIST_LABEL_CHARS)
        ).alias("list_label"),
        try_subtract("sources_count", "errors_count").alias("ok_sources"),
        col("errors_count").alias("failed_sources"),
        "llm_seconds",
    )


def history_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cache hit statistics per installation, both from the stored flag and inferred from latency."""
    entries = history.with_fields(
        read_table(spark, data_dir, "history_log"), ["cache_hit", "llm_seconds"]
    )
    entry_count = count("*")
    hit_count = count_if(json_values.as_boolean(col("fields.cache_hit")))
    is_fast = json_values.as_number(col("fields.llm_seconds")) < CACHED_ANSWER_SECONDS
    return (
        entries.where(col("fields").isNotNull())
        .groupBy("app_id")
        .agg(
            entry_count.alias("entry_count"),
            hit_count.alias("hits"),
            (entry_count - hit_count).alias("misses"),
            (hit_count / entry_count).alias("hit_share"),
            count_if(is_fast).alias("fast_answers"),
        )
    )
