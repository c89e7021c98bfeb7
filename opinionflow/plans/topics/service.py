"""End-to-end summary service job, covering the three caches, the history log and metric events."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
)

from opinionflow.functions.html import extract_main_text
from opinionflow.operators.completions import CallSettings
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_row_number
from opinionflow.plans.topics import sources
from opinionflow.plans.topics.caches import (
    SCRAPE_CACHE,
    SEARCH_CACHE,
    CacheSettings,
    replay_pages,
    replay_searches,
)
from opinionflow.plans.topics.summaries import model_summaries, save_results
from opinionflow.session import run_concurrently
from opinionflow.sources.language_models import LanguageModel
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table, table_path

EVENT_FIELDS = {
    "metric": "string",
    "layer": "string",
    "outcome": "string",
    "kind": "string",
    "llm_seconds": "double",
}


def _event(**values: Column | str) -> Column:
    return struct(
        *[
            lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in EVENT_FIELDS.items()
        ]
    )


def _lookup_event(layer: str, outcome: Column) -> Column:
    return _event(metric="cache_events", layer=layer, outcome=outcome)


def _error_event_if(condition: Column, kind: str) -> Column:
    return when(condition, _event(metric="errors", kind=kind))


def request_events(results: DataFrame) -> DataFrame:
    """Return each request's metric events, numbered from 1 in order: the search, each source, then the model."""
    error = col("error")
    succeeded = col("error").isNull()
    search_events = array(
        _lookup_event("search", col("search_outcome")),
        _error_event_if(error == "search_failed", "search"),
    )
    scrape_events = transform(
        "sources",
        lambda page: array(
            _lookup_event("scrape", page.outcome),
            _error_event_if(page.error.isNotNull(), "scrape"),
        ),
    )
    llm_events = array(
        when(succeeded, _event(metric="llm_seconds", llm_seconds=col("llm_seconds"))),
        when(
            succeeded,
            _lookup_event("llm", when(col("cache_hit"), "hit").otherwise("miss")),
        ),
        _error_event_if(error == "llm", "llm"),
    )
    all_events = array_compact(
        concat(search_events, coalesce(flatten(scrape_events), array()), llm_events)
    )
    events = posexplode(all_events).alias("place", "event")
    return results.select(
        "request_id", "app_id", col("requested_at").alias("event_time"), events
    ).select(
        "request_id",
        (col("place") + 1).alias("event_no"),
        "app_id",
        "event_time",
        "event.*",
    )


def to_metric_events(events: DataFrame) -> DataFrame:
    """Convert events to `metric_events` rows. IDs follow event order, so reruns and later requests do not change them."""
    numbered = with_row_number(
        events, [], [unix_micros("event_time"), "request_id", "event_no"], "event_id"
    )
    return numbered.select(
        "event_id",
        "app_id",
        "event_time",
        col("event_time").alias("received_at"),
        *EVENT_FIELDS,
    )


def _with_cached_search_results(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Join requests to the results served by the search cache. A cache hit clears the request's own search error."""
    outcomes = searches.select(
        "request_id", "served_id", col("outcome").alias("search_outcome")
    )
    search_results = requests.select(col("request_id").alias("served_id"), "kept")
    served_results = lookup_join(
        outcomes, search_results, ["served_id"], row_id=["request_id"]
    )
    joined = requests.drop("kept").join(served_results, "request_id")
    return joined.withColumn(
        "error", when(col("served_id").isNull(), col("error"))
    ).drop("served_id")


def topic_service_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
    calls: CallSettings = CallSettings(),
    search_cache: CacheSettings = SEARCH_CACHE,
    page_cache: CacheSettings = SCRAPE_CACHE,
) -> DataFrame:
    """Serve every topic request through the search, page and reply caches, and return the resulting metric events.

    Writes `search_cache`, `page_cache`, new model `replies`, and the `history_log` and `metric_events` tables to the
    output folder, which the history and monitoring jobs can use as input. Prompts missing from `model_replies` are
    sent to `language_model`; if none is given, those requests emit an 'llm' error without affecting other requests.
    """
    folder = output_folder(spark, "topic_service", output_dir)
    start_time = time.perf_counter()
    fetches = read_table(spark, data_dir, "page_fetches")
    requests = materialize(
        sources.clean_requests(read_table(spark, data_dir, "topic_requests"))
    )
    requests = materialize(
        _with_cached_search_results(
            requests, replay_searches(requests, search_cache, f"{folder}/search_cache")
        )
    )
    request_sources = sources.sources_with_downloads(requests, fetches)
    served_sources, pages = replay_pages(
        request_sources, fetches, page_cache, extract_main_text, f"{folder}/page_cache"
    )

    # A rerun processes the same requests, so charge stored replies to report the same usage as the first run.
    model_args = (
        data_dir,
        f"{folder}/replies",
        language_model,
        replace(calls, charge_stored=True),
    )
    results, used_pages = model_summaries(
        requests,
        materialize(served_sources),
        sources.truncate_pages(pages),
        *model_args,
    )
    events = materialize(request_events(results))
    run_concurrently(
        spark,
        lambda: save_results(results, used_pages, folder, start_time),
        lambda: write_table(
            to_metric_events(events), table_path(folder, "metric_events")
        ),
    )
    return events
