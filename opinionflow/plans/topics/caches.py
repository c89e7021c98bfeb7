"""Search and page caches shared by all installations of the service."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from opinionflow.functions.html import extract_main_text
from opinionflow.functions.keys import cache_key
from opinionflow.functions.text import null_to_empty
from opinionflow.operators.expiring_cache import (
    expiry_time,
    get_latest_writes,
    read_through,
    replay_cache,
)
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.plans.topics import sources
from opinionflow.session import run_concurrently
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder, write_json
from opinionflow.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_OPTIMISTIC_REPLAYS = 3


@dataclass(frozen=True)
class CacheSettings:
    """Key prefix and time to live (TTL) for a cache."""

    prefix: str
    lifetime_hours: float

    @property
    def lifetime(self) -> timedelta:
        return timedelta(hours=self.lifetime_hours)


SEARCH_CACHE = CacheSettings("search", 24)
SCRAPE_CACHE = CacheSettings("scrape", 7 * 24)


def _replay_lookups(
    lookups: DataFrame, cache: CacheSettings, result_id_column: str
) -> DataFrame:
    """Replay cache lookups in request order. Lookups with an `error` have no result to cache."""
    cacheable_id = when(col("error").isNull(), col(result_id_column))
    replayed = replay_cache(
        lookups,
        cache.lifetime,
        time="requested_at",
        lookup_id="request_id",
        result_id=cacheable_id,
    )
    return materialize(replayed)


def _save_cache(
    replayed: DataFrame, values: DataFrame, cache: CacheSettings, folder: str
) -> None:
    """Write the `cache` table from (served_id, value) rows, along with the hit and miss counts."""
    entries = (
        get_latest_writes(replayed, cache.lifetime)
        .join(values, "served_id")
        .select("cache_key", "value", "expires_at")
    )

    def write_outcome_counts() -> None:
        counts = {
            "hit": 0,
            "miss": 0,
            **dict(replayed.groupBy("outcome").count().collect()),
        }
        log.info("%s cache: %s", cache.prefix, counts)
        write_json(replayed.sparkSession, f"{folder}/outcomes.json", counts)

    run_concurrently(
        replayed.sparkSession,
        lambda: write_table(entries, f"{folder}/cache"),
        write_outcome_counts,
    )


def replay_searches(
    requests: DataFrame, cache: CacheSettings, folder: str
) -> DataFrame:
    """Replay `clean_requests` output and save the cache. `served_id` identifies the request whose reply was served."""
    key = cache_key(cache.prefix, null_to_empty("topic"), n=col("wanted"))
    lookups = materialize(
        requests.select(
            "request_id",
            "requested_at",
            key.alias("cache_key"),
            to_json("kept").alias("value"),
            "error",
        )
    )
    replayed = _replay_lookups(lookups.drop("value"), cache, "request_id")
    _save_cache(
        replayed,
        lookups.select(col("request_id").alias("served_id"), "value"),
        cache,
        folder,
    )
    return replayed


def replay_pages(
    page_requests: DataFrame,
    fetches: DataFrame,
    cache: CacheSettings,
    extract: sources.Extractor,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Replay `sources_with_downloads` output and save the cache. Return the served requests and extracted pages.

    Cache misses depend on which extractions fail. The replay optimistically assumes every non-empty download is
    readable, extracts those that would be cached, and reruns only for the pages whose extraction failed. Pages still
    failing after MAX_OPTIMISTIC_REPLAYS mostly miss anyway, so all their requested downloads are extracted.
    """
    failed_fetches = (
        fetches.where(null_to_empty("html") == "")
        .select("fetch_id", "html")
        .dropDuplicates(["fetch_id"])
    )
    pages = materialize(sources.with_page_text(failed_fetches, null_to_empty))
    pending = page_requests.withColumn("cache_key", cache_key(cache.prefix, col("url")))
    resolved_batches = []
    for attempt in count():
        if attempt == MAX_OPTIMISTIC_REPLAYS:
            unextracted_ids = (
                pending.select("fetch_id")
                .distinct()
                .join(pages, "fetch_id", "left_anti")
            )
            pages = pages.union(
                materialize(
                    sources.extract_referenced_pages(unextracted_ids, fetches, extract)
                )
            )
        lookups = materialize_if_large(
            sources.with_pages(pending, pages.drop("page_text"))
        )
        replayed = _replay_lookups(lookups, cache, "fetch_id")
        served = (
            replayed.select(col("served_id").alias("fetch_id"), "cache_key")
            .dropna()
            .distinct()
        )
        extracted = materialize(
            sources.extract_referenced_pages(
                served.join(pages, "fetch_id", "left_anti"), fetches, extract
            )
        )
        pages = pages.union(extracted)
        failed_pages = extracted.dropna(subset=["error"])
        if failed_pages.isEmpty():
            break
        retry_keys = served.join(failed_pages, "fetch_id", "left_semi").select(
            "cache_key", lit(True).alias("mistaken")
        )
        flagged = lookup_join(
            replayed, retry_keys.distinct(), ["cache_key"], row_id=["request_id"]
        )
        resolved_batches.append(
            flagged.where(col("mistaken").isNull()).drop("mistaken")
        )
        pending = materialize(flagged.where("mistaken").select(*pending.columns))
    replayed = reduce(DataFrame.unionByName, resolved_batches, replayed)
    _save_cache(
        replayed,
        pages.select("fetch_id", "page_text").toDF("served_id", "value"),
        cache,
        folder,
    )
    served_columns = {
        "fetch_id": col("served_id"),
        "error": when(col("served_id").isNull(), col("error")),
    }
    return (
        replayed.withColumns(served_columns).select(
            *page_requests.columns, "outcome", "written_at", "error"
        ),
        pages,
    )


def search_cache_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache: CacheSettings = SEARCH_CACHE,
) -> DataFrame:
    """Replay searches through a one-day cache, returning each outcome and the request whose reply was served."""
    requests = sources.clean_requests(read_table(spark, data_dir, "topic_requests"))
    replayed = replay_searches(
        requests, cache, output_folder(spark, "search_cache", output_dir)
    )
    return replayed.select(
        "request_id", "cache_key", "outcome", col("served_id").alias("served_by")
    )


def scrape_cache_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache: CacheSettings = SCRAPE_CACHE,
    extract: sources.Extractor = extract_main_text,
) -> DataFrame:
    """Replay page requests through a seven-day cache, reusing unexpired text and caching `extract` output on a miss."""
    fetches = read_table(spark, data_dir, "page_fetches")
    folder = output_folder(spark, "scrape_cache", output_dir)
    requests = sources.clean_requests(read_table(spark, data_dir, "topic_requests"))
    page_requests = sources.sources_with_downloads(requests, fetches).drop("title")
    served, _ = replay_pages(page_requests, fetches, cache, extract, folder)
    return served.select(
        "request_id", "source_no", "url", "outcome", "fetch_id", "written_at", "error"
    )


def _latest_readable_fetches(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each URL's latest readable download as `entry`, extracting older ones only if the latest has no text."""

    def get_latest_per_url(downloads: DataFrame) -> DataFrame:
        return downloads.groupBy("url").agg(
            F.max(struct("fetched_at", "fetch_id")).alias("entry")
        )

    def filter_readable(downloads: DataFrame) -> DataFrame:
        pages = sources.extract_referenced_pages(downloads, fetches).where(
            col("error").isNull()
        )
        return downloads.join(pages, "fetch_id", "left_semi")

    non_empty_fetches = fetches.where(col("html") != "").drop("html")
    versions = materialize(
        lookup_join(
            non_empty_fetches,
            urls.select("url"),
            ["url"],
            row_id=["fetch_id"],
            how="inner",
        )
    )
    latest_readable = materialize(
        filter_readable(get_latest_per_url(versions).select("url", "entry.*"))
    )
    return get_latest_per_url(
        latest_readable.unionByName(
            filter_readable(versions.join(latest_readable, "url", "left_anti"))
        )
    )


def scrape_cache_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache: CacheSettings = SCRAPE_CACHE,
) -> DataFrame:
    """Check all requested pages against the cache TTL and write the absent or expired ones to `downloads`."""
    fetches = read_table(spark, data_dir, "page_fetches")
    requests = sources.clean_requests(read_table(spark, data_dir, "topic_requests"))
    requested_urls = (
        sources.explode_search_results(requests)
        .groupBy("url")
        .agg(F.count("*").alias("request_count"))
    )
    entries = _latest_readable_fetches(requested_urls, fetches)
    now = fetches.agg(F.max("fetched_at")).scalar()
    expires_at = expiry_time(col("entry.fetched_at"), cache.lifetime)
    status = (
        when(col("entry").isNull(), "absent")
        .when(expires_at > now, "hit")
        .otherwise("expired")
    )
    folder = output_folder(spark, "scrape_cache_lookup", output_dir)
    url_statuses = write_table(
        requested_urls.join(entries, "url", "left").select(
            "url",
            "request_count",
            status.alias("status"),
            "entry.fetch_id",
            expires_at.alias("expires_at"),
        ),
        f"{folder}/pages",
    )
    write_table(
        url_statuses.where(col("status") != "hit").select(
            "url", "request_count", "status"
        ),
        f"{folder}/downloads",
    )
    return url_statuses


def cached_page_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache: CacheSettings = SCRAPE_CACHE,
    extract: sources.Extractor = extract_main_text,
) -> DataFrame:
    """Return each requested page's current text, using a read-through cache persisted in `output_dir` across runs.

    Only pages with a missing or expired entry are extracted, from their latest download. The latest fetch
    timestamp across all pages is used as the current time.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    requests = sources.clean_requests(read_table(spark, data_dir, "topic_requests"))
    urls = sources.explode_search_results(requests).select("url").distinct()
    lookups = materialize(
        urls.withColumn("cache_key", cache_key(cache.prefix, col("url")))
    )
    now = timestamp_micros(
        lit(fetches.agg(F.max(unix_micros("fetched_at"))).first()[0]).cast("bigint")
    )

    def load_page_texts(misses: DataFrame) -> DataFrame:
        latest_fetches = fetches.groupBy("url").agg(
            F.max(struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")
        )
        to_extract = materialize(misses.join(latest_fetches, "url"))
        pages = sources.extract_referenced_pages(to_extract, fetches, extract).join(
            to_extract, "fetch_id"
        )
        return pages.select("cache_key", col("page_text").alias("value"))

    cache_path = f"{output_folder(spark, 'page_texts', output_dir)}/cache"
    served = read_through(lookups, load_page_texts, cache_path, cache.lifetime, now)
    return served.select(
        "url", "outcome", col("value").alias("page_text"), "expires_at"
    )
