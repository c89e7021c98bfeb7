"""Streaming tables for the summary service: the page cache, per-installation history and chat turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, unix_micros

from opinionflow.functions.keys import cache_key
from opinionflow.operators.expiring_cache import expiry_time
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import top_n_per_group
from opinionflow.plans.topics import turns
from opinionflow.plans.topics.caches import SCRAPE_CACHE, CacheSettings
from opinionflow.plans.topics.sources import with_page_text
from opinionflow.sources import history
from opinionflow.sources.merge_table import MergeTable, hash_bucket
from opinionflow.sources.storage import output_folder
from opinionflow.sources.tables import SCHEMAS, stream_table
from opinionflow.streaming.runner import StreamSettings, cached, run_stream

HISTORY_LENGTH = 500
CACHE_SCHEMA = "url string, cache_key string, fetch_id bigint, page_text string, expires_at timestamp"
# Reset events are stored with the turns (with null llm_seconds) so that late-arriving turns can be assigned a topic.
TURNS_SCHEMA = "event_id bigint, session_id bigint, event_time timestamp, llm_seconds double, topic_no int, turn_no int"


def scrape_cache_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    cache: CacheSettings = SCRAPE_CACHE,
) -> DataFrame:
    """Upsert a stream of page fetches into the page-text cache and evict expired entries.

    Expiry is evaluated against the latest event time seen, so the result does not depend on processing time.
    """
    output_path = output_folder(spark, "scrape_cache", output_dir)
    table = MergeTable(spark, f"{output_path}/cache", CACHE_SCHEMA, ["url"])
    recency = struct("expires_at", "fetch_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_event_time = batch_df.agg(F.max(unix_micros("fetched_at"))).first()[0]
        if max_event_time is None:
            return
        watermark = max(max_event_time, table.notes().get("now", max_event_time))
        is_unexpired = unix_micros("expires_at") > watermark
        unexpired_df = batch_df.withColumn(
            "expires_at", expiry_time(col("fetched_at"), cache.lifetime)
        ).where(is_unexpired)
        latest_df = (
            with_page_text(unexpired_df)
            .where(col("error").isNull())
            .groupBy("url")
            .agg(F.max(struct("expires_at", "fetch_id", "page_text")).alias("offer"))
            .select(
                "url", cache_key(cache.prefix, col("url")).alias("cache_key"), "offer.*"
            )
        )
        existing_df = table.read()
        joined_df = latest_df.join(
            existing_df.select("url", recency.alias("stored")), "url", "left"
        )
        with cached(
            joined_df.where(col("stored").isNull() | (recency > col("stored")))
        ) as upserts_df:
            table.merge(
                batch_id,
                upserts_df,
                existing_df.where(~is_unexpired).join(upserts_df, "url", "left_anti"),
                now=watermark,
            )

    run_stream(
        stream_table(spark, data_dir, "page_fetches", stream.files_per_batch),
        upsert_batch,
        output_path,
        stream,
    )
    return table.read()


def history_table(
    spark: SparkSession, output_dir: str, stream: StreamSettings = StreamSettings()
) -> MergeTable:
    """Return the table of retained entries, with full payloads, that `history_append_stream` writes to `output_dir`."""
    app_bucket = hash_bucket("app_id", stream.buckets)
    return MergeTable(
        spark, f"{output_dir}/history", SCHEMAS["history_log"], ["entry_id"], app_bucket
    )


def history_append_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Append incoming results to each installation's history, retaining only its latest `length` entries."""
    output_path = output_folder(spark, "history", output_dir)
    table = history_table(spark, output_path, stream)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = history.parse_entries(batch_df, [])
        app_ids_df = batch_df.select("app_id").distinct()
        existing_df = (
            table.read_near(app_ids_df)
            .select("entry_id", "app_id")
            .join(app_ids_df, "app_id", "left_semi")
        )
        candidates_df = incoming_df.unionByName(existing_df).distinct()
        # Rank the IDs only, then semi-join to get the payloads of the retained entries.
        with cached(
            top_n_per_group(
                candidates_df, ["app_id"], [desc("entry_id")], length, "place"
            )
        ) as retained_df:
            upserts_df = batch_df.join(
                retained_df, "entry_id", "left_semi"
            ).dropDuplicates(["entry_id"])
            table.merge(
                batch_id,
                upserts_df,
                existing_df.join(retained_df, "entry_id", "left_anti"),
            )

    run_stream(
        stream_table(spark, data_dir, "history_log", stream.files_per_batch),
        append_batch,
        output_path,
        stream,
    )
    return history.parse_entries(
        table.read(),
        ["logged_at", "topic", "sources_count", "errors_count", "llm_seconds"],
    )


def clear_history(
    spark: SparkSession,
    output_dir: str,
    app_id: int,
    stream: StreamSettings = StreamSettings(),
) -> list[str]:
    """Delete one installation's history. The stream that writes to `output_dir` must be stopped first.

    The table is rewritten without that installation's rows. The library only deletes files written by the current
    process. Directories from earlier runs may still contain the payloads and are returned for the caller to delete.
    """
    table = history_table(spark, output_dir, stream)
    table.erase(col("app_id") == app_id)
    return table.unused_folders()


def session_turns_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Track LLM latency per turn in each chat session, restarting the turn numbers at each new topic.

    Each micro-batch renumbers only the affected sessions and upserts only new or renumbered rows.
    """
    output_path = output_folder(spark, "session_turns", output_dir)
    table = MergeTable(
        spark,
        f"{output_path}/turns",
        TURNS_SCHEMA,
        ["event_id"],
        hash_bucket("session_id", stream.buckets),
    )

    def renumber_turns(batch_df: DataFrame, batch_id: int) -> None:
        session_ids_df = batch_df.select("session_id").distinct()
        existing_df = lookup_join(
            table.read_near(session_ids_df),
            session_ids_df,
            ["session_id"],
            row_id=["event_id"],
            how="inner",
        )
        with cached(
            batch_df.unionByName(existing_df.select(*batch_df.columns)).distinct()
        ) as session_events_df:
            numbered_df = turns.number_turns(session_events_df)
            table.merge(
                batch_id,
                numbered_df.join(
                    existing_df, ["event_id", "topic_no", "turn_no"], "left_anti"
                ),
            )

    events_df = turns.select_turns_and_resets(
        stream_table(spark, data_dir, "chat_events", stream.files_per_batch)
    )
    run_stream(events_df, renumber_turns, output_path, stream)
    return turns.drop_resets(table.read())
