"""Document and topic summarization. Topic summaries combine the notes generated for each source."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from opinionflow.functions.numbers import ratio_or_zero
from opinionflow.functions.summaries import extract_key_sentences
from opinionflow.functions.text import (
    collapse_whitespace,
    empty_to_null,
    null_to_empty,
    extract_distinct_sentences,
    strip_whitespace,
)
from opinionflow.operators.completions import (
    USAGE_COLUMNS,
    CallSettings,
    complete_prompts,
    build_message,
)
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_running_aggregates
from opinionflow.operators.sizing import spread
from opinionflow.plans.topics import sources
from opinionflow.sources.history import append_results
from opinionflow.sources.language_models import LanguageModel, read_recorded_replies
from opinionflow.sources.storage import materialize, output_folder, write_json
from opinionflow.sources.tables import read_table

log = logging.getLogger(__name__)

DOCUMENT_SENTENCES = 6
NOTE_SENTENCES = 4
TOPIC_SENTENCES = 8
# Approximate batch size for joining page text to requests, and the overhead added per source, both in characters.
BATCH_CHARS, EXTRA_SOURCE_CHARS = 2**18, 256

INSTRUCTIONS = {
    "note": "List the key facts of the next message as 3 to 5 points, in Polish.",
    "combine": (
        "The next message holds notes from several sources. Merge them into 6 to 10 sentences in Polish, "
        "the most important first, without repeating anything."
    ),
}


def note_key_sentences(text: Column) -> Column:
    """Return an array of a source's key sentences. This is the default `note` function."""
    return extract_key_sentences(extract_distinct_sentences(text), NOTE_SENTENCES)


def combine_key_sentences(notes: Column) -> Column:
    """Select the top sentences across an array of notes by word frequency. This is the default `combine` function."""
    return extract_key_sentences(array_distinct(flatten(notes)), TOPIC_SENTENCES)


def _read_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the cleaned requests, their sources, and the distinct pages those sources reference."""
    fetches = read_table(spark, data_dir, "page_fetches")
    requests = materialize(
        sources.clean_requests(
            read_table(spark, data_dir, "topic_requests"), snippets=False
        )
    )
    request_sources = sources.sources_with_downloads(requests, fetches)
    return (
        requests,
        request_sources,
        sources.truncate_pages(
            sources.extract_referenced_pages(request_sources, fetches)
        ),
    )


def _with_readable_sources(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "readable", coalesce(F.filter("sources", lambda s: s.error.isNull()), array())
    )


def _materialize_results(results: DataFrame) -> DataFrame:
    """Materialize the results without `readable`, then recompute it, to avoid storing sources and notes twice."""
    return _with_readable_sources(materialize(results.drop("readable")))


def _collect_sources(requests: DataFrame, source_notes: DataFrame) -> DataFrame:
    """Return one row per request with its `sources` array, the `readable` subset, and source, error and character counts.

    The number of sources is bounded by the request's search response, so the collected arrays stay small.
    """
    source = struct(
        "source_no",
        *source_notes.drop("request_id", "requested_at", "source_no").columns,
    )
    grouped = source_notes.groupBy("request_id").agg(
        sort_array(collect_list(source)).alias("sources"),
        F.count("*").cast("int").alias("sources_count"),
        F.count("error").cast("int").alias("errors_count"),
        F.sum("chars").alias("original_chars"),
    )
    no_sources_error = when(col("sources_count") == col("errors_count"), "no_sources")
    return (
        requests.drop("kept", "wanted")
        .join(grouped, "request_id", "left")
        .fillna(0, ["sources_count", "errors_count", "original_chars"])
        .withColumn("error", coalesce("error", no_sources_error))
        .transform(_with_readable_sources)
    )


def _with_lengths(results: DataFrame) -> DataFrame:
    with_length = results.withColumn(
        "summary_chars", length(null_to_empty("summary_text")).cast("bigint")
    )
    return with_length.withColumn(
        "compression", ratio_or_zero("summary_chars", "original_chars")
    )


def _assign_batches(results: DataFrame) -> DataFrame:
    """Return each request's `batch` and `fetch_ids`. Requests on the same topic usually share pages, so they are co-located."""
    requests = results.select(
        "request_id",
        xxhash64(lower(collapse_whitespace("topic"))).alias("topic"),
        unix_micros("requested_at").alias("time"),
        col("sources.fetch_id").alias("fetch_ids"),
        (
            col("original_chars")
            + col("sources_count").cast("bigint") * EXTRA_SOURCE_CHARS
        ).alias("chars"),
    )
    cumulative = with_running_aggregates(
        materialize(requests),
        [],
        ["topic", "time", "request_id"],
        sums={"total": col("chars")},
    )
    batch = expr(f"(total - chars) div {BATCH_CHARS}").alias("batch")
    return materialize(cumulative.select("request_id", "fetch_ids", batch))


def _with_page_texts(
    entries: DataFrame, batches: DataFrame, pages: DataFrame
) -> DataFrame:
    """Replace the `fetch_id` in each element of `context_docs` with its page text.

    Many requests share a page, so its text is shuffled once per batch and copied to each request after the last shuffle.
    """
    batch_fetch_ids = (
        batches.select("batch", explode("fetch_ids").alias("fetch_id"))
        .dropna()
        .distinct()
    )
    page = struct("fetch_id", "source_text")
    texts = lookup_join(
        batch_fetch_ids,
        pages.select("fetch_id", "source_text"),
        ["fetch_id"],
        row_id=["batch"],
        how="inner",
    )
    # Repartition first: map-side aggregation would add another sort without reducing the shuffle size.
    texts = (
        texts.repartition("batch")
        .groupBy("batch")
        .agg(map_from_entries(collect_list(page)).alias("texts"))
    )

    def with_text(document: Column) -> Column:
        return document.withField(
            "text", try_element_at("texts", document.fetch_id)
        ).dropFields("fetch_id")

    batched = entries.join(batches.drop("fetch_ids"), "request_id").join(
        texts, "batch", "left"
    )
    return batched.withColumn(
        "context_docs", transform("context_docs", with_text)
    ).select(*entries.columns)


def _to_history_entries(results: DataFrame, seconds_per_request: float) -> DataFrame:
    """Map successful results to the history payload schema. `context_docs` holds page references, not yet their text."""

    def to_source_entry(source: Column) -> Column:
        return struct(
            *[source[name].alias(name) for name in ("url", "title", "chars", "error")]
        )

    def to_context_doc(source: Column) -> Column:
        title = coalesce(empty_to_null(source.title), source.url)
        return struct(
            title.alias("title"),
            source.url.alias("url"),
            source.fetch_id.alias("fetch_id"),
        )

    return results.select(
        "request_id",
        "app_id",
        "topic",
        col("summary_text").alias("summary"),
        transform("sources", to_source_entry).alias("sources"),
        "original_chars",
        "summary_chars",
        "llm_seconds",
        (col("llm_seconds") + seconds_per_request).alias("total_seconds"),
        struct("input_tokens", "output_tokens").alias("tokens"),
        "cache_hit",
        "errors_count",
        "sources_count",
        transform("readable", to_context_doc).alias("context_docs"),
        col("requested_at").alias("timestamp"),
    )


def save_results(
    results: DataFrame, pages: DataFrame, folder: str, start_time: float
) -> None:
    """Write the error counts and append successful results, with their text from `pages`, to the history log.

    Requests are processed together, so a result's `total_seconds` is its model time plus an equal share of the time
    elapsed since `start_time`.
    """
    elapsed = time.perf_counter() - start_time
    counts = results.agg(
        count_if(col("error") == "search_failed").alias("search"),
        coalesce(F.sum("errors_count"), lit(0)).alias("scrape"),
        count_if(col("error") == "llm").alias("llm"),
        F.count("error").alias("failed_requests"),
        F.count("*").alias("requests"),
    ).first()
    log.info("errors: %s", counts.asDict())
    write_json(results.sparkSession, f"{folder}/errors.json", counts.asDict())
    succeeded = results.where(col("error").isNull())
    entries = _to_history_entries(succeeded, elapsed / max(counts.requests, 1))
    batches = _assign_batches(succeeded)
    append_results(
        entries,
        f"{folder}/history_log.parquet",
        lambda new_entries: _with_page_texts(new_entries, batches, pages),
    )


def summarize_documents(
    spark: SparkSession, data_dir: str, count: int = DOCUMENT_SENTENCES
) -> DataFrame:
    """Summarize each document by extracting up to `count` key sentences (six by default)."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return (
        documents.withColumn("text", collapse_whitespace(null_to_empty("text")))
        .withColumn("sentences", extract_distinct_sentences("text"))
        .select(
            "doc_id",
            length("text").cast("bigint").alias("original_chars"),
            size("sentences").alias("sentence_count"),
            extract_key_sentences(col("sentences"), count).alias("summary"),
        )
        .withColumn("summary_chars", length(array_join("summary", " ")).cast("bigint"))
    )


def summarize_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    note: Callable[[Column], Column] = note_key_sentences,
    combine: Callable[[Column], Column] = combine_key_sentences,
) -> DataFrame:
    """Summarize every requested topic: select sources, extract their text, generate notes and combine them.

    `note` maps a text to an array of strings, and `combine` merges an array of notes into one. Either can be a
    pandas UDF. Each page's note is computed once, regardless of how many requests use it.
    """
    start_time = time.perf_counter()
    requests, request_sources, pages = _read_sources(spark, data_dir)
    page_notes = materialize(
        pages.withColumn("note", note(null_to_empty("source_text")))
    )
    results = _materialize_results(
        _collect_sources(
            requests,
            sources.with_pages(request_sources, page_notes.drop("source_text")),
        )
        .withColumn("notes", col("readable.note"))
        .withColumn(
            "summary",
            when(col("error").isNull(), combine(col("notes"))).otherwise(array()),
        )
        .withColumn("summary_text", array_join("summary", " "))
        .transform(_with_lengths)
    )
    zero_usage = {
        "llm_seconds": lit(0.0),
        "input_tokens": lit(0),
        "output_tokens": lit(0),
        "cache_hit": lit(False),
    }
    save_results(
        results.withColumns(zero_usage),
        page_notes,
        output_folder(spark, "summarize_topics", output_dir),
        start_time,
    )
    count_columns = ("sources_count", "errors_count", "original_chars")
    return results.select(
        "request_id",
        "topic",
        "error",
        *count_columns,
        "notes",
        "summary",
        "summary_chars",
        "compression",
    )


def model_summaries(
    requests: DataFrame,
    wanted: DataFrame,
    pages: DataFrame,
    data_dir: str,
    cache_dir: str,
    model: LanguageModel | None,
    calls: CallSettings,
) -> tuple[DataFrame, DataFrame]:
    """Generate model notes for readable sources and summarize them. Return the per-request results and the pages used.

    A prompt's time and token usage is charged to the earliest request that needs it; a request with no charges
    is a `cache_hit`. If a reply is missing for any note or for the summary, the request gets the error 'llm'.
    """

    def run_task(
        df: DataFrame, task: str, text: Column, *key_columns: str
    ) -> DataFrame:
        prompt = array(
            build_message("system", INSTRUCTIONS[task]), build_message("user", text)
        ).alias("prompt")
        prompts = df.select(
            *key_columns, "turn", prompt, sha2(text, 256).alias("input_digest")
        )
        return complete_prompts(
            prompts,
            "turn",
            model,
            cache_dir,
            calls,
            read_recorded_replies(df.sparkSession, data_dir, task),
        )

    first_use = F.min(struct("requested_at", "request_id", "source_no")).alias("turn")
    pages = materialize(
        pages.join(wanted.groupBy("fetch_id").agg(first_use), "fetch_id")
    )
    notes = run_task(
        pages.where(col("error").isNull()), "note", col("source_text"), "fetch_id"
    )
    source_notes = sources.with_pages(
        wanted,
        materialize(pages.drop("turn", "source_text").join(notes, "fetch_id", "left")),
    )
    missing_note = exists("readable", lambda source: source.reply.isNull())
    collected = _collect_sources(requests, source_notes).withColumn(
        "error", coalesce("error", when(missing_note, "llm"))
    )
    charged_sources = F.filter(
        "readable",
        lambda source: (source.turn.request_id == col("request_id"))
        & ~source.cache_hit,
    )
    charges = transform(
        charged_sources,
        lambda source: struct(*[source[name].alias(name) for name in USAGE_COLUMNS]),
    )
    pruned_sources = transform(
        "sources",
        lambda source: source.dropFields(
            "turn", "model_error", "cache_hit", *USAGE_COLUMNS
        ),
    )
    collected = _materialize_results(
        collected.withColumns({"charges": charges, "sources": pruned_sources})
    )

    valid_requests = collected.where(col("error").isNull()).withColumn(
        "turn", struct("requested_at", "request_id")
    )
    summaries = run_task(
        valid_requests, "combine", array_join("readable.reply", "\n\n"), "request_id"
    ).drop("turn")

    def sum_usage(usage_column: str) -> Column:
        note_usage = array_compact(col("charges")[usage_column])
        return aggregate(
            note_usage, coalesce(usage_column, lit(0)), lambda acc, x: acc + x
        )

    result_columns = {
        **{name: sum_usage(name) for name in USAGE_COLUMNS},
        "error": coalesce("error", when(col("model_error").isNotNull(), "llm")),
        "summary_text": strip_whitespace(col("reply")),
        "cache_hit": coalesce(col("cache_hit") & (size("charges") == 0), lit(False)),
    }
    results = (
        collected.join(summaries, "request_id", "left")
        .withColumns(result_columns)
        .drop("charges", "reply")
    )
    return (
        _materialize_results(
            _with_lengths(results.withColumn("llm_seconds", F.round("llm_seconds", 6)))
        ),
        pages,
    )


def summarize_with_language_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
    calls: CallSettings = CallSettings(),
) -> DataFrame:
    """Generate source notes and topic summaries with a language model, caching replies and recording timings.

    Replies recorded in `model_replies` are reused, keyed by the SHA-256 of a source's text or of a request's notes
    joined by blank lines. Without a `language_model`, a request that needs a new call gets the error 'llm'.
    """
    folder = output_folder(spark, "model_summaries", output_dir)
    start_time = time.perf_counter()
    model_args = data_dir, f"{folder}/replies", language_model, calls
    results, pages = model_summaries(*_read_sources(spark, data_dir), *model_args)
    save_results(results, pages, folder, start_time)
    return results.select(
        "request_id",
        "topic",
        "error",
        "sources_count",
        "errors_count",
        "original_chars",
        col("readable.reply").alias("notes"),
        null_to_empty("summary_text").alias("summary"),
        "summary_chars",
        "compression",
        *USAGE_COLUMNS,
        "cache_hit",
    )
