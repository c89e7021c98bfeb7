"""Clean search results and extract the text of their source pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substring,
    transform,
    when,
)

from opinionflow.functions.binding import let, with_computed_column
from opinionflow.functions.html import extract_main_text
from opinionflow.functions.text import empty_to_null, is_blank, null_to_empty
from opinionflow.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    with_version_as_of,
)
from opinionflow.operators.sizing import spread
from opinionflow.sources.storage import materialize
from opinionflow.sources.tables import read_table

Extractor = Callable[[Column], Column]

DEFAULT_SOURCES = 3
MAX_SOURCE_CHARS = 60_000


def _first_distinct_results(results: Column, limit: Column) -> Column:
    """Return the first `limit` results with distinct, non-empty URLs as (url, title, snippet) structs."""

    def get_url(result: Column) -> Column:
        return coalesce(empty_to_null(result.href), null_to_empty(result.url))

    def select_results(urls: Column) -> Column:
        def build_result(url: Column) -> Column:
            result = get(results, array_position(urls, url).cast("int") - 1)
            title = null_to_empty(result.title)
            snippet = null_to_empty(result.body)
            return struct(
                url.alias("url"), title.alias("title"), snippet.alias("snippet")
            )

        distinct_urls = array_distinct(array_remove(urls, ""))
        return transform(
            F.filter(distinct_urls, lambda _, index: index < limit), build_result
        )

    return let(transform(results, get_url), select_results)


def clean_requests(topic_requests: DataFrame, snippets: bool = True) -> DataFrame:
    """Return one row per request with its source limit (`wanted`), selected results (`kept`) and `error`, if any.

    Snippets make up most of a search response, so jobs that do not read them should pass `snippets=False`.
    """
    selected_results = (
        col("kept")
        if snippets
        else transform("kept", lambda result: result.dropFields("snippet"))
    )
    source_limit = when(col("n_sources") >= 1, col("n_sources")).otherwise(
        DEFAULT_SOURCES
    )
    requests = with_computed_column(
        topic_requests, "kept", _first_distinct_results(col("results"), source_limit)
    )
    error = (
        when(is_blank("topic"), "empty_topic")
        .when(col("results").isNull(), "search_failed")
        .when(size("kept") == 0, "no_results")
    )
    return requests.select(
        "request_id",
        "app_id",
        "requested_at",
        "topic",
        source_limit.alias("wanted"),
        when(error.isNull(), selected_results).alias("kept"),
        error.alias("error"),
    ).dropDuplicates(["request_id"])


def explode_search_results(requests: DataFrame) -> DataFrame:
    """Explode the output of `clean_requests` into one row per selected result, numbered from 1."""
    results = requests.select(
        "request_id", "requested_at", posexplode("kept").alias("place", "result")
    )
    return results.select(
        "request_id", "requested_at", (col("place") + 1).alias("source_no"), "result.*"
    )


def with_page_text(
    downloads: DataFrame, extractor: Extractor = extract_main_text
) -> DataFrame:
    """Replace `html` with `page_text`, its length (`chars`) and an `error` of 'download', 'no_text' or null."""
    extracted = with_computed_column(
        spread(downloads), "page_text", extractor(col("html"))
    )
    text = empty_to_null(col("page_text"))
    return extracted.withColumns(
        {
            "page_text": text,
            "chars": length(null_to_empty(text)),
            "error": when(null_to_empty("html") == "", "download").when(
                text.isNull(), "no_text"
            ),
        }
    ).drop("html")


def sources_with_downloads(requests: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Return each selected result with the `fetch_id` of its page's latest download as of the request time."""
    results = explode_search_results(requests).drop("snippet")
    time_columns = {"row_time": "requested_at", "version_time": "fetched_at"}
    return materialize(
        with_version_as_of(
            results, page_fetches, ["url"], version_id="fetch_id", **time_columns
        )
    )


def extract_referenced_pages(
    sources: DataFrame,
    page_fetches: DataFrame,
    extractor: Extractor = extract_main_text,
) -> DataFrame:
    """Extract text from the downloads referenced by `sources`, returning one row per `fetch_id`.

    Downloads are pre-filtered and extracted before the shuffle, so only the extracted text is shuffled.
    """
    referenced_ids = sources.select("fetch_id")
    downloads = apply_bloom_filter(
        page_fetches.select("fetch_id", "html"), referenced_ids, "fetch_id"
    )
    texts = with_page_text(downloads, extractor).dropDuplicates(["fetch_id"])
    return texts.join(referenced_ids.distinct(), "fetch_id", "left_semi")


def truncate_pages(pages: DataFrame, max_chars: int = MAX_SOURCE_CHARS) -> DataFrame:
    """Truncate each page's text to `max_chars` code points and return it as `source_text`."""
    text = substring("page_text", 1, max_chars).alias("source_text")
    return pages.select(
        "fetch_id", text, least("chars", lit(max_chars)).alias("chars"), "error"
    )


def with_pages(sources: DataFrame, pages: DataFrame) -> DataFrame:
    """Join sources to their pages. A source with no download keeps its `error`, or gets 'download' if that column is absent."""
    source_error = col("error") if "error" in sources.columns else lit("download")
    sources_with_error = sources.withColumn("own_error", source_error).drop("error")
    joined = lookup_join(sources_with_error, pages, ["fetch_id"], row_id=["request_id"])
    error = when(col("fetch_id").isNull(), col("own_error")).otherwise(col("error"))
    return joined.withColumns(
        {"error": error, "chars": coalesce("chars", lit(0))}
    ).drop("own_error")


def clean_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first N distinct, valid sources from each search response. A failed request yields one error row."""
    requests = clean_requests(read_table(spark, data_dir, "topic_requests"))
    results = requests.select(
        "request_id", "error", posexplode_outer("kept").alias("place", "result")
    )
    source_no = coalesce(col("place") + 1, lit(0)).alias("source_no")
    return results.select("request_id", source_no, "result.*", "error")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every downloaded page, excluding menus, ads, scripts, tables and comments."""
    downloads = read_table(spark, data_dir, "page_fetches").drop("fetched_at")
    return with_page_text(downloads).dropDuplicates(["fetch_id"])


def gather_topic_sources(
    spark: SparkSession, data_dir: str, max_chars: int = MAX_SOURCE_CHARS
) -> DataFrame:
    """Return one row per request and source, with the source's text as of the request time or an error."""
    fetches = read_table(spark, data_dir, "page_fetches")
    sources = sources_with_downloads(
        clean_requests(read_table(spark, data_dir, "topic_requests")), fetches
    )
    joined = with_pages(
        sources, truncate_pages(extract_referenced_pages(sources, fetches), max_chars)
    )
    return joined.select(
        "request_id",
        "source_no",
        "url",
        "title",
        "fetch_id",
        "source_text",
        "chars",
        "error",
    )
