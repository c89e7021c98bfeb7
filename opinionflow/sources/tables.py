"""Input tables and their declared schemas. Each table is stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": """
        review_id bigint, author_id string, label_rating string, helpfulness double,
        total_feedback_count int, total_neg_feedback_count int, total_pos_feedback_count int,
        submission_time string, review_text string, review_title string,
        skin_tone string, eye_color string, skin_type string, hair_color string,
        product_id string, product_name string, brand_name string, price_usd double""",
    "products": """
        product_id string, product_name string, brand_id bigint, brand_name string,
        loves_count bigint, rating double, review_count double,
        size_label string, variation_type string, variation_value string, variation_desc string,
        ingredients string, highlights string,
        price_usd double, value_price_usd double, sale_price_usd double,
        limited_edition int, is_new int, online_only int, out_of_stock int, store_exclusive int,
        primary_category string, secondary_category string, tertiary_category string,
        child_count int, child_max_price double, child_min_price double""",
    "raw_files": "file_name string, modified_at timestamp, content binary",
    "lexicon": "word string, expansion string, lemma string, is_stop boolean, vector array<float>",
    "tracked_runs": """
        run_id string, experiment string, run_name string, status string,
        start_time timestamp, end_time timestamp,
        params map<string,string>, metrics map<string,double>, tags map<string,string>""",
    "topic_requests": """
        request_id bigint, app_id bigint, requested_at timestamp, topic string, n_sources int,
        results array<struct<href:string,url:string,title:string,body:string>>""",
    "page_fetches": "fetch_id bigint, url string, fetched_at timestamp, html string",
    "history_log": "entry_id bigint, app_id bigint, payload string",
    "chat_events": """
        event_id bigint, session_id bigint, event_time timestamp, event_type string,
        speaker string, content string, llm_seconds double, entry_id bigint""",
    "metric_events": """
        event_id bigint, app_id bigint, event_time timestamp, received_at timestamp,
        metric string, layer string, outcome string, kind string, llm_seconds double""",
    "roster_log": """
        change_id bigint, team string, change_type string, player_name string,
        field_position string, age int, avg_rating double, goals int, assists int""",
    "matrix_rows": "pair_id bigint, side string, row_no bigint, cells array<int>",
    "model_replies": """
        reply_id bigint, task string, input_digest string, reply_text string,
        llm_millis int, input_tokens int, output_tokens int""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its Parquet files, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a literal path to be a folder, but a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
