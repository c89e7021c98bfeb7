"""Read and write the summary service's history log, converting between JSON payloads and typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from opinionflow.functions import json_values as js
from opinionflow.functions.binding import with_computed_column
from opinionflow.operators.ordering import with_row_number
from opinionflow.operators.sizing import spread
from opinionflow.sources.storage import exists, materialize
from opinionflow.sources.tables import SCHEMAS

PAYLOAD_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def _text(value: Column) -> Column:
    return coalesce(js.as_string(value), lit(""))


def _count(value: Column) -> Column:
    return coalesce(js.as_bigint(value), lit(0))


def _parse_seconds(value: Column) -> Column:
    return coalesce(js.as_number(value), lit(0.0))


def _parse_flag(value: Column) -> Column:
    return coalesce(js.as_boolean(value), lit(False))


def _list_parser(
    **field_parsers: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    def parse_item(value: Column) -> Column:
        return struct(
            *[
                parser(js.get_field(value, name)).alias(name)
                for name, parser in field_parsers.items()
            ]
        )

    return lambda value: coalesce(transform(js.as_array(value), parse_item), array())


def _parse_token_counts(value: Column) -> Column:
    counts = transform(
        js.as_entries(value),
        lambda kv: struct(kv.key.alias("name"), _count(kv.value).alias("amount")),
    )
    return coalesce(sort_array(counts), array())


# Payload schema: maps each output column to the parser for its JSON field.
COLUMN_PARSERS = {
    "logged_at": js.as_timestamp,
    "topic": _text,
    "summary": _text,
    "sources": _list_parser(
        url=js.as_string, title=js.as_string, chars=_count, error=js.as_string
    ),
    "original_chars": _count,
    "summary_chars": _count,
    "llm_seconds": _parse_seconds,
    "total_seconds": _parse_seconds,
    "tokens": _parse_token_counts,
    "cache_hit": _parse_flag,
    "errors_count": _count,
    "sources_count": js.as_bigint,
    "context_docs": _list_parser(
        title=js.as_string, url=js.as_string, text=js.as_string
    ),
}
FIELD_NAMES = {"logged_at": "timestamp"}


def with_fields(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `fields` struct of untyped payload fields, or null if the payload is not a JSON object."""
    # Keep the last value of a duplicate key, including in nested objects. Spark only reads this setting at execution time.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_computed_column(
        spread(log), "fields", js.parse_object(col("payload"), fields)
    )


def read_entries(
    log: DataFrame, columns: Sequence[str] = tuple(COLUMN_PARSERS)
) -> DataFrame:
    """Parse `columns` from every entry, applying defaults. `unreadable` holds any payload that is not a JSON object.

    The parser skips unrequested fields, so reports that need only a few columns avoid parsing the long documents.
    """
    fields = {name: FIELD_NAMES.get(name, name) for name in columns}
    parsed = col("fields")
    values = {
        name: COLUMN_PARSERS[name](parsed[field]) for name, field in fields.items()
    }
    if "sources_count" in values:
        fields["sources"] = "sources"
        sources_size = array_size(js.as_array(parsed["sources"]))
        values["sources_count"] = coalesce(
            values["sources_count"], sources_size, lit(0)
        )
    return with_fields(log, list(fields.values())).select(
        "entry_id",
        "app_id",
        *[value.alias(name) for name, value in values.items()],
        when(parsed.isNull(), col("payload")).alias("unreadable"),
    )


def readable_entries(entries: DataFrame) -> DataFrame:
    """Return the rows that `read_entries` parsed successfully."""
    return entries.where(col("unreadable").isNull()).drop("unreadable")


def unreadable_entries(entries: DataFrame) -> DataFrame:
    """Return the raw log rows that `read_entries` could not parse."""
    payload = col("unreadable")
    return entries.where(payload.isNotNull()).select(
        "entry_id", "app_id", payload.alias("payload")
    )


def parse_entries(
    log: DataFrame, columns: Sequence[str] = tuple(COLUMN_PARSERS)
) -> DataFrame:
    """Parse a history log into typed rows, dropping unreadable entries."""
    return readable_entries(read_entries(log, columns))


def append_results(
    results: DataFrame,
    path: str,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append results to a history log, with all columns except `app_id` as the payload. Assumes a single writer.

    Results whose `request_id` is already stored are skipped. New entries are numbered in `timestamp` order after the
    highest stored `entry_id`. To avoid shuffling large values during numbering, add them with `enrich`, which replaces
    columns of the numbered rows just before the write.
    """
    spark, last_id = results.sparkSession, 0
    new_keys = results.select("request_id", "timestamp")
    if exists(spark, path):
        stored = spark.read.schema(SCHEMAS["history_log"]).parquet(path)
        stored_ids = with_fields(stored, ["request_id"]).select(
            js.as_bigint(col("fields.request_id")).alias("request_id")
        )
        new_keys = materialize(new_keys.join(stored_ids, "request_id", "left_anti"))
        last_id = stored.agg(F.max("entry_id")).first()[0] or 0
    row_numbers = with_row_number(
        new_keys, [], [unix_micros("timestamp"), "request_id"], "entry_no"
    ).drop("timestamp")
    payload = to_json(struct(*results.drop("app_id").columns), PAYLOAD_FORMAT).alias(
        "payload"
    )
    entry_id = (col("entry_no") + last_id).alias("entry_id")
    numbered = results.join(row_numbers, "request_id")
    entries = (enrich(numbered) if enrich else numbered).select(
        entry_id, "app_id", payload
    )
    # Use zstd: adjacent payloads repeat the same documents, often beyond Snappy's compression window.
    entries.write.mode("append").parquet(path, compression="zstd")
