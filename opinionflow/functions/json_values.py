"""Strictly typed JSON parsing. Values of the wrong type become null instead of being coerced."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    size,
    try_variant_get,
    when,
)

from opinionflow.functions.binding import let
from opinionflow.functions.numbers import parse_integer

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = "_end_of_document"
ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_object(document: Column, fields: Iterable[str]) -> Column:
    """Parse the given fields into a struct of variants, returning null unless the input is exactly one JSON object."""
    schema = ", ".join(f"`{name}`: variant" for name in (*fields, END_MARKER))
    # Spark ignores trailing content after a complete object. Wrapping it in an array makes that a syntax error.
    wrapped = concat(lit("["), document, lit(f', {{"{END_MARKER}": 0}}]'))

    def get_single_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & get(items, 1)[END_MARKER].isNotNull(), get(items, 0)
        )

    return let(
        from_json(wrapped, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS),
        get_single_object,
    )


def as_string(value: Column) -> Column:
    # Every JSON value can be cast to a string, but only a string can be cast to binary.
    return try_variant_get(value, "$", "binary").cast("string")


def _non_string_literal(value: Column) -> Column:
    """Return the text representation of a non-string value, or null for a string."""
    return when(as_string(value).isNull(), value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return create_map(lit("true"), lit(True), lit("false"), lit(False))[
        _non_string_literal(value)
    ]


def as_number(value: Column) -> Column:
    return _non_string_literal(value).try_cast("double")


def as_bigint(value: Column) -> Column:
    """Convert a number with no fractional part, such as 7, 7.0 or 1.2e7, to a bigint."""

    def parse_bigint(literal: Column) -> Column:
        number = when(literal.contains("E"), literal).try_cast("double")
        return coalesce(
            parse_integer(literal, "bigint"),
            when(number % 1 == 0, number).try_cast("bigint"),
        )

    return let(_non_string_literal(value), parse_bigint)


def as_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 datetime with a UTC offset as a timestamp."""
    text = as_string(value)
    return when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def as_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def as_entries(value: Column) -> Column:
    """Return a JSON object's fields as an array of (key, value) structs."""
    return map_entries(try_variant_get(value, "$", "map<string,variant>"))


def get_field(value: Column, name: str) -> Column:
    """Return a JSON object's field as a variant, or null if the field is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")
