"""Parsing for review CSV files with inconsistent headers and malformed records.

Spark's CSV reader maps fields by position to a single schema, but each review file has its own header, and
records with too many fields must be distinguished from those with too few. Files are therefore split into
records and fields with regular expressions that run in the JVM.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from opinionflow.functions.numbers import parse_decimal, parse_integer
from opinionflow.functions.text import extract_matches
from opinionflow.operators.sizing import spread
from opinionflow.sources.landing import FileKind, file_text, named_like

FILE_PATTERN = "reviews_*.csv"
COLUMN_TYPES = {
    "row_index": "bigint",
    "author_id": "string",
    "stars": "int",
    "helpfulness": "double",
    "total_feedback_count": "int",
    "total_neg_feedback_count": "int",
    "total_pos_feedback_count": "int",
    "submission_time": "string",
    "review_text": "string",
    "review_title": "string",
    "skin_tone": "string",
    "eye_color": "string",
    "skin_type": "string",
    "hair_color": "string",
    "product_id": "string",
    "product_name": "string",
    "brand_name": "string",
    "price_usd": "double",
}
# Source header names for renamed columns, and the strings that are parsed as null.
HEADER_NAMES = {"row_index": "", "stars": "LABEL-rating"}
NULL_VALUES = ("", "NA", "N/A", "NaN", "None", "null")

# Only a leading quote opens a quoted field. Possessive quantifiers prevent stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"(?!\r?\n|\z){FIELD}(?:,{FIELD})*+"
# Matches a line that starts a record and ends inside a quoted field.
UNFINISHED_LINE = re.compile(
    rf'(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}'.encode()
)


def _split_records(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the header and then each record. Records may span multiple lines."""
    record_lines = []
    for line in chain([next(lines, b"").removeprefix(codecs.BOM_UTF8)], lines):
        if UNFINISHED_LINE.fullmatch(b'"' + line if record_lines else line):
            record_lines.append(line)
        elif record_lines or line not in (b"\n", b"\r\n"):
            yield b"".join([*record_lines, line])
            record_lines = []
    if record_lines:
        yield b"".join(record_lines)


REVIEW_FILES = FileKind(FILE_PATTERN, _split_records)


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT})"', "$1")
        return when(
            field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(field)

    return transform(
        extract_matches(concat(lit(","), record), f",({FIELD})", 1), unquote
    )


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type == "string":
        return when(~field.isin(*NULL_VALUES), field)
    return (
        parse_decimal(field)
        if data_type == "double"
        else parse_integer(field, data_type)
    )


def parse_review_files(files: DataFrame) -> DataFrame:
    """Parse review files into one row per record: file_name, position, the typed columns and `rejected_record`.

    `rejected_record` holds the raw text of a record with more fields than its header, and is null otherwise.
    Missing trailing fields and columns absent from a file are filled with nulls.
    """
    expected_headers = lit([HEADER_NAMES.get(name, name) for name in COLUMN_TYPES])
    records = (
        spread(named_like(files, FILE_PATTERN))
        .select(
            "file_name",
            "records_before",
            extract_matches(file_text(), RECORD).alias("records"),
        )
        .withColumn("header", _fields(get("records", 0)))
        .withColumns(
            {
                "width": size("header"),
                "places": transform(
                    expected_headers,
                    lambda name: array_position("header", name).cast("int") - 1,
                ),
            }
        )
        .select("*", posexplode_outer("records").alias("position", "record"))
        .where(col("position") > 0)
        .withColumn("position", col("records_before") + col("position"))
        .select("file_name", "width", "places", "position", "record")
    )
    # With few files, one large file can cause skew, so repartition before the more expensive field parsing.
    records = spread(records).withColumn("fields", _fields(col("record")))
    columns = [
        _parse_field(get("fields", get("places", index)), data_type).alias(name)
        for index, (name, data_type) in enumerate(COLUMN_TYPES.items())
    ]
    rejected = when(size("fields") > col("width"), col("record"))
    return records.select(
        "file_name", "position", *columns, rejected.alias("rejected_record")
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of `parse_review_files`."""
    return parsed_df.where(col("rejected_record").isNull()).drop("rejected_record")


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records with too many fields, along with their source file and position."""
    return parsed_df.where(col("rejected_record").isNotNull()).select(
        "file_name", "position", "rejected_record"
    )
