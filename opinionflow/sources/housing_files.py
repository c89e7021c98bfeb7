"""Parse housing survey files, which have a fixed-length preamble followed by two-line records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, get, posexplode, split

from opinionflow.functions.numbers import parse_decimal
from opinionflow.functions.text import is_blank, extract_matches
from opinionflow.operators.sizing import spread
from opinionflow.sources.landing import FileKind, file_text, named_like

FILE_PATTERN = "housing_*.txt"
# File layout: the number of lines before the first record, and the measures on each line of a record.
PREAMBLE_LINES = 22
FIRST_LINE = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
)
SECOND_LINE = ("b", "lstat", "medv")
MEASURES = FIRST_LINE + SECOND_LINE
# Matches anything but Unicode whitespace. The four separator controls are added because Python treats them as whitespace.
NON_BLANK_PATTERN = re.compile(r"[\S\x1c-\x1f]")


def _split_records(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the preamble, then each pair of non-blank lines."""
    yield b"".join(islice(lines, PREAMBLE_LINES))
    non_blank_lines = (
        line
        for line in lines
        if NON_BLANK_PATTERN.search(line.decode(errors="replace"))
    )
    yield from map(b"".join, zip(non_blank_lines, non_blank_lines))


HOUSING_FILES = FileKind(FILE_PATTERN, _split_records)


def parse_housing_files(files: DataFrame) -> DataFrame:
    """Return one row per record with `file_name`, a 1-based `record_no` and the measures (null if missing or non-numeric)."""
    all_lines = split(file_text(), r"\r?\n")
    lines = F.filter(
        all_lines, lambda line, index: (index >= PREAMBLE_LINES) & ~is_blank(line)
    )
    first_lines = F.filter("lines", lambda _, index: index % 2 == 0).alias("first")
    second_lines = F.filter("lines", lambda _, index: index % 2 == 1).alias("second")
    records = (
        spread(named_like(files, FILE_PATTERN))
        .select("file_name", "records_before", lines.alias("lines"))
        .select(
            "*",
            posexplode(arrays_zip(first_lines, second_lines)).alias("position", "pair"),
        )
        .select(
            "file_name",
            (col("records_before") + col("position") + 1).alias("record_no"),
            "pair",
        )
        .where(col("pair.second").isNotNull())
    )
    # With few files, one may hold most of the records. Repartition to avoid skew in the more expensive parsing step.
    records = spread(records).withColumns(
        {
            line: extract_matches(f"pair.{line}", r"[^ \t]+")
            for line in ("first", "second")
        }
    )
    measures = [
        parse_decimal(get(line, index)).alias(name)
        for line, names in (("first", FIRST_LINE), ("second", SECOND_LINE))
        for index, name in enumerate(names)
    ]
    return records.select("file_name", "record_no", *measures)
