"""Hash expressions for cache keys and deterministic pseudorandom row ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    encode,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from opinionflow.functions.text import extract_matches

# Two-character JSON escape sequences. The backslash must come first to avoid double escaping.
JSON_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\b": r"\b",
    "\f": r"\f",
}
CACHE_KEY_DIGITS = 32


def json_string(text: Column) -> Column:
    """Encode text as a quoted JSON string, using UTF-16 escapes for characters outside printable ASCII."""
    for character, escape in JSON_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))

    def escape_segment(segment: Column) -> Column:
        unicode_escapes = regexp_replace(
            F.hex(encode(segment, "UTF-16BE")), "....", r"\\u$0"
        )
        return when(segment.rlike(r"\A[ -~]"), segment).otherwise(
            translate(unicode_escapes, "ABCDEF", "abcdef")
        )

    escaped = array_join(
        transform(extract_matches(text, "[ -~]++|[^ -~]++"), escape_segment), ""
    )
    return concat(lit('"'), escaped, lit('"'))


def cache_key(prefix: str, argument: Column, **numeric_kwargs: Column) -> Column:
    """Build a call's cache key from the prefix and a digest of `[["argument"], {"name": number}]`."""
    fields = [
        concat(lit(f'"{name}": '), numeric_kwargs[name].cast("string"))
        for name in sorted(numeric_kwargs)
    ]
    payload = concat(
        lit("[["),
        json_string(argument),
        lit("], {"),
        concat_ws(", ", *fields),
        lit("}]"),
    )
    return concat(lit(f"{prefix}:"), substring(sha2(payload, 256), 1, CACHE_KEY_DIGITS))


def seeded_digest(id_col: str, seed: int | str) -> Column:
    """Return the SHA-256 hex digest of 'seed:id'. Sorting by it gives the same pseudorandom order on any cluster."""
    return sha2(concat(lit(f"{seed}:"), col(id_col).cast("string")), 256)


def content_digest(*columns: Column | str) -> Column:
    """Return a SHA-256 row hash that matches exactly when the values match. Null differs from any non-null value."""
    return sha2(to_json(struct(*columns)), 256)
