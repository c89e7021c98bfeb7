"""Text expressions for reviews, pages and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
# Java lookbehind uses full code points only if the pattern contains one above U+FFFF; U+10000 is already a letter.
WORD_START = "(?<![\\p{L}\\p{N}_\U00010000])"

# Patterns used in review cleaning to match markup, words (including contractions) and negations.
TAG = r"<[^>]++>|(<[^>]*+\z)"
URL = rf"(?:https?://|www\.){NON_SPACE}+"
APOSTROPHES = "'’"
WORD_WITH_APOSTROPHES = f"[a-z]++(?:[{APOSTROPHES}][a-z]++)*+"
NEGATORS = "not|never|no"
NEGATION_PREFIX = "NOT_"

ELLIPSIS = "..."


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only Unicode whitespace."""
    return ~null_to_empty(text).rlike(NON_SPACE)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text to `max_length` code points, appending an ellipsis if it was shortened."""
    truncated = concat(substring(text, 1, max_length), lit(ELLIPSIS))
    return when(length(text) > max_length, truncated).otherwise(text)


def caps_ratio(text: Column) -> Column:
    """Return the fraction of ASCII letters that are uppercase, or 0 if there are no ASCII letters."""
    uppercase_count = octet_length(text) - octet_length(
        regexp_replace(text, "[A-Z]+", "")
    )
    letter_count = octet_length(text) - octet_length(
        regexp_replace(text, "[A-Za-z]+", "")
    )
    return uppercase_count / greatest(letter_count, lit(1))


def replace_with_space(text: Column | str, pattern: str) -> Column:
    """Replace each match with a space, preserving any text captured by group 1 before the space."""
    return regexp_replace(text, pattern, "$1 ")


def strip_markup(text: Column) -> Column:
    """Replace HTML tags and then URLs with spaces."""
    return regexp_replace(replace_with_space(text, TAG), URL, " ")


def light_clean(text: Column | str) -> Column:
    """Lowercase text, strip markup and keep only a-z words separated by single spaces. Null becomes ''."""
    return trim(
        regexp_replace(strip_markup(lower(null_to_empty(text))), "[^a-z]+", " ")
    )


def split_words_and_separators(lowercase_text: Column) -> Column:
    """Tokenize lowercase text into words and separators. Concatenating the tokens reproduces the input."""
    return extract_matches(lowercase_text, f"{WORD_WITH_APOSTROPHES}|[^a-z]++")


def mark_negations(lowercase_text: Column) -> Column:
    """Replace each negator with a prefix on the next word, so 'not good' becomes 'NOT_good'."""
    pattern = f"{WORD_START}(?:{NEGATORS}){SPACE}++({WORD_CHARACTER}++)"
    return regexp_replace(lowercase_text, pattern, f"{NEGATION_PREFIX}$1")


def extract_negated_words(marked_text: Column | str) -> Column:
    """Extract the words marked by `mark_negations`, including their prefix."""
    return extract_matches(marked_text, f"{NEGATION_PREFIX}{WORD_CHARACTER}++")


def extract_non_negated_words(marked_text: Column | str, min_length: int) -> Column:
    """Extract a-z tokens of at least `min_length` letters, excluding negated words."""
    non_negated_text = regexp_replace(
        marked_text, f"{NEGATION_PREFIX}{WORD_CHARACTER}++", " "
    )
    return extract_matches(non_negated_text, f"[a-z]{{{max(min_length, 1)},}}")


def terms(text: Column | str) -> Column:
    """Lowercase text and replace everything except Unicode letters, digits and underscores with spaces."""
    return regexp_replace(lower(text), r"[^a-z \p{L}\p{N}_]", " ")


def extract_distinct_sentences(normalized_text: Column | str) -> Column:
    """Return distinct sentences in order of first occurrence. Whitespace must already be collapsed."""
    return array_distinct(array_remove(split(normalized_text, " (?<=[.!?] )"), ""))
