"""Column expressions for extracting the main text from HTML pages."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    create_map,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    unhex,
    when,
)

from opinionflow.functions.text import (
    TAG,
    replace_with_space,
    collapse_whitespace,
    extract_matches,
)

# Elements that never contain main text. Scripts are removed first because their code may contain closing tags.
BOILERPLATE_ELEMENTS = (
    "script",
    "style",
    "head",
    "header",
    "nav",
    "aside",
    "footer",
    "table",
)
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " "}

MAX_CODE_POINT = 0x10FFFF
SURROGATES = (0xD800, 0xDFFF)

# Patterns for `replace_with_space`. If an opening tag has no closing tag, neither does any later one, so group 1
# captures the remaining text to avoid rescanning it from each one. The same applies to opening tags in a non-ad tag.
COMMENT = r"(?s)<!--.*?-->|(<!--.*+)"
AD_OPEN_TAG = r'<(?i:div)(?=\s)(?>[^>]*?\sclass="ad")'
AD_BLOCK = rf"(?s){AD_OPEN_TAG}[^>]*+>.*?</(?i:div)\s*+>|({AD_OPEN_TAG}.*+|<(?i:div)\s[^<>]*+<[^>]*+>?)"
FIRST_ARTICLE = r"(?si)\A(?>.*?<article(?=[\s>]))[^>]*+>(.*?)</article\s*+>.*+"


def _element_pattern(name: str) -> str:
    """Build a regex that matches from an opening `name` tag through the next closing tag of the same name."""
    return rf"(?si)<{name}(?=[\s>])[^>]*+>.*?</{name}\s*+>|(<{name}[\s>].*+)"


def _decode_character_reference(reference: Column) -> Column:
    """Decode a numeric character reference such as '&#233;' or '&#xE9;', returning null if it is invalid."""
    decimal = regexp_extract(reference, r"\A&#0*([0-9]{1,7});\z", 1).try_cast("int")
    hexadecimal = conv(
        regexp_extract(reference, r"\A&#[xX]0*(\p{XDigit}{1,6});\z", 1), 16, 10
    ).try_cast("int")
    code_point = coalesce(decimal, hexadecimal)
    is_valid = code_point.between(1, MAX_CODE_POINT) & ~code_point.between(*SURROGATES)
    return when(
        is_valid, F.decode(unhex(format_string("0000feff%08x", code_point)), "UTF-32")
    )


def decode_entities(text: Column) -> Column:
    """Decode common named entities and character references in a single pass, so '&amp;lt;' becomes '&lt;'."""
    entity_map = create_map(*map(lit, chain.from_iterable(NAMED_ENTITIES.items())))

    def decode(token: Column) -> Column:
        decoded = when(
            token.startswith("&#"), _decode_character_reference(token)
        ).otherwise(entity_map[token])
        return coalesce(decoded, token)

    return array_join(
        transform(extract_matches(text, "[^&]++|&#?[0-9A-Za-z]++;|&"), decode), ""
    )


def extract_main_text(html: Column | str) -> Column:
    """Extract page text, removing comments, boilerplate, ads and tags. Only the first article is used, if present.

    Runs in time linear in the page length, even for malformed markup.
    """
    page = reduce(
        replace_with_space,
        [COMMENT, *map(_element_pattern, BOILERPLATE_ELEMENTS), AD_BLOCK],
        html,
    )
    return collapse_whitespace(
        decode_entities(
            replace_with_space(regexp_replace(page, FIRST_ARTICLE, "$1"), TAG)
        )
    )
