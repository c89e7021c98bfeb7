"""Extractive summarization based on Luhn (1958), which selects the sentences with the highest keyword density.

Each summary depends only on its own text, so no shuffle is needed and identical texts produce identical summaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from opinionflow.functions.binding import let
from opinionflow.functions.text import extract_matches

MAX_KEYWORDS = 20
# Short words are mostly function words in common languages, so a minimum length avoids per-language stop word lists.
CONTENT_WORD = r"\p{L}{4,}"


def _extract_keywords(sorted_words: Column) -> Column:
    """Return the most frequent words in a sorted array, excluding those that occur only once."""
    duplicates = F.filter(
        sorted_words, lambda word, index: word == get(sorted_words, index - 1)
    )

    def get_most_frequent(words: Column) -> Column:
        run_ends = array_compact(
            transform(
                words,
                lambda word, index: when(
                    ~word.eqNullSafe(get(words, index + 1)), index
                ),
            )
        )

        def encode_runs(end_positions: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                negated_count = (
                    coalesce(get(end_positions, run_index - 1), lit(-1)) - end
                )
                return struct(
                    negated_count.alias("rarity"), get(words, end).alias("word")
                )

            return transform(end_positions, encode_run)

        return F.slice(sort_array(let(run_ends, encode_runs)), 1, MAX_KEYWORDS)["word"]

    return let(duplicates, get_most_frequent)


def _top_sentence_positions(words_by_sentence: Column, count: int) -> Column:
    """Return the positions of the `count` top-scoring sentences in ascending order. Ties favor earlier sentences."""

    def score_sentences(keywords: Column) -> Column:
        def score_sentence(words: Column, position: Column) -> Column:
            density = F.pow(size(array_intersect(keywords, words)), 2) / (
                size(words) + 1
            )
            return struct((-density).alias("weakness"), position.alias("place"))

        return transform(words_by_sentence, score_sentence)

    keywords = let(sort_array(flatten(words_by_sentence)), _extract_keywords)
    return sort_array(
        F.slice(sort_array(let(keywords, score_sentences)), 1, count)["place"]
    )


def extract_key_sentences(sentences: Column, count: int) -> Column:
    """Select up to `count` top-scoring sentences from an array of distinct sentences, preserving their order."""

    def select_sentences(candidates: Column) -> Column:
        words = transform(
            candidates,
            lambda sentence: array_distinct(
                extract_matches(lower(sentence), CONTENT_WORD)
            ),
        )
        positions = let(
            words,
            lambda words_by_sentence: _top_sentence_positions(words_by_sentence, count),
        )
        selected = transform(positions, lambda position: get(candidates, position))
        return when(size(candidates) > count, selected).otherwise(candidates)

    return let(sentences, select_sentences)
