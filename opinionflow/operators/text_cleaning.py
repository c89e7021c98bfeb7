"""Normalise free text for bag-of-words features or word embeddings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)

from opinionflow.functions import text
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import collect_if_small
from opinionflow.operators.text_batches import clean_batch
from opinionflow.shipping import make_arrow_udf

MAX_BROADCAST_WORDS = 1_000_000
DROPPED = ""


class TextCleaner:
    """Cleans text using a lexicon of (word, expansion, lemma, is_stop).

    Contractions are expanded first, so that "don't like" is detected as a negation. The output contains the
    lemmas of all non-stop words, followed by the negated words, such as 'NOT_like'.

    Spark has no hash lookup inside an expression, so using built-in functions means exploding, joining and
    regrouping every token twice. That is only the fallback for a lexicon too large to broadcast; a smaller
    lexicon is broadcast, and the text is cleaned in Arrow batches without a shuffle.
    """

    def __init__(self, lexicon: DataFrame, min_token_length: int = 2):
        is_word = col("word").rlike(rf"\A{text.WORD_WITH_APOSTROPHES}\z")
        self._entries = lexicon.select(
            "word",
            when(is_word, text.empty_to_null(col("expansion"))).alias("expansion"),
            when(col("is_stop"), DROPPED)
            .otherwise(text.empty_to_null(col("lemma")))
            .alias("base_form"),
        ).dropna(how="all", subset=["expansion", "base_form"])
        self._min_token_length = min_token_length
        self._shared = None
        if (table := collect_if_small(self._entries, MAX_BROADCAST_WORDS)) is not None:
            entries = pa.record_batch(
                {name: table[name].combine_chunks() for name in table.column_names}
            )
            lookups = [
                entries.select(["word", name]).drop_null()
                for name in ("expansion", "base_form")
            ]
            self._shared = lexicon.sparkSession.sparkContext.broadcast(lookups)

    def clean(self, df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
        """Replace each of `columns` with its cleaned text, leaving other columns unchanged. `row_id` must be unique."""
        if self._shared is None:
            return self._clean_by_joins(df, columns, row_id)
        broadcast_lookups = self._shared
        min_length = self._min_token_length

        def clean(text_lists: pa.Array) -> pa.Array:
            offsets = np.arange(len(text_lists) + 1, dtype=np.int32) * len(columns)
            return pa.ListArray.from_arrays(
                offsets,
                clean_batch(text_lists.flatten(), *broadcast_lookups.value, min_length),
            )

        # Use one UDF call for all columns, because each call would need its own Python worker in every task.
        texts = array(
            *[concat(lower(text.null_to_empty(name)), lit(" ")) for name in columns]
        )
        cleaned_df = df.withColumn(
            "_texts", make_arrow_udf(df.sparkSession, clean, "array<string>")(texts)
        )
        return cleaned_df.withColumns(
            {name: col("_texts")[index] for index, name in enumerate(columns)}
        ).drop("_texts")

    def _clean_by_joins(
        self, df: DataFrame, columns: Sequence[str], row_id: str
    ) -> DataFrame:
        keys = [row_id, "column"]
        texts_df = df.unpivot(row_id, list(columns), "column", "text")
        expanded_df = self._replace(
            texts_df,
            keys,
            text.split_words_and_separators(lower("text")),
            "expansion",
            "",
        )
        marked_df = expanded_df.withColumn(
            "text", text.mark_negations(text.strip_markup(col("text")))
        )
        tokens = concat(
            text.extract_non_negated_words("text", self._min_token_length),
            text.extract_negated_words("text"),
        )
        cleaned_df = self._replace(marked_df, keys, tokens, "base_form", " ")
        pivoted_df = (
            cleaned_df.groupBy(row_id).pivot("column", list(columns)).agg(first("text"))
        )
        return (
            df.drop(*columns)
            .join(pivoted_df, row_id, "left")
            .fillna("", list(columns))
            .select(*df.columns)
        )

    def _replace(
        self,
        texts_df: DataFrame,
        keys: list[str],
        tokens: Column,
        replacement_col: str,
        separator: str,
    ) -> DataFrame:
        """Replace tokens starting with a-z with their lexicon value, if any, and concatenate all tokens into `text`."""
        lookup_df = self._entries.where(
            col(replacement_col).isNotNull() & col("word").rlike(r"\A[a-z]")
        ).select("word", replacement_col)
        exploded_df = texts_df.select(
            *keys, posexplode(tokens).alias("position", "word")
        )
        joined_df = lookup_join(
            exploded_df, lookup_df, ["word"], row_id=keys
        ).withColumn("word", coalesce(replacement_col, "word"))
        ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
        filtered_df = joined_df.where(col("word") != DROPPED)
        return filtered_df.groupBy(*keys).agg(
            array_join(ordered_words, separator).alias("text")
        )


def clean_lightly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of `columns` with its lowercase words, without stop word removal or lemmatization."""
    return df.withColumns({name: text.light_clean(name) for name in columns})
