"""Compute text embeddings by averaging pretrained word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    forall,
    lit,
    size,
    split,
    struct,
)

from opinionflow.functions.numbers import is_finite
from opinionflow.ml.encoding import to_dense_list_array
from opinionflow.ml.feature_space import EMBEDDING, PACKED_DTYPE, count_tokens
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import collect_if_small
from opinionflow.shipping import make_arrow_udf

VECTOR_SIZE = 300
MAX_BROADCAST_ELEMENTS = 30_000_000


def _average_vectors_by_broadcast(
    df: DataFrame, tokens: Column, vectors: pa.Table, dim: int, packed: bool
) -> DataFrame:
    matrix = vectors["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    broadcast_vectors = df.sparkSession.sparkContext.broadcast(
        (vectors["word"].to_pylist(), matrix)
    )

    def average_vectors(texts: pa.Array) -> pa.Array:
        vocabulary, word_vectors = broadcast_vectors.value
        counts = count_tokens(texts, vocabulary)
        num_known = np.bincount(counts.rows, counts.values, counts.height)
        word_ids = np.unique(counts.columns)
        means = (
            counts.keep_columns(word_ids).times(word_vectors[word_ids].astype(float))
            / np.maximum(num_known, 1)[:, None]
        )
        embeddings = (
            pa.array(map(bytes, means.astype(PACKED_DTYPE)), pa.binary())
            if packed
            else to_dense_list_array(means)
        )
        return pa.StructArray.from_arrays(
            [num_known.astype(np.int32), embeddings], ["known_tokens", "mean"]
        )

    mean_type = "binary" if packed else "array<double>"
    average_udf = make_arrow_udf(
        df.sparkSession,
        average_vectors,
        f"struct<known_tokens: int, mean: {mean_type}>",
    )
    return df.withColumn("_average", average_udf(tokens))


def _average_vectors_by_join(
    df: DataFrame, tokens: Column, vectors_df: DataFrame, row_id: str
) -> DataFrame:
    counts_df = (
        df.select(row_id, explode(split(tokens, " ")).alias("word"))
        .groupBy(row_id, "word")
        .count()
    )
    matched_df = lookup_join(
        counts_df, vectors_df, ["word"], row_id=[row_id], how="inner"
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("vector"), col("count").cast("double"))
    )
    average = struct(
        F.sum("count").cast("int").alias("known_tokens"), mean.alias("mean")
    )
    return df.join(
        matched_df.groupBy(row_id).agg(average.alias("_average")), row_id, "left"
    )


def with_embedding(
    df: DataFrame,
    tokens: Column,
    lexicon_df: DataFrame,
    row_id: str,
    dim: int = VECTOR_SIZE,
    packed: bool = False,
) -> DataFrame:
    """Add `embedding`, the mean vector of the in-vocabulary space-separated tokens, and their count, `known_tokens`.

    Only vectors with `dim` finite elements are used, and rows with no match get a zero vector. A vector table
    within the size limit is broadcast to avoid shuffling tokens; a larger one is joined to the tokens.

    Set `packed` when only a `FeatureSpace` will read the embeddings. The broadcast path then emits one binary value
    per row in float32, the precision used for training, which Spark stores and transfers much faster than an array.
    """
    is_valid = (size("vector") == dim) & forall("vector", is_finite)
    vectors_df = lexicon_df.where(is_valid & (col("word") != "")).select(
        "word", "vector"
    )
    zero_vector = array_repeat(lit(0.0), dim)
    if (
        vectors_table := collect_if_small(vectors_df, MAX_BROADCAST_ELEMENTS // dim)
    ) is not None:
        averaged_df = _average_vectors_by_broadcast(
            df, tokens, vectors_table, dim, packed
        )
        zero_vector = lit(bytes(dim * PACKED_DTYPE.itemsize)) if packed else zero_vector
    else:
        averaged_df = _average_vectors_by_join(df, tokens, vectors_df, row_id)
    return averaged_df.select(
        *df.columns,
        coalesce("_average.known_tokens", lit(0)).alias("known_tokens"),
        coalesce("_average.mean", zero_vector).alias(EMBEDDING, metadata={"size": dim}),
    )
