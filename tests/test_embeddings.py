"""Test the storage format of mean word embeddings used for training. The words and vectors are synthetic."""

from __future__ import annotations

import numpy as np

from opinionflow.ml.embeddings import VECTOR_SIZE
from opinionflow.ml.feature_space import EMBEDDING, FeatureSpace
from opinionflow.plans.sentiment.dataset import PreprocessingPipeline
from opinionflow.sources.local import from_records


def test_preprocessing_stores_mean_embeddings_as_packed_float32(spark):
    soft_vector, rich_vector = (
        np.random.default_rng(0).random((2, VECTOR_SIZE), np.float32).astype(float)
    )
    lexicon = [
        {"word": "soft", "vector": soft_vector.tolist()},
        {"word": "rich", "vector": rich_vector.tolist()},
    ]
    reviews = [
        {"review_id": review_id, "text": text}
        for review_id, text in enumerate(["Soft, rich!", None, "odd", "rich"])
    ]
    preprocessed_df = PreprocessingPipeline(
        ["text"], has_terms=False, embeds=True
    ).with_text_inputs(
        from_records(spark, reviews, "review_id bigint, text string").coalesce(1),
        from_records(spark, lexicon, "word string, vector array<float>"),
    )
    (batch,) = (
        preprocessed_df.toArrow().sort_by("review_id").combine_chunks().to_batches()
    )
    assert [len(packed) for packed in batch[EMBEDDING].to_pylist()] == [
        4 * VECTOR_SIZE
    ] * 4
    expected = np.float32(
        [(soft_vector + rich_vector) / 2, 0 * soft_vector, 0 * soft_vector, rich_vector]
    )
    np.testing.assert_array_equal(
        FeatureSpace(embedding_size=VECTOR_SIZE).encode(batch).to_dense(), expected
    )
