"""Pipeline that turns raw documents into packed training sequences. This module belongs to `opinionflow.llm`.

Every stage takes (spark, docs, sf_dir), and all but the last return a subset of the rows of `docs`.

Edge cases: null text is treated as an empty string and is scored, deduplicated and packed like any other text (as a
single end token). Text is never truncated. A null `doc_id` ranks last in tie-breaks, and a null `source` is treated
as a separate source. Both deduplication stages keep one copy of duplicate rows. Extra columns, regardless of name,
pass through until packing, which ignores them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinionflow.llm.exact_dedup import drop_exact_duplicates
from opinionflow.llm.jobs import (
    SEQUENCE_TOKENS,
    build_document_pieces,
    read_corpus_table,
    train_toxicity_model,
)
from opinionflow.llm.mixing import compute_damped_weights, mix_sources
from opinionflow.llm.packing import pack_pieces
from opinionflow.llm.scratch import ScratchTable
from opinionflow.llm.simhash import drop_near_duplicates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `labels` table in `sf_dir` and drop documents with toxicity probability above 0.5."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, keeping the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources according to damped weights, dropping excess documents from large sources."""
    return mix_sources(docs, compute_damped_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a packed sequence."""
    return pack_pieces(build_document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    result = ScratchTable(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        with result as docs:
            result = ScratchTable(stage(spark, docs, sf_dir))
    return result.rows
