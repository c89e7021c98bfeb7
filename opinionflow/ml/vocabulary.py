"""Learn the vocabulary and inverse document frequencies for one fit, or for all folds in a single pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    concat,
    length,
    lit,
    posexplode,
    size,
    split,
)

from opinionflow.ml.feature_space import TERMS
from opinionflow.ml.fits import FitPlan
from opinionflow.operators.sizing import materialize_if_large

MIN_TERM_LENGTH = 2
CANDIDATES_PER_TERM = 3
# In a top-k query every partition sends k rows to the final task, so the partition count must be capped.
TOP_TERMS_FAN_IN = 64


def _count_terms(df: DataFrame, fits: FitPlan) -> DataFrame:
    """Count occurrences and documents per term and fit. An empty sentinel term in every row gives the row count."""
    documents_df = df.select(
        fits.fold(), split(concat(lit(" "), TERMS), " ").alias("all")
    )
    # Explode each row's distinct terms (for document frequency) followed by all of its terms (for term frequency).
    exploded_df = documents_df.withColumn("different", array_distinct("all")).select(
        "fold",
        size("different").alias("boundary"),
        posexplode(concat("different", "all")).alias("place", "term"),
    )
    is_occurrence = col("place") >= col("boundary")
    by_term = exploded_df.where(
        ~length("term").between(1, MIN_TERM_LENGTH - 1)
    ).groupBy("term")
    return by_term.agg(
        fits.counts(is_occurrence).alias("totals"),
        fits.counts(~is_occurrence).alias("documents"),
    )


def _select_top_terms(candidates: pa.Table, fit: int, max_terms: int) -> pa.Table:
    """Select the most frequent terms for one fit. The first row of `candidates` must be the empty sentinel term."""
    term_counts, doc_counts = (
        pc.list_element(candidates[name], fit).to_numpy()
        for name in ("totals", "documents")
    )
    idf = np.log((1 + doc_counts[:1]) / (1 + doc_counts)) + 1
    terms = pa.table(
        {
            "term": candidates["term"],
            "total_count": term_counts,
            "doc_count": doc_counts,
            "idf": idf,
        }
    )[1:]
    return terms.filter(term_counts[1:] > 0).sort_by(
        [("total_count", "descending"), ("term", "ascending")]
    )[:max_terms]


def _is_vocabulary_final(
    vocabulary: pa.Table, candidates: pa.Table, max_terms: int
) -> bool:
    """Return whether the vocabulary is full and its last term outranks every term outside `candidates`."""
    (last_candidate,) = candidates[-1:].to_pylist()
    cutoff = (-max(last_candidate["totals"]), last_candidate["term"])
    is_within_cutoff = all(
        (-row["total_count"], row["term"]) <= cutoff
        for row in vocabulary[-1:].to_pylist()
    )
    return vocabulary.num_rows == max_terms and is_within_cutoff


def fit_vocabularies(
    df: DataFrame, max_terms: int, fits: FitPlan = FitPlan()
) -> list[pa.Table]:
    """Return each fit's most frequent terms as a (term, total_count, doc_count, idf) table, sorted by term.

    All fits share one top-k query, ranked by the highest count in any fit. In the rare case that a term below the
    cutoff could still belong to a fit's vocabulary, that fit falls back to its own top-k query.
    """
    counts_df = materialize_if_large(_count_terms(df, fits)).coalesce(TOP_TERMS_FAN_IN)

    def collect_top_k(count_col: Column, k: int) -> pa.Table:
        return (
            counts_df.orderBy(col("term") != "", count_col.desc(), "term")
            .limit(1 + k)
            .toArrow()
        )

    max_candidates = max_terms * min(len(fits.numbers), CANDIDATES_PER_TERM)
    candidates = collect_top_k(array_max("totals"), max_candidates)
    vocabularies = []
    for fit in fits.numbers:
        vocabulary = _select_top_terms(candidates, fit, max_terms)
        if candidates.num_rows > max_candidates and not _is_vocabulary_final(
            vocabulary, candidates, max_terms
        ):
            vocabulary = _select_top_terms(
                collect_top_k(col("totals")[fit], max_terms), fit, max_terms
            )
        vocabularies.append(vocabulary.sort_by("term"))
    return vocabularies
