"""Exact deduplication that avoids shuffling the duplicates of frequent texts.

Misra-Gries summaries find candidate heavy hitters and an exact count verifies them. The id to keep for each heavy
hitter is broadcast, so its duplicates are resolved map-side. Every other digest accounts for at most
1 / (counters + 1) of the rows and goes through a regular shuffle.

Both operators read `doc_id` and `text`. Null text is treated as empty, and texts of any length are compared by their
full SHA-256 digest. The largest `doc_id` is kept; a null id is kept only if its group has no other id. Empty input
produces an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    row_number,
    sha2,
    unhex,
)

from opinionflow.llm.arrays import Batches, map_batches
from opinionflow.llm.rows import nest_row, first_per_key, unnest_row
from opinionflow.llm.scratch import ScratchTable, materialize
from opinionflow.sources.local import from_columns

MAX_COUNTERS = 4096


def _digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _misra_gries_summary(counters: int, batches: Batches) -> Batches:
    """Build a partition's Misra-Gries summary, decrementing counts after each batch to keep at most `counters`."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], summary.column_names
        )
        merged = pa.concat_tables([summary, batch_counts.cast(summary.schema)])
        merged = merged.group_by("digest", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], summary.column_names).filter(
            counts > 0
        )
    yield from summary.to_batches()


def find_heavy_hitters(digests: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Find duplicated digests that account for more than 1 / (counters + 1) of the rows.

    Returns each `digest` with its exact `keep_id` and `group_size`: at most `counters` rows, regardless of input size.
    """
    spark = digests.sparkSession
    summaries = map_batches(
        digests.select("digest"),
        partial(_misra_gries_summary, counters),
        "digest binary, count bigint",
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidate_rows = merged.orderBy(desc("count"), "digest").limit(counters).collect()
    candidates = from_columns(
        spark,
        {"digest": [bytes(row.digest) for row in candidate_rows]},
        "digest binary",
    )
    verified = (
        digests.join(broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > max(digests.count() // (counters + 1), 1))
    )
    return spark.createDataFrame(verified.toArrow(), verified.schema)


def _is_heavy_hitter_duplicate() -> Column:
    """Check whether a row belongs to a heavy hitter and its id differs from `keep_id`."""
    return col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(col("keep_id"))


def mark_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row, without shuffling text.

    Duplicate rows all count towards `group_size`, and only one of them is `kept`. Other columns are ignored.
    """
    digests = materialize(docs.select("doc_id", _digest().alias("digest")))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest").orderBy(desc("doc_id"))
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    heavy_hitter_duplicates = joined.where(_is_heavy_hitter_duplicate()).withColumn(
        "kept", lit(False)
    )
    ranked = joined.where(~_is_heavy_hitter_duplicate()).withColumns(
        {
            "keep_id": F.max("doc_id").over(unbounded_window),
            "group_size": coalesce("group_size", count("*").over(unbounded_window)),
            "kept": row_number().over(digest_window) == 1,
        }
    )
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return heavy_hitter_duplicates.unionByName(ranked).select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns. Ties on id are broken by a row hash."""
    with ScratchTable(docs.select("doc_id", _digest().alias("digest"))) as digests:
        heavy_hitters = find_heavy_hitters(digests, counters)
    joined = nest_row(docs, doc_id=col("doc_id"), digest=_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    return unnest_row(
        first_per_key(
            joined.where(~_is_heavy_hitter_duplicate()), "digest", desc("doc_id")
        )
    )
