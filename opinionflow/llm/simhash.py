"""Near-duplicate detection using SimHash fingerprints, paired via anchor points and grouped into connected components.

Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than the shingle size
forms one shingle. Null, empty or blank text has fingerprint zero and is matched as usual. Long texts are never
truncated. Fingerprints are deduplicated before the search, so a large group of duplicates costs no more than one
document. Empty input produces an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad
from xxhash import xxh64_intdigest

from opinionflow.llm.anchors import find_close_pairs
from opinionflow.llm.components import connected_components
from opinionflow.llm.rows import nest_row, document_key, first_per_key, unnest_row
from opinionflow.llm.scratch import ScratchTable, materialize
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import spread
from opinionflow.shipping import make_arrow_udf

SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASHES_PER_BATCH = 1 << 14


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[offset : offset + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return each row's document `key`, `fingerprint` and `leader`, the smallest key in its connected component."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    fingerprint = make_arrow_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        col("text").cast("binary")
    )
    texts = spread(docs.select("doc_id", "text"))
    doc_fingerprints = materialize(
        texts.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    with ScratchTable(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    ) as nodes:
        roots = connected_components(find_close_pairs(nodes, distance)).select(
            col("node").alias("fingerprint"), "root"
        )
        components = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        components = materialize(components)
    leaders = components.groupBy("root").agg(F.min("first_key").alias("leader"))
    leader_lookup = lookup_join(
        components, leaders, ["root"], row_id=["fingerprint"]
    ).select("fingerprint", "leader")
    return lookup_join(doc_fingerprints, leader_lookup, ["fingerprint"], row_id=["key"])


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `distance`. `component_id` is the smallest `doc_id`
    in the component, or null if all its IDs are null. Duplicate rows get the same result; other columns are ignored.
    """
    return _with_component_leaders(docs, shingle_words, distance).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` (nulls last) in each component, preserving all columns.

    Ties are broken by text hash, then by row hash.
    """
    leaders = _with_component_leaders(docs, shingle_words, distance).where(
        col("key") == col("leader")
    )
    unique_docs = first_per_key(nest_row(docs, key=document_key()), "key")
    return unnest_row(
        unique_docs.join(leaders.select("key").distinct(), "key", "left_semi")
    )
