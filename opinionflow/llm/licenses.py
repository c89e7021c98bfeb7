"""License scanning with only built-in Spark functions: MinHash LSH finds candidates, exact containment verifies them.

A document's word shingles are split into overlapping windows, and a template's into pieces short enough to always fit
within one window. A broadcast join pairs windows and pieces that share a MinHash band. The passage around each matched
window is then compared with the full template. Only these passages are shuffled, never the full texts.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from opinionflow.functions.binding import large_literal, let, with_computed_column
from opinionflow.llm.license_templates import TEMPLATES, Template
from opinionflow.llm.rows import document_key
from opinionflow.operators.sizing import spread

WORD = r"[\p{L}\p{N}]+"
MAX_BROADCAST_CHARS = 2_000_000


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. A passage matches if it contains at least `containment` of a template's distinct shingles.

    `window` and `stride` are measured in shingles. The number of bands is derived from `collision_probability`, the
    target probability that a single window retrieves the worst-case match, a single-shingle template.
    """

    containment: float = 0.8
    collision_probability: float = 0.999
    shingle_words: int = 3
    window: int = 8
    stride: int = 4
    rows_per_band: int = 1
    seed: int = 42

    def __post_init__(self):
        if not (
            1 <= self.stride < self.window
            and 0 < self.containment <= 1
            and 0 < self.collision_probability < 1
        ):
            raise ValueError(
                "windows must overlap, and containment and collision_probability must be shares"
            )

    @property
    def piece(self) -> int:
        """The maximum number of consecutive shingles guaranteed to fit within one window."""
        return self.window - self.stride + 1

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity between a piece and a window that contains `containment` of its shingles."""
        min_overlaps = {
            size: math.ceil(self.containment * size - 1e-9)
            for size in range(1, self.piece + 1)
        }
        return min(
            overlap / (self.window + size - overlap)
            for size, overlap in min_overlaps.items()
        )

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - self.least_similarity**self.rows_per_band
        return math.ceil(
            math.log(1 - self.collision_probability) / math.log(band_miss_probability)
        )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _build_shingles(words: Column, shingle_size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - shingle_size + 1, lit(1)))
    return array_distinct(
        transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, shingle_size))
        )
    )


def _join_with_padding(words: Column) -> Column:
    """Join words with spaces and pad both ends, so that phrases match only at word boundaries."""
    return concat_ws(" ", lit(""), words, lit(""))


def _band_keys(
    df: DataFrame, width: int, stride: int, settings: ScanSettings
) -> DataFrame:
    """Split `words` into windows of `width` shingles and emit `start` and `band_key` for each window and band.

    Hashes are stored as columns and bands as rows, so Spark compiles the computation into one loop without arrays.
    """
    shingle_size = settings.shingle_words
    start = col("start")
    rng = random.Random(settings.seed)
    last_start = F.size("words") - shingle_size
    windows = df.withColumn(
        "start", explode(sequence(lit(0), greatest(last_start, lit(0)), lit(stride)))
    )
    word_hashes = {
        f"word{i}": xxhash64(get("words", start + i))
        for i in range(width + shingle_size - 1)
    }
    shingle_hashes = [
        shiftrightunsigned(xxhash64(*list(word_hashes)[i : i + shingle_size]), 33)
        for i in range(width)
    ]
    shingles = {
        f"shingle{i}": when(start + i <= last_start, shingle_hashes[i])
        for i in range(width)
    }
    # Multiplying by an odd number modulo 2 ** 32 permutes the 31-bit hashes, and cannot overflow.
    multipliers = [
        [rng.getrandbits(32) | 1 for _ in range(settings.bands)]
        for _ in range(settings.rows_per_band)
    ]
    banded = (
        windows.withColumns(word_hashes)
        .select(
            *df.columns,
            "start",
            *[shingle.alias(name) for name, shingle in shingles.items()],
        )
        .withColumn("band", explode(sequence(lit(0), lit(settings.bands - 1))))
    )
    minhashes = [
        least(*[(col(name) * multiplier).bitwiseAND(0xFFFFFFFF) for name in shingles])
        for multiplier in (
            get(large_literal(row, "array<bigint>"), col("band")) for row in multipliers
        )
    ]
    return banded.select(
        *df.columns, "start", xxhash64("band", *minhashes).alias("band_key")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], shingle_size: int
) -> DataFrame:
    schema = (
        "license string, text string, required array<string>, excluded array<string>"
    )
    template_array = large_literal(
        [template._asdict() for template in templates], f"array<struct<{schema}>>"
    )
    df = (
        spark.range(1)
        .select(posexplode(template_array).alias("template", "stated"))
        .select("template", "stated.*")
    )
    too_short_error = raise_error(
        concat(lit(f"a template needs at least {shingle_size} words: "), "text")
    )
    phrases = {
        name: transform(name, lambda phrase: _join_with_padding(_extract_words(phrase)))
        for name in ("required", "excluded")
    }
    return (
        df.withColumn(
            "words",
            when(
                F.size(_extract_words("text")) >= shingle_size, _extract_words("text")
            ).otherwise(too_short_error),
        )
        .withColumns(
            {"shingles": _build_shingles(col("words"), shingle_size), **phrases}
        )
        .drop("text")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Scan each row's full `text` and return its `doc_id`, the sorted `licenses` detected and their `containments`.

    Matching ignores case, punctuation and line breaks. Null or empty text has no licenses. Null ids and duplicate rows
    are scanned normally, other columns are ignored, and empty input produces an empty result. Templates are broadcast
    up to MAX_BROADCAST_CHARS; above that, Spark chooses the join strategy.
    """
    shingle_size = settings.shingle_words
    template_df = _build_template_table(docs.sparkSession, templates, shingle_size)
    pieces = _band_keys(
        template_df.select("template", "words"),
        settings.piece,
        settings.piece,
        settings,
    )
    lsh_index = pieces.select(
        "band_key", "template", F.size("words").alias("span")
    ).distinct()
    if sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS:
        template_df = broadcast(template_df)
        lsh_index = broadcast(lsh_index)

    tokenized = spread(docs.select("doc_id", "text")).select(
        document_key().alias("key"), _extract_words("text").alias("words")
    )
    # Nearby windows share a passage, which covers any occurrence overlapping them, even at twice the template's length.
    span = col("span")
    passage_start = greatest(col("start") - col("start") % span - 2 * span, lit(0))
    passage = _join_with_padding(
        F.slice("words", passage_start + 1, 5 * span + settings.window + shingle_size)
    ).alias("passage")
    band_matches = _band_keys(
        tokenized, settings.window, settings.stride, settings
    ).join(lsh_index, "band_key")
    candidates = (
        band_matches.select("key", "template", passage)
        .distinct()
        .join(template_df, "template")
    )

    passage_shingles = let(
        split(trim("passage"), " "), lambda words: _build_shingles(words, shingle_size)
    )
    matches = (
        with_computed_column(
            candidates,
            "containment",
            F.size(array_intersect("shingles", passage_shingles)) / F.size("shingles"),
        )
        .where(col("containment") >= settings.containment)
        .where(forall("required", lambda phrase: contains("passage", phrase)))
        .where(~exists("excluded", lambda phrase: contains("passage", phrase)))
        .groupBy("key", "license")
        .agg(F.max("containment").alias("containment"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("license", "containment"))).alias("matches")
        )
    )
    return (
        docs.select(document_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            coalesce("matches.license", array()).alias("licenses"),
            coalesce("matches.containment", array()).alias("containments"),
        )
    )
