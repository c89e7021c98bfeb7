"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is split into blocks of rows. With weight w, block j (zero-based) is released at slot floor(j / w) and is
due before slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, a source's number of scheduled blocks differs from w * t by less than one.

With integer quotas, the schedule repeats with a period equal to their sum. `assign_fair_slots` computes at most one
period, regardless of its length; a row's slot is derived from its row number within its source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from opinionflow.llm.fair_slots import assign_fair_slots
from opinionflow.llm.rows import nest_row, unnest_row
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_row_number
from opinionflow.sources.local import from_columns
from opinionflow.sources.storage import materialize

BLOCK_ROWS = 8
QUOTA_DIGITS = 38
QUOTA_TYPE = f"decimal({QUOTA_DIGITS}, 0)"
RESULT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

# A mapping, or a DataFrame with one row per `source` and an integer `weight`.
# The source None is the fallback for all rows whose source is null or has no explicit weight.
Weights = Mapping[str | None, float] | DataFrame


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period of sum(quotas) slots. Deadline ties go to the earlier source.

    This is the sequential implementation; `assign_fair_slots` produces the same schedule for ascending quotas.
    """
    period, slots = sum(quotas), [[] for _ in quotas]
    release_heap = [(0, source) for source in range(len(quotas))]
    ready_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            heapq.heappush(
                ready_heap,
                (-(-(len(slots[source]) + 1) * period // quotas[source]), source),
            )
        _, source = heapq.heappop(ready_heap)
        slots[source].append(slot)
        heapq.heappush(
            release_heap, (len(slots[source]) * period // quotas[source], source)
        )
    return slots


def compute_damped_weights(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute a `weight` per `source` that downweights large sources without oversampling small ones.

    A source up to the mean size is weighted by its block count; one k times the mean gets k ** exponent times the mean.
    Any number and size of sources is supported, and null counts as a source.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).count()
    sizes = materialize(sizes.select("source", _blocks(block_rows)))
    mean_blocks = sizes.agg(avg("blocks")).first()[0] or 1.0
    blocks = col("blocks")
    damped_weight = least(
        blocks, ceil(mean_blocks * (blocks / mean_blocks) ** exponent)
    )
    return sizes.select("source", damped_weight.alias("weight"))


def _blocks(block_rows: int) -> Column:
    return expr(f"(count + {block_rows - 1}) div {block_rows}").alias("blocks")


def _source_key() -> Column:
    """Build a null-safe join key for `source`. Only the null source maps to the empty string."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit(""))


def _weights_to_quotas(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and convert each to an exactly proportional integer `quota`, with source key `owner`."""
    if isinstance(weights, DataFrame):
        is_invalid = (
            (F.count("*") > 1) | (F.count("weight") == 0) | (F.min("weight") < 0)
        )
        invalid_sources = (
            weights.groupBy(_source_key())
            .agg(is_invalid.alias("is_bad"))
            .where("is_bad")
        )
        if (
            not isinstance(weights.schema["weight"].dataType, IntegralType)
            or not invalid_sources.isEmpty()
        ):
            raise ValueError(
                "a table of weights must have one whole number per source, and none negative"
            )
    else:
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        fractions = [Fraction(str(weight)) for weight in weights.values()]
        unit = Fraction(
            math.gcd(*(w.numerator for w in fractions)) or 1,
            math.lcm(*(w.denominator for w in fractions)),
        )
        if sum(fractions) / unit >= 10**QUOTA_DIGITS:
            raise ValueError("the weights are too far apart to be scheduled exactly")
        columns = {
            "source": list(weights),
            "weight": [str(weight / unit) for weight in fractions],
        }
        weights = from_columns(spark, columns, "source string, weight string")
    return weights.select(
        _source_key().alias("owner"), col("weight").cast(QUOTA_TYPE).alias("quota")
    )


def _assign_lanes(
    docs: DataFrame, weights: Weights, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return `lane`, `quota` and `blocks` for each positive weight that has rows, and a `key`-to-lane lookup table."""
    quotas = _weights_to_quotas(docs.sparkSession, weights)
    sizes = docs.groupBy(_source_key().alias("key")).count()
    sizes_with_owner = sizes.join(
        quotas.select("owner"), col("key") == col("owner"), "left"
    ).fillna({"owner": ""})
    weighted = (
        sizes_with_owner.groupBy("owner")
        .agg(F.sum("count").alias("count"))
        .join(quotas.where("quota > 0"), "owner")
    )
    weighted = materialize(weighted.select("owner", "quota", _blocks(block_rows)))
    lanes = materialize(with_row_number(weighted, [], ["quota", "owner"], "lane"))
    lane_lookup = lookup_join(
        sizes_with_owner, lanes, ["owner"], row_id=["key"], how="inner"
    )
    return lanes, materialize(lane_lookup.select("key", "lane", "quota"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
    selected_only: bool = False,
) -> DataFrame:
    """Assign each row a position in the mix, based on its `source` and a seeded hash of its `doc_id`.

    Adds the source's `target_weight`, the row's `block` within the source, that block's `release`, `deadline` and
    `slot`, the row's `position`, and a `selected` flag. The mix ends at the first slot whose source is exhausted, since
    the weights cannot be maintained after that; later rows are a random surplus and are not selected. A source's last
    block may be partial. Weights are never rounded; floats are parsed from their decimal string representation.
    Deadline ties are broken by lower weight, then by name with nulls first. The surplus of a very low-weight source
    falls far past the end of the mix, and the schedule is computed that far unless `selected_only` drops the surplus.

    Weights for sources with no rows are ignored. Rows without a positive weight get null results and are not selected.
    Null ids and duplicate rows each get a position. Text is not read. Other columns are preserved unless they share a
    name with a result column. Empty input produces an empty result. `docs` is scanned several times, so it should be
    materialized.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    lanes, lane_lookup = _assign_lanes(docs, weights, block_rows)
    # Collect only one row per distinct quota, regardless of how many sources share it.
    quota_stats = (
        lanes.groupBy("quota")
        .agg(F.count("*"), F.min("blocks"), F.max("blocks"))
        .collect()
    )
    quota_stats = [(int(quota), *stats) for quota, *stats in quota_stats]
    period = sum(quota * count for quota, count, _, _ in quota_stats)
    mix_horizon = min(
        (
            -(-(min_blocks + 1) * period // quota)
            for quota, _, min_blocks, _ in quota_stats
        ),
        default=0,
    )
    full_horizon = max(
        (
            -(-(max_blocks + 1) * period // quota)
            for quota, _, _, max_blocks in quota_stats
        ),
        default=0,
    )
    if full_horizon * block_rows >= 2**62 or any(
        (max_blocks + 2) * period >= 10**QUOTA_DIGITS for *_, max_blocks in quota_stats
    ):
        raise ValueError("the weights are too far apart to be scheduled exactly")
    num_slots = min(period, mix_horizon if selected_only else full_horizon)
    slots = materialize(
        assign_fair_slots(
            docs.sparkSession,
            {quota: count for quota, count, _, _ in quota_stats},
            num_slots,
        )
    )

    turn = expr("bigint(block % quota)")
    slot = expr(f"bigint(block div quota * {period}BD) + slot")
    unfilled_slots = (
        lanes.withColumnRenamed("blocks", "block")
        .withColumn("turn", turn)
        .join(slots, ["lane", "turn"])
    )
    end_slot = unfilled_slots.agg(F.min(slot)).first()[0] or 0

    nested = nest_row(docs, key=_source_key(), draw=xxhash64(lit(seed), "doc_id"))
    nested = (
        with_row_number(
            lookup_join(nested, lane_lookup, ["key"], row_id=["draw"]),
            ["lane"],
            ["draw"],
            "number",
        )
        .withColumn(
            "block",
            when(col("quota").isNotNull(), expr(f"(number - 1) div {block_rows}")),
        )
        .withColumn("turn", turn)
    )
    scheduled = (
        lookup_join(nested, slots, ["lane", "turn"], row_id=["number"])
        .withColumn(
            "target_weight", col("quota").cast("double") / float(max(period, 1))
        )
        .withColumn("release", expr(f"block * {period}BD div quota"))
        .withColumn(
            "deadline", expr(f"((block + 1) * {period}BD + quota - 1) div quota")
        )
        .withColumn("slot", slot)
        .withColumn(
            "position", col("slot") * block_rows + (col("number") - 1) % block_rows
        )
        .withColumn("selected", coalesce(col("slot") < end_slot, lit(False)))
    )
    return unnest_row(
        scheduled.where("selected") if selected_only else scheduled, *RESULT_COLUMNS
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: int) -> DataFrame:
    """Return the rows selected by `schedule_sources` in mix order, with only their original columns."""
    nested = nest_row(docs, doc_id=col("doc_id"), source=col("source"))
    return unnest_row(
        schedule_sources(nested, weights, selected_only=True, **options).orderBy(
            "position"
        )
    )
