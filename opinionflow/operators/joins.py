"""Lookup joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from opinionflow.operators.ordering import with_running_aggregates
from opinionflow.operators.sizing import (
    is_broadcastable,
    materialize_if_large,
    estimate_shuffle_partitions,
)

ROWS_PER_SALT = 50_000
HOT_KEYS_PER_TASK = 10
BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    row_id: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per key; `how` is 'left' or 'inner'.

    `lookup_df` is broadcast if it passes the size check. Otherwise the join is salted: keys are counted, and the
    rows of each hot key, including null, are distributed by a hash of `row_id` across as many salts as needed.
    Only the lookup rows for hot keys are replicated. If `df` is expensive to compute, pass a DataFrame with a
    similar key distribution as `key_source` to count its keys instead.
    """
    join_keys = list(join_keys)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    # The limit caps the broadcast size. Any key it excludes fills less than a tenth of an average partition.
    num_partitions = estimate_shuffle_partitions(df)
    hot_keys_df = broadcast(
        (df if key_source is None else key_source)
        .groupBy(xxhash64(*join_keys).alias("_key_hash"))
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(HOT_KEYS_PER_TASK * num_partitions)
        .select(
            "_key_hash",
            least(ceil(col("count") / rows_per_salt), lit(4 * num_partitions)).alias(
                "_salts"
            ),
        )
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_key_hash", xxhash64(*join_keys))
        return (
            hashed_df.join(hot_keys_df, "_key_hash", "left")
            .fillna({"_salts": 1})
            .drop("_key_hash")
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(*row_id), col("_salts"))
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose `join_key` is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are broadcast as a blocked Bloom filter of at most BLOOM_FILTER_WORDS words, regardless of their count.
    The false positive rate is below 10% for up to ten million keys. Follow with an exact join once rows are narrow.
    """
    word_index = pmod(xxhash64(join_key), lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        f"int(pmod(xxhash64(`{join_key}`, {seed}), 64))" for seed in range(3)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def with_version_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    join_keys: Sequence[str],
    *,
    row_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Add the latest `version_id` for each row's key at or before `row_time`, or null if there is none (as-of join).

    Ties on `version_time` resolve to the highest id. Both inputs are unioned and scanned in time order,
    which avoids a Cartesian product for keys with many rows and many versions.
    """
    version = struct(col(version_time).alias("time"), col(version_id).alias("id"))
    changes_df = versions_df.select(
        *join_keys, col(version_time).alias("_time"), version.alias("_version")
    ).distinct()
    union_df = df.withColumn("_time", col(row_time)).unionByName(
        changes_df, allowMissingColumns=True
    )
    is_input_row = col("_version").isNull()
    # The hash only breaks ties, so that rows with the same timestamp can still be split across partitions.
    sort_keys = [unix_micros("_time"), is_input_row, xxhash64(*union_df.columns)]
    filled_df = with_running_aggregates(
        materialize_if_large(union_df),
        join_keys,
        sort_keys,
        maxima={"_latest": col("_version")},
    )
    return filled_df.where(is_input_row).select(
        *df.columns, col("_latest.id").alias(version_id)
    )
