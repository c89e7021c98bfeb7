"""A cache with a fixed time to live (TTL) after each write, supporting read-through and replay of past lookups.

In a replay, whether a lookup hits depends on the previous write, so the writes of each key form a chain: the next
write is the first successful lookup after the last entry expired. Usually only the first few lookups in each
TTL-length period can be writes, and Spark selects those candidates map-side. If a chain may need a lookup outside
the candidates, its key resumes from that point in another pass, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import top_n_per_group
from opinionflow.sources.merge_table import MergeTable
from opinionflow.sources.storage import materialize

ENTRY_SCHEMA = "cache_key string, value string, expires_at timestamp"
LOOKUPS_PER_PERIOD = 256
PERIODS_PER_PASS = 64
NEVER_SENTINEL = 2**63 - 1


def _period_start(time_micros: Column, origin: Column | int, ttl_micros: int) -> Column:
    return time_micros - pmod(time_micros - origin, lit(ttl_micros))


def _resolve_write_chains(
    attempts_df: DataFrame, ttl_micros: int, per_period: int
) -> DataFrame:
    """Return each key's confirmed `writes`, the last write's expiry time, and whether the chain is `unfinished`."""
    max_per_key = per_period * PERIODS_PER_PASS
    bucketed_df = attempts_df.withColumn(
        "period", _period_start(col("attempt.at"), col("origin"), ttl_micros)
    )
    candidates_df = top_n_per_group(
        bucketed_df, ["cache_key", "period"], ["attempt"], per_period, "in_period"
    )
    candidates_df = top_n_per_group(
        candidates_df, ["cache_key"], ["attempt"], max_per_key, "in_key"
    )
    # Once a period or key reaches its candidate limit, later lookups up to this time may have been dropped.
    truncated_until = when(col("in_key") == max_per_key, NEVER_SENTINEL).when(
        col("in_period") == per_period, col("period") + ttl_micros
    )
    steps = sort_array(
        collect_list(struct("attempt", truncated_until.alias("blind_until")))
    )

    def build_state(writes: Column, expires_at: Column, unfinished: Column) -> Column:
        return struct(
            writes.alias("writes"),
            expires_at.alias("expires_at"),
            unfinished.alias("unfinished"),
        )

    def update_state(state: Column, step: Column) -> Column:
        is_write = step.attempt.at >= state.expires_at
        expires_at = when(is_write, step.attempt.at + ttl_micros).otherwise(
            state.expires_at
        )
        writes = when(is_write, concat(state.writes, array(step.attempt))).otherwise(
            state.writes
        )
        needs_another_pass = coalesce(expires_at < step.blind_until, lit(False))
        return when(state.unfinished, state).otherwise(
            build_state(writes, expires_at, needs_another_pass)
        )

    empty_writes = array().cast(
        f"array<{attempts_df.schema['attempt'].dataType.simpleString()}>"
    )
    initial = build_state(empty_writes, lit(-NEVER_SENTINEL), lit(False))
    chains_df = candidates_df.groupBy("cache_key").agg(
        array(aggregate(steps, initial, update_state)).alias("chain")
    )
    return chains_df.select("cache_key", inline("chain"))


def _find_cache_writes(
    attempts_df: DataFrame, ttl_micros: int, per_period: int
) -> DataFrame:
    """Return a (cache_key, write) row for every attempt that finds no unexpired entry."""
    chain_dfs = []
    pending_df = attempts_df.withColumn("origin", lit(0))
    while True:
        chain_dfs.append(
            materialize(_resolve_write_chains(pending_df, ttl_micros, per_period))
        )
        unfinished_df = (
            chain_dfs[-1]
            .where("unfinished")
            .select("cache_key", col("expires_at").alias("origin"))
        )
        if unfinished_df.isEmpty():
            return reduce(DataFrame.union, chain_dfs).select(
                "cache_key", explode("writes").alias("write")
            )
        resumed_df = lookup_join(
            attempts_df, unfinished_df, ["cache_key"], row_id=["attempt"], how="inner"
        )
        pending_df = resumed_df.where(col("attempt.at") >= col("origin"))


def replay_cache(
    lookups_df: DataFrame,
    ttl: timedelta,
    *,
    time: str,
    lookup_id: str,
    result_id: Column,
    per_period: int = LOOKUPS_PER_PERIOD,
) -> DataFrame:
    """Classify each `cache_key` lookup as a hit or a miss against an initially empty cache.

    Lookups are ordered by `time`, then `lookup_id`, which is unique within a key. `result_id` identifies the result
    a lookup would compute and store on a miss; null indicates a failure, which is not cached. Hits do not refresh
    the TTL. Added columns: `outcome`, plus the `served_id` and `written_at` of the entry that was read or written.
    """
    ttl_micros = ttl // timedelta(microseconds=1)
    if ttl_micros <= 0:
        raise ValueError("the lifetime of a cache entry must be positive")
    lookup_micros = unix_micros(time)
    attempt = struct(
        lookup_micros.alias("at"),
        col(lookup_id).alias("id"),
        result_id.alias("result_id"),
    )
    attempts_df = lookups_df.where(result_id.isNotNull()).select(
        "cache_key", attempt.alias("attempt")
    )
    writes_df = _find_cache_writes(attempts_df, ttl_micros, per_period)

    # An entry can span its write period and the next one, so each lookup has at most two entries to check.
    write_period = _period_start(col("write.at"), 0, ttl_micros)
    entries_df = (
        writes_df.withColumn(
            "_period", explode(array(write_period, write_period + ttl_micros))
        )
        .groupBy("cache_key", "_period")
        .agg(F.min("write").alias("_older"), F.max("write").alias("_newer"))
    )

    def get_if_fresh(entry: Column) -> Column:
        is_written = (entry.at < lookup_micros) | (
            (entry.at == lookup_micros) & (entry.id <= col(lookup_id))
        )
        return when(is_written & (lookup_micros < entry.at + ttl_micros), entry)

    entry = coalesce(get_if_fresh(col("_newer")), get_if_fresh(col("_older")))
    bucketed_df = lookups_df.withColumn(
        "_period", _period_start(lookup_micros, 0, ttl_micros)
    )
    return lookup_join(
        bucketed_df, entries_df, ["cache_key", "_period"], row_id=[lookup_id]
    ).select(
        *lookups_df.columns,
        when(entry.id != col(lookup_id), "hit").otherwise("miss").alias("outcome"),
        entry.result_id.alias("served_id"),
        timestamp_micros(entry.at).alias("written_at"),
    )


def get_latest_writes(replayed_df: DataFrame, ttl: timedelta) -> DataFrame:
    """Return the cache state after a replay: the latest (cache_key, served_id, expires_at) row per key."""
    writes_df = replayed_df.where(
        (col("outcome") == "miss") & col("written_at").isNotNull()
    )
    return writes_df.groupBy("cache_key").agg(
        max_by("served_id", "written_at").alias("served_id"),
        expiry_time(F.max("written_at"), ttl).alias("expires_at"),
    )


def expiry_time(written_at: Column, ttl: timedelta) -> Column:
    """Return `written_at` plus `ttl` in elapsed time, unaffected by DST changes in the session time zone."""
    return timestamp_micros(unix_micros(written_at) + ttl // timedelta(microseconds=1))


def read_through(
    requests_df: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    path: str,
    ttl: timedelta,
    now: Column,
) -> DataFrame:
    """Add `outcome`, `value` and `expires_at` to rows with unique `cache_key`s, computing only the cache misses.

    `compute` maps the rows without a fresh entry to (cache_key, value). Those values are upserted into the table
    at `path`, and expired entries are evicted. A null value indicates a failure and is not cached.
    """
    table = MergeTable(requests_df.sparkSession, path, ENTRY_SCHEMA, ["cache_key"])
    cache_df = table.read()
    is_fresh = col("expires_at") > now
    computed_df = compute(
        requests_df.join(cache_df.where(is_fresh), "cache_key", "left_anti")
    ).dropna(subset=["value"])
    upserts_df = materialize(
        computed_df.select(
            "cache_key", "value", expiry_time(now, ttl).alias("expires_at")
        )
    )
    table.merge(
        None,
        upserts_df,
        cache_df.where(~is_fresh).join(upserts_df, "cache_key", "left_anti"),
    )
    hits_df = cache_df.where(is_fresh).withColumn("outcome", lit("hit"))
    result_df = requests_df.join(
        hits_df.unionByName(upserts_df, allowMissingColumns=True), "cache_key", "left"
    )
    return result_df.fillna({"outcome": "miss"})
