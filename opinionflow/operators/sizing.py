"""Size checks for choosing between small-data and large-data execution strategies."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from opinionflow.sources.storage import materialize

MIN_BYTES_PER_TASK = 64 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `df` is within `spark.sql.autoBroadcastJoinThreshold`, and so may be copied to every task."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` to Arrow for broadcasting; return None if it exceeds `max_rows` or broadcasts are disabled."""
    if _get_sql_conf(df).autoBroadcastJoinThreshold() < 0:
        return None
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless it is too small to justify the write."""
    return df if is_broadcastable(df) else materialize(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Scanning a few compact files produces only a few tasks. An input large enough to use the whole cluster
    is returned unchanged, so this never shuffles large data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if (
        size_bytes < 2 * MIN_BYTES_PER_TASK
        or size_bytes >= num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(min(num_cores, size_bytes // MIN_BYTES_PER_TASK))


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate shuffle parallelism as the larger of the shuffle partition count and the default parallelism."""
    return max(
        _get_sql_conf(df).numShufflePartitions(),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def limit_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Reduce the partition count of a result known to be small. A large input keeps its full scan parallelism."""
    if num_partitions > estimate_shuffle_partitions(df):
        return df
    return (
        df.coalesce(max(num_partitions, 1))
        if is_broadcastable(df)
        else df.repartition(max(num_partitions, 1))
    )
