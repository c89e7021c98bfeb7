"""Aggregation passes that sum fixed-size arrays over distributed rows."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator
from functools import reduce
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from opinionflow.shipping import release_memory, ship_package

# Approximate limits on the number and total bytes of partial sums that a single process receives.
FAN_IN, FAN_IN_BYTES = 16, 256 * 2**20
# Up to this many copies of a sum, or this many bytes, go directly to the driver, which saves a stage.
FETCHED_COPIES, FETCHED_BYTES = 3, 256 * 2**10

Sums = tuple
Result = TypeVar("Result")


class AggregationPass(NamedTuple):
    """A request to sum `measure(block, argument)` over all blocks; `size` is the estimated result size in bytes."""

    measure: Callable[[Any, Any], Sums]
    argument: Any = None
    size: int = 1


# An algorithm that accesses the data only through aggregates: it yields pass requests and receives their results.
Iteration = Generator[AggregationPass, Sums, Result]


def add(left: Sums, right: Sums) -> Sums:
    return tuple(a + b for a, b in zip(left, right))


def map_arrow_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> RDD:
    """Apply `partition_fn` to each partition's Arrow batches and return an RDD of the resulting Python objects."""

    def map_and_pickle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in partition_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {"item": [pickle.dumps(item, pickle.HIGHEST_PROTOCOL)]}
            )
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(map_and_pickle, "item binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _merge_partial_sums(
    partial_sums: RDD, num_partitions: int, combine: Callable[[Any, Any], Any]
) -> RDD:
    keyed_rdd = partial_sums.mapPartitionsWithIndex(
        lambda i, items: ((i % num_partitions, sums) for sums in items)
    )
    return keyed_rdd.reduceByKey(combine, num_partitions).values()


def tree_sum(
    partial_sums: RDD,
    size: int = 1,
    combine: Callable[[Any, Any], Any] = add,
    num_groups: int = 1,
) -> Any:
    """Sum tuples of arrays with a tree reduction whose depth depends on their size and the partition count.

    The result is about `size` bytes and consists of `num_groups` groups; each partition contributes to one of them.
    The root of the tree also runs as a task, so the data sent to the driver does not grow with the partition count.
    """
    num_partitions = partial_sums.getNumPartitions()
    fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // size))
    collect_limit = min(
        fan_in, max(FETCHED_COPIES * num_groups, FETCHED_BYTES * num_groups // size)
    )
    if num_partitions > collect_limit:
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / fan_in)
            partial_sums = _merge_partial_sums(partial_sums, num_partitions, combine)
    return partial_sums.reduce(combine)


def sum_over_batches(
    df: DataFrame, aggregate_fn: Callable[[pa.RecordBatch], Sums]
) -> Sums:
    """Sum `aggregate_fn` over all batches of `df`. If `df` has no rows, return the result for an empty batch."""
    schema = to_arrow_schema(df.schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> list[Sums]:
        first_batch = next(batches, pa.RecordBatch.from_pylist([], schema))
        return [reduce(add, map(aggregate_fn, batches), aggregate_fn(first_batch))]

    partial_sums = map_arrow_partitions(df, sum_partition)
    return (
        tree_sum(partial_sums)
        if partial_sums.getNumPartitions()
        else sum_partition(iter([]))[0]
    )
