"""Compute an earliest-deadline-first schedule of any length by processing spans of slots in parallel.

Lanes are numbered from 1 in quota order. Lanes with the same quota share release times and deadlines, so they are
scheduled together as runs. Integer quotas that sum to n have fewer than sqrt(2 * n) distinct values.

A span depends on earlier spans only through the runs pending at its start, at most one per quota. Runs that are both
released and due within a span take priority over those due after it, and leave the same slots free regardless of their
order. Each span therefore counts its free slots, a short driver-side pass assigns them to runs that cross a span
boundary, and each span is then scheduled from its correct initial state. The result matches a single sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opinionflow.operators.sizing import estimate_shuffle_partitions
from opinionflow.shipping import ship_package

MIN_SPAN_SLOTS = 2**14
BATCH_ROWS = 2**16


class Run(NamedTuple):
    """Block number `turn` for `lanes` consecutive lanes starting at `lane`. Runs sort in scheduling order."""

    deadline: int
    lane: int
    lanes: int
    turn: int


def _released_runs(
    lanes_by_quota: Mapping[int, int], span: range
) -> Iterator[tuple[int, Run]]:
    """Yield (release, run) for the runs released in a span, in release order, followed by an empty sentinel run."""
    period = sum(quota * num_lanes for quota, num_lanes in lanes_by_quota.items())

    def generate_runs(
        quota: int, first_lane: int, num_lanes: int
    ) -> Iterator[tuple[int, Run]]:
        for turn in range(
            -(-span.start * quota // period), -(-span.stop * quota // period)
        ):
            yield turn * period // quota, Run(
                -(-(turn + 1) * period // quota), first_lane, num_lanes, turn
            )

    streams, first_lane = [], 1
    for quota, num_lanes in sorted(lanes_by_quota.items()):
        streams.append(generate_runs(quota, first_lane, num_lanes))
        first_lane += num_lanes
    yield from heapq.merge(*streams)
    yield span.stop, Run(span.stop + 1, 0, 0, 0)


def _pop_earliest_deadline(pending_runs: list[Run], slots: int) -> list[Run]:
    """Pop runs from the heap in deadline order to fill `slots` slots, splitting the last run if needed."""
    popped_runs = []
    while slots:
        run = heapq.heappop(pending_runs)
        if run.lanes > slots:
            heapq.heappush(
                pending_runs,
                run._replace(lane=run.lane + slots, lanes=run.lanes - slots),
            )
            run = run._replace(lanes=slots)
        popped_runs.append(run)
        slots -= run.lanes
    return popped_runs


def _carryover_runs(
    lanes_by_quota: Mapping[int, int], span: range
) -> Iterator[tuple[int, ...]]:
    """Yield each run due after the span, prefixed by the number of slots left free since the previous such run."""
    busy_until, free_slots = span.start, 0
    for release, run in _released_runs(lanes_by_quota, span):
        if release > busy_until:
            busy_until, free_slots = release, free_slots + release - busy_until
        if run.deadline <= span.stop:
            busy_until += run.lanes
        else:
            yield free_slots, *run
            free_slots = 0


def _schedule_span(
    lanes_by_quota: Mapping[int, int], span: range, carryover: list[Run]
) -> Iterator[tuple[int, ...]]:
    """Yield (lane, turn, slot) for every slot in a span."""
    pending_runs, slot = list(carryover), span.start
    for release, run in _released_runs(lanes_by_quota, span):
        for scheduled in _pop_earliest_deadline(pending_runs, release - slot):
            yield from (
                (scheduled.lane + offset, scheduled.turn, slot + offset)
                for offset in range(scheduled.lanes)
            )
            slot += scheduled.lanes
        heapq.heappush(pending_runs, run)


def _map_spans(spark: SparkSession, spans: int, rows_of, names: list[str]) -> DataFrame:
    """Build a DataFrame from the integer rows that `rows_of` yields for each span index, using one task per span."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span_index in batch["id"].to_pylist()
            for row in rows_of(span_index)
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], names=names
            )

    schema = ", ".join(f"{name} bigint" for name in names)
    return spark.range(spans, numPartitions=max(spans, 1)).mapInArrow(
        generate_batches, schema
    )


def assign_fair_slots(
    spark: SparkSession, lanes_by_quota: Mapping[int, int], slots: int
) -> DataFrame:
    """Assign each `slot` below `slots` to a `lane`, with `turn` as its zero-based index within that lane.

    `lanes_by_quota` maps each quota to its number of lanes. Deadline ties go to the lower-numbered lane.
    """
    ship_package(spark)
    span_length = max(
        MIN_SPAN_SLOTS, -(-slots // estimate_shuffle_partitions(spark.range(0)))
    )
    spans = [
        range(start, min(start + span_length, slots))
        for start in range(0, slots, span_length)
    ]
    pending_runs, carryover_by_span = [], [[]]
    if len(spans) > 1:
        runs = _map_spans(
            spark,
            len(spans) - 1,
            lambda i: _carryover_runs(lanes_by_quota, spans[i]),
            ["free", *Run._fields],
        )
        for batch in runs.toArrow().to_batches():
            for free_slots, *fields in zip(*batch.to_pydict().values()):
                _pop_earliest_deadline(pending_runs, free_slots)
                if (run := Run(*fields)).lanes:
                    heapq.heappush(pending_runs, run)
                else:
                    carryover_by_span.append(list(pending_runs))
    carryover = spark.sparkContext.broadcast(carryover_by_span)
    names = ["lane", "turn", "slot"]
    return _map_spans(
        spark,
        len(spans),
        lambda i: _schedule_span(lanes_by_quota, spans[i], carryover.value[i]),
        names,
    )
