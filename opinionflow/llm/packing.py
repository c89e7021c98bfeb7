"""Best-fit decreasing bin packing of documents into sequences. Only documents that exceed the capacity are split.

Under best fit, pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The packing
plan for the whole corpus is therefore computed from a length histogram, one run of sequences at a time, and each piece
is then assigned by its row number within its length. The result matches a single sequential pass over all pieces, with
no efficiency lost to sharding, and the size of the plan depends only on the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from opinionflow.llm.rows import nest_row, unnest_row
from opinionflow.llm.scratch import materialize
from opinionflow.llm.tokenizing import ID_TYPE
from opinionflow.operators.ordering import with_row_number
from opinionflow.sources.local import from_records


class Run(NamedTuple):
    """`size` consecutive sequences, starting at `first`, with the same remaining capacity (`room`)."""

    room: int
    first: int
    size: int


class Placement(NamedTuple):
    """Assignment of pieces [`first_piece`, `end_piece`) of one length to consecutive sequences, `each` per sequence."""

    length: int
    first_piece: int
    end_piece: int
    first_sequence: int
    each: int
    first_offset: int


class OpenSequences:
    """Runs of sequences that are not yet full, indexed by a max segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[Run]] = [[] for _ in range(capacity + 1)]

    def add(self, run: Run) -> None:
        if run.room and run.size:
            self._runs[run.room].append(run)
            self._update(run.room)

    def take_tightest(self, length: int) -> Run | None:
        """Pop a run with the smallest remaining capacity that fits `length`, if any, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        run = self._runs[node - self._leaves].pop()
        self._update(run.room)
        return run

    def _update(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._largest[node] = (
            remaining_capacity if self._runs[remaining_capacity] else 0
        )
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for a length histogram, assigning each piece, longest first, to the fullest sequence it fits."""
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            run = open_sequences.take_tightest(length)
            if run is None:
                run = Run(
                    capacity, num_sequences, -(-num_remaining // (capacity // length))
                )
                num_sequences += run.size
            # Once a sequence receives a piece, it remains the best fit until no more pieces of this length fit.
            per_sequence = min(run.room // length, num_remaining)
            num_used = min(run.size, num_remaining // per_sequence)
            yield Placement(
                length,
                num_placed,
                num_placed + num_used * per_sequence,
                run.first,
                per_sequence,
                capacity - run.room,
            )
            open_sequences.add(
                Run(run.room - per_sequence * length, run.first, num_used)
            )
            open_sequences.add(Run(run.room, run.first + num_used, run.size - num_used))
            num_placed += num_used * per_sequence


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split tokenized documents (`doc_id`, `ids`) into rows of `doc_id`, `piece` (0-based), `start`, `length` and `ids`.

    Only documents longer than `capacity` are split: the first piece may be shorter and the rest are full length.
    Null or empty `ids` produce no pieces. Null `doc_id`s and duplicate rows are split as usual; other columns are ignored.
    """
    num_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("int")
    ends = posexplode(
        sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    ).alias("piece", "end")
    length = least("end", lit(capacity))
    start = col("end") - length
    return (
        tokens.where(num_tokens > 0)
        .select("doc_id", "ids", ends)
        .select(
            "doc_id",
            "piece",
            start.cast("bigint").alias("start"),
            length.cast("bigint").alias("length"),
            substring(
                "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, both 0-based and without gaps, to rows of `doc_id`, `piece` and `length`.

    Pieces of equal length are placed in `doc_id`, `piece` order, nulls first. Duplicate rows are placed separately.
    Other columns are preserved unless an output column has the same name. Empty input produces an empty result.
    Raises `ValueError` if any length is null, below 1 or above `capacity`.
    """
    keys = {
        "doc_id": col("doc_id"),
        "piece": col("piece"),
        "length": col("length").cast("bigint"),
    }
    nested = nest_row(materialize(pieces), **keys)
    length_counts = dict(
        nested.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = map(Placement._asdict, best_fit_decreasing(length_counts, capacity))
    plan = from_records(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    assigned = (
        with_row_number(nested, ["length"], ["doc_id", "piece"], "number")
        .join(broadcast(plan), "length")
        .where(
            (col("number") > col("first_piece")) & (col("number") <= col("end_piece"))
        )
        .withColumn("turn", col("number") - 1 - col("first_piece"))
        .withColumn("sequence_id", col("first_sequence") + expr("turn div each"))
        .withColumn(
            "offset", col("first_offset") + col("turn") % col("each") * col("length")
        )
    )
    return unnest_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids` plus `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
