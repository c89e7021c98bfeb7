from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from opinionflow.llm import fair_slots
from opinionflow.llm.jobs import source_mix
from opinionflow.llm.mixing import (
    compute_damped_weights,
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, table_rows

SOURCES = (
    ["web"] * 900
    + ["books"] * 201
    + ["code"] * 150
    + [None] * 40
    + ["unlisted"] * 40
    + ["banned"] * 9
)
ROWS = [*enumerate(SOURCES), (0, "web"), (None, "code")]
WEIGHTS = {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1, "banned": 0, "absent": 5}


def make_source_documents(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, source string"))


def assert_fair_mix(rows, get_source):
    """Assert that each slot holds one block within its window and each source deviates from target by under a block."""
    blocks = sorted(
        {
            (row["slot"], get_source(row), row["block"])
            for row in rows
            if row["selected"]
        }
    )
    target_weights = {
        get_source(row): row["target_weight"] for row in rows if row["selected"]
    }
    block_counts = Counter()
    assert blocks and [slot for slot, *_ in blocks] == list(range(len(blocks)))
    assert all(
        row["release"] <= row["slot"] < row["deadline"]
        for row in rows
        if row["selected"]
    )
    for slot, source, block in blocks:
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in target_weights.items()
        )
    return target_weights


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_earliest_deadline_first_keeps_deviation_below_one_block(quotas):
    slots = earliest_deadline_first(quotas)
    period = sum(quotas)
    assert sorted(sum(slots, [])) == list(range(period))
    for quota, source_slots in zip(quotas, slots):
        assert all(
            abs(sum(slot < time for slot in source_slots) * period - quota * time)
            < period
            for time in range(period + 1)
        )


def test_mix_follows_weights_until_source_is_exhausted(spark, either_size):
    rows = records(
        schedule_sources(make_source_documents(spark, ROWS), WEIGHTS, block_rows=4)
    )
    target_weights = assert_fair_mix(
        rows, lambda row: row["source"] if row["source"] in WEIGHTS else None
    )
    assert target_weights == {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1}
    selected_counts = Counter(row["source"] for row in rows if row["selected"])
    assert (
        selected_counts["books"] == 201
        and selected_counts["banned"] == 0
        and abs(selected_counts["web"] - 272) <= 4
    )
    assert len(rows) == len(ROWS) and preserves_conflicting_columns(rows)
    assert len({row["position"] for row in rows} - {None}) == len(ROWS) - 9


def test_mix_is_sorted_and_independent_of_input_order_and_partitioning(spark):
    docs_df = make_source_documents(spark, ROWS)
    scheduled_df = schedule_sources(docs_df, WEIGHTS)
    mixed_df = mix_sources(
        make_source_documents(spark, reversed(ROWS)).repartition(3), WEIGHTS
    )
    sorted_rows = records(scheduled_df.where("selected").orderBy("position"))
    assert records(mixed_df) == [
        {name: row[name] for name in docs_df.columns} for row in sorted_rows
    ]


def test_rare_source_does_not_truncate_mix(spark):
    docs_df = make_source_documents(spark, enumerate(["web"] * 500 + ["rare"]))
    assert mix_sources(docs_df, {"web": 500, "rare": 1}, block_rows=1).count() == 501


def test_long_period_follows_weights_within_one_block(spark):
    weights = {"web": 60_001, "books": 20_011, None: 15}
    block_counts = Counter()
    source = when(col("id") >= 20_026, "web").when(col("id") >= 15, "books")
    docs_df = spark.range(100_000).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    period = 80_027
    rows = (
        schedule_sources(docs_df, weights, block_rows=1)
        .where("selected")
        .orderBy("slot")
        .toArrow()
        .to_pylist()
    )
    for slot, row in enumerate(rows):
        assert row["release"] <= row["slot"] == slot < row["deadline"]
        block_counts[row["source"]] += 1
        assert all(
            abs(block_counts[name] * period - weight * (slot + 1)) < period
            for name, weight in weights.items()
        )
    assert block_counts["books"] == 20_011 and block_counts[None] == 15


@pytest.mark.parametrize(
    "quotas",
    [[1] * 40 + [2] * 9 + [7, 7, 31, 300], [3, 5, 8, 13, 21, 34, 55, 89], [4] * 30],
)
def test_parallel_schedule_matches_sequential_schedule(spark, monkeypatch, quotas):
    monkeypatch.setattr(fair_slots, "MIN_SPAN_SLOTS", 1)
    schedules = enumerate(earliest_deadline_first(quotas), 1)
    expected = [
        (source_id, block, slot)
        for source_id, slots in schedules
        for block, slot in enumerate(slots)
    ]
    assert (
        sorted(
            map(
                tuple,
                fair_slots.assign_fair_slots(
                    spark, Counter(quotas), sum(quotas)
                ).collect(),
            )
        )
        == expected
    )


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"web": 2**0.5, "books": 1 / 3, None: 0.001 / 7}
    docs_df = make_source_documents(
        spark, enumerate(["web"] * 300 + ["books"] * 90 + [None])
    )
    target_weights = assert_fair_mix(
        records(schedule_sources(docs_df, weights)), lambda row: row["source"]
    )
    assert target_weights["books"] == pytest.approx(
        weights["books"] / sum(weights.values()), rel=1e-12
    )


def test_damping_downweights_only_large_sources(spark):
    docs_df = make_source_documents(
        spark,
        enumerate(
            ["web"] * 1600 + ["books"] * 300 + ["code"] * 97 + [None, "tiny", "tinier"]
        ),
    )
    weights = dict(compute_damped_weights(docs_df, block_rows=1).collect())
    assert weights == {
        "web": 731,
        "books": 300,
        "code": 97,
        None: 1,
        "tiny": 1,
        "tinier": 1,
    }


def test_many_small_sources_are_fully_retained_under_skew(spark, either_size):
    small_sources = [None, "", *(f"site{number}" for number in range(1998))]
    docs_df = make_source_documents(
        spark, enumerate(["hot"] * 16_000 + small_sources * 16)
    )
    rows = (
        schedule_sources(docs_df, compute_damped_weights(docs_df))
        .where("selected")
        .toArrow()
        .to_pylist()
    )
    selected_counts = Counter(row["source"] for row in rows)
    hot_weight = math.ceil(math.sqrt(2000 * 6000 / 2001))
    assert (
        all(selected_counts[source] == 16 for source in small_sources)
        and abs(selected_counts["hot"] - hot_weight * 8) <= 8
    )
    assert all(
        row["target_weight"]
        == (hot_weight if row["source"] == "hot" else 2) / (hot_weight + 4000)
        for row in rows
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    blocks = {(row["slot"], row["source"], row["block"]) for row in rows}
    assert sorted(slot for slot, *_ in blocks) == list(range(len(blocks)))


def test_empty_table_empty_weights_and_negative_weights(spark):
    assert mix_sources(
        make_source_documents(spark, []),
        compute_damped_weights(make_source_documents(spark, [])),
    ).isEmpty()
    unweighted_df = schedule_sources(make_source_documents(spark, [(1, "web")]), {})
    assert_same_rows(
        unweighted_df.select("slot", "selected"), [{"slot": None, "selected": False}]
    )
    with pytest.raises(ValueError):
        schedule_sources(make_source_documents(spark, []), {"web": -1})


def test_job_produces_fair_mix_and_preserves_all_documents(spark, data_dir):
    rows = records(source_mix(spark, data_dir))
    assert_fair_mix(rows, lambda row: row["source"])
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in table_rows(data_dir, "documents")
    )
