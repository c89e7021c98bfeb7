"""Tests comparing the skew-safe operators with plain Python, on data where one hot key has about half the rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from opinionflow.functions.keys import seeded_digest
from opinionflow.operators import sampling
from opinionflow.operators.expiring_cache import replay_cache
from opinionflow.operators.joins import lookup_join, with_version_as_of
from opinionflow.operators.ordering import (
    with_running_aggregates,
    with_row_number,
    top_n_per_group,
)
from opinionflow.operators.quantiles import exact_quantiles
from opinionflow.session import session_settings
from opinionflow.sources.local import from_records
from tests import brute_force
from tests.support import assert_same_rows, at, physical_plan, records

KEYS = ["hot"] * 12 + [None] * 5 + [f"cold{i}" for i in range(8)]


def largest_task_share(df) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        tasks_df = df.select(
            spark_partition_id().alias("task"), xxhash64(*df.columns).alias("row")
        )
        sizes = [
            row["size"]
            for row in tasks_df.groupBy("task")
            .agg(count("*").alias("size"), F.max("row"))
            .collect()
        ]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_sequential_scan(spark, either_size):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(KEYS),
            "tick": rng.randrange(40),
            "id": n,
            "amount": rng.choice([None, -5, 1, n]),
        }
        for n in range(2_000)
    ]
    amount = col("amount")
    order = ["tick", -col("id")]
    df = from_records(spark, rows, "key string, tick double, id int, amount bigint")
    result_df = with_running_aggregates(
        df,
        ["key"],
        order,
        sums={"s": amount},
        maxima={"m": amount},
        totals={"t": amount},
    )
    expected = []
    amounts_by_key = {key: [] for key in KEYS}
    for row in sorted(rows, key=lambda row: (row["tick"], -row["id"])):
        amounts = amounts_by_key[row["key"]]
        previous_max = max(amounts, default=None)
        amounts += [row["amount"]] * (row["amount"] is not None)
        expected.append(
            {**row, "s": sum(amounts) if amounts else None, "m": previous_max}
        )
    assert_same_rows(
        result_df,
        [
            {**row, "tick": float(row["tick"]), "t": sum(amounts_by_key[row["key"]])}
            for row in expected
        ],
    )


def test_row_number_distributes_a_single_group_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(spark.range(50_000), [], [-col("id")], "place")
    assert numbered_df.where(col("place") + col("id") != 50_000).isEmpty()
    assert largest_task_share(numbered_df) < 0.3


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("key", col("id") % 2),
            ["key"],
            ["id"],
            3,
            "place",
        )
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_keys(
    spark, as_if_large, how
):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 3 > 0, col("id") % 50)
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], row_id=["id"], how=how, rows_per_salt=200
    )
    assert_same_rows(joined_df, records(skewed_df.join(lookup_df, "key", how)))
    assert largest_task_share(joined_df) < 0.3


def test_version_as_of_selects_latest_and_breaks_ties_by_highest_id(spark, either_size):
    rng = random.Random(4)
    keys = [key for key in KEYS if key]
    rows = [
        {"id": n, "key": rng.choice(keys), "asked": at(minutes=rng.randrange(30))}
        for n in range(600)
    ]
    versions = [
        {
            "version": n,
            "key": rng.choice(keys),
            "made": at(minutes=rng.randrange(5, 30)),
        }
        for n in range(90)
    ]
    result_df = with_version_as_of(
        from_records(spark, rows, "id int, key string, asked timestamp"),
        from_records(spark, versions * 2, "version bigint, key string, made timestamp"),
        ["key"],
        row_time="asked",
        version_time="made",
        version_id="version",
    )

    def get_latest_version(row):
        matches = [
            (v["made"], v["version"])
            for v in versions
            if v["key"] == row["key"] and v["made"] <= row["asked"]
        ]
        return max(matches, default=(None, None))[1]

    assert_same_rows(
        result_df, [{**row, "version": get_latest_version(row)} for row in rows]
    )


def test_quantiles_are_exact(spark, either_size):
    rng = random.Random(5)
    rows = [
        {"key": rng.choice(KEYS), "x": rng.choice([None, 1.0, 1.0, rng.gauss(0, 9)])}
        for _ in range(3_000)
    ]
    rows.append({"key": "alone", "x": 4.0})
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.93, "most": 1.0}
    expected = []
    for key in {*KEYS, "alone"}:
        values = [
            row["x"] for row in rows if row["key"] == key and row["x"] is not None
        ]
        expected.append(
            {
                "key": key,
                **{
                    name: float(np.quantile(values, p)) for name, p in quantiles.items()
                },
            }
        )
    assert_same_rows(
        exact_quantiles(
            from_records(spark, rows, "key string, x double"), ["key"], "x", quantiles
        ),
        expected,
    )


def test_exact_sampling_finds_thresholds_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(sampling, "BUCKETS_PER_PASS", 16)
    df = spark.range(6_000).toDF("review_id")
    sampled_df = sampling.sample_exactly(df, 1_234, seeded_digest("review_id", 42))
    assert_same_rows(sampled_df, brute_force.shuffle_by_seed(records(df))[:1_234])


@pytest.mark.parametrize("strata", [3, sampling.MAX_STRATA + 5])
def test_stratified_split_is_exact_on_any_partitioning(spark, strata):
    df = spark.range(1_003).selectExpr(
        "id AS review_id", f"nullif(id % {strata}, 0) AS kind"
    )
    expected = brute_force.shuffle_by_seed(records(df))
    stratum_sizes = Counter(row["kind"] for row in expected)
    seen = Counter()
    for row in expected:
        seen[row["kind"]] += 1
        row["split"] = (
            "test"
            if seen[row["kind"]] <= (3 * stratum_sizes[row["kind"]] + 5) // 10
            else "train"
        )
    for partitions in (1, 17):
        split_df = sampling.stratified_split(
            df.repartition(partitions), "kind", seeded_digest("review_id", 42), 0.3
        )
        assert_same_rows(split_df, expected)


def test_folds_and_samples_support_many_strata(spark):
    df = spark.range(400).selectExpr("id AS review_id", "id % 40 AS kind")
    order = seeded_digest("review_id", 42)
    fold_sizes = Counter(
        (row["kind"], row["fold"])
        for row in records(sampling.stratified_folds(df, "kind", order, 5))
    )
    assert fold_sizes == {
        (stratum, fold): 2 for stratum in range(40) for fold in range(5)
    }
    sample_sizes = Counter(
        row["kind"] for row in records(sampling.sample_exactly(df, 3, order, "kind"))
    )
    assert sample_sizes == dict.fromkeys(range(40), 3)


@pytest.mark.parametrize("per_period", [2, 256])
def test_cache_replay_matches_sequential_ttl_cache(spark, per_period):
    rng, ttl = random.Random(6), timedelta(minutes=10)
    lookups = [
        {
            "id": n,
            "cache_key": rng.choice(KEYS) or "warm",
            "time": at(minutes=rng.randrange(60)),
            "result": result,
        }
        for n in range(700)
        for result in [rng.choice([None, n, n])]
    ]
    df = from_records(
        spark, lookups, "id bigint, cache_key string, time timestamp, result bigint"
    )
    result_df = replay_cache(
        df,
        ttl,
        time="time",
        lookup_id="id",
        result_id=col("result"),
        per_period=per_period,
    )
    cache = {}
    for row in sorted(lookups, key=lambda row: (row["time"], row["id"])):
        entry = cache.get(row["cache_key"])
        row["outcome"] = "hit" if entry and row["time"] - entry[1] < ttl else "miss"
        if row["outcome"] == "miss":
            entry = cache[row["cache_key"]] = (
                None if row["result"] is None else (row["result"], row["time"])
            )
        row["served_id"], row["written_at"] = entry or (None, None)
    assert_same_rows(result_df, lookups)
