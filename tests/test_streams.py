"""Tests that streaming jobs match their batch results across multiple micro-batches and mid-batch failures."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from opinionflow import jobs
from opinionflow.plans.monitoring.alerts import AlertRule
from opinionflow.sources import merge_table
from opinionflow.sources.local import from_records
from opinionflow.sources.merge_table import MergeTable
from opinionflow.sources.review_files import COLUMN_TYPES
from opinionflow.sources.tables import table_path
from opinionflow.streaming import reviews
from opinionflow.streaming.runner import StreamSettings
from opinionflow.streaming.topics import TURNS_SCHEMA, clear_history, history_table
from tests import brute_force
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    model_inputs,
    records,
    run_reference_sql,
    table_rows,
)

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Return a runner that feeds rows to a job as three files, fails it after the second merge, and restarts it."""

    def run(job, table, rows, **settings):
        original_merge = MergeTable.merge
        rows_per_file = -(-len(rows) // 3)

        def merge_then_fail(self, batch_id, *changes, **metadata):
            original_merge(self, batch_id, *changes, **metadata)
            if batch_id == 1:
                raise InterruptedError("stopped before the checkpoint was written")

        add_file(tmp_path, table, rows[:rows_per_file])
        add_file(tmp_path, table, rows[rows_per_file : 2 * rows_per_file])
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patched.setattr(MergeTable, "merge", merge_then_fail)
            job(spark, tmp_path, tmp_path / "out", ONE_FILE_PER_BATCH, **settings)
        add_file(tmp_path, table, rows[2 * rows_per_file :])
        return job(spark, tmp_path, tmp_path / "out", ONE_FILE_PER_BATCH, **settings)

    return run


def in_arrival_order(events):
    sorted_events = sorted(events, key=lambda event: event["received_at"])
    return sorted_events + sorted_events[::40]


def in_random_order(events):
    return random.Random(11).sample(events, len(events))


def test_merge_table_prunes_partitions_and_enforces_retention(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_CHANGE_FOLDERS", 1)
    monkeypatch.setattr(merge_table, "RETAINED_VERSIONS", 2)
    (tmp_path / "data" / "foreign").mkdir(parents=True)
    table = MergeTable(spark, tmp_path, "id bigint", ["id"], col("id") % 4)
    for batch_id in range(7):
        table.merge(batch_id, spark.range(8 + batch_id))
    assert (
        len(list(tmp_path.glob("data/*"))) <= 4
        and len(list(tmp_path.glob("commits/*.json"))) == 2
    )
    assert (tmp_path / "data" / "foreign").exists()
    for file in tmp_path.glob("data/*/partition=[012]/*.parquet"):
        file.write_text("corrupted for the test")
    assert sorted(row.id for row in table.read_near(spark.range(3, 4)).collect()) == [
        3,
        7,
        11,
    ]
    with pytest.raises(ValueError, match="is partitioned by"):
        MergeTable(spark, tmp_path, "id bigint", ["id"], col("id") % 5).read_near(
            spark.range(1)
        )


def test_merge_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_CHANGE_FOLDERS", 2)
    schema, rng, expected = "key int, value string", random.Random(9), {}
    table = MergeTable(spark, tmp_path, schema, ["key"])
    for batch_id, num_changes in enumerate([3_000, 9, 9, 9, 3_000, 9, 9]):
        keys = rng.sample(range(max(num_changes, 20)), num_changes)
        upserts = [{"key": key, "value": str(rng.random())} for key in keys[3:]]
        deletes_df = from_records(spark, [{"key": key} for key in keys[:3]], "key int")
        table.merge(
            batch_id, from_records(spark, upserts, schema), deletes_df, last=batch_id
        )
        table.merge(
            batch_id,
            from_records(spark, [{"key": -1, "value": "delivered again"}], schema),
        )
        expected = {
            key: row for key, row in expected.items() if key not in keys[:3]
        } | {r["key"]: r for r in upserts}
        assert_same_rows(table.read(), list(expected.values()))
    (tmp_path / "commits" / f"{8:012d}.json").write_text('{"version": 8, "ba')
    assert table.notes() == {"last": 6}
    for folder in table.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(table.read(), list(expected.values()))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def add_event_and_wait(event_id, future):
        event = {
            "event_id": event_id,
            "session_id": 1,
            "event_time": at(),
            "event_type": "message",
            "llm_seconds": 1.0,
        }
        staging_dir = add_file(tmp_path / f"staged{event_id}", "chat_events", [event])
        shutil.move(
            f"{table_path(staging_dir, 'chat_events')}/part-000.parquet",
            f"{landing_dir}/{event_id}.parquet",
        )
        deadline = time.monotonic() + 120
        while table.read().count() < event_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    landing_dir = table_path(add_file(tmp_path, "chat_events", []), "chat_events")
    table = MergeTable(spark, tmp_path / "out" / "turns", TURNS_SCHEMA, ["event_id"])
    with ThreadPoolExecutor(1) as pool:
        settings = StreamSettings(interval_seconds=1)
        job_future = pool.submit(
            jobs.session_turns_stream, spark, tmp_path, tmp_path / "out", settings
        )
        try:
            add_event_and_wait(1, job_future)
            add_event_and_wait(2, job_future)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(row.turn_no for row in job_future.result().collect()) == [1, 2]


def test_merge_table_rejects_stream_with_different_checkpoint(
    spark, tiny_dir, tmp_path
):
    jobs.session_turns_stream(spark, tiny_dir, tmp_path / "first")
    shutil.copytree(tmp_path / "first" / "turns", tmp_path / "second" / "turns")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.session_turns_stream(spark, tiny_dir, tmp_path / "second")


def test_overlapping_event_times_lose_no_alerts_even_after_completed_run(
    spark, data_dir, tmp_path
):
    events = table_rows(data_dir, "metric_events")
    for shards, input_ends in (((0, 1, 2), False), ((3,), True)):
        for shard in shards:
            add_file(
                tmp_path,
                "metric_events",
                [event for event in events if event["event_id"] % 4 == shard],
            )
        changes_df = jobs.error_alerts_stream(
            spark, tmp_path, tmp_path / "out", ONE_FILE_PER_BATCH, input_ends=input_ends
        )
    assert_same_rows(changes_df, run_reference_sql("error_alerts_stream", data_dir))


def test_open_alert_state_persists_across_runs(spark, tmp_path):
    def run(minutes, input_ends):
        events = [
            {
                "event_id": m,
                "app_id": 1,
                "metric": "errors",
                "event_time": at(minutes=m),
                "received_at": at(minutes=m),
            }
            for m in minutes
        ]
        add_file(tmp_path, "metric_events", events)
        rule = AlertRule(threshold=0, range_minutes=1, hold_minutes=4)
        changes_df = jobs.error_alerts_stream(
            spark, tmp_path, tmp_path / "out", rule=rule, input_ends=input_ends
        )
        return sorted(
            (row["changed_at"], row["to_state"]) for row in records(changes_df)
        )

    assert run(range(13), False) == [(at(minutes=1), "pending")]
    assert run(range(13, 40), False) == [
        (at(minutes=1), "pending"),
        (at(minutes=5), "firing"),
    ]
    assert run(range(40, 42), True) == [
        (at(minutes=1), "pending"),
        (at(minutes=5), "firing"),
        (at(minutes=43), "ok"),
    ]


@pytest.mark.parametrize("in_order", [True, False])
def test_page_cache_upsert_keeps_latest_fresh_pages(
    run_in_pieces, tmp_path, data_dir, in_order
):
    downloads = table_rows(data_dir, "page_fetches")
    downloads.sort(
        key=lambda row: row["fetched_at"] if in_order else row["fetch_id"] * 7919 % 101
    )
    cache_df = run_in_pieces(
        jobs.scrape_cache_upsert_stream, "page_fetches", downloads + downloads[:9]
    )
    fresh_rows = [
        row
        for row in run_reference_sql("latest_page_texts", data_dir).to_pylist()
        if row.pop("is_fresh")
    ]
    assert_same_rows(
        cache_df,
        [
            {**row, "cache_key": brute_force.cache_key("scrape", row["url"])}
            for row in fresh_rows
        ],
    )


def test_histories_are_trimmed_and_can_be_cleared(
    spark, run_in_pieces, tmp_path, data_dir
):
    log = table_rows(data_dir, "history_log")
    random.Random(10).shuffle(log)
    history_df = run_in_pieces(
        jobs.history_append_stream, "history_log", log + log[:9], length=120
    )
    entries = brute_force.history_entries(log)
    latest = [
        e
        for app in {e["app_id"] for e in entries}
        for e in [e for e in entries if e["app_id"] == app][-120:]
    ]
    assert_same_rows(
        history_df,
        [{name: entry[name] for name in history_df.columns} for entry in latest],
    )
    assert clear_history(spark, tmp_path / "out", latest[0]["app_id"]) == []
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/out/history/data"
    )
    assert on_disk_df.where(col("app_id") == latest[0]["app_id"]).isEmpty()
    retained_ids = {
        entry["entry_id"] for entry in latest if entry["app_id"] != latest[0]["app_id"]
    }
    assert_same_rows(
        history_table(spark, tmp_path / "out").read(),
        [row for row in log if row["entry_id"] in retained_ids],
    )


def test_landed_files_are_scored_exactly_once(
    spark, tiny_dir, data_dir, tmp_path, monkeypatch
):
    files = [
        file
        for file in table_rows(data_dir, "raw_files")
        if file["file_name"].startswith("reviews_")
    ][:3]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file in files:
        (landing_dir / file["file_name"]).write_bytes(file["content"])

    def run():
        settings = StreamSettings(files_per_batch=2)
        return jobs.score_review_files_stream(
            spark, tiny_dir, tmp_path, settings, landing_dir=landing_dir
        )

    def write_then_fail(df, path, original_write=reviews.write_table):
        original_write(df, path)
        raise InterruptedError("stopped before the checkpoint was written")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patched.setattr(reviews, "write_table", write_then_fail)
        run()

    valid_rows = [
        r
        for r in brute_force.review_records(files, COLUMN_TYPES)
        if r["review_text"] and r["product_id"]
    ]
    # Give each record a rating and a unique title so the preprocessing SQL does not filter or deduplicate it.
    review_rows = [
        {
            **row,
            "review_id": n,
            "label_rating": "5",
            "review_title": f"{row['review_title'] or ''} #{n}",
        }
        for n, row in enumerate(valid_rows)
    ]
    add_file(tmp_path / "landed", "reviews", review_rows)
    for table in ("products", "lexicon"):
        shutil.copyfile(
            table_path(tiny_dir, table), table_path(tmp_path / "landed", table)
        )
    train = model_inputs(tiny_dir)[0]
    rows = sorted(
        sum(model_inputs(tmp_path / "landed"), []), key=lambda row: row["review_id"]
    )
    x_train, x_landed, _ = brute_force.build_feature_matrices(train, rows)
    scores = (
        x_landed
        @ brute_force.naive_bayes(x_train, brute_force.labels(train), 0.1, False)[0]
    )
    expected = [
        {name: row[name] for name in ("file_name", "row_index", "product_id")}
        | {"score": s, "predicted": int(s > 0)}
        for row, s in zip(valid_rows, scores.tolist(), strict=True)
    ]
    assert_same_rows(run(), expected)
