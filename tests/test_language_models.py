"""Tests for language model calls. The models, prompts, endpoint and API key are fake."""

from __future__ import annotations

import io
import json
import shutil
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col

from opinionflow import jobs
from opinionflow.operators.completions import (
    CallSettings,
    complete_prompts,
    build_message,
)
from opinionflow.sources.language_models import HostedModel, ModelSetupError, Reply
from opinionflow.sources.local import from_columns
from opinionflow.sources.tables import table_path
from tests import brute_force
from tests.support import records, table_rows

NO_PAUSE = CallSettings(attempts=2, pause_seconds=0, calls_per_commit=2)


@pytest.fixture(scope="module")
def unrecorded_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the sample tables without recorded replies."""
    input_dir = tmp_path_factory.mktemp("unrecorded")
    for table in ("topic_requests", "page_fetches", "chat_events", "history_log"):
        shutil.copyfile(table_path(tiny_dir, table), table_path(input_dir, table))
    return str(input_dir)


def recording_model(calls_dir, name="echo"):
    """Return a fake model that writes one file per call, echoes the start of the last message, and raises on 'fail'."""
    calls_dir.mkdir(exist_ok=True)

    def model(messages):
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps(messages))
        if messages[-1]["content"] == "fail":
            raise TimeoutError("no answer")
        return Reply(messages[-1]["content"][:40].upper(), len(messages), 1)

    model.name = name
    return model


def read_recorded_calls(calls_dir):
    return [json.loads(path.read_text()) for path in calls_dir.iterdir()]


def test_prompts_are_deduplicated_and_cached_and_failures_are_retried(spark, tmp_path):
    df = from_columns(
        spark,
        {"id": [1, 2, 3, 4], "text": ["hi", "hi", "fail", "bye"]},
        "id int, text string",
    )
    prompts_df = df.withColumn("prompt", array(build_message("user", col("text"))))

    def run(name):
        result_df = complete_prompts(
            prompts_df,
            "id",
            recording_model(tmp_path / "calls", name),
            f"{tmp_path}/cache",
            NO_PAUSE,
        )
        return [
            tuple(row)
            for row in result_df.orderBy("id")
            .select("reply", "cache_hit", "output_tokens")
            .collect()
        ]

    assert run("a") == [
        ("HI", False, 1),
        ("HI", True, 0),
        (None, False, None),
        ("BYE", False, 1),
    ]
    assert len(read_recorded_calls(tmp_path / "calls")) == 4
    assert run("a") == [
        ("HI", True, 0),
        ("HI", True, 0),
        (None, False, None),
        ("BYE", True, 0),
    ]
    assert len(read_recorded_calls(tmp_path / "calls")) == 6
    assert not run("another model")[0][1]


def test_followup_questions_send_the_full_prompt(spark, unrecorded_dir, tmp_path):
    model = recording_model(tmp_path / "calls")
    answers_df = jobs.answer_followup_questions(spark, unrecorded_dir, tmp_path, model)
    answers = {row.event_id: row for row in answers_df.collect()}
    prompts = records(jobs.assemble_chat_prompts(spark, unrecorded_dir))
    calls = read_recorded_calls(tmp_path / "calls")
    assert len(answers) == len(prompts) > 0
    for prompt in prompts:
        contents = [
            prompt["instruction"],
            prompt["context_message"],
            prompt["acknowledgement"],
            *prompt["contents"],
        ]
        assert [
            {"role": role, "content": content}
            for role, content in zip(prompt["roles"], contents)
        ] in calls
        assert (
            answers[prompt["event_id"]]["answer"] == contents[-1][:40].upper().strip()
        )


def test_summaries_track_token_usage_and_hit_the_cache_on_rerun(
    spark, unrecorded_dir, tmp_path
):
    model = recording_model(tmp_path / "calls")
    first_run = records(
        jobs.summarize_with_language_model(spark, unrecorded_dir, tmp_path, model)
    )
    call_count = len(read_recorded_calls(tmp_path / "calls"))
    assert sum(row["output_tokens"] for row in first_run) == call_count
    for row in first_run:
        assert len(row["notes"]) == row["sources_count"] - row["errors_count"]
        assert row["summary"] == "\n\n".join(row["notes"])[:40].upper().strip()
    second_run = records(
        jobs.summarize_with_language_model(spark, unrecorded_dir, tmp_path, model)
    )
    assert len(read_recorded_calls(tmp_path / "calls")) == call_count
    assert all(
        row["cache_hit"] and row["llm_seconds"] == 0
        for row in second_run
        if not row["error"]
    )


def test_model_is_called_only_for_questions_without_recorded_replies(
    spark, data_dir, tmp_path
):
    lookup_reply = brute_force.make_reply_lookup(table_rows(data_dir, "model_replies"))
    expected = {}
    for prompt in records(jobs.assemble_chat_prompts(spark, data_dir)):
        lines = [
            f"{role}: {content}"
            for role, content in zip(prompt["roles"][3:], prompt["contents"])
        ]
        call = lookup_reply("chat", "\n".join([prompt["context_message"], *lines]))
        expected[prompt["event_id"]] = call and call["reply_text"]
    missing_count = list(expected.values()).count(None)
    actual = records(jobs.answer_followup_questions(spark, data_dir))
    assert {
        row["event_id"]: row["answer"] for row in actual
    } == expected and 0 < missing_count < len(expected) / 5
    assert all(
        (row["model_error"] is None) == (row["answer"] is not None) for row in actual
    )
    answers_df = jobs.answer_followup_questions(
        spark, data_dir, tmp_path, recording_model(tmp_path / "calls")
    )
    assert (
        answers_df.where("answer IS NULL").isEmpty()
        and 0 < len(read_recorded_calls(tmp_path / "calls")) <= missing_count
    )


def test_missing_api_key_or_model_fails_the_job(spark, unrecorded_dir):
    with pytest.raises(ValueError, match="language_model is needed"):
        jobs.answer_followup_questions(spark, unrecorded_dir)
    model = HostedModel(
        "https://models.example/v1/chat/completions",
        "small",
        key_variable="ABSENT_MODEL_KEY",
    )
    with pytest.raises(PythonException, match="no access key"):
        jobs.summarize_with_language_model(spark, unrecorded_dir, language_model=model)


def test_hosted_model_uses_the_chat_completions_format(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_header("Authorization") != "Bearer made-up-key":
            raise urllib.error.HTTPError(
                request.full_url, 401, "Unauthorized", None, None
            )
        assert json.loads(request.data)["messages"] == [
            {"role": "user", "content": "hi"}
        ]
        return io.StringIO(
            json.dumps(
                {
                    "choices": [{"message": {"content": "hello"}}],
                    "usage": {"prompt_tokens": 3},
                }
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = HostedModel(
        "https://models.example/v1/chat/completions", "small", key_variable="MODEL_KEY"
    )
    with pytest.raises(ModelSetupError, match="no access key"):
        model([])
    monkeypatch.setenv("MODEL_KEY", "wrong-key")
    with pytest.raises(ModelSetupError, match="401"):
        model([])
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    assert model([{"role": "user", "content": "hi"}]) == Reply("hello", 3, None)
