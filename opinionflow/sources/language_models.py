"""Language model clients that the summary and chat jobs call from Spark tasks, and a reader for recorded replies."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from opinionflow.sources.storage import exists
from opinionflow.sources.tables import read_table, table_path

Message = Mapping[str, str]
# Non-retryable HTTP statuses: invalid API key, missing permission, and incorrect URL or model name.
FATAL_STATUS_CODES = (401, 403, 404)


class ModelSetupError(RuntimeError):
    """A model configuration error that prevents any call from succeeding. Fails the job instead of being retried."""


class Reply(NamedTuple):
    """A model response, with token counts if the model reports them."""

    text: str
    input_tokens: int | None
    output_tokens: int | None


class LanguageModel(Protocol):
    """A picklable callable that returns a reply for a list of {role, content} messages. Replies are cached under `name`."""

    name: str

    def __call__(self, messages: Sequence[Message]) -> Reply: ...


@dataclass(frozen=True)
class HostedModel:
    """Client for a model served by an HTTP chat-completions endpoint.

    `key_variable` names the executor environment variable that holds the API key, so that the key
    never appears in query plans or logs.
    """

    url: str
    name: str
    key_variable: str | None = None
    temperature: float = 0.3
    timeout_seconds: float = 120

    def __call__(self, messages: Sequence[Message]) -> Reply:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise ModelSetupError(
                    f"the executors' environment has no access key in {self.key_variable}"
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = json.dumps(
            {
                "model": self.name,
                "temperature": self.temperature,
                "messages": list(messages),
            }
        )
        request = urllib.request.Request(self.url, body.encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                response_json = json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in FATAL_STATUS_CODES:
                raise ModelSetupError(
                    f"{self.url} refused the call with status {error.code}"
                ) from error
            raise
        usage = response_json.get("usage") or {}
        text = response_json["choices"][0]["message"]["content"]
        return Reply(text, usage.get("prompt_tokens"), usage.get("completion_tokens"))


def read_recorded_replies(
    spark: SparkSession, data_dir: str, task: str
) -> DataFrame | None:
    """Return the task's first successful call per `input_digest` from `model_replies`, or None if the table is missing."""
    if not exists(spark, table_path(data_dir, "model_replies")):
        return None
    calls = (
        read_table(spark, data_dir, "model_replies")
        .where(col("task") == task)
        .dropna(subset=["reply_text"])
    )
    tokens = [
        col(name).cast("bigint").alias(name)
        for name in ("input_tokens", "output_tokens")
    ]
    call = struct(
        col("reply_text").alias("reply"),
        (col("llm_millis") / 1000).alias("llm_seconds"),
        *tokens,
    )
    return (
        calls.groupBy("input_digest")
        .agg(min_by(call, "reply_id").alias("call"))
        .select("input_digest", "call.*")
    )
