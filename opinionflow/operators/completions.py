"""Send a column of prompts to a language model, deduplicating them so each distinct prompt is billed only once."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from opinionflow.functions.keys import content_digest
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.sizing import estimate_shuffle_partitions
from opinionflow.shipping import ship_package
from opinionflow.sources.language_models import LanguageModel, Message, ModelSetupError
from opinionflow.sources.storage import exists, materialize

USAGE_COLUMNS = ("llm_seconds", "input_tokens", "output_tokens")
NO_REPLY_ERROR = "no recorded reply, and no model to ask"
REPLY_SCHEMA = pa.schema(
    {
        "prompt_key": pa.string(),
        "reply": pa.string(),
        "llm_seconds": pa.float64(),
        "input_tokens": pa.int64(),
        "output_tokens": pa.int64(),
        "model_error": pa.string(),
    }
)


@dataclass(frozen=True)
class CallSettings:
    """Concurrency, retry and caching settings for model calls.

    At most `tasks` * `calls_per_task` calls run concurrently. Failed calls are retried with linear backoff.
    Replies are committed about every `calls_per_commit` calls, which bounds the calls repeated after an interruption.
    Replies cached by an earlier run count as free cache hits, unless `charge_stored` is set.
    """

    tasks: int | None = None
    calls_per_task: int = 4
    attempts: int = 3
    pause_seconds: float = 1.5
    calls_per_commit: int = 20_000
    charge_stored: bool = False


def build_message(role: Column | str, content: Column | str) -> Column:
    """Build a prompt message struct. Plain strings are treated as literals, not column names."""
    return struct(lit(role).alias("role"), lit(content).alias("content"))


def _ask(
    model: LanguageModel, messages: Sequence[Message], settings: CallSettings
) -> dict:
    for attempt in range(max(settings.attempts, 1)):
        time.sleep(settings.pause_seconds * attempt)
        start_time = time.perf_counter()
        try:
            text, input_tokens, output_tokens = model(messages)
            usage = {"input_tokens": input_tokens, "output_tokens": output_tokens}
            return {
                "reply": text.strip(),
                "llm_seconds": time.perf_counter() - start_time,
                **usage,
            }
        except ModelSetupError:
            raise
        except Exception as error:
            last_error = f"{type(error).__name__}: {error}"
    return {"model_error": last_error}


def _call_model(
    df: DataFrame, model: LanguageModel, settings: CallSettings
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fetch_reply(key: pa.Scalar, prompt: pa.Scalar) -> dict:
            return {"prompt_key": key.as_py(), **_ask(model, prompt.as_py(), settings)}

        with ThreadPoolExecutor(settings.calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_reply, *batch.columns)), REPLY_SCHEMA
                )

    ship_package(df.sparkSession)
    partitioned_df = df.select("prompt_key", "prompt").repartition(
        settings.tasks or estimate_shuffle_partitions(df), "prompt_key"
    )
    return partitioned_df.dropDuplicates(["prompt_key"]).mapInArrow(
        process_batches, from_arrow_schema(REPLY_SCHEMA)
    )


def _get_model_replies(
    prompts_df: DataFrame, model: LanguageModel, cache_dir: str, settings: CallSettings
) -> DataFrame:
    """Return a reply or an error for each distinct prompt. `_was_stored` flags replies cached by earlier runs."""
    spark, run_dir, cached_dfs = (
        prompts_df.sparkSession,
        f"{cache_dir}/{uuid.uuid4().hex}",
        [],
    )
    reader = spark.read.schema(from_arrow_schema(REPLY_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    pending_df = prompts_df.select("prompt_key").distinct()
    if exists(spark, cache_dir):
        hits_df = (
            reader.parquet(cache_dir)
            .where(col("model_error").isNull())
            .join(pending_df, "prompt_key", "semi")
        )
        cached_dfs = [
            materialize(hits_df.dropDuplicates(["prompt_key"])).withColumn(
                "_was_stored", lit(True)
            )
        ]
        prompts_df, pending_df = (
            df.join(cached_dfs[0], "prompt_key", "anti")
            for df in (prompts_df, pending_df)
        )
    num_batches = max(math.ceil(pending_df.count() / settings.calls_per_commit), 1)
    for batch_id in range(num_batches):
        batch_df = prompts_df.where(
            pmod(xxhash64("prompt_key"), lit(num_batches)) == batch_id
        )
        _call_model(batch_df, model, settings).write.parquet(f"{run_dir}/{batch_id}")
    return reduce(
        DataFrame.unionByName,
        cached_dfs,
        reader.parquet(run_dir).withColumn("_was_stored", lit(False)),
    )


def complete_prompts(
    df: DataFrame,
    row_id: str,
    model: LanguageModel | None,
    cache_dir: str,
    settings: CallSettings = CallSettings(),
    recorded_df: DataFrame | None = None,
) -> DataFrame:
    """Replace the `prompt` column, an array of messages, with its reply.

    Added columns: reply, llm_seconds, input_tokens, output_tokens, model_error and cache_hit. Rows whose
    `input_digest` is in `recorded_df` (see `read_recorded_replies`) use the recorded reply. Other prompts are sent to
    the model, or get NO_REPLY_ERROR as their `model_error` if there is no model. Model replies are cached in
    `cache_dir` and reused on reruns.

    Time and token usage are attributed to the lowest `row_id` of each prompt; its duplicates are zero-cost cache hits.
    A call that exhausts its retries sets `model_error` without affecting other calls, and is retried on the next run.
    """
    if model is None and recorded_df is None:
        raise ValueError("there are no recorded replies, so a language_model is needed")
    keyed_df = df.withColumn(
        "prompt_key",
        content_digest(lit(model.name if model else "").alias("model"), "prompt"),
    )
    keyed_df = materialize(keyed_df if model else keyed_df.drop("prompt"))
    billed_ids_df = keyed_df.groupBy("prompt_key").agg(F.min(row_id).alias("_payer"))
    reply_dfs = []
    if recorded_df is not None:
        matched_df = (
            keyed_df.select("prompt_key", "input_digest")
            .distinct()
            .join(recorded_df, "input_digest")
        )
        status_cols = {
            "model_error": lit(None).cast("string"),
            "_was_stored": lit(False),
        }
        reply_dfs.append(matched_df.drop("input_digest").withColumns(status_cols))
    if model is not None:
        unmatched_df = (
            keyed_df.join(reply_dfs[0], "prompt_key", "anti") if reply_dfs else keyed_df
        )
        reply_dfs.append(_get_model_replies(unmatched_df, model, cache_dir, settings))
    replies_df = materialize(
        reduce(DataFrame.unionByName, reply_dfs).join(billed_ids_df, "prompt_key")
    )

    is_billed = col("_payer").eqNullSafe(col(row_id)) & (
        ~col("_was_stored") | lit(settings.charge_stored)
    )
    has_reply = col("reply").isNotNull()
    output_cols = {
        **{
            name: when(has_reply, when(is_billed, col(name)).otherwise(0))
            for name in USAGE_COLUMNS
        },
        "model_error": when(~has_reply, coalesce("model_error", lit(NO_REPLY_ERROR))),
        "cache_hit": has_reply & ~is_billed,
    }
    joined_df = lookup_join(
        keyed_df.drop("prompt", "input_digest"),
        replies_df,
        ["prompt_key"],
        row_id=[row_id],
    )
    return joined_df.withColumns(output_cols).drop(
        "prompt_key", "_payer", "_was_stored"
    )
