"""Build contexts, prompts and answers for follow-up questions about a summarised topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zip_with,
)

from opinionflow.functions.binding import with_computed_column
from opinionflow.functions.text import empty_to_null, null_to_empty
from opinionflow.operators.completions import (
    CallSettings,
    complete_prompts,
    build_message,
)
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_running_aggregates
from opinionflow.operators.sizing import materialize_if_large, spread
from opinionflow.session import map_concurrently
from opinionflow.sources.history import parse_entries
from opinionflow.sources.language_models import LanguageModel, read_recorded_replies
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table

# Context block templates. They are in Polish, the language of the service.
DOCUMENT_HEADING = "[Zrodlo %d: %s - %s]\n"
UNTITLED_DOCUMENT = "zrodlo %d"
DOCUMENT_SEPARATOR = "\n\n---\n\n"
NO_DOCUMENTS = "(brak zrodel)"
CONTEXT_INTRODUCTION = "Kontekst ze zrodel:\n\n"

TOPIC_KEY = ("session_id", "topic_no")
FOLLOW_UPS_PER_SALT = 64


@dataclass(frozen=True)
class ChatSettings:
    """The two fixed messages included in every prompt and the character budget for its documents."""

    instruction: str = (
        "Answer in Polish from the numbered sources, and cite them as [1], [2]. "
        "If they do not cover a question, say so first."
    )
    acknowledgement: str = "I have read the sources and will answer from them."
    context_chars: int = 40_000
    min_document_chars: int = 2_000

    def __post_init__(self):
        if not self.instruction or not self.acknowledgement:
            raise ValueError("instruction and acknowledgement must not be empty")


def build_contexts(
    history_log: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Build a numbered context block per valid entry, truncating each document to an equal share of the budget."""
    entries = with_computed_column(
        parse_entries(history_log, ["context_docs"]), "docs", col("context_docs")
    )
    doc_count = size("docs")
    budget_per_doc = try_divide(lit(settings.context_chars), doc_count).cast("int")
    max_doc_chars = greatest(budget_per_doc, lit(settings.min_document_chars))

    def format_document(doc: Column, index: Column) -> Column:
        default_title = format_string(UNTITLED_DOCUMENT, index + 1)
        title = coalesce(
            empty_to_null(doc.title), empty_to_null(doc.url), default_title
        )
        heading = format_string(
            DOCUMENT_HEADING, index + 1, title, null_to_empty(doc.url)
        )
        return concat(heading, left(null_to_empty(doc.text), max_doc_chars))

    context = array_join(transform("docs", format_document), DOCUMENT_SEPARATOR)
    return entries.select(
        "entry_id",
        doc_count.alias("doc_count"),
        size(F.filter("docs", lambda doc: length(doc.text) > max_doc_chars)).alias(
            "truncated_docs"
        ),
        when(doc_count > 0, context).otherwise(NO_DOCUMENTS).alias("context"),
    )


def _number_messages(chat_events: DataFrame) -> DataFrame:
    """Number the messages within each session and set each follow-up's `entry_id` to the entry it refers to."""
    is_reset = col("event_type") == "reset"
    is_message = col("event_type") == "message"
    events = chat_events.where(is_reset | is_message).drop("llm_seconds").distinct()
    # A reset marker has a null entry_id, which stops earlier entries from being forward-filled.
    entry_marker = struct(
        "event_time", "event_id", when(is_message, col("entry_id")).alias("entry_id")
    )
    numbered = with_running_aggregates(
        materialize_if_large(events),
        ["session_id"],
        [unix_micros("event_time"), "event_id"],
        sums={"topic_no": is_reset.cast("int"), "message_no": is_message.cast("int")},
        maxima={
            "last_mark": when(is_reset | col("entry_id").isNotNull(), entry_marker)
        },
    )
    is_user = col("speaker") == "user"
    return numbered.where(is_message).select(
        "event_id",
        *TOPIC_KEY,
        "message_no",
        when(is_user, "user").otherwise("assistant").alias("role"),
        null_to_empty("content").alias("content"),
        when(is_user, col("last_mark.entry_id")).alias("entry_id"),
    )


def _build_conversations(messages: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return one row per topic with its `turns` up to the last follow-up, since no prompt needs later messages."""
    last_follow_ups = follow_ups.groupBy(*TOPIC_KEY).agg(
        F.max("message_no").alias("last_no")
    )
    topic_messages = lookup_join(
        messages, last_follow_ups, TOPIC_KEY, row_id=["event_id"], how="inner"
    )
    turns = sort_array(collect_list(struct("message_no", "role", "content")))
    return (
        topic_messages.where(col("message_no") <= col("last_no"))
        .groupBy(*TOPIC_KEY)
        .agg(turns.alias("turns"))
    )


def build_chat_prompts(
    chat_events: DataFrame,
    history_log: DataFrame,
    settings: ChatSettings = ChatSettings(),
) -> DataFrame:
    """Build the prompt components for each follow-up. `roles` also covers the three messages preceding `contents`.

    Total prompt size grows quadratically with conversation length, so the turns are sliced only in the final
    step, after the follow-ups of long conversations have been distributed across tasks.
    """
    messages = materialize(_number_messages(chat_events))
    follow_ups = messages.dropna(subset=["entry_id"]).drop("role", "content")
    referenced_entries = history_log.join(
        follow_ups.select("entry_id").distinct(), "entry_id", "left_semi"
    )
    lookups = [
        _build_conversations(messages, follow_ups),
        build_contexts(referenced_entries, settings),
    ]
    conversations, contexts = map_concurrently(
        chat_events.sparkSession, materialize, lookups
    )
    enriched = lookup_join(
        spread(follow_ups), contexts, ["entry_id"], row_id=["event_id"]
    )
    enriched = lookup_join(
        enriched,
        conversations,
        TOPIC_KEY,
        row_id=["event_id"],
        rows_per_salt=FOLLOW_UPS_PER_SALT,
    )
    prompt_turns = F.slice(
        "turns", 1, (col("message_no") - get("turns", 0).message_no + 1).cast("int")
    )
    return enriched.select(
        "event_id",
        "session_id",
        "entry_id",
        lit(settings.instruction).alias("instruction"),
        concat(lit(CONTEXT_INTRODUCTION), coalesce("context", lit(NO_DOCUMENTS))).alias(
            "context_message"
        ),
        lit(settings.acknowledgement).alias("acknowledgement"),
        concat(lit(["system", "user", "assistant"]), prompt_turns["role"]).alias(
            "roles"
        ),
        prompt_turns["content"].alias("contents"),
    )


def pack_chat_context(
    spark: SparkSession, data_dir: str, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Pack each saved result's documents into one numbered context block under a character budget."""
    return build_contexts(read_table(spark, data_dir, "history_log"), settings)


def assemble_chat_prompts(
    spark: SparkSession, data_dir: str, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Build the full model prompt for every follow-up question from its sources and conversation history."""
    events = read_table(spark, data_dir, "chat_events")
    history_log = read_table(spark, data_dir, "history_log")
    return build_chat_prompts(events, history_log, settings)


def answer_followup_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
    settings: ChatSettings = ChatSettings(),
    calls: CallSettings = CallSettings(),
) -> DataFrame:
    """Send every follow-up prompt to a language model and store the answer, latency and token usage.

    Replies recorded in `model_replies` are reused, keyed by the SHA-256 of the context message plus one
    'role: content' line per message. Without a `language_model`, unmatched questions get a `model_error`.
    """
    folder = output_folder(spark, "followup_answers", output_dir)
    prompt_contents = concat(
        array("instruction", "context_message", "acknowledgement"), "contents"
    )
    turn_roles = F.slice("roles", 4, size("contents"))
    turn_lines = zip_with(
        turn_roles, "contents", lambda role, content: concat(role, lit(": "), content)
    )
    prompts = assemble_chat_prompts(spark, data_dir, settings).select(
        "event_id",
        "session_id",
        "entry_id",
        element_at("contents", -1).alias("question"),
        zip_with("roles", prompt_contents, build_message).alias("prompt"),
        sha2(concat_ws("\n", "context_message", turn_lines), 256).alias("input_digest"),
    )
    recorded_replies = read_recorded_replies(spark, data_dir, "chat")
    answers = complete_prompts(
        prompts,
        "event_id",
        language_model,
        f"{folder}/replies",
        calls,
        recorded_replies,
    )
    return write_table(
        answers.withColumnRenamed("reply", "answer"), f"{folder}/answers"
    )
