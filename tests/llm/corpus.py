"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from opinionflow.sources.local import from_columns

# Column names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key digest place number lane draw features probability spans cut _slice keep_id a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "ÉCOLE École x \x1f\x0b\x00 😀 日本語 é",
    "a" * 300,
]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    rows, names = list(rows), [field.split()[0] for field in schema.split(", ")]
    return from_columns(
        spark,
        {name: [row[index] for row in rows] for index, name in enumerate(names)},
        schema,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
