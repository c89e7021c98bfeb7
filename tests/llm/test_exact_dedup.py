from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import pytest

from opinionflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from opinionflow.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicates
from opinionflow.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    table,
)
from tests.support import assert_same_rows, simulate_executor_loss, records

LONG_TEXT = random_text(0, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["hot"] * 60,
    "Hot",
    "hot ",
    LONG_TEXT,
    LONG_TEXT + ".",
    LONG_TEXT,
    *(random_text(n % 25, 5) for n in range(40)),
]
ROWS = [
    *enumerate(TEXTS),
    (66, "hot"),
    (3, "one"),
    (None, "hot"),
    (None, "no id"),
    (None, "no id"),
]


def expected_keep_ids():
    texts = {text or "" for _, text in ROWS}
    return {
        t: max(
            (i for i, text in ROWS if (text or "") == t and i is not None), default=None
        )
        for t in texts
    }


@pytest.mark.parametrize("counters", [2, 4096])
def test_marks_all_rows_and_keeps_one_per_text(spark, counters):
    keep_ids = expected_keep_ids()
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = []
    for index, (doc_id, text) in enumerate(ROWS):
        expected.append(
            {
                "doc_id": doc_id,
                "keep_id": keep_ids[text or ""],
                "group_size": group_sizes[text or ""],
                "kept": doc_id == keep_ids[text or ""]
                and (doc_id, text) not in ROWS[:index],
                "text_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
            }
        )
    actual = records(mark_exact_duplicates(make_documents(spark, ROWS), counters))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_duplicates_keeps_max_id_and_preserves_columns(spark):
    docs_df = make_documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=2)
    rows = records(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        rows
    )
    assert (
        len(rows) == len(expected_keep_ids())
        and {row["text"] or "": row["doc_id"] for row in rows} == expected_keep_ids()
    )


def test_find_heavy_hitters_returns_only_frequent_digests(spark):
    digests = (
        [b"a"] * 300
        + [b"b"] * 101
        + [b"c"] * 100
        + [b"%d" % number for number in range(499)]
    )
    random.Random(0).shuffle(digests)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = records(
            find_heavy_hitters(
                table(spark, enumerate(digests), "doc_id bigint, digest binary"), 9
            )
        )
    assert {row["digest"]: row["group_size"] for row in actual} == {
        b"a": 300,
        b"b": 101,
    }


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql_after_executor_loss(spark, data_dir):
    result_df = exact_duplicates(spark, data_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            result_df, connection.sql(EXACT_DUPLICATES_SQL).arrow().read_all()
        )
