from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import add_file, simulate_executor_loss, records


def write_corpus(corpus_dir, docs, labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=schema),
        corpus_dir / "labels.parquet",
    )
    return add_file(
        corpus_dir,
        "documents",
        [dict(zip(("doc_id", "text", "source"), row)) for row in docs],
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, random_text(n, 40), "web" if n % 4 else ["books", "code", None][n % 3])
        for n in range(300)
    ]
    # The toxic terms are synthetic test data.
    toxic = [
        (n, f"{random_text(n, 40)} snarfwit grottle", "web") for n in range(300, 360)
    ]
    duplicates = [(n, clean[1][1], "web") for n in range(400, 500)]
    edge_cases = [
        (500, f"{clean[2][1]}\n", "web"),
        (501, None, None),
        (502, "", None),
        (503, random_text(9, 5000), "books"),
    ]
    edge_cases += [clean[4], (None, random_text(999, 40), "code")]
    labels = {doc_id: int(doc_id >= 300) for doc_id in range(0, 360, 2)}
    corpus_dir = write_corpus(
        tmp_path, [*clean, *toxic, *duplicates, *edge_cases], labels
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    stage_input_ids = []
    for name, stage in corpus_pipeline.STAGES:
        rows = records(docs_df)
        assert preserves_conflicting_columns(rows) and docs_df.columns[:5] == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        stage_input_ids.append(Counter(row["doc_id"] for row in rows))
        result_df = stage(spark, docs_df, corpus_dir)
        simulate_executor_loss(spark)
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")

    toxic_ids, exact_dup_ids, near_dup_ids, unselected_ids = (
        set(before - after)
        for before, after in zip(stage_input_ids, stage_input_ids[1:])
    )
    assert toxic_ids == set(range(300, 360))
    assert exact_dup_ids == {1, 4, *range(400, 499), 501}
    assert near_dup_ids == {500}
    assert len(unselected_ids) > 50 and all(doc_id % 4 for doc_id in unselected_ids)
    pieces = records(docs_df)
    assert {row["doc_id"] for row in pieces} == set(stage_input_ids[-1]) and len(
        pieces
    ) > len(stage_input_ids[-1])
    assert all(
        len(row["ids"]) == 4 * row["length"] and row["offset"] + row["length"] <= 1024
        for row in pieces
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
