from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opinionflow.llm.jobs import toxicity_scores
from opinionflow.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from opinionflow.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    table,
)
from tests.support import add_file, assert_same_rows, records, table_rows

LABELS = "doc_id bigint, toxic int"
# The insults in this file, and the texts that use them, are synthetic test data.
INSULTS = ["blorpish", "snarfwit", "zuntö", "grottle"]


def extract_features(*texts):
    lexicon = Lexicon(["snarfwit", "grottle"], [20.0, 4.0], [True, False])
    return [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(pa.array(texts, pa.string()), lexicon)
    ]


def test_features_match_expected_values():
    text = "YOU “snarfwit”, such a grottle!"
    _, actual, _ = extract_features("you", text, "snarfwit")
    assert actual == pytest.approx(
        {
            "words": 5,
            "certain_density": 1 / 5,
            "distinct_certain_words": 1,
            "strongest_evidence": 20,
            "likely_density": 2 / 5,
            "evidence_density": 24 / 5,
            "second_person_density": 1 / 5,
            "second_person_proximity": 1 + 1 / 4,
            "capital_rate": 3 / (len(text.encode()) + 1),
            "shouted_word_rate": 1 / 5,
            "punctuation_rate": 2 / (len(text.encode()) + 1),
            "exclamation_rate": 1 / (len(text.encode()) + 1),
            "obfuscation_rate": 0,
            "obfuscated_hits": 0,
        }
    )


def test_detects_obfuscated_words_and_features_do_not_leak_across_texts():
    obfuscated, empty, null, _, insult_only = extract_features(
        "$n4rfw1t s.n.a.r.f.w.i.t. sooo 2024", "", None, "you", "snarfwit"
    )
    assert (obfuscated["certain_density"], obfuscated["obfuscation_rate"]) == (
        2 / 4,
        3 / 4,
    )
    assert obfuscated["obfuscated_hits"] == 2
    assert (
        not any(empty.values())
        and not any(null.values())
        and insult_only["second_person_proximity"] == 0
    )


def test_model_learns_lexicon_handles_edge_cases_and_reloads(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join([random_text(n, 40), *rng.sample(INSULTS, 2 * (n % 5 == 0))])
        for n in range(400)
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, f"{random_text(1, 100_000)} snarfwit GROTTLE"]
        ),
        (0, texts[0]),
        (None, texts[1]),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 1),
        (301, None),
        (None, 1),
        (400, 0),
        (9999, 1),
    ]
    docs = make_documents(spark, rows)
    model = fit_toxicity(docs, table(spark, labels, LABELS), ToxicitySettings(trees=4))
    scored = records(model.score(docs))
    assert {
        word
        for word, is_certain in zip(model.lexicon.words, model.lexicon.certain)
        if is_certain
    } == set(INSULTS)
    assert (
        len(scored) == len(rows)
        and preserves_conflicting_columns(scored)
        and all(0 <= row["score"] <= 1 for row in scored)
    )
    assert {row["doc_id"] for row in scored if row["score"] >= 0.5} == {
        *range(0, 400, 5),
        400 + len(EDGE_CASE_TEXTS),
    }
    model.save(spark, str(tmp_path))
    non_toxic_rows = records(ToxicityModel.load(spark, str(tmp_path)).drop_toxic(docs))
    assert_same_rows(
        non_toxic_rows,
        [
            {name: row[name] for name in docs.columns}
            for row in scored
            if row["score"] < 0.5
        ],
    )
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs, table(spark, labels, LABELS))
    assert [row["score"] for row in records(model.score(docs))] == [score] * 2


def test_job_is_accurate_on_holdout_set_when_its_labels_are_flipped(
    spark, large_dir, tmp_path
):
    labels = table_rows(large_dir, "labels")
    holdout_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in holdout_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs = table_rows(large_dir, "documents")
    scores = {
        row["doc_id"]: row
        for row in records(
            toxicity_scores(spark, add_file(tmp_path, "documents", docs))
        )
    }
    assert len(scores) == len(docs)
    assert all(
        scores[row["doc_id"]]["held_out"] == (row["doc_id"] in holdout_labels)
        for row in labels
    )
    toxic_ids = {i for i in holdout_labels if holdout_labels[i]}
    flagged_ids = {i for i in holdout_labels if scores[i]["predicted"]}
    # Some low-quality texts are still labeled toxic even though corruption removed their toxic words.
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    assert len(toxic_ids & flagged_ids) >= 0.95 * len(flagged_ids) and len(
        toxic_ids & flagged_ids
    ) >= 0.9 * len(toxic_ids)
    assert len(toxic_ids & high_quality_ids & flagged_ids) >= 0.95 * len(
        toxic_ids & high_quality_ids
    )
    assert (
        sum((scores[i]["score"] - label) ** 2 for i, label in holdout_labels.items())
        / len(holdout_labels)
        < 0.01
    )
