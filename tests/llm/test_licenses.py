from __future__ import annotations

import random
import re

import pytest

from opinionflow.llm.jobs import declared_licenses
from opinionflow.llm.license_templates import BSD_CLAUSES, TEMPLATES, Template
from opinionflow.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_same_rows, physical_plan, records, table_rows


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    return set(zip(words(text), words(text)[1:], words(text)[2:]))


def brute_force_licenses(doc_id, text, templates=TEMPLATES):
    doc_shingles = shingles(text)
    normalized_text = f" {' '.join(words(text))} "
    best_scores = {}
    for template in templates:
        containment = len(shingles(template.text) & doc_shingles) / len(
            shingles(template.text)
        )
        required, excluded = (
            [f" {' '.join(words(p))} " in normalized_text for p in phrases]
            for phrases in template[2:]
        )
        if containment >= 0.8 and all(required) and not any(excluded):
            best_scores[template.license] = max(
                best_scores.get(template.license, 0), containment
            )
    return {
        "doc_id": doc_id,
        "licenses": sorted(best_scores),
        "containments": [best_scores[name] for name in sorted(best_scores)],
    }


def test_detects_all_templates_at_any_offset_without_false_positives(spark):
    licensed_texts = [
        f"{random_text(index, offset)} {template.text.upper()}\n{random_text(offset, 3 * offset)}"
        for index, template in enumerate(TEMPLATES)
        for offset in range(5)
    ]
    long_text = f"{random_text(0, 50_000)} All rights\nreserved. {random_text(1, 50_000)} Apache License 2.0"
    near_misses = ["rights reserved", "MIT License", "Apache License, Version 1.1"]
    rows = [
        *enumerate([*licensed_texts, *EDGE_CASE_TEXTS, long_text, *near_misses]),
        (0, licensed_texts[0]),
        (None, licensed_texts[9]),
    ]
    assert_same_rows(
        scan_licenses(make_documents(spark, rows)),
        [brute_force_licenses(*row) for row in rows],
    )


def test_distinguishes_similar_licenses(spark):
    texts = {
        "GPL-2.0": "under the GNU General Public License, version 2",
        "LGPL-3.0": "under the GNU Lesser General Public License, version 3",
        "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
        "BSD-2-Clause": BSD_CLAUSES,
        "BSD-3-Clause": f"{BSD_CLAUSES} 3. No name may be used to endorse or promote products.",
    }
    actual = records(
        scan_licenses(make_documents(spark, enumerate(texts.values()))).orderBy(
            "doc_id"
        )
    )
    assert [row["licenses"] for row in actual] == [[name] for name in texts]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_matches_edited_licenses_by_exact_containment(spark, rows_per_band):
    # The license and its edited copies are synthetic test data.
    templates = [Template("Own", random_text(7, 60))]
    rng = random.Random(0)
    rows = []
    for doc_id in range(120):
        edited = templates[0].text.split()
        for index in rng.sample(range(60), doc_id % 7):
            edited[index] = rng.choice(["", "other", f"{edited[index]} and more"])
        rows.append(
            (
                doc_id,
                " ".join(
                    [random_text(doc_id + 10, doc_id), *edited, random_text(8, 400)]
                ),
            )
        )
    expected = [brute_force_licenses(*row, templates) for row in rows]
    assert 50 < sum(bool(row["licenses"]) for row in expected) < 110
    settings = ScanSettings(rows_per_band=rows_per_band)
    assert_same_rows(
        scan_licenses(make_documents(spark, rows), templates, settings), expected
    )


@pytest.mark.parametrize(
    ("settings", "similarity"),
    [
        (ScanSettings(), 1 / 8),
        (ScanSettings(rows_per_band=2, window=12, containment=0.5), 1 / 13),
    ],
)
def test_lsh_bands_meet_target_collision_probability(settings, similarity):
    miss_probability = (
        1 - settings.least_similarity**settings.rows_per_band
    ) ** settings.bands
    assert (
        settings.least_similarity == similarity
        and miss_probability <= 1 - settings.collision_probability
    )


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(Exception, match="at least 3 words"):
        scan_licenses(
            make_documents(spark, [(1, "two words")]), [Template("Short", "two words")]
        ).collect()


def test_job_matches_brute_force_without_python_udfs(spark, tiny_dir):
    result_df = declared_licenses(spark, tiny_dir)
    expected = [
        brute_force_licenses(row["doc_id"], row["text"])
        for row in table_rows(tiny_dir, "documents")
    ]
    assert any(row["licenses"] for row in expected)
    assert_same_rows(result_df, expected)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|NestedLoop", physical_plan(result_df)
    )
