"""Tests for text expressions and text cleaning. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json

from opinionflow import jobs
from opinionflow.functions import html, json_values, keys, numbers, summaries, text
from opinionflow.operators.text_batches import clean_batch
from opinionflow.operators.text_cleaning import TextCleaner
from opinionflow.sources.local import from_columns, from_records
from opinionflow.sources.tables import SCHEMAS
from tests import brute_force
from tests.odd_tables import FRAGMENTS, LEXICON, random_edge_case_text
from tests.support import add_file, assert_same_rows, physical_plan, run_reference_sql

LEXICON_BY_WORD = {entry["word"]: entry for entry in LEXICON}


def evaluate(spark, function, values):
    df = from_columns(spark, {"value": list(values)}, "value string")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([*FRAGMENTS, " ", " ", "'", "’"])).map("".join)),
    st.integers(1, 4),
)
def test_batch_cleaning_matches_row_by_row_reference(texts, min_length):
    def make_lookup(mapping):
        return pa.record_batch(
            {"word": list(mapping), "replacement": list(mapping.values())}
        )

    expansions = make_lookup(
        {
            word: e["expansion"]
            for word, e in LEXICON_BY_WORD.items()
            if e.get("expansion") and word != "!"
        }
    )
    base_forms = make_lookup(
        {
            word: "" if e["is_stop"] else e.get("lemma") or word
            for word, e in LEXICON_BY_WORD.items()
        }
    )
    batch = pa.array(["sliced off", *[f"{raw.lower()} " for raw in texts]])[1:]
    cleaned = clean_batch(batch, expansions, base_forms, min_length)
    assert cleaned.to_pylist() == [
        brute_force.clean(raw, LEXICON_BY_WORD, min_length) for raw in texts
    ]


@pytest.mark.parametrize("lexicon", [LEXICON, []])
def test_cleaner_modifies_only_selected_columns(spark, either_size, lexicon):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "I DON’T like it, never\nagain <b>loved</b>",
        "loved " * 30_000 + "no end",
    ]
    rows = [
        {"id": n, "body": t, "note": t}
        for n, t in enumerate(texts + [random_edge_case_text(rng) for _ in range(200)])
    ]
    cleaner = TextCleaner(
        from_records(spark, lexicon, SCHEMAS["lexicon"]), min_token_length=3
    )
    cleaned_df = cleaner.clean(
        from_records(spark, rows, "id int, body string, note string"), ["body"], "id"
    )
    entries = {entry["word"]: entry for entry in lexicon}
    assert_same_rows(
        cleaned_df,
        [
            {**row, "body": brute_force.clean(row["body"] or "", entries, 3)}
            for row in rows
        ],
    )


def test_cleaning_with_small_lexicon_avoids_shuffle(spark):
    cleaner = TextCleaner(from_records(spark, LEXICON, SCHEMAS["lexicon"]))
    cleaned_df = cleaner.clean(
        spark.range(1).withColumn("body", lit("I don't like the loved one")),
        ["body"],
        "id",
    )
    assert "Exchange" not in physical_plan(cleaned_df)
    assert cleaned_df.first().body == "do loves one NOT_like"


def test_light_cleaning_keeps_every_word_and_is_idempotent(spark):
    cases = {
        None: "",
        "It's <a\nb>A-1 café</a> www.x.example/a\xa0b": "it s a caf b",
        "42!": "",
    }
    assert_maps(spark, text.light_clean, cases)
    assert_maps(spark, text.light_clean, {result: result for result in cases.values()})


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["", "five", "4,0", "NaN", "Infinity", "1d", "0x10", "5\n", "\t5", "٣", None]
    )
    integer_cases = {
        "5": 5,
        " -1 ": -1,
        "+5.00": 5,
        "5.": 5,
        "4.5": None,
        "2147483648": None,
    }
    assert_maps(spark, numbers.parse_integer, invalid_cases | integer_cases)
    assert_maps(
        spark,
        numbers.parse_decimal,
        invalid_cases | {" .5 ": 0.5, "-2.": -2.0, "1e-05": 1e-5},
    )


def test_extracts_main_text_from_html(spark):
    cases = {
        "<head>x</head><header>y</header><p>a</p><p>b</p>": "a b",
        "<header>gone</header>kept</head>": "kept",
        "<script>'</nav>'</script><nav>gone</NAV >kept": "kept",
        "out<article>in <aside>gone</aside>side</article><article>two</article>": "in side",
        '<div class="ad">gone</div><div data-class="ad">kept</div>': "kept",
        "&amp;amp; &lt;b&gt; &#65;&#x42;&#x1f600;&#xFEFF;": "&amp; <b> AB\U0001f600\ufeff",
        "&#xD800; &#9999999999; &copy; &AMP;&nbsp;": "&#xD800; &#9999999999; &copy; &AMP;",
        "<table>never closed": "never closed",
    }
    assert_maps(spark, html.extract_main_text, cases)


def test_malformed_html_extraction_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "<div",
        "<DIV ",
        "<nav",
        "<article",
        "<head",
        "er",
        ' class="ad"',
        *">>< ab",
    ]
    fragments += ["</div>", "</nav >", "</article>", "</head>", "<!--", "-->"]
    pages = [
        {"fetch_id": n, "url": "u", "html": "".join(rng.choices(fragments, k=n % 25))}
        for n in range(5_000)
    ]
    input_dir = add_file(tmp_path, "page_fetches", pages)
    assert_same_rows(
        jobs.extract_page_text(spark, input_dir),
        run_reference_sql("extract_page_text", input_dir),
    )


@pytest.mark.parametrize(
    "opener",
    ['<div class="ad">x ', "<div x ", ' class="ad"', "<nav>", "<article>", "<!--", "<"],
)
def test_large_html_with_unclosed_tags_is_extracted_within_time_limit(spark, opener):
    start_time = time.monotonic()
    (extracted,) = evaluate(
        spark,
        html.extract_main_text,
        ["<div " + opener * (2_000_000 // len(opener)) + "end"],
    )
    assert extracted.endswith("end") and time.monotonic() - start_time < 20


def test_json_integers_accept_scientific_notation(spark):
    cases = {
        "7": 7,
        "7.0": 7,
        "1e3": 1_000,
        "1.2e7": 12_000_000,
        "1.5": None,
        "1e-9": None,
        "1e30": None,
        '"7"': None,
    }
    assert_maps(spark, lambda value: json_values.as_bigint(parse_json(value)), cases)


def test_cache_key_hashes_json_serialized_call(spark):
    topics = ["", "plain", 'q"uo\\te/', "\n\r\t\b\f\x00\x1f\x7f", "żółć 😍 ABC"]
    actual = evaluate(
        spark, lambda topic: keys.cache_key("search", topic, n=lit(3)), topics
    )
    assert actual == [brute_force.cache_key("search", topic, n=3) for topic in topics]


def test_truncation_counts_code_points(spark):
    assert_maps(
        spark,
        lambda value: text.truncate_text(value, 2),
        {"": "", "😍😍": "😍😍", "😍😍 ": "😍😍..."},
    )


def test_key_sentences_are_found_anywhere_in_long_text(spark):
    rng = random.Random(2)
    filler = [
        " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(6)) + "."
        for _ in range(4_000)
    ]
    first = "Rivers carve deep valleys."
    last = "Deep valleys guide rivers!"
    document = " ".join([*filler[:3_000], first, *filler[3_000:], last])
    assert_maps(
        spark,
        lambda value: summaries.extract_key_sentences(
            text.extract_distinct_sentences(value), 2
        ),
        {document: [first, last]},
    )
