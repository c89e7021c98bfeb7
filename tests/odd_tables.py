"""Small edge-case tables with nulls, NaN, ties, duplicates and hot keys. All text is synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
FRAGMENTS = [
    *"good Good BAD loved loves the a I not never no NOT_done don't Don’t it's it''s 'tis knot x9 été ΟΔΟΙ".split(),
    *(
        "<b>",
        "</b>",
        "<a\nhref='x'>",
        "<",
        ">",
        "http://a.example/no",
        "www.b.example",
        "İ",
        "𝐀no",
        "😍",
        "_",
    ),
    *("!", ",", "\n", "\t", "\xa0", "\u2003", "\x1c", "  "),
]
ENTRIES = [
    {"word": "don't", "expansion": "do not", "is_stop": False},
    {"word": "don’t", "expansion": "do not", "is_stop": False},
    {"word": "it's", "expansion": "it is", "is_stop": False},
    {"word": "!", "expansion": "bang", "is_stop": False},
    {"word": "the", "is_stop": True, "vector": [0.5] * 300},
    {"word": "is", "lemma": "be", "is_stop": True},
    {
        "word": "loved",
        "lemma": "loves",
        "expansion": "",
        "is_stop": False,
        "vector": [i / 64 for i in range(300)],
    },
    {"word": "loves", "lemma": "the", "is_stop": False, "vector": [1.0] * 299},
    {"word": "good", "lemma": "", "is_stop": False, "vector": [NAN] + [1.0] * 299},
    {"word": "bad", "is_stop": False, "vector": [None] + [1.0] * 299},
    {"word": "Good", "lemma": "never used", "is_stop": True, "vector": [9.0] * 300},
    {"word": "NOT_good", "lemma": "never used", "is_stop": True},
]
LEXICON = [
    {"expansion": None, "lemma": None, "vector": None, **entry} for entry in ENTRIES
]
PAGES = [
    None,
    "",
    "<nav>menu</nav> <!-- <p>hidden</p> --> ",
    "plain &amp;lt; text&nbsp;&#233;&#x1F600;&#xD800;&#1114112;&#0;&copy; & more",
    "<HEAD><title>t</title></HEAD><header>h</header><p>One.</p><script>'</p><article>'</script><p>Two!</p>",
    '<div class="ad">buy</div><div class="adder">kept</div><ARTICLE id=1>First</article><article>Second</article>',
    '<div id="x" class="ad">buy</div><div>kept</div><table><tr><td>cut off <article>open',
]


def random_edge_case_text(rng: random.Random, fragment_limit: int = 14) -> str:
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(["", " ", " ", " "])
        for _ in range(rng.randrange(fragment_limit))
    )


def _rows(
    rng: random.Random, num_rows: int, key_column: str, **choices: list
) -> list[dict]:
    return [
        {
            key_column: n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(-3, num_rows - 3)
    ]


def _with_redeliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _reviews(rng: random.Random) -> list[dict]:
    rows = _rows(
        rng,
        160,
        "review_id",
        label_rating=[
            "5",
            "5",
            "4",
            " 4 ",
            "5.0",
            "1",
            "2",
            "3.00",
            "4.5",
            "five",
            "-1",
            "6",
            "99999999999",
            "",
            None,
        ],
        helpfulness=[None, NAN, 0.0, 1.0],
        review_text=[None, "", *[random_edge_case_text(rng) for _ in range(60)]],
        review_title=[
            None,
            "",
            " ",
            *[random_edge_case_text(rng, 4) for _ in range(5)],
        ],
        skin_tone=[None, "unknown", "", "Fair", "fair", "fair "],
        eye_color=[None, *[f"shade {i}" for i in range(60)]],
        product_id=[None, "P1", "P1", "P1", "p1", "P2", "P3", "P4", "gone"],
        price_usd=[1.0, 2.0],
    )
    duplicates = rows[:20] + rows[:1] * 50
    return rows + [
        {**row, "review_id": 1000 + n, "helpfulness": 0.5}
        for n, row in enumerate(duplicates)
    ]


def _products() -> list[dict]:
    common_fields = {
        "primary_category": "Skin Care",
        "child_count": 3,
        "limited_edition": 0,
    }
    return [
        {
            "product_id": "P1",
            "loves_count": 7,
            "price_usd": 0.1,
            "is_new": 1,
            "secondary_category": "a",
            **common_fields,
        },
        {
            "product_id": "P2",
            "loves_count": 7,
            "price_usd": NAN,
            "rating": 4.5,
            "is_new": 0,
            "brand_id": 1,
            **common_fields,
        },
        {
            "product_id": "P3",
            "price_usd": -2.5,
            "rating": 1.25,
            "secondary_category": "A",
            "ingredients": "x" * 80,
        },
        {"product_id": "P4"},
        {"product_id": "unsold", "price_usd": 1e9},
    ]


def _housing_files(rng: random.Random) -> list[dict]:
    def make_file_content(num_lines: int, line_ending: str) -> bytes:
        values = ["1", "1", "2.5", "-3", ".5", "4.", "1e2", "NA", "?", "NaN", "1d"]
        body = [
            " \t".join(rng.choices(values, k=rng.choice([0, 2, 11, 11, 13]))) + " "
            for _ in range(num_lines)
        ]
        return line_ending.join(["", *["preamble 1 2 3"] * 21, *body]).encode()

    contents = {
        "housing_1.txt": make_file_content(90, "\n"),
        "housing_2.txt": make_file_content(41, "\r\n"),
        "housing_.txt": make_file_content(0, "\n"),
        "housing_3.txt": b"",
        "Housing_4.txt": make_file_content(4, "\n"),
        "housing-5.txt": make_file_content(4, "\n"),
    }
    return [
        {"file_name": name, "modified_at": at(), "content": content}
        for name, content in contents.items()
    ]


def _matrix_rows() -> list[dict]:
    pairs = [
        {
            "a": [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
            "b": [[9, 8, 7], [6, 5, 4], [3, 2, 1]],
            "c": [[1]] * 5,
        },
        {"a": [[6, 7]], "b": [[0, 0]]},
        {"a": [[None, 7]], "b": [[0, 0]]},
        {"a": [[1, 7]], "b": [[None, 1]]},
        {"a": [[1], [2]], "b": [[None]]},
        {"a": [[1], [2, 3]], "b": [[1], [2, 3]]},
        {"a": [[]], "b": [[]]},
        {"a": [[2**31 - 1] * 2], "b": [[-(2**31)] * 2]},
        {"b": [[1]]},
        {"A": [[1]]},
    ]
    return [
        {"pair_id": pair_id, "side": side, "row_no": row_no, "cells": cells}
        for pair_id, matrices in enumerate(pairs)
        for side, rows in matrices.items()
        for row_no, cells in enumerate(rows)
    ]


def metric_events(rng: random.Random) -> list[dict]:
    events = _rows(
        rng,
        900,
        "event_id",
        app_id=[1, 1, 1, 2],
        event_time=[
            at(seconds=20 * step)
            for step in [*range(120), *range(30, 45), *range(80, 84), *[200] * 8]
        ],
        metric=["errors", "errors", "cache_events", "llm_seconds", "Errors"],
        layer=["scrape", "llm", None],
        outcome=["hit", "Hit ", None],
        kind=["search", "", None],
        llm_seconds=[None, NAN, INFINITY, -1.0, 0.1, 0.3, 0.31, 5.0, 60.0, 61.0],
    )
    delays = [
        at(seconds=seconds) - at()
        for seconds in (0, 0, 0, 1, 30, 600, 600.000001, 7200, -3000)
    ]
    return _with_redeliveries(
        rng,
        [
            {**event, "received_at": event["event_time"] + rng.choice(delays)}
            for event in events
        ],
    )


def _requests(rng: random.Random) -> list[dict]:
    urls = [None, "", "u1", "u1", "u1 ", "u2", "u3", 'ü"\\4', "never fetched"]

    def make_search_results() -> list[dict | None]:
        num_results = rng.randrange(7)
        results = _rows(
            rng,
            num_results,
            "place",
            href=urls,
            url=urls,
            title=[None, "T"],
            body=[None, "B"],
        )
        return [None if rng.random() < 0.1 else result for result in results]

    return _rows(
        rng,
        150,
        "request_id",
        app_id=[1, 2],
        requested_at=[at(hours=12 * step) for step in range(45)],
        topic=[None, "", " \xa0\n", *["hot"] * 8, "Hot", 'żó"ł\\w\t😍\x7f\x01'],
        n_sources=[None, -1, 0, 1, 2, 2**31 - 1],
        results=[None, *[make_search_results() for _ in range(25)]],
    )
