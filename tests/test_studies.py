from __future__ import annotations

import numpy as np
import pytest

from opinionflow import jobs
from tests.support import add_file, assert_same_rows, records, table_rows


def test_threshold_score_matches_worked_example(spark, tmp_path):
    sides = {
        "a": [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
        "b": [[9, 8, 7], [6, 5, 4], [3, 2, 1]],
    }
    rows = [
        {"pair_id": 1, "side": s, "row_no": n, "cells": cells}
        for s in sides
        for n, cells in enumerate(sides[s])
    ]
    result = jobs.matrix_threshold_score(
        spark, add_file(tmp_path, "matrix_rows", rows)
    ).first()
    assert tuple(result) == (1, "ok", 3, 3, 45, pytest.approx(500 / 27))


def test_random_matrices_are_uniform_independent_and_reproducible(
    spark, data_dir, tmp_path
):
    input_rows = table_rows(data_dir, "matrix_rows")
    generated_rows = records(jobs.random_matrices(spark, data_dir))
    cells_by_key = {
        (row["pair_id"], row["row_no"], row["side"]): row["cells"]
        for row in generated_rows
    }
    assert all(
        len(cells_by_key[row["pair_id"], row["row_no"], row["side"]])
        == len(row["cells"])
        for row in input_rows
    )
    cells = np.concatenate(list(cells_by_key.values())).astype(int)
    assert np.bincount(cells) / len(cells) == pytest.approx(
        [1 / 11] * 11, abs=1.5 / len(cells) ** 0.5
    )
    cell_pairs = [
        zip(row, cells_by_key.get((*key[:2], "b"), []))
        for key, row in cells_by_key.items()
        if key[2] == "a"
    ]
    is_equal = [a == b for pairs in cell_pairs for a, b in pairs]
    assert np.mean(is_equal) == pytest.approx(1 / 11, abs=1.5 / len(is_equal) ** 0.5)
    assert_same_rows(
        jobs.random_matrices(
            spark, add_file(tmp_path, "matrix_rows", reversed(input_rows))
        ),
        generated_rows,
    )
    assert records(jobs.random_matrices(spark, data_dir, seed=1)) != generated_rows


def test_team_report_prints_two_decimal_places(spark, tmp_path, capsys):
    changes = [
        {"change_id": n, "team": "Reds", "change_type": "add", "avg_rating": r}
        for n, r in enumerate([7, 8, 8])
    ]
    jobs.team_report(spark, add_file(tmp_path, "roster_log", changes))
    assert " 7.67 " in capsys.readouterr().err


def test_housing_files_are_read_from_landing_dir(spark, tmp_path, capsys):
    (tmp_path / "housing_a.txt").write_text(
        "\n" * 22 + " 1 2 3 4 5 6 7 8 9 10 11 99\n\n12\tNA\n5 5 5\n"
    )
    (record,) = jobs.read_housing_files(spark, "unused", landing_dir=tmp_path).collect()
    assert tuple(record) == ("housing_a.txt", 1, *range(1, 13), None, None)
    assert "housing_a.txt" in capsys.readouterr().err
