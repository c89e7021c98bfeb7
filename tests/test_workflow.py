from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import yaml

from opinionflow import cli, jobs
from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.plans.reviews.clean import CleanSettings
from opinionflow.plans.sentiment import workflow
from opinionflow.plans.sentiment.training import TrainSettings
from opinionflow.plans.sentiment.workflow import MAIN_STAGES, Workflow, WorkflowSettings
from opinionflow.settings import with_overrides
from opinionflow.sources.review_files import COLUMN_TYPES
from opinionflow.sources.sinks import write_csv
from opinionflow.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import (
    add_file,
    assert_same_rows,
    model_inputs,
    records,
    run_reference_sql,
    table_rows,
)


def options(data_dir, output_dir, settings):
    (output_dir / "settings.yaml").write_text(yaml.safe_dump(settings))
    return [
        "--data",
        data_dir,
        "--output",
        str(output_dir),
        "--settings",
        str(output_dir / "settings.yaml"),
    ]


def test_end_to_end_from_raw_files_matches_table_reference(spark, data_dir, tmp_path):
    parsed_reviews = brute_force.review_records(
        table_rows(data_dir, "raw_files"), COLUMN_TYPES
    )
    reviews = [
        {**row, "review_id": n, "label_rating": str(row["stars"])}
        for n, row in enumerate(parsed_reviews, start=1)
    ]
    add_file(tmp_path, "reviews", reviews)
    for table in ("products", "lexicon"):
        shutil.copyfile(table_path(data_dir, table), table_path(tmp_path, table))
    train, test = model_inputs(tmp_path)
    light_texts = {
        row["review_id"]: row["light_text"]
        for row in run_reference_sql("clean_review_text_light", tmp_path).to_pylist()
    }
    actual = records(jobs.sentiment_end_to_end(spark, data_dir).orderBy("review_id"))
    f1 = brute_force.macro_f1(
        brute_force.labels(test), np.array([row.pop("predicted") for row in actual])
    )
    columns = ("review_id", "product_id", "label", "clean_text")
    assert actual == [
        {name: row[name] for name in columns}
        | {"light_text": light_texts[row["review_id"]]}
        for row in test
    ]
    expected_f1 = brute_force.svm_f1(
        train, test, *brute_force.build_feature_matrices(train, test)[:2]
    )
    assert f1 == pytest.approx(expected_f1, abs=0.02 + len(test) ** -0.5)


def test_stages_are_skipped_resumed_and_rebuilt(spark, tiny_dir, tmp_path, monkeypatch):
    (tmp_path / "landing").mkdir()
    for file in table_rows(tiny_dir, "raw_files"):
        (tmp_path / "landing" / file["file_name"]).write_bytes(file["content"])
    write_csv(read_table(spark, tiny_dir, "products"), f"{tmp_path}/products")
    settings = WorkflowSettings(
        landing_dir=f"{tmp_path}/landing", products_csv=f"{tmp_path}/products"
    )

    def run_workflow(settings, *stages):
        flow = Workflow(spark, tiny_dir, tmp_path / "work", settings)
        flow.run(*stages)
        return flow

    def fail_after_partial_write(df, path, original_write=workflow.write_splits):
        original_write(df.limit(3), path)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(workflow, "write_splits", fail_after_partial_write)
        run_workflow(settings, *MAIN_STAGES)
    resumed = run_workflow(settings, *MAIN_STAGES)
    assert sorted(resumed.built) == ["clean", "clean_light", "train"]
    assert_same_rows(
        *[
            records(resumed.reviews(stage).select("review_id"))
            for stage in ("clean", "split")
        ]
    )
    assert run_workflow(settings, *MAIN_STAGES).built == []
    assert run_workflow(
        replace(settings, clean=CleanSettings(min_token_length=3)), *MAIN_STAGES
    ).built == ["clean", "train"]
    (tmp_path / "landing" / "reviews_new.csv").write_text(
        "LABEL-rating,review_text,product_id\n5,fine,P1\n"
    )
    assert run_workflow(settings, "preprocess").built == ["ingest", "preprocess"]


def test_stream_scoring_uses_text_preprocessing_saved_with_model(
    spark, tiny_dir, tmp_path
):
    features = FeatureSettings(text_columns=("review_text",))
    settings = WorkflowSettings(
        clean=CleanSettings(min_token_length=7), train=TrainSettings(features)
    )
    flow = Workflow(spark, tiny_dir, tmp_path, settings)
    flow.run("train")
    (run,) = flow.run_log.read().collect()
    streamed_df = jobs.score_review_files_stream(
        spark, tiny_dir, model_dir=run.artifacts["model"]
    )
    batch_df = spark.read.parquet(run.artifacts["predictions"])
    assert {round(row.score, 9) for row in batch_df.collect()} <= {
        round(row.score, 9) for row in streamed_df.collect()
    }


def test_cli_runs_single_job(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "run",
            "error_alerts",
            *options(tiny_dir, tmp_path, {"rule": {"threshold": 0, "hold_minutes": 0}}),
        ]
    )
    alerts = spark.read.parquet(f"{tmp_path}/result").collect()
    assert alerts and all(alert.fired_at == alert.pending_at for alert in alerts)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)
    with pytest.raises(ValueError, match="unknown setting"):
        cli.build_job_arguments(jobs.error_alerts, {"rule": {"treshold": 1}}, "out")


def test_example_settings_match_defaults():
    example = yaml.safe_load(
        (Path(__file__).parents[1] / "examples" / "workflow.yaml").read_text()
    )
    assert with_overrides(WorkflowSettings(), example) == WorkflowSettings()
