"""End-to-end review workflow, from CSV files to an evaluated model, run as incremental stages.

Each stage writes to a folder named by a hash of its settings and inputs, and writes a completion marker last.
Up-to-date stages are skipped. Any change gives the affected stage and all downstream stages new folders,
and partially written output is rebuilt before anything reads it.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from opinionflow.ml.feature_fitting import FeatureSettings
from opinionflow.ml.feature_space import TERMS
from opinionflow.operators.text_cleaning import TextCleaner, clean_lightly
from opinionflow.plans.reviews.clean import CleanSettings
from opinionflow.plans.reviews.ingest import load_review_files
from opinionflow.plans.reviews.preprocess import PreprocessSettings, save_processed
from opinionflow.plans.reviews.processed_report import write_processed_report
from opinionflow.plans.reviews.raw_report import write_raw_report
from opinionflow.plans.reviews.split import (
    SplitSettings,
    get_test_rows,
    save_split,
    write_splits,
)
from opinionflow.plans.sentiment.dataset import PreprocessingPipeline, with_mean_vector
from opinionflow.plans.sentiment.explanations import (
    ExplainSettings,
    ReviewTextLookup,
    explain,
)
from opinionflow.plans.sentiment.training import TrainSettings, train_and_test
from opinionflow.plans.sentiment.tuning import TuneSettings, tune
from opinionflow.session import map_concurrently
from opinionflow.settings import require_choice
from opinionflow.sources.landing import listing_digest, read_folder
from opinionflow.sources.review_files import FILE_PATTERN, REVIEW_FILES
from opinionflow.sources.run_log import RunLog
from opinionflow.sources.sinks import read_csv, write_table
from opinionflow.sources.storage import (
    fingerprint,
    materialize,
    output_folder,
    read_json_or_none,
    write_json,
)
from opinionflow.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

MAIN_STAGES = ("clean", "clean_light", "train")


@dataclass(frozen=True)
class WorkflowSettings:
    """Settings for all stages. `landing_dir` and `products_csv` override the raw_files and products tables."""

    landing_dir: str | None = None
    products_csv: str | None = None
    preprocess: PreprocessSettings = PreprocessSettings()
    split: SplitSettings = SplitSettings()
    clean: CleanSettings = CleanSettings()
    train: TrainSettings = TrainSettings()
    tune: TuneSettings = TuneSettings()
    explain: ExplainSettings = ExplainSettings()


class Stage(NamedTuple):
    """A workflow stage. `build` writes to the given folder and returns its `reviews` table, if it has one."""

    build: Callable[[str], DataFrame | None]
    after: Sequence[str] = ()
    tables: Sequence[str] = ()
    settings: object = None


class Workflow:
    """Runs stages and their dependencies in one working directory. `built` lists the stages that were executed."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str,
        settings: WorkflowSettings = WorkflowSettings(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = str(work_dir)
        self.settings = settings
        self.run_log = RunLog(spark, f"{self.work_dir}/runs")
        self.built: list[str] = []
        train_upstream = self._text_stage(settings.train.features)
        tune_upstream = self._text_stage(settings.tune.features)
        self.stages = {
            "ingest": Stage(self._ingest, tables=["raw_files"]),
            "preprocess": Stage(
                self._preprocess, ["ingest"], ["products"], asdict(settings.preprocess)
            ),
            "split": Stage(
                self._split, ["preprocess"], settings=asdict(settings.split)
            ),
            "clean": Stage(self._clean, ["split"], ["lexicon"], asdict(settings.clean)),
            "clean_light": Stage(
                self._clean_light, ["split"], settings=settings.clean.text_columns
            ),
            "train": Stage(
                self._train, [train_upstream], ["lexicon"], asdict(settings.train)
            ),
            "tune": Stage(
                self._tune, [tune_upstream], ["lexicon"], asdict(settings.tune)
            ),
            "explain": Stage(
                self._explain, ["tune", "clean"], settings=asdict(settings.explain)
            ),
            "raw_report": Stage(self._raw_report, ["ingest"], ["products"]),
            "processed_report": Stage(self._processed_report, ["preprocess"]),
        }
        tables = ("raw_files", "products", "lexicon")
        self._inputs = dict(
            zip(tables, map_concurrently(spark, self._input_digest, tables))
        )
        self._locks = {name: threading.Lock() for name in self.stages}

    def run(self, *names: str) -> None:
        """Bring the named stages up to date, running independent stages concurrently."""
        for name in names:
            require_choice("stage", name, self.stages)
        map_concurrently(self.spark, self._ensure, names)

    def folder(self, name: str) -> str:
        """Return a stage's output path for the current inputs and settings."""
        return f"{self.work_dir}/{name}/{self._digest(name)}"

    def reviews(self, name: str) -> DataFrame:
        """Read the `reviews` table written by a completed stage."""
        schema = StructType.fromJson(
            read_json_or_none(self.spark, f"{self.folder(name)}/done.json")["schema"]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder(name)}/reviews")

    def _input_digest(self, table: str) -> str:
        if table == "raw_files" and self.settings.landing_dir:
            return listing_digest(self.spark, self.settings.landing_dir, FILE_PATTERN)
        if table == "products" and self.settings.products_csv:
            return listing_digest(self.spark, self.settings.products_csv)
        return listing_digest(self.spark, table_path(self.data_dir, table))

    def _digest(self, name: str) -> str:
        stage = self.stages[name]
        input_digests = [self._inputs[table] for table in stage.tables] + [
            self._digest(dep) for dep in stage.after
        ]
        return fingerprint(name, stage.settings, input_digests)

    def _ensure(self, name: str) -> None:
        stage = self.stages[name]
        marker_path = f"{self.folder(name)}/done.json"
        self.run(*stage.after)
        with self._locks[name]:
            if read_json_or_none(self.spark, marker_path) is None:
                log.info("building %s in %s", name, self.folder(name))
                output_df = stage.build(self.folder(name))
                schema = None if output_df is None else output_df.schema.jsonValue()
                write_json(
                    self.spark,
                    marker_path,
                    {"settings": stage.settings, "schema": schema},
                )
                self.built.append(name)

    @staticmethod
    def _text_stage(features: FeatureSettings) -> str:
        return "clean_light" if features.vectorizer == "word2vec" else "clean"

    def _table(self, name: str) -> DataFrame:
        if name == "raw_files" and self.settings.landing_dir:
            return read_folder(self.spark, self.settings.landing_dir, REVIEW_FILES)
        if name == "products" and self.settings.products_csv:
            return read_csv(self.spark, self.settings.products_csv, SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    def _model_rows(self, features: FeatureSettings) -> DataFrame:
        df = self.reviews(self._text_stage(features))
        if features.vectorizer == "word2vec":
            df = with_mean_vector(
                df, self._table("lexicon"), features.text_columns
            ).drop("known_tokens")
        else:
            df = df.withColumn(TERMS, features.document_terms())
        return materialize(df.drop(*features.excluded, *features.text_columns))

    def _preparation(self, features: FeatureSettings) -> PreprocessingPipeline:
        clean_settings = self.settings.clean
        overrides = {
            "cleaned_columns": clean_settings.text_columns,
            "min_token_length": clean_settings.min_token_length,
        }
        return replace(
            PreprocessingPipeline.for_features(features),
            preprocess=self.settings.preprocess,
            **overrides,
        )

    def _ingest(self, folder: str) -> DataFrame:
        return load_review_files(self._table("raw_files"), folder, numbered=True)

    def _preprocess(self, folder: str) -> DataFrame:
        reviews = self.reviews("ingest")
        products = self._table("products")
        return save_processed(
            reviews, products, folder, self.settings.preprocess, write_table
        )

    def _split(self, folder: str) -> DataFrame:
        return save_split(self.reviews("preprocess"), folder, self.settings.split)

    def _clean(self, folder: str) -> DataFrame:
        cleaner = TextCleaner(
            self._table("lexicon"), self.settings.clean.min_token_length
        )
        cleaned = cleaner.clean(
            self.reviews("split"), self.settings.clean.text_columns, "review_id"
        )
        return write_splits(cleaned, f"{folder}/reviews")

    def _clean_light(self, folder: str) -> DataFrame:
        return write_splits(
            clean_lightly(self.reviews("split"), self.settings.clean.text_columns),
            f"{folder}/reviews",
        )

    def _train(self, folder: str) -> None:
        settings = self.settings.train
        features = self.settings.train.features
        train_and_test(
            self._model_rows(features),
            folder,
            self.run_log,
            settings,
            self._preparation(features),
        )

    def _tune(self, folder: str) -> None:
        settings = self.settings.tune
        features = self.settings.tune.features
        tune(
            self._model_rows(features),
            folder,
            self.run_log,
            settings,
            self._preparation(features),
        )

    def _explain(self, folder: str) -> None:
        test_df = get_test_rows(self._model_rows(self.settings.tune.features))
        text_lookup = ReviewTextLookup(
            self.reviews("split"), self._table("lexicon"), self.settings.clean
        )
        explain(
            lambda _: (test_df, text_lookup),
            folder,
            self.run_log,
            self.settings.explain,
            models_under=self.folder("tune"),
        )

    def _raw_report(self, folder: str) -> None:
        write_raw_report(self.reviews("ingest"), self._table("products"), folder)

    def _processed_report(self, folder: str) -> None:
        write_processed_report(self.reviews("preprocess"), folder)


def sentiment_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WorkflowSettings = WorkflowSettings(),
) -> DataFrame:
    """Train and evaluate a model from review files, and return the test reviews with their texts and predictions.

    Rerunning with the same `output_dir` skips completed stages and resumes an interrupted run.
    """
    workflow = Workflow(
        spark,
        data_dir,
        output_folder(spark, "sentiment_workflow", output_dir),
        settings,
    )
    workflow.run(*MAIN_STAGES)
    text = col(settings.clean.text_columns[0])
    cleaned, lightly_cleaned = (
        get_test_rows(workflow.reviews(stage)) for stage in ("clean", "clean_light")
    )
    artifacts = read_json_or_none(spark, f"{workflow.folder('train')}/artifacts.json")
    predictions = spark.read.schema("review_id bigint, predicted int").parquet(
        artifacts["predictions"]
    )
    return (
        cleaned.select("review_id", "product_id", "label", text.alias("clean_text"))
        .join(
            lightly_cleaned.select("review_id", text.alias("light_text")), "review_id"
        )
        .join(predictions, "review_id")
    )
