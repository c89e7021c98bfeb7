"""A log of training and tuning runs that extends the `tracked_runs` schema, so the run reports can read it."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, max_by, struct

from opinionflow.sources.local import from_records
from opinionflow.sources.storage import exists
from opinionflow.sources.tables import SCHEMAS

TRAINING_EXPERIMENT = "sentiment_analysis"
TUNING_EXPERIMENT = "hyperparameter_tuning"
TEST_METRICS = (
    "test_f1_macro",
    "test_f1_weighted",
    "test_accuracy",
    "test_precision",
    "test_recall",
)
SCHEMA = SCHEMAS["tracked_runs"] + ", artifacts map<string,string>, logged_at timestamp"


def now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Run:
    """A training or tuning run. `artifacts` maps an artifact name, such as 'model', to its storage path."""

    experiment: str
    run_name: str
    start_time: datetime
    params: Mapping[str, Any]
    metrics: Mapping[str, float]
    tags: Mapping[str, str]
    artifacts: Mapping[str, str] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    end_time: datetime = field(default_factory=now)
    status: str = "FINISHED"


class RunLog:
    """An append-only run table. A new entry for an existing run ID supersedes the earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def append(self, runs: Iterable[Run]) -> None:
        records = [
            {
                **asdict(run),
                "params": {name: str(value) for name, value in run.params.items()},
                "logged_at": now(),
            }
            for run in runs
        ]
        # Each call writes its own partition folder, so concurrent writers cannot conflict.
        from_records(self.spark, records, SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/entry=e{uuid.uuid4().hex}"
        )

    def read(self) -> DataFrame:
        """Return the latest state of each run."""
        if not exists(self.spark, self.path):
            return from_records(self.spark, [], SCHEMA).drop("logged_at")
        entries = self.spark.read.schema(SCHEMA).parquet(self.path)
        state = struct(
            *[
                name
                for name in entries.columns
                if name not in ("run_id", "logged_at", "entry")
            ]
        )
        return (
            entries.groupBy("run_id")
            .agg(max_by(state, "logged_at").alias("state"))
            .select("run_id", "state.*")
        )

    def search(self, experiment: str, **tags: str) -> DataFrame:
        """Return the runs in `experiment` that match all the given tags."""
        runs = self.read().where(col("experiment") == experiment)
        for name, value in tags.items():
            runs = runs.where(col("tags")[name] == value)
        return runs


def latest_run(runs: DataFrame) -> Run | None:
    """Return the run with the latest end time, or None if there are no runs."""
    latest_df = runs.orderBy(desc("end_time"), desc("start_time"), "run_id").limit(1)
    records = latest_df.toArrow().to_pylist(maps_as_pydicts="strict")
    return Run(**records[0]) if records else None
