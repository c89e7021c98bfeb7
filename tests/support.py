"""Helpers to build input tables and to compare results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opinionflow.plans.statements import build_statement
from opinionflow.sources.tables import SCHEMAS, table_path

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def add_file(folder: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to a table, with a later mtime than the previous files. Omitted columns are null."""
    table_dir = Path(table_path(folder, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(folder)


def table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@cache
def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(table_path(folder, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_statement(name)).arrow().read_all()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    return left == right


def _sort_key(row: dict) -> tuple:
    values = [
        row[name].timestamp() if isinstance(row[name], datetime) else row[name]
        for name in sorted(row)
    ]
    exact_values = [repr(value) for value in values if isinstance(value, (int, str))]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in values if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: pa.Table | list[dict]
) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with a relative tolerance of 1e-9."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    expected = expected.to_pylist() if isinstance(expected, pa.Table) else expected
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value)
        }
        assert (
            actual_row.keys() == expected_row.keys() and not mismatches
        ), f"{mismatches} in {str(expected_row)[:300]}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def model_inputs(folder: str) -> tuple[list[dict], list[dict]]:
    """Return the train and test rows, including cleaned text, as computed by the reference SQL."""
    rows_by_id = {}
    for name in ("preprocess_reviews", "clean_review_text", "split_reviews"):
        for row in run_reference_sql(name, folder).to_pylist():
            rows_by_id.setdefault(row["review_id"], {}).update(row)
    return tuple(
        [
            rows_by_id[key]
            for key in sorted(rows_by_id)
            if rows_by_id[key]["split"] == split
        ]
        for split in ("train", "test")
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)
