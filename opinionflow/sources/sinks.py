"""Writers for result tables and reports."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opinionflow.session import map_concurrently
from opinionflow.sources.storage import claim_output_path

# Use RFC 4180 quoting, preserve whitespace and distinguish empty strings from nulls.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(claim_output_path(df.sparkSession, path), partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any previous output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        claim_output_path(df.sparkSession, path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that may contain multiline quoted fields, inferring the schema if none is given."""
    # Unquoted empty fields are always null; the default nullValue would also turn quoted empty strings into nulls.
    reader = spark.read.options(multiLine=True, nullValue="\0", **CSV_OPTIONS)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print the first `num_rows` rows as a text table to stderr, leaving stdout free for the caller."""
    print(
        title,
        df.limit(num_rows).toPandas().to_string(index=False, max_colwidth=60),
        sep="\n",
        file=sys.stderr,
    )
