"""Load review CSV files into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opinionflow.operators.ordering import with_row_number
from opinionflow.sources.landing import read_folder
from opinionflow.sources.review_files import (
    COLUMN_TYPES,
    REVIEW_FILES,
    valid_records,
    parse_review_files,
    rejected_records,
)
from opinionflow.sources.sinks import write_tables
from opinionflow.sources.storage import materialize, output_folder
from opinionflow.sources.tables import read_table


def load_review_files(
    files: DataFrame, folder: str, numbered: bool = False
) -> DataFrame:
    """Write valid records to `reviews` and overlong records to `quarantine`, and return the valid records."""
    parsed = materialize(parse_review_files(files))
    valid = as_reviews(valid_records(parsed)) if numbered else valid_records(parsed)
    return write_tables(
        {"reviews": valid, "quarantine": rejected_records(parsed)}, folder
    )["reviews"]


def as_reviews(records: DataFrame) -> DataFrame:
    """Convert records to the reviews schema, assigning `review_id` by file name and position in the file."""
    numbered = with_row_number(records, [], ["file_name", "position"], "review_id")
    columns = [name for name in COLUMN_TYPES if name != "row_index"]
    return (
        numbered.select("review_id", *columns)
        .withColumn("stars", col("stars").cast("string"))
        .withColumnRenamed("stars", "label_rating")
    )


def ingest_review_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load `reviews_*.csv` files into one typed table, from `landing_dir` if given, otherwise from `raw_files`."""
    files = (
        read_folder(spark, landing_dir, REVIEW_FILES)
        if landing_dir
        else read_table(spark, data_dir, "raw_files")
    )
    return load_review_files(
        files, output_folder(spark, "ingest_review_files", output_dir)
    ).drop("position")
