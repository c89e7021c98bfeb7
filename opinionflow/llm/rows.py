"""Helpers for passing input rows through operators, regardless of column names or duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add the working `columns` alongside, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unnest_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Expand the `row` struct and append `output_cols`, which replace any input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *output_cols
    )


def document_key() -> Column:
    """Return a non-null key that orders documents by `doc_id`, nulls last. Only duplicates (same ID and text) share it."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first nested row per key, breaking ties by row hash. Spark also applies the per-key limit map-side."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, xxhash64(col("row").cast("string")))
    )
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")
