"""Create DataFrames from bounded driver-side data, such as model weights or one row per candidate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from column values, transferring them through Arrow to avoid starting a Python worker."""
    struct = _to_struct_type(schema)
    table = pa.table(
        {name: columns[name] for name in struct.names}, schema=to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, ignoring keys that are not in `schema`."""
    struct, records = _to_struct_type(schema), list(records)
    return from_columns(
        spark,
        {name: [record[name] for record in records] for name in struct.names},
        struct,
    )
