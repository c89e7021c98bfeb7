"""Helpers to avoid re-evaluating expensive expressions.

Spark inlines a column expression into the filters and lambda functions that reference it, then recomputes it for
every filter and every array element.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, from_json, get, lit, transform


def large_literal(value: Any, data_type: str) -> Column:
    """Embed a large array or map in the query plan as a constant. `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`."""
    return get(transform(array(value), body), 0)


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can read without recomputing its expression."""
    return df.withColumn(name, explode(array(value)))
