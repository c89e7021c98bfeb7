"""Strict number parsing and numeric helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_extract, try_divide, when

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal numbers.
DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_NUMBER = r"\A *([+-]?[0-9]++)(?:\.0*+)? *\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, allowing surrounding spaces. Return null for invalid input."""
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer such as '5' or ' 5.0'. Return null if it is invalid or overflows `data_type`."""
    return regexp_extract(text, INTEGER_NUMBER, 1).try_cast(data_type)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values have a single representation."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def is_finite(value: Column | str) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or null if the total is 0."""
    return try_divide(100.0 * part, total)
