"""Score and generate pairs of integer matrices, stored as one array of cells per matrix row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    first,
    lit,
    pmod,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from opinionflow.sources.tables import read_table

THRESHOLD = 5
MAX_CELL_VALUE = 10


def _array_sum(cells: Column | str) -> Column:
    """Return the sum of an array, or null if any element is null."""
    return aggregate(cells, lit(0).cast("bigint"), lambda acc, x: acc + x)


def threshold_scores(matrix_rows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Score each matrix pair as the sum of c's row means, expressed as a percentage of b's sum.

    c is |a - b| where a exceeds the threshold, and 1 elsewhere. Rows are grouped by pair and row number, so a tall
    matrix is distributed across the cluster. Invalid pairs get an error status instead of failing the job.
    """
    side = col("side")
    paired_rows = matrix_rows.groupBy("pair_id", "row_no").agg(
        *[
            first(when(side == name, col("cells")), ignorenulls=True).alias(name)
            for name in "ab"
        ]
    )
    c = zip_with(
        "a",
        "b",
        lambda a, b: when(a <= threshold, 1).otherwise(F.abs(a.cast("bigint") - b)),
    )
    row_stats = paired_rows.select(
        "pair_id",
        array_size("a").alias("a_width"),
        array_size("b").alias("b_width"),
        _array_sum(c).alias("c_sum"),
        _array_sum("b").alias("b_sum"),
    )
    pair_stats = row_stats.groupBy("pair_id").agg(
        bool_and(col("a_width").eqNullSafe(col("b_width"))).alias("sides_agree"),
        F.min("a_width").alias("narrowest"),
        F.max("a_width").alias("column_count"),
        count("a_width").alias("row_count"),
        count(col("c_sum") + col("b_sum")).alias("filled_rows"),
        F.sum("c_sum").alias("c_sum"),
        F.sum("b_sum").alias("b_sum"),
    )
    has_valid_shape = (
        col("sides_agree")
        & (col("narrowest") == col("column_count"))
        & (col("narrowest") > 0)
    )
    status = (
        when(~coalesce(has_valid_shape, lit(False)), "bad_shape")
        .when(col("filled_rows") < col("row_count"), "null_cell")
        .when(col("b_sum") == 0, "zero_sum")
        .otherwise("ok")
    )
    scored = pair_stats.withColumns(
        {
            "status": status,
            "score": try_divide(
                try_divide("c_sum", "column_count") * 100, col("b_sum")
            ),
        }
    )
    metric_columns = ("row_count", "column_count", "b_sum", "score")
    is_ok = col("status") == "ok"
    return scored.select(
        "pair_id",
        "status",
        *[when(is_ok, col(name)).alias(name) for name in metric_columns],
    )


def with_random_cells(df: DataFrame, width: Column, seed: int) -> DataFrame:
    """Generate `width` uniform random cells per (pair_id, side, row_no) by hashing the seed and cell coordinates."""

    def random_cell(row_seed: Column, index: Column) -> Column:
        return pmod(xxhash64(row_seed, index), lit(MAX_CELL_VALUE + 1)).cast("int")

    row_seeds = array_repeat(xxhash64(lit(seed), "pair_id", "side", "row_no"), width)
    return df.select(
        "pair_id", "side", "row_no", transform(row_seeds, random_cell).alias("cells")
    )


def matrix_threshold_score(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Validate that both matrices in each pair have the same shape and aggregate their differences into a score."""
    return threshold_scores(read_table(spark, data_dir, "matrix_rows"), threshold)


def random_matrices(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate seeded random matrices with the stored shapes and values from 0 to 10, reproducible on any cluster."""
    return with_random_cells(
        read_table(spark, data_dir, "matrix_rows"), size("cells"), seed
    )
