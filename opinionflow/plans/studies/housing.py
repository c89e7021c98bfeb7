"""Compare districts with high and low property tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
)

from opinionflow.operators import profiling
from opinionflow.operators.ordering import global_window
from opinionflow.operators.quantiles import exact_quantiles
from opinionflow.sources.housing_files import (
    HOUSING_FILES,
    MEASURES,
    parse_housing_files,
)
from opinionflow.sources.landing import read_folder
from opinionflow.sources.sinks import show
from opinionflow.sources.storage import materialize
from opinionflow.sources.tables import read_table

TOP_MEASURES = 4
HISTOGRAM_BINS = 20


def flag_high_tax(records: DataFrame) -> tuple[DataFrame, float | None]:
    """Add a `high_tax` flag (tax strictly above the median, false if null) and return the result and the median."""
    median = exact_quantiles(records, [], "tax", {"median": 0.5}).first()["median"]
    is_above_median = col("tax") > lit(median).cast("double")
    return records.withColumn("high_tax", coalesce(is_above_median, lit(False))), median


def compare_tax_groups(flagged: DataFrame, median: float | None) -> DataFrame:
    """Compute each measure's mean per tax group and rank the measures by absolute difference."""
    mean_exprs = [
        f"named_struct('measure', '{measure}', 'high_mean', avg({measure}) FILTER (WHERE high_tax), "
        f"'low_mean', avg({measure}) FILTER (WHERE NOT high_tax))"
        for measure in MEASURES
    ]
    group_stats = flagged.selectExpr(
        "count_if(high_tax) AS high_rows",
        "count_if(NOT high_tax) AS low_rows",
        f"array({', '.join(mean_exprs)}) AS means",
    )
    rank = row_number().over(
        global_window().orderBy(desc_nulls_last("difference"), "measure")
    )
    return (
        group_stats.select("high_rows", "low_rows", inline("means"))
        .withColumn("median_tax", lit(median).cast("double"))
        .select(
            "measure", "median_tax", "high_rows", "low_rows", "high_mean", "low_mean"
        )
        .withColumn("difference", F.abs(col("high_mean") - col("low_mean")))
        .withColumn("difference_rank", rank)
        .withColumn("is_top", col("difference_rank") <= TOP_MEASURES)
    )


def tax_group_histograms(records: DataFrame) -> DataFrame:
    """Compute histograms per tax group, with shared bins, for the measures that differ most."""
    flagged, median = flag_high_tax(records)
    top_measures = [
        row.measure
        for row in compare_tax_groups(flagged, median).where("is_top").collect()
    ]
    unpivoted = profiling.unpivot_columns(
        flagged, ["high_tax"], top_measures, "measure", "double"
    )
    bins = profiling.histogram(
        unpivoted, ["measure"], HISTOGRAM_BINS, series=("high_tax", [True, False])
    )
    return bins.drop("value_count")


def _load_records(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    files = (
        read_folder(spark, landing_dir, HOUSING_FILES)
        if landing_dir
        else read_table(spark, data_dir, "raw_files")
    )
    return parse_housing_files(files)


def _load_measures(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    return materialize(_load_records(spark, data_dir, landing_dir).select(*MEASURES))


def read_housing_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse the raw `housing_*.txt` survey files (two lines per record) into a typed table."""
    records = materialize(_load_records(spark, data_dir, landing_dir))
    show("First housing records", records.orderBy("file_name", "record_no"))
    return records


def housing_describe(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Compute exact summary statistics for every measure in the housing surveys."""
    stats = profiling.describe(_load_measures(spark, data_dir, landing_dir), MEASURES)
    return stats.withColumnRenamed("column_name", "measure")


def housing_tax_contrast(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Flag districts taxed above the median and find the four measures that differ most between the groups."""
    return compare_tax_groups(
        *flag_high_tax(_load_measures(spark, data_dir, landing_dir))
    )


def housing_histograms(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Compute high-tax and low-tax histograms, with shared bins, for the four measures that differ most."""
    return tax_group_histograms(_load_measures(spark, data_dir, landing_dir))
