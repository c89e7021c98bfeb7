"""Deterministic train/test splits, cross-validation folds and samples of the processed reviews."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from opinionflow.functions.keys import seeded_digest
from opinionflow.operators import sampling
from opinionflow.plans.reviews.preprocess import get_processed_reviews
from opinionflow.session import run_concurrently
from opinionflow.sources.sinks import write_table
from opinionflow.sources.storage import materialize, output_folder, write_json

log = logging.getLogger(__name__)

FOLDS = 5
SAMPLE_SIZE = 10_000


@dataclass(frozen=True)
class SplitSettings:
    """Test fraction, random seed and stratification column (None disables stratification)."""

    test_share: float = 0.2
    seed: int = 42
    stratum: str | None = "label"

    def __post_init__(self):
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

    def order(self) -> Column:
        """Return the seeded sort key shared by splits, folds and halving searches."""
        return seeded_digest("review_id", self.seed)


def with_split(
    reviews: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add the `split` column. The ids are scanned twice, so `reviews` should be materialized."""
    if settings.stratum is None:
        return sampling.random_split(reviews, settings.order(), settings.test_share)
    return sampling.stratified_split(
        reviews, settings.stratum, settings.order(), settings.test_share
    )


def get_train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(col("split") == "train")


def get_test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(col("split") == "test")


def write_splits(rows: DataFrame, path: str) -> DataFrame:
    """Write the train and test sets in one pass, partitioned by `split`, and read them back."""
    return write_table(rows, path, partition_by="split")


def report_sizes(rows: DataFrame, path: str) -> None:
    """Log the row count and class proportions of each split and write them as JSON."""
    positive_rate = avg("label")
    sizes = rows.groupBy("split").agg(
        count("*").alias("rows"),
        (1 - positive_rate).alias("negative_share"),
        positive_rate.alias("positive_share"),
    )
    report = {row["split"]: row.asDict() for row in sizes.collect()}
    log.info("split sizes and class shares: %s", report)
    write_json(rows.sparkSession, path, report)


def save_split(reviews: DataFrame, folder: str, settings: SplitSettings) -> DataFrame:
    """Split materialized reviews, then write both sets under `reviews` and their sizes to `sizes.json`."""
    split_df = with_split(reviews, settings)
    saved_df, _ = run_concurrently(
        reviews.sparkSession,
        lambda: write_splits(split_df, f"{folder}/reviews"),
        lambda: report_sizes(split_df, f"{folder}/sizes.json"),
    )
    return saved_df


def get_split_labels(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return only `review_id`, `label` and `split`, without writing any user-facing output."""
    columns = dict.fromkeys(["review_id", "label", settings.stratum or "label"])
    split_df = with_split(
        materialize(get_processed_reviews(spark, data_dir).select(*columns)), settings
    )
    return split_df.select("review_id", "label", "split")


def split_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Create an exact stratified split of the processed reviews (80/20 by default), identical across jobs and runs."""
    folder = output_folder(spark, "split_reviews", output_dir)
    split_df = save_split(
        materialize(get_processed_reviews(spark, data_dir)), folder, settings
    )
    return split_df.select("review_id", "label", "split")


def split_reviews_unstratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the processed reviews 80/20 with exact sizes and no stratification."""
    return split_reviews(spark, data_dir, output_dir, SplitSettings(stratum=None))


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Assign the training rows to shuffled folds, stratified by label."""
    train = get_train_rows(get_split_labels(spark, data_dir, settings))
    return sampling.stratified_folds(train, "label", settings.order(), folds).drop(
        "split"
    )


def draw_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows from each split, using a sort key independent of the one used for splitting."""
    return sampling.sample_exactly(
        rows, size, seeded_digest("review_id", f"sample:{seed}"), "split"
    )


def sample_reviews(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Deterministically sample exactly `size` reviews per split (10,000 by default) for quick experiments."""
    sample_df = draw_sample(
        get_split_labels(spark, data_dir, settings), size, settings.seed
    )
    return sample_df.select("review_id", "split", "label")
