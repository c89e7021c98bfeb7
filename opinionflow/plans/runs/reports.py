"""Reports that compare configurations, search methods and candidates across logged runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    min_by,
    regexp_replace,
    sqrt,
    struct,
    unix_micros,
    when,
)

from opinionflow.functions.numbers import nan_to_null, parse_decimal
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import (
    with_running_aggregates,
    descending_nulls_last,
    with_row_number,
)
from opinionflow.operators.quantiles import quantiles_from_counts, value_counts
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.sources.run_log import (
    TEST_METRICS,
    TRAINING_EXPERIMENT,
    TUNING_EXPERIMENT,
    RunLog,
)
from opinionflow.sources.sinks import write_table, write_tables
from opinionflow.sources.storage import output_folder, write_json
from opinionflow.sources.tables import read_table

COMPARISON_TAGS = ("scalers_comparison", "vectorizer_comparison", "feature_engineering")
FINAL_TAG, FINAL_VARIANT = "final", "selectk_5000"
MODELS = ("linear_svc", "logistic_regression", "multinomial_nb")
METHODS = (
    "grid_search",
    "random_search",
    "halving_grid_search",
    "halving_random_search",
)
FOLD_METRICS = tuple(f"cv_fold{fold}_f1_macro" for fold in range(5))


def _metric(name: str) -> Column:
    return nan_to_null(col("metrics")[name]).alias(name)


def _newest_first() -> list[Column]:
    return [-unix_micros("start_time"), col("run_id")]


def _first_by(value: Column, sort_keys: Sequence[Column]) -> Column:
    """Aggregate to the `value` of the first row in ascending `sort_keys` order. The keys must break all ties."""
    return min_by(value, struct(*sort_keys))


def _config_label(comparison: Column, variant: Column) -> Column:
    n_features = coalesce(
        regexp_replace(col("params")["n_top_features"], r"000\z", "k"), lit("?")
    )
    n_components = coalesce(col("params")["n_components"], lit("?"))
    return (
        when(comparison != "feature_engineering", variant)
        .when(variant == "select_k_best", format_string("sk_%s", n_features))
        .when(variant == "truncated_svd", format_string("svd_%s", n_components))
        .when(variant == "both", format_string("both\n%s/%s", n_features, n_components))
        .otherwise(variant)
    )


def rank_comparisons(runs: DataFrame) -> DataFrame:
    """Rank training runs by macro F1 within each comparison, returning one row per run and comparison tag."""
    comparison = col("comparison")
    variant = col("variant")
    is_comparison_tag = (comparison.isin(*COMPARISON_TAGS) & (variant != "")) | (
        (comparison == FINAL_TAG) & (variant == FINAL_VARIANT)
    )
    tagged_runs = (
        runs.where(col("experiment") == TRAINING_EXPERIMENT)
        .select("*", explode("tags").alias("comparison", "variant"))
        .where(is_comparison_tag)
        .select(
            comparison,
            "run_id",
            variant,
            _config_label(comparison, variant).alias("config_label"),
            "start_time",
            *map(_metric, TEST_METRICS),
        )
    )
    sort_keys = [*descending_nulls_last(col("test_f1_macro")), *_newest_first()]
    ranked = with_row_number(
        materialize_if_large(tagged_runs), ["comparison"], sort_keys, "run_rank"
    )
    return ranked.select(
        "comparison", "run_id", "variant", "config_label", "run_rank", *TEST_METRICS
    )


def get_tuning_runs(runs: DataFrame) -> DataFrame:
    """Return the tuning runs with their tags, metrics and candidate count flattened into columns."""
    tags = col("tags")
    return runs.where(col("experiment") == TUNING_EXPERIMENT).select(
        "run_id",
        "run_name",
        "start_time",
        "end_time",
        tags["model"].alias("model"),
        tags["method"].alias("method"),
        (tags["is_best"] == "true").alias("is_best"),
        parse_decimal(col("params")["n_candidates_total"]).alias("n_candidates_total"),
        *map(
            _metric,
            ("cv_mean_f1_macro", "fit_time_seconds", *TEST_METRICS, *FOLD_METRICS),
        ),
    )


def _get_candidate_runs(runs: DataFrame) -> DataFrame:
    return get_tuning_runs(runs).dropna(subset=["model", "method"])


def pivot_by_method(runs: DataFrame) -> DataFrame:
    """Pivot the best runs' test F1, fit time and candidate count: a row per metric and method, a column per model."""
    best_runs = get_tuning_runs(runs).where(
        col("is_best") & col("model").isin(*MODELS) & col("method").isin(*METHODS)
    )
    recency_key = when(col("n_candidates_total").isNotNull(), struct(*_newest_first()))
    aggregations = {
        "test_f1_macro": avg("test_f1_macro"),
        "fit_time_seconds": avg("fit_time_seconds"),
        "n_candidates_total": min_by("n_candidates_total", recency_key),
    }
    all_methods = runs.sparkSession.range(1).select(
        explode(lit(list(METHODS))).alias("method")
    )
    return (
        best_runs.unionByName(all_methods, allowMissingColumns=True)
        .groupBy("method", "model")
        .agg(*[expression.alias(name) for name, expression in aggregations.items()])
        .unpivot(["method", "model"], list(aggregations), "measure", "figure")
        .groupBy("measure", "method")
        .pivot("model", list(MODELS))
        .max("figure")
    )


def score_spreads(runs: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum cross-validation score per model and method."""
    counts = value_counts(
        _get_candidate_runs(runs), ["model", "method"], "cv_mean_f1_macro"
    )
    aggregations = [
        F.sum("count").alias("run_count"),
        F.min("value").alias("min_score"),
        F.max("value").alias("max_score"),
    ]
    summary = quantiles_from_counts(
        counts, ["model", "method"], {"median_score": 0.5}, *aggregations
    )
    return summary.select(
        "model", "method", "run_count", "min_score", "median_score", "max_score"
    )


def best_methods(runs: DataFrame) -> DataFrame:
    """Return each model's `is_best` run with the highest test F1, breaking ties by shortest fit time, then recency."""
    fit_time = col("fit_time_seconds")
    sort_keys = [
        *descending_nulls_last(col("test_f1_macro")),
        fit_time.isNull(),
        fit_time,
        *_newest_first(),
    ]
    run = struct(
        "method", "run_id", "test_f1_macro", "fit_time_seconds", "n_candidates_total"
    )
    best_runs = get_tuning_runs(runs).where(col("is_best") & col("model").isNotNull())
    return (
        best_runs.groupBy("model")
        .agg(_first_by(run, sort_keys).alias("run"))
        .select("model", "run.*")
    )


def rank_candidates(runs: DataFrame) -> DataFrame:
    """Rank candidates within each model and method. Only distinct scores are sorted, so ties add no sorting cost."""
    fold_scores = [col(name) for name in FOLD_METRICS]
    mean = sum(fold_scores) / len(fold_scores)
    candidates = _get_candidate_runs(runs).select(
        "run_id",
        "model",
        "method",
        struct(col("cv_mean_f1_macro").alias("mean_score")).alias("score"),
        sqrt(
            sum((score - mean) ** 2 for score in fold_scores) / len(fold_scores)
        ).alias("std_score"),
    )
    candidates = materialize_if_large(candidates)
    join_keys = ["model", "method", "score"]
    score_counts = materialize_if_large(candidates.groupBy(*join_keys).count())
    sort_keys = descending_nulls_last(col("score.mean_score"))
    ranks = with_running_aggregates(
        score_counts, ["model", "method"], sort_keys, sums={"through": col("count")}
    )
    ranks = ranks.select(
        *join_keys, (col("through") - col("count") + 1).alias("score_rank")
    )
    ranked = lookup_join(candidates, ranks, join_keys, row_id=["run_id"])
    return ranked.select(
        "run_id", "model", "method", "score.mean_score", "std_score", "score_rank"
    )


def get_latest_best_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently finished `is_best` run for each model and method."""
    sort_keys = [*descending_nulls_last(unix_micros("end_time")), *_newest_first()]
    run = struct("run_id", "run_name", "end_time", *TEST_METRICS, "fit_time_seconds")
    latest_runs = (
        _get_candidate_runs(runs)
        .where("is_best")
        .groupBy("model", "method")
        .agg(_first_by(run, sort_keys).alias("run"), count("*").alias("best_run_count"))
    )
    return latest_runs.select("model", "method", "run.*", "best_run_count")


def flag_pareto_optimal_runs(runs: DataFrame) -> DataFrame:
    """Flag each model's best runs that are Pareto optimal in test F1 and fit time. Runs missing either are dropped."""
    columns = [
        "run_id",
        "model",
        "method",
        "test_f1_macro",
        "fit_time_seconds",
        "n_candidates_total",
    ]
    best_runs = (
        _get_candidate_runs(runs)
        .where("is_best")
        .dropna(subset=["test_f1_macro", "fit_time_seconds"])
        .select(*columns)
    )
    best_runs = materialize_if_large(best_runs)
    score = col("test_f1_macro")
    running_max = with_running_aggregates(
        best_runs,
        ["model"],
        ["fit_time_seconds", -score, "run_id"],
        maxima={"best_faster": score},
    )
    gain = score - col("best_faster")
    return running_max.select(
        *columns,
        gain.alias("f1_gain"),
        coalesce(gain > 0, lit(True)).alias("is_efficient"),
    )


def _runs(spark: SparkSession, data_dir: str, source: str | None) -> DataFrame:
    """Read the training jobs' run log at `source` if given, otherwise the `tracked_runs` table."""
    return (
        RunLog(spark, source).read()
        if source
        else read_table(spark, data_dir, "tracked_runs")
    )


def run_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Rank the logged training runs within each comparison, and write the rankings and the best final run."""
    folder = output_folder(spark, "comparison_report", output_dir)
    report = write_table(
        rank_comparisons(_runs(spark, data_dir, source)), f"{folder}/comparisons"
    )
    best_rows = report.where(
        (col("comparison") == FINAL_TAG) & (col("run_rank") == 1)
    ).collect()
    write_json(
        spark,
        f"{folder}/best_final_run.json",
        best_rows[0].asDict() if best_rows else None,
    )
    return report


def tuning_pivot_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write the full tuning report and return test F1, fit time and candidate count per search method and model."""
    runs = _runs(spark, data_dir, source)
    tables = {
        "methods": pivot_by_method(runs),
        "score_spreads": score_spreads(runs),
        "latest_best_runs": get_latest_best_runs(runs),
        "best_methods": best_methods(runs),
    }
    return write_tables(tables, output_folder(spark, "tuning_report", output_dir))[
        "methods"
    ]


def cv_score_medians(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Summarize the cross-validation scores of all evaluated candidates per model and search method."""
    return score_spreads(_runs(spark, data_dir, source))


def best_method_per_model(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the search method with the highest test score for each model, breaking ties by shortest fit time."""
    return best_methods(_runs(spark, data_dir, source))


def rank_tuning_candidates(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Rank the logged candidates within each model and method, with the standard deviation of their fold scores."""
    return rank_candidates(_runs(spark, data_dir, source))


def latest_best_runs(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the latest best run for each model and search method, which identifies the saved model to load."""
    return get_latest_best_runs(_runs(spark, data_dir, source))


def search_efficiency(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Report each search's fit time and its test F1 gain over the best faster search for the same model."""
    return flag_pareto_optimal_runs(_runs(spark, data_dir, source))
