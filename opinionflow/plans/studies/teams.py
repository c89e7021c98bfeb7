"""Derive current team rosters from a change log of additions and removals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    format_number,
    lit,
    sort_array,
    struct,
    when,
)

from opinionflow.functions.numbers import nan_to_null
from opinionflow.operators.joins import lookup_join
from opinionflow.operators.ordering import with_row_number
from opinionflow.operators.sizing import materialize_if_large
from opinionflow.sources.sinks import show
from opinionflow.sources.storage import materialize
from opinionflow.sources.storage import materialize
from opinionflow.sources.tables import read_table

PLAYER_COLUMNS = (
    "player_name",
    "field_position",
    "age",
    "avg_rating",
    "goals",
    "assists",
)
# Minimum rating for each label; anything lower is 'bad'.
LEGENDARY_RATING = 8.5
GOOD_RATING = 7.0


def get_current_players(roster_log: DataFrame) -> DataFrame:
    """Return the additions with no later removal for the same team and player name.

    Only the latest removal per team and name matters, so the log does not need to be replayed.
    """
    # Wrap the name in a struct to make the join key null-safe.
    changes = roster_log.withColumn("name_key", struct("player_name"))
    removals = (
        changes.where(col("change_type") == "remove")
        .groupBy("team", "name_key")
        .agg(F.max("change_id").alias("removed_at"))
    )
    additions = changes.where(col("change_type") == "add").distinct()
    joined = lookup_join(
        additions,
        materialize_if_large(removals),
        ["team", "name_key"],
        row_id=["change_id"],
    )
    is_current = col("removed_at").isNull() | (col("change_id") > col("removed_at"))
    return joined.where(is_current).select("change_id", "team", *PLAYER_COLUMNS)


def rating_label(rating: Column) -> Column:
    """Map a rating to 'legendary', 'good' or 'bad', preserving nulls."""
    return (
        when(rating >= LEGENDARY_RATING, "legendary")
        .when(rating >= GOOD_RATING, "good")
        .when(rating.isNotNull(), "bad")
    )


def build_rosters(roster_log: DataFrame) -> DataFrame:
    """Return the current players with a per-team row number and a rating label."""
    numbered = with_row_number(
        materialize(get_current_players(roster_log)),
        ["team"],
        ["change_id"],
        "player_no",
    )
    label = rating_label(nan_to_null("avg_rating"))
    return numbered.select(
        "change_id", "team", "player_no", *PLAYER_COLUMNS, label.alias("rating_label")
    )


def team_summaries(roster_log: DataFrame) -> DataFrame:
    """Return one summary row per team in the log, including teams with no current players."""
    goals = col("goals")
    scorer_sort_key = struct(
        goals, bitwise_not("change_id").alias("earliness"), "player_name"
    )
    is_forward = (col("field_position") == "forward") & col("player_name").isNotNull()
    forwards = collect_list(when(is_forward, struct("change_id", "player_name")))
    players = get_current_players(roster_log).unionByName(
        roster_log.select("team").distinct(), allowMissingColumns=True
    )
    top_scorer = F.max(when(goals.isNotNull(), scorer_sort_key))
    return players.groupBy("team").agg(
        count("change_id").alias("player_count"),
        coalesce(avg(nan_to_null("avg_rating")), lit(0.0)).alias("mean_rating"),
        top_scorer["player_name"].alias("top_scorer"),
        top_scorer["goals"].alias("top_goals"),
        coalesce(top_scorer["goals"] > 0, lit(False)).alias("has_scored"),
        sort_array(forwards)["player_name"].alias("forwards"),
    )


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current players, numbered in order of addition and labelled by rating."""
    return build_rosters(read_table(spark, data_dir, "roster_log"))


def team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's size, mean rating, top scorer and forwards after all additions and removals."""
    report = materialize(team_summaries(read_table(spark, data_dir, "roster_log")))
    show(
        "Teams",
        report.withColumn("mean_rating", format_number("mean_rating", 2)).orderBy(
            "team"
        ),
    )
    return report
