"""Viewer activity levels and their distribution across age bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from cadencia.functions.buckets import (
    ACTIVITY_LABELS,
    activity_level,
    age_band,
    most_frequent_category,
)
from cadencia.functions.dates import week_start
from cadencia.functions.missing import or_unknown
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.cumulative import running_totals
from cadencia.plans.exploration.kpis import kpi_aggregates, aggregate_by_user
from cadencia.sources.by_viewer import Plays, apply_per_viewer


def _viewer_activity(plays: DataFrame, *traits: str) -> DataFrame:
    """Compute each viewer's activity level and the maximum of each column in `traits`."""
    weekly_plays = (
        plays.filter(is_known_viewer() & col("event_date").isNotNull())
        .groupBy("user_id", week_start("event_date").alias("week"), *traits)
        .agg(count("*").alias("plays"))
    )
    return (
        weekly_plays.groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("week").alias("active_weeks"),
            *[F.max(trait).alias(trait) for trait in traits],
        )
        .withColumn("classes_per_week", col("plays") / col("active_weeks"))
        .withColumn("activity_level", activity_level("classes_per_week"))
    )


def weekly_activity_level(plays: Plays) -> DataFrame:
    """Classify each viewer's activity as low, medium or high by plays per active week."""
    return apply_per_viewer(plays, _viewer_activity)


def activity_level_kpis(plays: Plays) -> DataFrame:
    """Compute viewer KPIs for each activity level.

    When plays are bucketed by viewer, the two per-viewer aggregations and their join need no
    shuffle.
    """

    def aggregate_with_activity_level(df: DataFrame) -> DataFrame:
        levels = _viewer_activity(df).select("user_id", "activity_level")
        return aggregate_by_user(df).join(levels, "user_id")

    return (
        apply_per_viewer(plays, aggregate_with_activity_level)
        .groupBy("activity_level")
        .agg(*kpi_aggregates())
    )


def age_segment_activity(plays: DataFrame) -> DataFrame:
    """Count viewers per activity level by age band and gender.

    Rows with a null gender are age band subtotals. Each adult viewer is counted once, in the
    band of their maximum recorded age.
    """
    levels_desc = ACTIVITY_LABELS[::-1]
    viewers = _viewer_activity(plays, "user_age", "user_gender_identity").select(
        age_band("user_age").alias("age_band"),
        or_unknown("user_gender_identity").alias("gender"),
        "activity_level",
    )
    return (
        viewers.filter(col("age_band").isNotNull())
        .groupingSets([["age_band", "gender"], ["age_band"]], "age_band", "gender")
        .agg(
            count("*").alias("viewers"),
            *[
                count_if(col("activity_level") == x).alias(x.lower())
                for x in levels_desc
            ],
            most_frequent_category("activity_level", levels_desc).alias(
                "dominant_level"
            ),
        )
    )


def viewer_leaderboard(plays: DataFrame) -> DataFrame:
    """Rank all viewers by play count, with a cumulative share that shows play concentration."""
    viewers = (
        plays.filter(is_known_viewer())
        .groupBy("user_id")
        .agg(count("*").alias("plays"), lit(1).alias("viewers"))
    )
    return running_totals(
        viewers, [desc("plays"), "user_id"], ["viewers", "plays"]
    ).select(
        "user_id",
        col("running_viewers").alias("place"),
        "plays",
        (col("running_plays") / col("total_plays")).alias("cumulative_share"),
    )
