"""Attainment and history of the weekly class goals set by viewers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, row_number

from cadencia.functions.dates import week_start
from cadencia.functions.plays import is_known_viewer, weekly_goal


def weekly_goal_attainment(plays: DataFrame) -> DataFrame:
    """Flag whether each viewer's weekly class count meets their highest goal for that week.

    Classes are counted by distinct event ID, so duplicate deliveries count once.
    """
    return (
        plays.filter(is_known_viewer() & col("event_date").isNotNull())
        .groupBy("user_id", week_start("event_date").alias("week_start"))
        .agg(
            count_distinct("event_id").alias("classes"),
            F.max(weekly_goal()).alias("goal"),
        )
        .withColumn("goal_met", col("classes") >= col("goal"))
    )


def viewer_goal_history(plays: DataFrame) -> DataFrame:
    """Rebuild each viewer's goal history from plays as a Type 2 slowly changing dimension.

    Each version is valid from `valid_from` (inclusive) to `valid_to` (exclusive).
    """
    viewer_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        plays.filter(
            is_known_viewer()
            & col("event_date").isNotNull()
            & weekly_goal().isNotNull()
        )
        .groupBy("user_id", "event_date")
        .agg(F.max(weekly_goal()).alias("goal"))
        .withColumn(
            "unchanged", col("goal").eqNullSafe(lag("goal").over(viewer_window))
        )
        .filter(~col("unchanged"))
        .select(
            "user_id",
            row_number().over(viewer_window).alias("version_no"),
            "goal",
            col("event_date").alias("valid_from"),
            lead("event_date").over(viewer_window).alias("valid_to"),
        )
    )
