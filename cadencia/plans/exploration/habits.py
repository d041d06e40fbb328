"""Viewing activity by day of week and hour."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cadencia.functions.dates import WEEKDAYS, to_calendar_date, day_name, to_local_time
from cadencia.functions.missing import unknown_to_null, or_unknown
from cadencia.functions.text import contains_pattern
from cadencia.operators.reshape import pivot_matrix, reindex_labels

HOUR_HEADINGS = {hour: f"h{hour:02d}" for hour in range(24)}


def weekday_hour_heatmap(
    plays: DataFrame,
    country: str = "Colombia",
    measure: Literal["plays", "viewers"] = "plays",
) -> DataFrame:
    """Count a country's plays or viewers, with a row per weekday and a column per logged hour.

    `country` is a case-insensitive pattern matched anywhere in the free-text `user_country`.
    Cells without plays are null, so charts leave them blank.
    """
    agg_expr = {"plays": count("*"), "viewers": count_distinct(or_unknown("user_id"))}[
        measure
    ]
    counts = (
        plays.filter(col("event_date").isNotNull() & col("event_hour").between(0, 23))
        .filter(contains_pattern("user_country", country))
        .groupBy(day_name("event_date").alias("day_of_week"), "event_hour")
        .agg(agg_expr.alias("amount"))
    )
    matrix = pivot_matrix(counts, "day_of_week", "event_hour", "amount", HOUR_HEADINGS)
    return reindex_labels(matrix, "day_of_week", WEEKDAYS, position="day_no")


def local_time_viewer_heatmap(plays: DataFrame) -> DataFrame:
    """Count plays and viewers by country, weekday and hour in the viewer's local time."""
    local_ts = to_local_time("event_ts", "utc_offset_min")
    return (
        plays.dropna(subset=["event_ts", "utc_offset_min"])
        .groupBy(
            or_unknown("user_country").alias("user_country"),
            day_name(to_calendar_date(local_ts)).alias("day_of_week"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(
            count("*").alias("plays"),
            count_distinct(unknown_to_null("user_id")).alias("viewers"),
        )
    )
