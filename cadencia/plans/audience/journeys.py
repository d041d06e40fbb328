"""Viewer sessionization and daily conversion funnels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from cadencia.functions.dates import to_calendar_date
from cadencia.functions.plays import is_known_viewer, watched_minutes
from cadencia.operators.joins import lookup_join
from cadencia.operators.sequences import sessionize

# Maximum gap between the start times of consecutive plays in the same session.
SESSION_GAP = timedelta(minutes=90)


def viewing_sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each viewer's plays, returning the play count and minutes watched per session."""
    valid_plays = plays.filter(is_known_viewer() & col("event_ts").isNotNull())
    metrics = {"plays": lit(1), "watched_minutes": watched_minutes()}
    sessions = sessionize(valid_plays, "user_id", "event_ts", gap, metrics)
    return sessions.withColumnRenamed("ended_at", "last_play_at")


def event_funnel(app_events: DataFrame) -> DataFrame:
    """Count daily viewers at each funnel step: app open, click, then video watched.

    A viewer completes the funnel if and only if a click falls between their first open and
    last watch. This needs only two timestamps per viewer and day, and avoids sorting events.
    """
    visit_keys = ["user_id", "funnel_date"]
    funnel_events = app_events.filter(
        is_known_viewer()
        & col("event_ts").isNotNull()
        & col("event_name").isin("APP_OPEN", "CLICK", "VIDEO_WATCHED")
    ).withColumn("funnel_date", to_calendar_date("event_ts"))

    def event_timestamp(event_name: str) -> Column:
        return when(col("event_name") == event_name, col("event_ts"))

    visits = (
        funnel_events.groupBy(*visit_keys)
        .agg(
            F.min(event_timestamp("APP_OPEN")).alias("first_open"),
            F.max(event_timestamp("CLICK")).alias("last_click"),
            F.max(event_timestamp("VIDEO_WATCHED")).alias("last_watch"),
        )
        .filter(col("first_open").isNotNull())
    )
    clicks = funnel_events.filter(col("event_name") == "CLICK").select(
        *visit_keys, "event_ts"
    )
    completed_counts = (
        lookup_join(clicks, visits, visit_keys)
        .filter(col("event_ts").between(col("first_open"), col("last_watch")))
        .groupBy("funnel_date")
        .agg(count_distinct("user_id").alias("watched"))
    )
    started_counts = visits.groupBy("funnel_date").agg(
        count("*").alias("opened"),
        count_if(col("last_click") >= col("first_open")).alias("clicked"),
    )
    return started_counts.join(completed_counts, "funnel_date", "left").fillna(
        0, ["watched"]
    )
