"""Streaming jobs that process all available files in a data directory and then stop.

Each returns its output table. Rerunning with the same `output` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cadencia.session import new_scratch_path
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS
from cadencia.streaming.events import start_app_sessions, start_daily_event_counts
from cadencia.streaming.plays import (
    start_drift_monitor,
    start_viewer_totals,
    store_drift_baseline,
)
from cadencia.streaming.recommendations import start_click_to_play, start_sliding_ctr
from cadencia.streaming.silences import SILENCE_COLUMNS, start_silent_feeds


def stream_daily_event_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count distinct events per day and event name."""
    output = output or new_scratch_path(spark, "event-counts")
    start_daily_event_counts(
        APP_EVENTS.stream(spark, data_dir), output
    ).awaitTermination()
    return OutputFolder(spark, output).read("daily_event_counts")


def stream_app_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally sessionize app events per device."""
    output = output or new_scratch_path(spark, "app-sessions")
    start_app_sessions(APP_EVENTS.stream(spark, data_dir), output).awaitTermination()
    return (
        OutputFolder(spark, output).read("app_sessions").drop("first_day", "last_day")
    )


def stream_viewer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals and the most recently played video per viewer."""
    output = output or new_scratch_path(spark, "viewer-totals")
    start_viewer_totals(PLAYS.stream(spark, data_dir), output).awaitTermination()
    return OutputFolder(spark, output).read("viewer_totals").drop("part")


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor daily completion drift against the stored pre-launch baseline."""
    output = output or new_scratch_path(spark, "drift-monitor")
    store_drift_baseline(PLAYS.read(spark, data_dir), output)
    start_drift_monitor(PLAYS.stream(spark, data_dir), output).awaitTermination()
    return OutputFolder(spark, output).read("daily_drift")


def stream_sliding_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track click-through rate per model version over 24-hour windows sliding every six hours."""
    output = output or new_scratch_path(spark, "sliding-ctr")
    start_sliding_ctr(
        RECOMMENDATIONS.stream(spark, data_dir), output
    ).awaitTermination()
    return OutputFolder(spark, output).read("sliding_ctr")


def stream_click_to_play(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally join clicked recommendations to subsequent plays."""
    output = output or new_scratch_path(spark, "click-to-play")
    impressions = RECOMMENDATIONS.stream(spark, data_dir)
    plays = PLAYS.stream(spark, data_dir)
    start_click_to_play(impressions, plays, output).awaitTermination()
    return OutputFolder(spark, output).read("click_plays").drop("day")


def stream_silent_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on event types that have no events for more than a day."""
    output = output or new_scratch_path(spark, "silent-feeds")
    start_silent_feeds(APP_EVENTS.stream(spark, data_dir), output).awaitTermination()
    return OutputFolder(spark, output).read("silences").select(*SILENCE_COLUMNS)
