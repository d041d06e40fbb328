"""Entry points for running audience queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.plans.audience import (
    activity,
    goals,
    households,
    journeys,
    overlap,
    profiles,
    retention,
    sketches,
)
from cadencia.session import new_scratch_path
from cadencia.sources.by_viewer import write_bucketed_plays
from cadencia.sources.output import publish_table
from cadencia.sources.tables import APP_EVENTS, PLAYS


def weekly_activity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each viewer's activity as low, medium or high by classes per active week."""
    return activity.weekly_activity_level(PLAYS.read(spark, data_dir))


def age_segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common activity level per age band and gender identity."""
    return activity.age_segment_activity(PLAYS.read(spark, data_dir))


def viewer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewers by play count, with their cumulative share of plays."""
    return activity.viewer_leaderboard(PLAYS.read(spark, data_dir))


def viewer_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one behaviour profile per viewer."""
    df = profiles.viewer_profiles(PLAYS.read(spark, data_dir))
    return publish_table(
        df, output or new_scratch_path(spark, "profiles"), "viewer_profiles"
    )


def weekly_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each viewer met their class goal in each week."""
    return goals.weekly_goal_attainment(PLAYS.read(spark, data_dir))


def viewer_goal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each viewer's weekly goal."""
    return goals.viewer_goal_history(PLAYS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return retention.cohort_retention(PLAYS.read(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lost viewers per week."""
    return retention.weekly_growth_accounting(PLAYS.read(spark, data_dir))


def viewer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per age band, by days since first play."""
    return retention.viewer_survival(PLAYS.read(spark, data_dir))


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active viewer counts per day."""
    return retention.rolling_active_viewers(PLAYS.read(spark, data_dir))


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's longest and current streak of consecutive active days."""
    return retention.viewing_streaks(PLAYS.read(spark, data_dir))


def approx_active_viewers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and total distinct viewers from stored daily sketches."""
    plays = PLAYS.read(spark, data_dir)
    return sketches.approx_active_viewers(
        plays, output or new_scratch_path(spark, "sketches")
    )


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each viewer's plays into sessions."""
    return journeys.viewing_sessions(PLAYS.read(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel: app open, click, then video watched."""
    return journeys.event_funnel(APP_EVENTS.read(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households based on shared devices."""
    return households.linked_accounts(APP_EVENTS.read(spark, data_dir))


def audience_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate audience overlap and differences across completion buckets, weeks and rhythms."""
    plays = PLAYS.read(spark, data_dir)
    return overlap.audience_overlap(
        plays, output or new_scratch_path(spark, "audiences")
    )


def activity_level_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write plays bucketed by viewer and compute KPIs per activity level."""
    output = output or new_scratch_path(spark, "plays-by-viewer")
    return activity.activity_level_kpis(
        write_bucketed_plays(PLAYS.read(spark, data_dir), output)
    )
