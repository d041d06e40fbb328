"""Entry points that run the drift and feed monitors on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.monitoring import capacity, drift, feeds, level_shifts, two_sample
from cadencia.session import new_scratch_path
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS


def drift_alert(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Compute the PSI and alert level of five play columns since the launch."""
    return drift.drift_alert(PLAYS.read(spark, data_dir), periods)


def categorical_drift(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Measure drift in categorical columns since the launch, with the top contributing value."""
    return drift.categorical_drift(PLAYS.read(spark, data_dir), periods)


def drift_ks_distance(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Measure drift in continuous play columns since the launch by exact KS distance."""
    return drift.drift_ks_distance(PLAYS.read(spark, data_dir), periods)


def joint_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Comparison = LAUNCH_COMPARISON,
) -> DataFrame:
    """Measure multivariate drift in the play columns with a random forest two-sample test."""
    output = output or new_scratch_path(spark, "joint-drift")
    return two_sample.joint_drift(PLAYS.read(spark, data_dir), output, periods)


def daily_event_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per name for each of the latest seven days."""
    return feeds.daily_event_consistency(APP_EVENTS.read(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each event's daily volume."""
    return feeds.event_volume_anomalies(APP_EVENTS.read(spark, data_dir))


def event_level_shifts(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Find the dates of level shifts in each event's daily volume."""
    return level_shifts.event_level_shifts(
        APP_EVENTS.read(spark, data_dir), periods.span
    )


def level_shift_sources(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Break down each level shift by platform and app version."""
    return level_shifts.level_shift_sources(
        APP_EVENTS.read(spark, data_dir), periods.span
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's distribution of arrival delays, in days."""
    tables = (PLAYS, APP_EVENTS, RECOMMENDATIONS)
    return feeds.arrival_delays(
        {table.name: table.read(spark, data_dir) for table in tables}
    )


def platform_event_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the playback error rate per platform and app version."""
    return feeds.platform_event_health(APP_EVENTS.read(spark, data_dir))


def concurrent_plays(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Compute peak and mean concurrent plays per hour."""
    return capacity.concurrent_plays(PLAYS.read(spark, data_dir), periods.span)
