"""Entry points that run the full dashboard or individual panels against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.dashboard import business, intervals, recommendations, status
from cadencia.plans.dashboard.recommendations import CTR_TARGET
from cadencia.plans.dashboard.refresh import refresh_dashboard
from cadencia.session import new_scratch_path
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS, VIDEO_CATALOG


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Comparison = LAUNCH_COMPARISON,
    target: float = CTR_TARGET,
) -> DataFrame:
    """Publish all dashboard tables and return the five headline cards."""
    return refresh_dashboard(
        PLAYS.read(spark, data_dir),
        APP_EVENTS.read(spark, data_dir),
        RECOMMENDATIONS.read(spark, data_dir),
        VIDEO_CATALOG.read(spark, data_dir),
        output or new_scratch_path(spark, "dashboard"),
        periods,
        periods.first_churn_period(),
        target,
    )


def dashboard_status_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Comparison = LAUNCH_COMPARISON,
    target: float = CTR_TARGET,
) -> DataFrame:
    """Publish the CTR status and overall drift status for each day since launch."""
    plays = PLAYS.read(spark, data_dir)
    impressions = RECOMMENDATIONS.read(spark, data_dir)
    history = status.status_history(plays, impressions, periods, target)
    return status.publish_status(
        history, output or new_scratch_path(spark, "dashboard")
    )


def dashboard_card_intervals(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Return the watched, churn and CTR cards with 95% intervals, flagging significant changes."""
    plays = PLAYS.read(spark, data_dir)
    impressions = RECOMMENDATIONS.read(spark, data_dir)
    return intervals.card_intervals(
        plays, impressions, periods, periods.first_churn_period()
    )


def watch_rate_vs_baseline(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Return the mean percent watched before and after the launch."""
    return business.watch_rate_vs_baseline(PLAYS.read(spark, data_dir), periods)


def watch_rate_contributions(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Decompose the change in percent watched into rate and mix effects per title."""
    return business.watch_rate_contributions(PLAYS.read(spark, data_dir), periods)


def churn_vs_baseline(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Return the 30-day churn rate for the current and previous periods."""
    return business.churn_vs_baseline(
        PLAYS.read(spark, data_dir), periods.first_churn_period()
    )


def event_volume_vs_baseline(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Count tracked events before and after the launch."""
    return business.event_volume_vs_baseline(APP_EVENTS.read(spark, data_dir), periods)


def engagement_distribution(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Count abandoned, low, medium and complete plays before and after the launch."""
    return business.engagement_distribution(PLAYS.read(spark, data_dir), periods)


def recommendation_ctr(
    spark: SparkSession, data_dir: str, target: float = CTR_TARGET
) -> DataFrame:
    """Compare the overall click-through rate with its target."""
    return recommendations.recommendation_ctr(
        RECOMMENDATIONS.read(spark, data_dir), target
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the catalog that is recommended each day."""
    return recommendations.catalog_coverage(
        RECOMMENDATIONS.read(spark, data_dir), VIDEO_CATALOG.read(spark, data_dir)
    )
