"""Model training and scoring jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.plans.models import (
    backtest,
    churn,
    churn_effect,
    clicks,
    completion,
    forecast,
    segments,
    tastes,
)
from cadencia.session import new_scratch_path
from cadencia.sources.tables import PLAYS, RECOMMENDATIONS


def recommend_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the taste model and publish ten unseen titles for each viewer."""
    plays = PLAYS.read(spark, data_dir)
    return tastes.recommend_videos(plays, output or new_scratch_path(spark, "tastes"))


def recommender_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare holdout hit rate, recall and coverage of the taste model and popularity baseline."""
    plays = PLAYS.read(spark, data_dir)
    return backtest.recommender_backtest(
        plays, output or new_scratch_path(spark, "backtest")
    )


def churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each current viewer's probability of having no plays in the next 30 days."""
    return churn.churn_model(
        PLAYS.read(spark, data_dir), output or new_scratch_path(spark, "churn")
    )


def click_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the click probability of each held-out impression."""
    recommendations = RECOMMENDATIONS.read(spark, data_dir)
    return clicks.click_model(
        recommendations, output or new_scratch_path(spark, "clicks")
    )


def completion_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the fraction watched for each held-out viewer-title pair."""
    plays = PLAYS.read(spark, data_dir)
    return completion.completion_model(
        plays, output or new_scratch_path(spark, "completion")
    )


def viewer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster viewers into five behaviour segments."""
    plays = PLAYS.read(spark, data_dir)
    return segments.viewer_segments(
        plays, output or new_scratch_path(spark, "segments")
    )


def daily_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual daily plays per country."""
    return forecast.daily_plays_forecast(PLAYS.read(spark, data_dir))


def recommender_churn_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn reduction attributable to following recommendations, by segment."""
    return churn_effect.recommender_churn_effect(
        PLAYS.read(spark, data_dir), RECOMMENDATIONS.read(spark, data_dir)
    )
