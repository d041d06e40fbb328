"""Query entry points that evaluate and generate recommendations from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.recommender import (
    affinity,
    calibration,
    effects,
    evaluation,
    experiment,
    history,
    paths,
)
from cadencia.session import new_scratch_path
from cadencia.sources.output import publish_table
from cadencia.sources.tables import (
    MODEL_ASSIGNMENTS,
    PLAYS,
    RECOMMENDATIONS,
    VIDEO_CATALOG,
)


def ctr_by_model_and_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate and its standard error per model version and slot."""
    return evaluation.ctr_by_model_and_slot(RECOMMENDATIONS.read(spark, data_dir))


def video_click_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's clicks over expected clicks, correcting for position bias."""
    return evaluation.video_click_appeal(RECOMMENDATIONS.read(spark, data_dir))


def model_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each model version's scores for predicting clicks."""
    return evaluation.model_score_auc(RECOMMENDATIONS.read(spark, data_dir))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each model version's impressions are across the catalog."""
    return evaluation.exposure_concentration(
        RECOMMENDATIONS.read(spark, data_dir), VIDEO_CATALOG.read(spark, data_dir)
    )


def recommendation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each clicked recommendation to the play that followed it."""
    return evaluation.recommendation_attribution(
        RECOMMENDATIONS.read(spark, data_dir), PLAYS.read(spark, data_dir)
    )


def recommendation_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily recall and precision of recommendations against plays."""
    return evaluation.recommendation_recall(
        RECOMMENDATIONS.read(spark, data_dir), PLAYS.read(spark, data_dir)
    )


def model_watch_uplift(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Compute the change in completion since the launch for each model version's viewers."""
    return evaluation.model_watch_uplift(
        RECOMMENDATIONS.read(spark, data_dir), PLAYS.read(spark, data_dir), periods
    )


def experiment_churn(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Compare post-launch churn for each randomly assigned model version with the control."""
    plays = PLAYS.read(spark, data_dir)
    assignments = MODEL_ASSIGNMENTS.read(spark, data_dir)
    return experiment.experiment_churn(plays, assignments, periods)


def experiment_effects(
    spark: SparkSession, data_dir: str, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Estimate each version's effect on completion, churn and CTR, with simultaneous intervals."""
    tables = [
        table.read(spark, data_dir)
        for table in (PLAYS, RECOMMENDATIONS, MODEL_ASSIGNMENTS)
    ]
    return effects.experiment_effects(*tables, periods)


def impression_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish point-in-time viewer and video features for each impression."""
    impressions = RECOMMENDATIONS.read(spark, data_dir)
    plays = PLAYS.read(spark, data_dir)
    features = history.impression_history(impressions, plays)
    return publish_table(
        features, output or new_scratch_path(spark, "impressions"), "impression_history"
    )


def next_video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five videos most often played right after each video."""
    return paths.next_video_transitions(PLAYS.read(spark, data_dir))


def video_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos by PageRank over the video transition graph."""
    return paths.video_rank(PLAYS.read(spark, data_dir))


def popular_unseen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular videos that each viewer has not played."""
    return affinity.popular_unseen_videos(PLAYS.read(spark, data_dir))


def similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar videos for each video, by audience overlap."""
    return affinity.similar_videos(PLAYS.read(spark, data_dir))


def similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three similar viewers for each viewer."""
    return affinity.similar_viewers(PLAYS.read(spark, data_dir))


def co_watched_video_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of videos co-watched by at least 1% of viewers."""
    return affinity.co_watched_video_sets(PLAYS.read(spark, data_dir))


def score_calibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a click-probability calibration curve per version and evaluate it on later days."""
    impressions = RECOMMENDATIONS.read(spark, data_dir)
    return calibration.score_calibration(
        impressions, output or new_scratch_path(spark, "calibration")
    )
