"""Click probability prediction for re-ranking recommendations.

Uses logistic regression on the list position, the recommender's score, and target encodings of
the viewer, title and recommender version.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from cadencia.functions.missing import unknown_to_null
from cadencia.periods import HOLDOUT_START
from cadencia.plans.models.linear import Features, LinearModel
from cadencia.plans.models.track_records import (
    save_target_encodings,
    with_residual,
    with_target_encodings,
)
from cadencia.plans.recommender.evaluation import deduplicate_impressions
from cadencia.session import persisted
from cadencia.sources.output import OutputFolder

# Smoothing: the impression count at which an ID's click rate and the global rate get equal weight.
PRIOR_WEIGHTS = {"user_id": 40, "video_name": 100, "model_version": 20}

LIST_LENGTH = 5


def _impressions(recommendations: DataFrame) -> DataFrame:
    impressions = deduplicate_impressions(
        recommendations, *PRIOR_WEIGHTS, "slot", "model_score", "clicked"
    )
    return impressions.withColumn("user_id", unknown_to_null("user_id")).fillna(
        False, ["clicked"]
    )


def _build_features() -> Features:
    score = when(col("model_score").between(0, 1), col("model_score"))
    return {
        **{
            f"slot_{slot}": col("slot").eqNullSafe(slot)
            for slot in range(1, LIST_LENGTH + 1)
        },
        "score": zeroifnull(score),
        "no_score": score.isNull(),
        **{f"{key}_record": col(f"{key}_record") for key in PRIOR_WEIGHTS},
    }


def train_click_model(recommendations: DataFrame, model_dir: str) -> None:
    """Train on logged impressions, and save the target encodings and weights together."""
    spark = recommendations.sparkSession
    label = col("clicked").cast("int")
    train_df = with_residual(_impressions(recommendations), label)
    with persisted(train_df), OutputFolder(spark, model_dir).replace() as draft:
        save_target_encodings(train_df, PRIOR_WEIGHTS, draft)
        encoded_df = with_target_encodings(
            train_df, PRIOR_WEIGHTS, draft, leave_out_own=True
        )
        model = LinearModel.fit(encoded_df, _build_features(), label, "binomial")
        draft.write("weights", model.to_table(spark))


def score_clicks(recommendations: DataFrame, model_dir: str) -> DataFrame:
    """Return each impression's click probability from a saved model, with its actual label."""
    snapshot = OutputFolder(recommendations.sparkSession, model_dir).snapshot()
    probability = LinearModel.from_table(snapshot.read("weights")).probability(
        _build_features()
    )
    return with_target_encodings(
        _impressions(recommendations), PRIOR_WEIGHTS, snapshot
    ).select("impression_id", probability.alias("click_probability"), "clicked")


def click_model(
    recommendations: DataFrame, model_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on impressions before `holdout_start`, and score those on or after it."""
    train_click_model(
        recommendations.filter(col("event_date") < holdout_start), model_dir
    )
    return score_clicks(
        recommendations.filter(col("event_date") >= holdout_start), model_dir
    )
