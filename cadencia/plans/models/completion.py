"""Predict the fraction of a video that a viewer will watch.

Uses linear regression on target encodings of the viewer and title, the video length, and a
recency flag that lets the baseline adapt to a level shift, such as after a launch.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.joins import scalar_aggregate
from cadencia.periods import HOLDOUT_START
from cadencia.plans.models.linear import Features, LinearModel
from cadencia.plans.models.track_records import (
    save_target_encodings,
    with_residual,
    with_target_encodings,
)
from cadencia.session import persisted
from cadencia.sources.output import OutputFolder

# Smoothing: the play count at which an ID's mean and the global mean get equal weight.
PRIOR_WEIGHTS = {"user_id": 5, "video_name": 15}

RECENT_DAYS = 28

# Default maximum class length. Longer values are assumed to be logging errors and set to null.
MAX_CLASS_MINUTES = 240


def _prepare_plays(plays: DataFrame, max_minutes: float) -> DataFrame:
    """Keep plays with a date, title and known viewer, and null out invalid fractions and lengths."""
    fraction = col("video_watched_percentage")
    length = col("video_length_min")
    return (
        plays.filter(is_known_viewer())
        .dropna(subset=["event_date", "video_name"])
        .select(
            *PRIOR_WEIGHTS,
            "event_date",
            when(fraction.between(0, 1), fraction).alias("fraction"),
            when((length > 0) & (length <= max_minutes), length).alias("length"),
        )
    )


def _features() -> Features:
    return {
        **{f"{key}_record": col(f"{key}_record") for key in PRIOR_WEIGHTS},
        "length": zeroifnull("length"),
        "log_length": zeroifnull(log1p("length")),
        "no_length": col("length").isNull(),
        "recent": col("recent"),
    }


def train_completion_model(
    plays: DataFrame, model_dir: str, max_minutes: float = MAX_CLASS_MINUTES
) -> None:
    """Train on plays with a watched fraction in [0, 1], and save target encodings and weights."""
    spark = plays.sparkSession
    valid_plays = _prepare_plays(plays, max_minutes).dropna(subset=["fraction"])
    age_in_days = datediff(
        scalar_aggregate(valid_plays, F.max("event_date")), "event_date"
    )
    train_df = with_residual(valid_plays, col("fraction")).withColumn(
        "recent", age_in_days < RECENT_DAYS
    )
    with persisted(train_df), OutputFolder(spark, model_dir).replace() as draft:
        save_target_encodings(train_df, PRIOR_WEIGHTS, draft)
        encoded_df = with_target_encodings(
            train_df, PRIOR_WEIGHTS, draft, leave_out_own=True
        )
        model = LinearModel.fit(encoded_df, _features(), col("fraction"), "gaussian")
        draft.write("weights", model.to_table(spark))


def predict_completion(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Add a saved model's `predicted_fraction` to rows of `user_id`, `video_name` and `length`."""
    snapshot = OutputFolder(pairs.sparkSession, model_dir).snapshot()
    raw_prediction = LinearModel.from_table(snapshot.read("weights")).value(_features())
    fraction = least(greatest(raw_prediction, lit(0.0)), lit(1.0))
    encoded_df = with_target_encodings(
        pairs.withColumn("recent", lit(True)), PRIOR_WEIGHTS, snapshot
    )
    return encoded_df.select(*pairs.columns, fraction.alias("predicted_fraction"))


def completion_model(
    plays: DataFrame,
    model_dir: str,
    holdout_start: date = HOLDOUT_START,
    max_minutes: float = MAX_CLASS_MINUTES,
) -> DataFrame:
    """Train on plays before `holdout_start`, and score each viewer-title pair in the holdout."""
    train_plays = plays.filter(col("event_date") < holdout_start)
    train_completion_model(train_plays, model_dir, max_minutes)
    test_pairs = (
        _prepare_plays(plays.filter(col("event_date") >= holdout_start), max_minutes)
        .groupBy("user_id", "video_name")
        .agg(
            count("fraction").alias("test_plays"),
            avg("fraction").alias("actual_fraction"),
            avg("length").alias("length"),
        )
        .filter(col("test_plays") > 0)
    )
    return predict_completion(test_pairs, model_dir).drop("length")
