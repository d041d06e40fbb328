"""Churn prediction using logistic regression on viewer behaviour in a single period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.periods import FIRST_CHURN_PERIOD, Period
from cadencia.plans.models.linear import Features, LinearModel
from cadencia.sources.output import OutputFolder, publish_table


def viewer_behaviour(plays: DataFrame, period: Period) -> DataFrame:
    """Aggregate frequency, recency and completion per known viewer, using only `period`."""
    days_to_end = datediff(lit(period.last), "event_date")
    fraction = when(watched_fraction().between(0, 1), watched_fraction())
    return (
        plays.filter(is_known_viewer() & period.covers())
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            count_if(days_to_end < 7).alias("last_week_plays"),
            count_distinct("event_date").alias("active_days"),
            F.min(days_to_end).alias("days_since_last"),
            F.max(days_to_end).alias("days_since_first"),
            coalesce(avg(fraction), lit(0.5)).alias("mean_watched"),
            F.max("user_age").alias("user_age"),
        )
    )


def behaviour_features() -> Features:
    return {
        "log_plays": log("plays"),
        "log_last_week_plays": log1p("last_week_plays"),
        "log_active_days": log("active_days"),
        "days_since_last": col("days_since_last"),
        "days_since_first": col("days_since_first"),
        # Inactivity is a stronger churn signal for viewers who were frequently active.
        "log_missed_days": log1p(col("days_since_last") * col("active_days") / 30),
        "mean_watched": col("mean_watched"),
    }


def with_churn_label(viewers: DataFrame, plays: DataFrame, period: Period) -> DataFrame:
    """Add a `churned` label that is true if the viewer has no plays in the following period."""
    retained = plays.filter(is_known_viewer() & period.following().covers()).select(
        "user_id"
    )
    retained = retained.distinct().withColumn("churned", lit(False))
    return viewers.join(retained, "user_id", "left").fillna(True, ["churned"])


def train_churn_model(plays: DataFrame, period: Period, model_dir: str) -> None:
    """Train on features from `period` and labels from the next period, and save the weights."""
    train_df = with_churn_label(viewer_behaviour(plays, period), plays, period)
    model = LinearModel.fit(train_df, behaviour_features(), col("churned"), "binomial")
    publish_table(model.to_table(plays.sparkSession), model_dir, "weights")


def score_churn(plays: DataFrame, period: Period, model_dir: str) -> DataFrame:
    """Use a saved model to predict next-period churn probability for each viewer in `period`."""
    model = LinearModel.from_table(
        OutputFolder(plays.sparkSession, model_dir).read("weights")
    )
    probability = model.probability(behaviour_features())
    return viewer_behaviour(plays, period).select(
        "user_id", probability.alias("churn_probability")
    )


def churn_model(
    plays: DataFrame, model_dir: str, train_period: Period = FIRST_CHURN_PERIOD
) -> DataFrame:
    """Train on `train_period`, score the next period's viewers, and add their actual labels."""
    test_period = train_period.following()
    train_churn_model(plays, train_period, model_dir)
    return with_churn_label(
        score_churn(plays, test_period, model_dir), plays, test_period
    )
