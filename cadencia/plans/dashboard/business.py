"""Business metrics compared with their baseline period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cadencia.functions.buckets import ENGAGEMENT_LABELS, engagement_bucket
from cadencia.functions.missing import or_unknown
from cadencia.functions.numbers import percent_of
from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.operators.categories import (
    Category,
    bucket_categories,
    aggregate_by_category,
)
from cadencia.operators.joins import scalar_aggregate
from cadencia.periods import FIRST_CHURN_PERIOD, LAUNCH_COMPARISON, Comparison, Period


def watch_rate_vs_baseline(
    plays: DataFrame, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Return the mean percent watched in each period and the change in percentage points."""
    fractions = {
        phase: when(period.covers(), watched_fraction())
        for phase, period in periods.phases.items()
    }
    return (
        plays.filter(periods.covers())
        .agg(
            *[
                count(fraction).alias(f"{phase}_plays")
                for phase, fraction in fractions.items()
            ],
            *[(avg(x) * 100).alias(f"{phase}_pct") for phase, x in fractions.items()],
        )
        .withColumn("delta_points", col("current_pct") - col("baseline_pct"))
    )


def watch_rate_contributions(
    plays: DataFrame, periods: Comparison = LAUNCH_COMPARISON, by: str = "video_name"
) -> DataFrame:
    """Decompose the change in percent watched into rate and mix effects per title.

    `rate_points` is the effect of a change in the title's own watch rate. `mix_points` is the
    effect of a change in its share of plays: a recommender can raise the mean just by promoting
    videos that already had high completion. Summed over all titles, the two equal the total change.
    """
    valid_plays = plays.filter(periods.covers() & watched_fraction().isNotNull())
    agg_exprs, shares = [], {}
    for phase, period in periods.phases.items():
        mean = avg(when(period.covers(), watched_fraction())) * 100
        agg_exprs += [
            count_if(period.covers()).alias(f"{phase}_plays"),
            mean.alias(f"{phase}_pct"),
        ]
        shares[f"{phase}_share"] = try_divide(f"{phase}_plays", f"all.{phase}_plays")
    overall_stats = scalar_aggregate(valid_plays, struct(*agg_exprs))
    # A new title has no baseline rate, so its entire contribution is attributed to mix.
    baseline_rate = coalesce("baseline_pct", "current_pct")
    share_delta = col("current_share") - col("baseline_share")
    rate_delta = when(
        share_delta.isNotNull(), zeroifnull(col("current_pct") - baseline_rate)
    )
    return (
        valid_plays.groupBy(or_unknown(by).alias(by))
        .agg(*agg_exprs)
        .withColumn("all", overall_stats)
        .withColumns(shares)
        .withColumn(
            "mix_points", share_delta * (baseline_rate - col("all.baseline_pct"))
        )
        .withColumn("rate_points", col("current_share") * rate_delta)
        .drop("all", *shares)
    )


def churn_vs_baseline(
    plays: DataFrame, first_period: Period = FIRST_CHURN_PERIOD
) -> DataFrame:
    """Return the percentage of a period's known viewers who have no plays in the next period.

    Uses three consecutive periods: baseline churn is measured from the first to the second, and
    current churn from the second to the third.
    """
    second_period = first_period.following()
    third_period = second_period.following()
    viewer_activity = (
        plays.filter(
            is_known_viewer() & Period(first_period.first, third_period.last).covers()
        )
        .groupBy("user_id")
        .agg(
            bool_or(first_period.covers()).alias("in_first"),
            bool_or(second_period.covers()).alias("in_second"),
            bool_or(third_period.covers()).alias("in_third"),
        )
    )
    return (
        viewer_activity.agg(
            count_if("in_first").alias("baseline_viewers"),
            count_if(col("in_first") & ~col("in_second")).alias("baseline_churned"),
            count_if("in_second").alias("current_viewers"),
            count_if(col("in_second") & ~col("in_third")).alias("current_churned"),
        )
        .withColumn("baseline_pct", percent_of("baseline_churned", "baseline_viewers"))
        .withColumn("current_pct", percent_of("current_churned", "current_viewers"))
        .withColumn("delta_points", col("current_pct") - col("baseline_pct"))
    )


def event_volume_vs_baseline(
    app_events: DataFrame, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Return the tracked event count in each period and the percent change from the baseline."""
    counts = app_events.filter(periods.covers()).agg(
        count_if(periods.baseline.covers()).alias("baseline_events"),
        count_if(periods.current.covers()).alias("current_events"),
    )
    delta = col("current_events") - col("baseline_events")
    return counts.withColumn("change_pct", percent_of(delta, "baseline_events"))


def engagement_distribution(
    plays: DataFrame, periods: Comparison = LAUNCH_COMPARISON
) -> DataFrame:
    """Count plays and viewers by period and engagement (abandoned, low, medium, complete)."""
    bucket = engagement_bucket("video_watched_percentage")
    categories = [
        Category({"phase": phase, **labels}, period.covers() & condition)
        for phase, period in periods.phases.items()
        for labels, condition in bucket_categories(
            "engagement_bucket", bucket, ENGAGEMENT_LABELS
        )
    ]
    period_plays = plays.filter(periods.covers())
    return aggregate_by_category(period_plays, categories, col("user_id")).drop(
        "audience"
    )
