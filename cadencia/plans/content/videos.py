"""Video rankings and per-video metrics. A video is identified by its exact title."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    unix_date,
    zeroifnull,
)

from cadencia.functions.buckets import COMPLETION_LABELS, completion_bucket
from cadencia.functions.dates import week_start
from cadencia.functions.missing import unknown_to_null, nan_to_null, or_unknown
from cadencia.functions.numbers import format_label, percent_of, sum_or_zero
from cadencia.functions.plays import rating, watched_fraction, watched_minutes
from cadencia.operators.categories import bucket_categories, aggregate_by_category
from cadencia.operators.quantiles import QUARTILES, describe_values
from cadencia.operators.ranking import top_k, top_k_per_group

# Round total minutes before ranking so that floating-point summation order cannot affect ties.
MINUTES_DECIMALS = 6


def _build_bar_chart(
    plays: DataFrame, metric: str, agg_expr: Column, k: int
) -> DataFrame:
    totals = plays.groupBy(or_unknown("video_name").alias("video_name")).agg(
        agg_expr.alias(metric)
    )
    return top_k(totals, [desc(metric), "video_name"], k).select(
        "video_name",
        "place",
        metric,
        format_label(metric, truncate=True).alias("bar_label"),
    )


def top_videos_by_plays(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` titles by play count, grouping null titles under the unknown label."""
    return _build_bar_chart(plays, "total_reproducciones", count("*"), k)


def top_videos_by_minutes(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` titles by minutes watched, which favours long, high-retention videos."""
    total_minutes = F.round(sum_or_zero(watched_minutes()), MINUTES_DECIMALS)
    return _build_bar_chart(plays, "actual_watched_video_min", total_minutes, k)


def video_scorecard(plays: DataFrame) -> DataFrame:
    """Summarize audience, rating, completion, minutes watched and date range per title."""
    return plays.groupBy(or_unknown("video_name").alias("video_name")).agg(
        count("*").alias("plays"),
        count_distinct(or_unknown("user_id")).alias("viewers"),
        count(rating()).alias("ratings"),
        avg(rating()).alias("mean_rating"),
        avg(watched_fraction()).alias("mean_watched"),
        sum_or_zero(watched_minutes()).alias("watched_minutes"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def completion_by_video(plays: DataFrame) -> DataFrame:
    """Count plays and known viewers per title and 25% completion bucket to show drop-off."""
    bucket = completion_bucket(watched_fraction(), close_last=True)
    counts = aggregate_by_category(
        plays.filter(col("video_name").isNotNull()),
        bucket_categories("completion_bucket", bucket, COMPLETION_LABELS),
        unknown_to_null("user_id"),
        keys=["video_name"],
    )
    return counts.select(
        "video_name",
        "completion_bucket",
        "plays",
        "viewers",
        percent_of("viewers", "audience").alias("viewer_share_pct"),
    )


def watch_percentiles_by_video(plays: DataFrame) -> DataFrame:
    """Compute exact percentiles of minutes watched per play for each title."""
    percentiles = {**QUARTILES, "p90": 0.9}
    minutes = plays.filter(col("video_name").isNotNull()).select(
        "video_name", nan_to_null(watched_minutes()).alias("value")
    )
    return describe_values(minutes, ["video_name"], percentiles).select(
        "video_name", col("value_count").alias("plays"), *percentiles
    )


def weekly_top_videos_by_country(plays: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` titles per country and week, with the previous week's play counts."""
    weekly_plays = (
        plays.filter(col("event_date").isNotNull() & col("video_name").isNotNull())
        .groupBy(
            or_unknown("user_country").alias("user_country"),
            week_start("event_date").alias("week_start"),
            "video_name",
        )
        .agg(count("*").alias("plays"))
    )
    prev_week_window = (
        Window.partitionBy("user_country", "video_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    week_over_week = weekly_plays.withColumn(
        "previous_plays", zeroifnull(F.sum("plays").over(prev_week_window))
    )
    group_keys = ["user_country", "week_start"]
    return top_k_per_group(
        week_over_week, group_keys, [desc("plays"), "video_name"], k
    ).select(*group_keys, "place", "video_name", "plays", "previous_plays")


def approx_top_videos(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy-hitter titles using a frequent-items sketch.

    The result includes every title with at least `min_share` of the titled events, and none
    below `min_share - tolerance`.

    Each task builds one fixed-size sketch, regardless of title cardinality. With m counters, the
    error is at most 3.5 / m of the row count. The sketch is sized to keep the error within half
    the tolerance, and the reporting threshold is the midpoint of the tolerance interval.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    max_results = math.ceil(1 / (min_share - tolerance))
    sketch = call_function(
        "approx_top_k", col("video_name"), lit(max_results), lit(num_counters)
    )
    return (
        events.filter(col("video_name").isNotNull())
        .agg(sketch.alias("leaders"), count("*").alias("titled_events"))
        .select(
            inline("leaders").alias("video_name", "events_estimate"), "titled_events"
        )
        .filter(
            col("events_estimate") >= col("titled_events") * (min_share - tolerance / 2)
        )
    )
