"""Evaluation metrics for each recommender version, computed from impression logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.operators.cumulative import running_totals
from cadencia.operators.joins import scalar_aggregate, with_group_totals
from cadencia.operators.ranking import most_frequent
from cadencia.operators.sequences import forward_asof_join
from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.content.catalog import catalog_titles
from cadencia.plans.dashboard.recommendations import CTR_TARGET

# A play is attributed to a click if it starts within this time after the impression.
ATTRIBUTION_WINDOW = timedelta(minutes=30)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def deduplicate_impressions(recommendations: DataFrame, *columns: str) -> DataFrame:
    """Return one row per impression with the given columns. Rows sharing an ID are exact copies."""
    return recommendations.select("impression_id", *columns).distinct()


def ctr_by_model_and_slot(
    recommendations: DataFrame, target: float = CTR_TARGET
) -> DataFrame:
    """Compute CTR per version and slot, and compare its 95% confidence interval with `target`."""
    ctr = col("ctr")
    margin = Z_95 * col("standard_error")
    verdict = (
        when(ctr - margin >= target, "above")
        .when(ctr + margin < target, "below")
        .otherwise("unclear")
    )
    return (
        deduplicate_impressions(recommendations, "model_version", "slot", "clicked")
        .groupBy("model_version", "slot")
        .agg(count("*").alias("impressions"), count_if("clicked").alias("clicks"))
        .withColumn("ctr", col("clicks") / col("impressions"))
        .withColumn("standard_error", sqrt(ctr * (1 - ctr) / col("impressions")))
        .withColumn("verdict", verdict)
    )


def video_click_appeal(
    recommendations: DataFrame, prior_clicks: float = 10
) -> DataFrame:
    """Compute each video's clicks over expected clicks (COEC), given its slots and versions.

    Raw CTR is dominated by position bias. An `appeal` above 1 means the video gets more clicks
    than others in the same placements. `prior_clicks` is added to the numerator and denominator
    to smooth the ratio toward 1 for videos with few impressions.
    """
    placement_keys = ["model_version", "slot"]
    video_impressions = recommendations.filter(col("video_name").isNotNull())
    placement_counts = (
        deduplicate_impressions(
            video_impressions, "video_name", *placement_keys, "clicked"
        )
        .groupBy("video_name", *placement_keys)
        .agg(count("*").alias("impressions"), count_if("clicked").alias("clicks"))
    )
    appeal = (col("clicks") + prior_clicks) / (col("expected_clicks") + prior_clicks)
    return (
        with_group_totals(
            placement_counts,
            placement_keys,
            usual_ctr=F.sum("clicks") / F.sum("impressions"),
        )
        .groupBy("video_name")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum(col("impressions") * col("usual_ctr")).alias("expected_clicks"),
        )
        .withColumn("appeal", appeal)
    )


def model_score_auc(recommendations: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per version: the probability that a click outscores a non-click.

    Pairs are counted without being materialized: each click is concordant with every non-click
    that has a lower score, and ties count as half.
    """
    scored = recommendations.dropna(subset=["model_version", "model_score"])
    score_counts = (
        deduplicate_impressions(scored, "model_version", "model_score", "clicked")
        .groupBy("model_version", "model_score")
        .agg(
            count_if("clicked").alias("clicks"),
            (count("*") - count_if("clicked")).alias("non_clicks"),
        )
    )
    u_statistic = F.sum(
        col("clicks") * (col("running_non_clicks") - col("non_clicks") / 2)
    )
    total_pairs = F.sum("clicks").cast("double") * F.sum("non_clicks")
    return (
        running_totals(
            score_counts, ["model_score"], ["non_clicks"], keys=["model_version"]
        )
        .groupBy("model_version")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("non_clicks").alias("non_clicks"),
            try_divide(u_statistic, total_pairs).alias("auc"),
        )
    )


def exposure_concentration(
    recommendations: DataFrame, catalog: DataFrame, top: int = 10
) -> DataFrame:
    """Compute each version's top-N impression share and Gini coefficient over the catalog.

    Videos with equal impression counts are grouped. n impressions yield fewer than sqrt(2n)
    distinct counts, which bounds the size of each version's window partition.
    """
    titles = catalog_titles(catalog)
    versioned = recommendations.filter(col("model_version").isNotNull())
    exposure_window = Window.partitionBy("model_version").orderBy(desc("shown"))
    exposure = col("shown")
    num_tied = col("tied")
    num_above = col("ahead")
    histogram = (
        deduplicate_impressions(versioned, "model_version", "video_name")
        .groupBy("model_version", "video_name")
        .agg(count("*").alias("shown"))
        .join(titles, "video_name", "left_semi")
        .groupBy("model_version", "shown")
        .agg(count("*").alias("tied"))
        .withColumn("ahead", F.sum(num_tied).over(exposure_window) - num_tied)
        .withColumn(
            "behind", scalar_aggregate(titles, count("*")) - num_above - num_tied
        )
    )
    impressions = F.sum(exposure * num_tied)
    num_in_top = greatest(least(top - num_above, num_tied), lit(0))
    # In the sum of pairwise differences, a count is added once for each video ranked below it
    # and subtracted once for each video ranked above it.
    gini_weight = (col("behind") - num_above) / (col("behind") + num_above + num_tied)
    return histogram.groupBy("model_version").agg(
        impressions.alias("impressions"),
        F.sum(num_tied).alias("videos_shown"),
        (F.sum(exposure * num_in_top) / impressions).alias(f"top_{top}_share"),
        (F.sum(exposure * num_tied * gini_weight) / impressions).alias("gini"),
    )


def recommendation_attribution(
    recommendations: DataFrame, plays: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Left-join each click to the viewer's first subsequent play of that video within `window`."""
    join_keys = ["user_id", "video_name"]
    clicks = recommendations.filter(col("clicked") & is_known_viewer())
    clicks = clicks.select("impression_id", *join_keys, "shown_at").dropna()
    play_events = (
        plays.filter(is_known_viewer())
        .select(*join_keys, "event_ts", "event_id")
        .dropna()
    )
    return forward_asof_join(
        clicks, play_events, join_keys, "shown_at", "event_ts", window
    ).select(
        "impression_id",
        *join_keys,
        col("match.event_id").alias("play_event_id"),
        col("match.event_ts").alias("played_at"),
    )


def recommendation_recall(recommendations: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute daily recall and precision of recommendations against plays.

    Counts distinct viewer-video pairs. Viewers with no impressions that day are excluded.
    """
    pair_keys = ["event_date", "user_id", "video_name"]
    events = recommendations.select(
        *pair_keys, lit(True).alias("is_impression")
    ).unionByName(plays.select(*pair_keys, lit(False).alias("is_impression")))
    count_columns = ("shown_pairs", "played_pairs", "hits")
    return (
        events.filter(is_known_viewer())
        .dropna()
        .groupBy(*pair_keys)
        .agg(
            bool_or("is_impression").alias("shown"),
            bool_or(~col("is_impression")).alias("played"),
        )
        .groupBy("event_date", "user_id")
        .agg(
            count_if("shown").alias("shown_pairs"),
            count_if("played").alias("played_pairs"),
            count_if(col("shown") & col("played")).alias("hits"),
        )
        .filter(col("shown_pairs") > 0)
        .groupBy("event_date")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumn("recall_rate", try_divide("hits", "played_pairs"))
        .withColumn("precision_rate", col("hits") / col("shown_pairs"))
    )


def model_watch_uplift(
    recommendations: DataFrame,
    plays: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
) -> DataFrame:
    """Compute each version's mean change in completion since the baseline, in percentage points.

    Each viewer is attributed to the version that served them most often. Comparing viewers with
    their own baseline controls for differences between the versions' audiences.
    """
    impressions = recommendations.filter(is_known_viewer() & periods.current.covers())
    baseline_avg, current_avg = (
        avg(when(p.covers(), watched_fraction())) for p in periods.phases.values()
    )
    viewer_uplift = (
        plays.filter(is_known_viewer() & periods.covers())
        .groupBy("user_id")
        .agg((100 * (current_avg - baseline_avg)).alias("points"))
        .filter(col("points").isNotNull())
    )
    return (
        viewer_uplift.join(
            most_frequent(impressions, ["user_id"], "model_version"), "user_id"
        )
        .groupBy("model_version")
        .agg(
            count("*").alias("viewers"),
            avg("points").alias("uplift_points"),
            (stddev_samp("points") / sqrt(count("*"))).alias("standard_error"),
        )
    )
