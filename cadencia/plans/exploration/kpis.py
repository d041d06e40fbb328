"""Viewing KPIs: overall, per day and per country.

Most metrics are computed from plays pre-aggregated to one row per viewer. A separate distinct
viewer count for each metric would multiply the number of shuffled rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    percentile,
    try_divide,
    when,
)

from cadencia.functions.buckets import age_band
from cadencia.functions.missing import unknown_to_null, or_unknown
from cadencia.functions.numbers import format_label, percent_of, sum_or_zero
from cadencia.functions.plays import rating, watched_fraction
from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.reshape import explode_rows
from cadencia.session import truncate_lineage
from cadencia.sources.by_viewer import Plays, apply_per_viewer

REACH_THRESHOLDS = (90, 80, 50)


def _viewer_key(fill_user_id: bool) -> Column:
    return or_unknown("user_id") if fill_user_id else col("user_id")


def _viewer_totals(plays: Plays, viewer_key: Column, *keys: Column) -> DataFrame:
    return apply_per_viewer(plays, lambda df: aggregate_by_user(df, *keys), viewer_key)


def aggregate_by_user(plays: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate plays by `keys` and viewer. A null viewer counts toward play metrics only."""
    return plays.groupBy(*keys, "user_id").agg(
        count("*").alias("plays"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.max(watched_fraction()).alias("best_watched"),
        F.sum(watched_fraction()).alias("watched_sum"),
        count(watched_fraction()).alias("watched_count"),
        F.sum(rating()).alias("rating_sum"),
        count(rating()).alias("rating_count"),
    )


def _null_if_anonymous(col_name: str) -> Column:
    return when(col("user_id").isNotNull(), col(col_name))


def _mean_per_play(measure: str) -> Column:
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def _plays_percentile(percent: int) -> Column:
    # An exact percentile keeps one counter per distinct play count: under sqrt(2n) for n plays.
    return percentile(_null_if_anonymous("plays"), percent / 100).alias(
        f"p{percent}_plays"
    )


def _count_viewers_reaching(percent: int) -> Column:
    return count_if(_null_if_anonymous("best_watched") >= percent / 100)


def _reach_rate(percent: int) -> Column:
    return try_divide(_count_viewers_reaching(percent), count("user_id")).alias(
        f"reach_{percent}"
    )


def kpi_summary(
    plays: Plays,
    fill_user_id: bool = True,
    reach_percents: Sequence[int] = REACH_THRESHOLDS,
) -> DataFrame:
    """Return the overall KPIs as a single row.

    `reach_<n>` is the share of viewers who watched at least n% of any video. Anonymous plays
    count as one viewer; with `fill_user_id=False` they count as plays only.
    """
    return _viewer_totals(plays, _viewer_key(fill_user_id)).agg(
        *kpi_aggregates(reach_percents)
    )


def kpi_aggregates(reach_percents: Sequence[int] = REACH_THRESHOLDS) -> list[Column]:
    """Return the `kpi_summary` aggregate expressions for the output of `aggregate_by_user`."""
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("user_id").alias("unique_users"),
        sum_or_zero("plays").alias("events"),
        avg(_null_if_anonymous("plays")).alias("mean_plays"),
        _plays_percentile(90),
        _mean_per_play("watched").alias("mean_watched"),
        _mean_per_play("rating").alias("mean_rating"),
        *map(_reach_rate, reach_percents),
    ]


def kpi_labels(plays: DataFrame) -> DataFrame:
    """Format the KPIs as display strings for a report or message, one row per KPI."""

    def format_percent(fraction_col: str) -> Column:
        return format_label(col(fraction_col) * 100, digits=1, suffix="%")

    first_date, last_date = (
        col(name).cast("string") for name in ("first_date", "last_date")
    )
    labels = {
        "date_range": concat(first_date, lit(" / "), last_date),
        "unique_users": format_label("unique_users"),
        "events": format_label("events"),
        "mean_plays": format_label("mean_plays", digits=2),
        "p90_plays": format_label("p90_plays"),
        "mean_watched": format_percent("mean_watched"),
        "mean_rating": format_percent("mean_rating"),
        **{
            f"reach_{percent}": format_percent(f"reach_{percent}")
            for percent in REACH_THRESHOLDS
        },
    }
    return kpi_summary(plays).select(
        explode_rows(
            {"line_no": line_no, "kpi": kpi, "label": label}
            for line_no, (kpi, label) in enumerate(labels.items(), start=1)
        )
    )


def plays_per_user_stats(
    plays: Plays, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the mean, percentiles and maximum of plays per known viewer.

    A mean far above the median, or a very large maximum, indicates shared accounts or bots.
    """
    return _viewer_totals(plays, unknown_to_null("user_id")).agg(
        count("user_id").alias("viewers"),
        avg(_null_if_anonymous("plays")).alias("mean_plays"),
        *map(_plays_percentile, percents),
        F.max(_null_if_anonymous("plays")).alias("max_plays"),
    )


def share_of_users(plays: DataFrame, key: str) -> DataFrame:
    """Count known viewers for each value of `key`, with their percentage of all known viewers.

    A viewer counts toward every value they played, so the shares can sum to more than 100.
    """
    viewer_count = count_distinct(unknown_to_null("user_id"))
    return (
        plays.groupBy(or_unknown(key).alias(key))
        .agg(viewer_count.alias("viewers"))
        .withColumn(
            "share_pct", percent_of("viewers", scalar_aggregate(plays, viewer_count))
        )
    )


def reach_curve(
    plays: DataFrame, percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Count the viewers who reached each completion threshold in at least one video."""
    counts = _viewer_totals(plays, or_unknown("user_id")).agg(
        count("*").alias("audience"),
        array(*map(_count_viewers_reaching, percents)).alias("reached"),
    )
    threshold_rows = explode_rows(
        {"threshold_pct": percent, "viewers": col("reached")[index]}
        for index, percent in enumerate(percents)
    )
    return (
        counts.select(threshold_rows, "audience")
        .select(
            "threshold_pct", "viewers", try_divide("viewers", "audience").alias("reach")
        )
        .withColumn(
            "reach_label", format_label(col("reach") * 100, digits=1, suffix="%")
        )
    )


def daily_stats(plays: DataFrame, fill_user_id: bool = True) -> DataFrame:
    """Return the viewer count, play count and mean fraction watched for each day with plays."""
    return (
        plays.filter(col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            count_distinct(_viewer_key(fill_user_id)).alias("total_usuarios"),
            count("*").alias("total_reproducciones"),
            avg(watched_fraction()).alias("avg_watched_percentage"),
        )
        .orderBy("event_date")
    )


def filter_last_days(plays: DataFrame, days: int) -> DataFrame:
    """Filter plays to the last `days` days, ending on the latest date in the table."""
    return plays.filter(
        col("event_date") > scalar_aggregate(plays, date_sub(F.max("event_date"), days))
    )


def country_kpis(plays: DataFrame) -> DataFrame:
    """Return KPIs per country. Anonymous plays count as plays, but not as a viewer."""
    country = or_unknown("user_country").alias("user_country")
    totals = truncate_lineage(
        _viewer_totals(plays, unknown_to_null("user_id"), country)
    )
    total_viewers = scalar_aggregate(totals, count_distinct("user_id"))
    return (
        totals.groupBy("user_country")
        .agg(
            F.sum("plays").alias("plays"),
            count("user_id").alias("viewers"),
            _mean_per_play("watched").alias("mean_watched"),
            _plays_percentile(90),
            _reach_rate(80),
        )
        .select(
            "user_country",
            "plays",
            "viewers",
            "mean_watched",
            percent_of("viewers", total_viewers).alias("viewer_share_pct"),
            "p90_plays",
            "reach_80",
        )
    )


def engagement_cube(plays: DataFrame) -> DataFrame:
    """Cube plays, viewers and completion by country, age band and intensity; null marks a subtotal.

    The cube expands each row into eight grouping sets, so plays are pre-aggregated per viewer.
    """
    dimensions = {
        "user_country": "user_country",
        "age_band": age_band("user_age"),
        "class_intensity": "class_intensity",
    }
    dimension_cols = [
        or_unknown(value).alias(name) for name, value in dimensions.items()
    ]
    return (
        _viewer_totals(plays, unknown_to_null("user_id"), *dimension_cols)
        .cube(*dimensions)
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            _mean_per_play("watched").alias("mean_watched"),
        )
    )
