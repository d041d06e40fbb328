"""Forecast daily plays per country as a baseline for monitoring."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    floor,
    greatest,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from cadencia.operators.joins import lookup_join, scalar_aggregate
from cadencia.operators.reshape import daily_counts
from cadencia.periods import Period
from cadencia.session import truncate_lineage

HISTORY_PERIOD = Period(date(2025, 1, 1), date(2025, 3, 24))

# Exponential decay factor: the weight of each week relative to the week after it.
WEEKLY_DECAY = 0.75

# Weighted play count at which a country's weekday shares and the global shares get equal weight.
WEEKDAY_PRIOR_WEIGHT = 2000

# Fraction of the recent global trend that is assumed to continue.
TREND_DAMPING = 0.8


def daily_plays_forecast(
    plays: DataFrame, history: Period = HISTORY_PERIOD, days: int = 7
) -> DataFrame:
    """Return forecast and actual plays per country for the `days` after `history`.

    The forecast is the product of the country's recent weekly plays, the weekday's share of the
    week, and the global trend. Weekday shares for small countries are noisy, so they are shrunk
    toward the global shares. All countries are fitted together using only aggregations.
    """
    if history.days < 7:
        raise ValueError("The history must cover every weekday.")
    forecast_period = history.following(days)
    full_period = Period(history.first, forecast_period.last)
    country_plays = plays.filter(col("user_country").isNotNull() & full_period.covers())
    weeks_back = floor(datediff(lit(history.last), "event_date") / 7)
    series = truncate_lineage(
        daily_counts(
            country_plays,
            ["user_country"],
            lit(full_period.first),
            lit(full_period.last),
            "plays",
        )
        .withColumn("weekday", weekday("event_date"))
        .withColumn("week", -weeks_back)
    )
    history_df = series.filter(history.covers()).withColumn(
        "weight", F.pow(WEEKLY_DECAY, -col("week"))
    )
    future_df = series.filter(forecast_period.covers()).withColumn(
        "trend", _fit_trend(history_df)
    )
    growth = 1 + TREND_DAMPING * col("trend.per_week") * (
        col("week") - col("trend.centre")
    )
    forecast = col("usual_plays") * greatest(coalesce(growth, lit(1.0)), lit(0.0))
    return future_df.join(
        _compute_seasonal_baseline(history_df), ["user_country", "weekday"]
    ).select(
        "user_country",
        "event_date",
        col("plays").alias("actual_plays"),
        forecast.alias("forecast_plays"),
    )


def _compute_seasonal_baseline(history_df: DataFrame) -> DataFrame:
    """Compute recency-weighted baseline plays per weekday for each country that has plays."""
    weekday_means = history_df.groupBy("user_country", "weekday").agg(
        (F.sum(col("weight") * col("plays")) / F.sum("weight")).alias("plays"),
        F.sum(col("weight") * col("plays")).alias("evidence"),
    )
    global_share = try_divide(F.sum("plays"), F.max("world_plays"))
    global_seasonality = (
        weekday_means.withColumn(
            "world_plays", scalar_aggregate(weekday_means, F.sum("plays"))
        )
        .groupBy("weekday")
        .agg(global_share.alias("world_share"))
    )
    country_window = Window.partitionBy("user_country")
    weekly_plays = F.sum("plays").over(country_window)
    weighted_plays = F.sum("evidence").over(country_window)
    country_weight = weighted_plays / (weighted_plays + WEEKDAY_PRIOR_WEIGHT)
    baseline = country_weight * col("plays") + (
        1 - country_weight
    ) * weekly_plays * col("world_share")
    return (
        lookup_join(weekday_means, global_seasonality, ["weekday"])
        .select(
            "user_country",
            "weekday",
            when(weighted_plays > 0, baseline).alias("usual_plays"),
        )
        .dropna()
    )


def _fit_trend(history_df: DataFrame) -> Column:
    """Fit a linear trend to complete weeks by weighted least squares.

    Returns a struct of the relative growth `per_week` and the weighted mean week, `centre`.
    """
    weekly_totals = (
        history_df.groupBy("week", "weight")
        .agg(F.sum("plays").alias("plays"), count_distinct("weekday").alias("days"))
        .filter(col("days") == 7)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("weight") * value) / F.sum("weight")

    week, plays = col("week"), col("plays")
    slope = try_divide(
        weighted_mean(week * plays) - weighted_mean(week) * weighted_mean(plays),
        weighted_mean(week * week) - weighted_mean(week) ** 2,
    )
    growth_rate = try_divide(slope, weighted_mean(plays))
    return scalar_aggregate(
        weekly_totals,
        struct(growth_rate.alias("per_week"), weighted_mean(week).alias("centre")),
    )
