"""Retention metrics: cohorts, growth accounting, survival, rolling active viewers and streaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from cadencia.functions.buckets import age_band
from cadencia.functions.dates import week_start
from cadencia.functions.missing import or_unknown
from cadencia.functions.numbers import sum_or_zero
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.reshape import explode_rows


def _filter_dated_viewer_plays(plays: DataFrame) -> DataFrame:
    return plays.filter(is_known_viewer() & col("event_date").isNotNull())


def _active_days(plays: DataFrame) -> DataFrame:
    return _filter_dated_viewer_plays(plays).select("user_id", "event_date").distinct()


def _active_weeks(plays: DataFrame) -> DataFrame:
    return (
        _filter_dated_viewer_plays(plays)
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by each viewer's first active week."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    # All members are active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_viewers").over(Window.partitionBy("cohort_week"))
    return (
        _active_weeks(plays)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_viewers"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_viewers"),
            "active_viewers",
        )
        .withColumn("retention", col("active_viewers") / col("cohort_viewers"))
    )


def weekly_growth_accounting(plays: DataFrame) -> DataFrame:
    """Count new, retained and returned viewers per week, and those lost since the previous week."""
    viewer_window = Window.partitionBy("user_id").orderBy("week")
    week = col("week")
    next_week = date_add("week", 7)
    active_status = (
        when(col("before").isNull(), "new")
        .when(col("before") == date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    churn_status = when(~col("after").eqNullSafe(next_week), "lost")
    transitions = (
        _active_weeks(plays)
        .withColumns(
            {
                "before": lag(week).over(viewer_window),
                "after": lead(week).over(viewer_window),
            }
        )
        .select(
            explode_rows(
                [
                    {"week_start": week, "movement": active_status},
                    {"week_start": next_week, "movement": churn_status},
                ]
            )
        )
    )
    statuses = ("new", "retained", "returned", "lost")
    return (
        transitions.groupBy("week_start")
        .agg(
            count_if(col("movement") != "lost").alias("active_viewers"),
            *[
                count_if(col("movement") == status).alias(f"{status}_viewers")
                for status in statuses
            ],
        )
        .filter(col("active_viewers") > 0)
    )


def viewer_survival(plays: DataFrame, inactivity_days: int = 30) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per age band, by days since first play.

    A viewer has churned once `inactivity_days` have passed since their last play, so churn is
    only observable up to that many days before the latest date. Viewers who play after this
    cutoff are right-censored: they count as at risk only up to the cutoff.
    """
    dated_plays = _filter_dated_viewer_plays(plays)
    cutoff_date = scalar_aggregate(
        dated_plays, date_sub(F.max("event_date"), inactivity_days)
    )
    lifetimes = (
        dated_plays.groupBy("user_id")
        .agg(
            or_unknown(age_band(F.max("user_age"))).alias("age_band"),
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
        )
        .withColumn("day", datediff(least("last", cutoff_date), "first"))
        .withColumn("left", col("last") <= cutoff_date)
        .filter(col("day") >= 0)
    )
    band_window = Window.partitionBy("age_band")
    conditional_survival = 1 - col("leavers") / col("at_risk")
    return (
        lifetimes.groupBy("age_band", "day")
        .agg(count("*").alias("viewers"), count_if("left").alias("leavers"))
        .withColumn("at_risk", F.sum("viewers").over(band_window.orderBy(desc("day"))))
        .withColumn(
            "survival", product(conditional_survival).over(band_window.orderBy("day"))
        )
        .select("age_band", "day", "at_risk", "leavers", "survival")
    )


def rolling_active_viewers(
    plays: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact distinct viewer counts per day and for each trailing window.

    On each date, a viewer is counted exactly once, through their latest active day. Each active
    day therefore covers the dates until the next one. Active days are aggregated by date and
    coverage length, so only these counts, not per-viewer rows, are exploded across later dates.
    """
    max_days = max(window_days)
    next_active = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    interval_counts = (
        _active_days(plays)
        .withColumn("lasts", least(datediff(next_active, "event_date"), lit(max_days)))
        .groupBy("event_date", "lasts")
        .agg(count("*").alias("viewers"))
    )

    def count_active_within(days: int) -> Column:
        recent_viewers = when(col("days_ago") < days, col("viewers"))
        return sum_or_zero(recent_viewers).alias(f"active_{days}d")

    return (
        interval_counts.withColumn(
            "days_ago", explode(sequence(lit(0), col("lasts") - 1))
        )
        .groupBy(date_add("event_date", "days_ago").alias("event_date"))
        .agg(*map(count_active_within, sorted({1, *window_days})))
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col(f"active_{max_days}d"))
    )


def viewing_streaks(plays: DataFrame) -> DataFrame:
    """Summarize each viewer's streaks of consecutive active days: count, longest and current."""
    row_num = row_number().over(Window.partitionBy("user_id").orderBy("event_date"))
    # Gaps and islands: date minus row number is constant within a streak and serves as its ID.
    streaks = (
        _active_days(plays)
        .withColumn("run", unix_date("event_date") - row_num)
        .groupBy("user_id", "run")
        .agg(F.min("event_date").alias("start"), F.max("event_date").alias("end"))
        .withColumn("days", datediff("end", "start") + 1)
        .withColumn(
            "ongoing",
            col("end")
            == scalar_aggregate(_filter_dated_viewer_plays(plays), F.max("event_date")),
        )
    )
    return streaks.groupBy("user_id").agg(
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max(when(col("ongoing"), col("days")).otherwise(0)).alias("current_days"),
    )
