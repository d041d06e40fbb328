"""Level shift detection for feed volumes, e.g. after a release that logs an event twice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, try_divide, weekday

from cadencia.functions.missing import or_unknown
from cadencia.functions.numbers import sum_or_zero
from cadencia.functions.text import extract_json_string
from cadencia.operators.change_points import with_segments
from cadencia.operators.joins import lookup_join
from cadencia.operators.reshape import explode_rows, daily_counts
from cadencia.periods import LAUNCH_COMPARISON, Period
from cadencia.session import truncate_lineage

# Paths in an event's JSON properties that identify its source.
SOURCE_PROPERTIES = ("platform", "app.version")
SOURCE_KEYS = ("event_name", "property", "source")


def event_level_shifts(
    app_events: DataFrame,
    period: Period = LAUNCH_COMPARISON.span,
    min_days: int = 7,
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Split each event name's volume into stable segments, with their `daily_mean` count.

    The event's day-of-week mean is subtracted first to remove weekly seasonality. `shift` is the
    change in that adjusted level from the previous segment. Segments last at least `min_days`.
    A one-day spike raises the change point penalty by more than a split could gain.
    """
    events = app_events.select(
        or_unknown("event_name").alias("event_name"), "event_date"
    )
    series = _daily_series(events, ["event_name"], period)
    previous_level = lag("level").over(
        Window.partitionBy("event_name").orderBy("segment")
    )
    return (
        with_segments(
            series, ["event_name"], "event_date", "excess", min_days, penalty_factor
        )
        .groupBy("event_name", "segment")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            avg("events").alias("daily_mean"),
            avg("excess").alias("level"),
        )
        .withColumn("shift", col("level") - previous_level)
        .drop("segment", "level")
    )


def level_shift_sources(
    app_events: DataFrame,
    period: Period = LAUNCH_COMPARISON.span,
    properties: Sequence[str] = SOURCE_PROPERTIES,
    min_days: int = 7,
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Attribute each `shift` from `event_level_shifts` to the `source` values of each `property`.

    `contribution` is a source's own shift in events per day; a property's contributions sum to the
    total shift. `surplus` is the contribution in excess of `shift * share_before`.

    Any rollout gives the new version a surplus, so use `relative_rate` to identify a faulty one.
    It is the odds ratio of this event in the new segment, for this source versus all other
    sources: about 1 after a healthy release, and 2 after one that logs the event twice.

    Ratios are null if there are no events to compare with, and malformed properties are reported
    as unknown. Events are pre-aggregated per source and day before the shuffle.
    """
    segments = event_level_shifts(app_events, period, min_days, penalty_factor)
    series = _source_series(app_events, period, properties)
    source_window = Window.partitionBy(*SOURCE_KEYS).orderBy("start_date")
    return (
        lookup_join(series, segments, ["event_name"])
        .filter(col("event_date").between(col("start_date"), col("end_date")))
        .groupBy(*SOURCE_KEYS, "start_date")
        .agg(
            F.max("shift").alias("shift"),
            try_divide(avg("events"), F.max("daily_mean")).alias("share_after"),
            avg("excess").alias("level"),
            _odds_ratio().alias("relative_rate"),
        )
        .withColumn("share_before", lag("share_after").over(source_window))
        .withColumn("contribution", col("level") - lag("level").over(source_window))
        .filter(col("shift").isNotNull())
        .select(
            "event_name",
            "start_date",
            "shift",
            "property",
            "source",
            "share_before",
            "share_after",
            "contribution",
            (col("contribution") - col("shift") * col("share_before")).alias("surplus"),
            "relative_rate",
        )
    )


def _daily_series(
    events: DataFrame, keys: Sequence[str], period: Period, weight: str | None = None
) -> DataFrame:
    """Return each key's daily `events` count and its `excess` over the day-of-week mean."""
    counts = daily_counts(
        events, keys, lit(period.first), lit(period.last), "events", weight
    )
    weekday_mean = avg("events").over(Window.partitionBy(*keys, weekday("event_date")))
    return counts.withColumn("excess", col("events") - weekday_mean)


def _source_series(
    app_events: DataFrame, period: Period, properties: Sequence[str]
) -> DataFrame:
    """Return the daily series per event name and source, with daily totals across all names."""
    sources = explode_rows(
        {
            "property": path,
            "source": or_unknown(extract_json_string("event_props", path)),
        }
        for path in properties
    )
    counts = truncate_lineage(
        app_events.filter(period.covers())
        .select(or_unknown("event_name").alias("event_name"), "event_date", sources)
        .groupBy(*SOURCE_KEYS, "event_date")
        .count()
    )
    series = _daily_series(counts, SOURCE_KEYS, period, weight="count")
    for total_col, keys in {
        "of_source": ["property", "source"],
        "of_all": ["property"],
    }.items():
        totals = counts.groupBy(*keys, "event_date").agg(
            F.sum("count").alias(total_col)
        )
        series = lookup_join(series, totals, [*keys, "event_date"], "left")
    return series


def _odds_ratio() -> Column:
    """Return a segment aggregate for the event's odds ratio: this source versus all others."""
    source_count = F.sum("events")
    source_total = sum_or_zero("of_source")
    other_count = F.round(F.sum("daily_mean")) - source_count
    other_total = sum_or_zero("of_all") - source_total
    other_odds = try_divide(other_count, other_total - other_count)
    return try_divide(try_divide(source_count, source_total - source_count), other_odds)
