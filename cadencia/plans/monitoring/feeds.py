"""Feed health checks: daily volumes, anomalies, late-arriving data and errors per platform."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lit,
    percentile,
    when,
)

from cadencia.functions.dates import to_calendar_date
from cadencia.functions.missing import or_unknown
from cadencia.functions.text import extract_json_string, parse_json_paths
from cadencia.operators.joins import scalar_aggregate, with_group_totals
from cadencia.operators.reshape import daily_counts
from cadencia.periods import Period

# Starts on the first day that has two weeks of history.
MONITORING_PERIOD = Period(date(2025, 1, 15), date(2025, 3, 31))


def _select_event_names_and_dates(app_events: DataFrame) -> DataFrame:
    return app_events.select(or_unknown("event_name").alias("event_name"), "event_date")


def daily_event_consistency(
    app_events: DataFrame, as_of: date | None = None, days: int = 7
) -> DataFrame:
    """Count events per name and day for the last `days` up to `as_of` (default: the latest date).

    Every event name in the input gets a row for every day, so a feed that stopped sending data
    shows zero counts instead of missing rows.
    """
    end_date = (
        lit(as_of) if as_of else scalar_aggregate(app_events, F.max("event_date"))
    )
    counts = daily_counts(
        _select_event_names_and_dates(app_events),
        ["event_name"],
        date_sub(end_date, days - 1),
        end_date,
        "events",
    )
    return with_group_totals(counts, ["event_date"], day_events=F.sum("events")).select(
        "event_date",
        "event_name",
        datediff("event_date", end_date).alias("day_offset"),
        "events",
        "day_events",
    )


def event_volume_anomalies(
    app_events: DataFrame,
    period: Period = MONITORING_PERIOD,
    history_days: int = 14,
    factor: float = 2,
) -> DataFrame:
    """Flag days when an event's volume is more than `factor` times higher or lower than expected.

    The expected volume is the rolling median of prior days, so one outlier cannot mask the next.
    """
    history_start = period.first - timedelta(days=history_days)
    counts = daily_counts(
        _select_event_names_and_dates(app_events),
        ["event_name"],
        lit(history_start),
        lit(period.last),
        "events",
    )
    event_window = Window.partitionBy("event_name").orderBy("event_date")
    actual = col("events")
    expected = col("expected")
    status = (
        when(actual > expected * factor, "spike")
        .when(actual < expected / factor, "drop")
        .otherwise("ok")
    )
    median = percentile("events", 0.5).over(event_window.rowsBetween(-history_days, -1))
    return (
        counts.withColumn("expected", median)
        .filter(period.covers())
        .withColumn("status", status)
    )


def arrival_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows by arrival delay, in days after `event_date`.

    `arrived_share` is cumulative. It shows how long to wait before treating a day's data as
    complete, and whether a low count for today is normal.
    """
    delay = datediff(to_calendar_date("received_at"), "event_date").alias("delay_days")
    delay_dfs = [
        df.select(lit(name).alias("feed"), delay) for name, df in feeds.items()
    ]
    feed_window = Window.partitionBy("feed")
    cumulative_arrivals = F.sum("arrivals").over(feed_window.orderBy("delay_days"))
    return (
        reduce(DataFrame.unionByName, delay_dfs)
        .dropna()
        .groupBy("feed", "delay_days")
        .agg(count("*").alias("arrivals"))
        .withColumn(
            "arrived_share", cumulative_arrivals / F.sum("arrivals").over(feed_window)
        )
    )


def platform_event_health(app_events: DataFrame) -> DataFrame:
    """Count events, devices and playback errors per platform and app version to detect bad releases.

    Platform and version come from the event's JSON properties. Truncated or otherwise
    malformed JSON is reported as unknown rather than partially parsed.
    """
    parsed = parse_json_paths("event_props", ["platform", "app.version"])
    return (
        app_events.withColumn("parsed", parsed)
        .groupBy(
            or_unknown(extract_json_string("event_props", "platform", "parsed")).alias(
                "platform"
            ),
            or_unknown(
                extract_json_string("event_props", "app.version", "parsed")
            ).alias("app_version"),
        )
        .agg(
            count("*").alias("events"),
            count_distinct("device_id").alias("devices"),
            count_if(col("event_name") == "PLAYBACK_ERROR").alias("errors"),
        )
        .withColumn("error_rate", col("errors") / col("events"))
    )
