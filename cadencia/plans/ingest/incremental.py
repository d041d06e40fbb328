"""Daily statistics, updated incrementally with each delivery.

Distinct viewer counts are not additive, so each delivery is first aggregated to one row per day and
viewer and stored in `viewer_days`. The affected dates, tracked in `delivery_days`, are then recomputed
from that table and overwritten in `daily_stats`. All tables are published together with a checksum
in `deliveries`, which is used to detect whether a resent delivery has changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    lit,
    trunc,
    try_divide,
)

from cadencia.functions.dates import to_calendar_date
from cadencia.functions.missing import or_unknown
from cadencia.functions.plays import watched_fraction
from cadencia.plans.ingest.checksums import detect_changed_partitions, upsert_checksums
from cadencia.session import truncate_lineage
from cadencia.sources.output import OutputFolder, partitions_of


def load_delivery(plays: DataFrame, delivery: str, output: str) -> bool:
    """Load a named delivery, replacing any previous delivery with the same name.

    Return False without writing if the delivery is empty or was already loaded with identical rows.
    """
    folder = OutputFolder(plays.sparkSession, output)
    changed = _detect_changed_deliveries(plays, lit(delivery), folder)
    if changed.isEmpty():
        return False
    _replace_delivery(plays, delivery, changed, folder)
    return True


def _detect_changed_deliveries(
    plays: DataFrame, delivery: Column, folder: OutputFolder
) -> DataFrame:
    checksum_columns = ("event_date", "user_id", "video_watched_percentage")
    checksum_input = plays.select(delivery.alias("delivery"), *checksum_columns)
    return detect_changed_partitions(
        checksum_input, "delivery", folder.snapshot(), "deliveries"
    )


def _replace_delivery(
    plays: DataFrame, delivery: str, checksums: DataFrame, folder: OutputFolder
) -> None:
    is_current_delivery = col("delivery") == delivery
    new_viewer_days = truncate_lineage(_aggregate_viewer_days(plays, delivery))
    new_dates = new_viewer_days.select("delivery", "event_date").distinct()
    with folder.update(f"delivery {delivery}") as draft:
        existing_dates = draft.read_or_empty("delivery_days", new_dates)
        # Include this delivery's previous dates, so partitions left with no rows are dropped.
        affected_dates = partitions_of(
            new_dates.union(existing_dates.filter(is_current_delivery)), "event_date"
        )
        other_viewer_days = draft.read_or_empty(
            "viewer_days", new_viewer_days, affected_dates
        ).filter(~is_current_delivery)
        draft.rewrite(
            "viewer_days",
            other_viewer_days.union(new_viewer_days),
            "event_date",
            affected_dates,
        )
        stats = _compute_daily_stats(draft.read("viewer_days", affected_dates))
        draft.rewrite("daily_stats", stats, "event_date", affected_dates)
        draft.write(
            "delivery_days",
            existing_dates.filter(~is_current_delivery).union(new_dates),
        )
        upsert_checksums(
            checksums.filter(is_current_delivery), "delivery", draft, "deliveries"
        )


def _aggregate_viewer_days(plays: DataFrame, delivery: str) -> DataFrame:
    return (
        plays.filter(col("event_date").isNotNull())
        .groupBy("event_date", or_unknown("user_id").alias("user_id"))
        .agg(
            count("*").alias("plays"),
            F.sum(watched_fraction()).alias("watched_sum"),
            count(watched_fraction()).alias("watched_count"),
            lit(delivery).alias("delivery"),
        )
    )


def _compute_daily_stats(viewer_days: DataFrame) -> DataFrame:
    return viewer_days.groupBy("event_date").agg(
        count_distinct("user_id").alias("total_usuarios"),
        F.sum("plays").alias("total_reproducciones"),
        try_divide(F.sum("watched_sum"), F.sum("watched_count")).alias(
            "avg_watched_percentage"
        ),
        count_distinct("delivery").cast("int").alias("deliveries"),
    )


def read_daily_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily statistics for all deliveries loaded so far."""
    return OutputFolder(spark, output).read("daily_stats")


def load_monthly_deliveries(plays: DataFrame, output: str) -> DataFrame:
    """Load each calendar month of `received_at` as a delivery, oldest first.

    Unchanged months are skipped. A changed month, such as the current one as new rows arrive,
    is reloaded and replaces its previous rows.
    """
    folder = OutputFolder(plays.sparkSession, output)
    received_at = col("received_at")
    received_month = trunc(to_calendar_date(received_at), "month").cast("string")
    changed = _detect_changed_deliveries(plays, received_month, folder)
    for (month,) in sorted(changed.select("delivery").collect()):
        month_start = to_calendar_date(lit(month))
        start_ts, end_ts = (
            add_months(month_start, n).cast("timestamp_ntz") for n in (0, 1)
        )
        monthly_plays = plays.filter((received_at >= start_ts) & (received_at < end_ts))
        _replace_delivery(monthly_plays, month, changed, folder)
    if not folder.tables():
        _replace_delivery(plays, "empty", changed, folder)
    return folder.read("daily_stats")
