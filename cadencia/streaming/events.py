"""Live tables over the app's event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from cadencia.functions.dates import to_calendar_date
from cadencia.functions.missing import or_unknown
from cadencia.operators.sequences import (
    aggregate_time_buckets,
    merge_buckets_into_sessions,
)
from cadencia.session import truncate_lineage, persisted
from cadencia.sources.output import Draft, partitions_of
from cadencia.streaming.copies import append_deduplicated, add_stored_counts
from cadencia.streaming.sink import start_stream

# An inactivity gap longer than this ends an app session.
APP_SESSION_GAP = timedelta(minutes=30)


def start_daily_event_counts(
    app_events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_event_counts`: deduplicated event counts per day and event name."""
    keys = ["event_day", "event_name"]
    events = app_events.filter(col("event_ts").isNotNull()).select(
        to_calendar_date("event_ts").alias("event_day"),
        or_unknown("event_name").alias("event_name"),
        "event_id",
    )

    def count_new_events(batch: DataFrame, draft: Draft) -> None:
        new_events = append_deduplicated(draft, "seen_events", batch, "event_day")
        counts = new_events.groupBy(*keys).agg(count("*").alias("events"))
        draft.write(
            "daily_event_counts",
            add_stored_counts(draft, "daily_event_counts", counts, keys),
        )

    return start_stream(events, output_dir, count_new_events, "append", interval)


def start_app_sessions(
    app_events: DataFrame,
    output_dir: str,
    interval: str | None = None,
    gap: timedelta = APP_SESSION_GAP,
) -> StreamingQuery:
    """Maintain `app_sessions`: events sessionized per device, including open sessions.

    Spark's session windows emit a session only after the watermark finalizes it. This job instead
    merges each batch with adjacent stored sessions, so a late event can still extend a session or
    merge two. The stream itself is stateless. The table is partitioned by each session's
    `last_day`, and a batch rewrites only the partitions that lose or gain a session.
    """
    metrics = {"events": lit(1), "watch_events": col("is_watch").cast("int")}
    events = app_events.dropna(subset=["device_id", "event_ts"]).select(
        "device_id",
        "event_ts",
        (col("event_name") == "VIDEO_WATCHED").alias("is_watch"),
    )

    def upsert_sessions(batch: DataFrame, draft: Draft) -> None:
        buckets = aggregate_time_buckets(
            batch, "device_id", "event_ts", gap, metrics
        ).drop("slot")
        with persisted(buckets):
            stored = draft.read_or_empty("app_sessions", _with_date_columns(buckets))
            adjacent = truncate_lineage(_find_sessions_within_gap(stored, buckets, gap))
            merged = merge_buckets_into_sessions(
                buckets.union(adjacent), "device_id", gap
            )
            merged = truncate_lineage(
                _with_date_columns(merged.select(*buckets.columns))
            )
            affected_days = partitions_of(
                merged.union(_with_date_columns(adjacent)), "last_day"
            )
            partition_rows = draft.read_or_empty("app_sessions", merged, affected_days)
            unchanged = partition_rows.join(
                adjacent, ["device_id", "started_at"], "left_anti"
            )
            draft.rewrite(
                "app_sessions", unchanged.unionByName(merged), "last_day", affected_days
            )

    return start_stream(events, output_dir, upsert_sessions, "append", interval)


def _find_sessions_within_gap(
    sessions: DataFrame, buckets: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within `gap` of the time range spanned by their device's buckets."""
    time_ranges = buckets.groupBy(col("device_id").alias("device")).agg(
        (F.min("started_at") - lit(gap)).alias("since"),
        (F.max("ended_at") + lit(gap)).alias("until"),
    )
    # Collect the date bounds as literals so that Spark can prune partitions and skip files.
    day_bounds = [
        unix_date(to_calendar_date(ts)) for ts in (F.min("since"), F.max("until"))
    ]
    min_date, max_date = (
        date_from_unix_date(lit(day)) for day in time_ranges.agg(*day_bounds).first()
    )
    overlaps = expr("device_id = device AND ended_at >= since AND started_at <= until")
    return (
        sessions.filter((col("last_day") >= min_date) & (col("first_day") <= max_date))
        .join(time_ranges, overlaps, "left_semi")
        .select(*buckets.columns)
    )


def _with_date_columns(sessions: DataFrame) -> DataFrame:
    dates = {
        "first_day": to_calendar_date("started_at"),
        "last_day": to_calendar_date("ended_at"),
    }
    return sessions.withColumns(dates)
