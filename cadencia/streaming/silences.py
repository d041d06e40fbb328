"""Streaming alerts for silences: long gaps in the events of a given type.

The current time is the maximum event time across all types, so an alert can fire while its feed is
still silent. Spark's event-time timeouts require a watermark, which would drop the late rows that
reveal a false alert. Instead, the state holds the first and last event per event name and day, so
its size is bounded by the date range, and each batch recomputes the silences from it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cadencia.functions.missing import or_unknown
from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.sequences import aggregate_time_buckets
from cadencia.session import persisted
from cadencia.sources.output import Draft
from cadencia.streaming.sink import start_stream

# Maximum gap between events that does not trigger an alert.
SILENCE_THRESHOLD = timedelta(hours=24)

SILENCE_COLUMNS = ("event_name", "silent_from", "resumed_at", "silent_hours")


def start_silent_feeds(
    app_events: DataFrame,
    output: str,
    interval: str | None = None,
    max_gap: timedelta = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Maintain `silences` and append each `change` to the `alerts` changelog for paging.

    A silence's `alert_id` is stable across batches and restarts. It is 'raised' once, 'closed'
    when its feed resumes, 'corrected' when late events shorten it, and 'withdrawn' when they fill
    the gap. If late events split it in two, the later part is raised as a new silence.
    """
    events = app_events.select(
        or_unknown("event_name").alias("event_name"), "event_ts"
    ).dropna()

    def update_silences(buckets: DataFrame, draft: Draft) -> None:
        with persisted(buckets):
            detected = _detect_silences(buckets, max_gap).withColumn(
                "alert_id", xxhash64(lit(draft.label), "event_name", "silent_from")
            )
            previous = draft.read_or_empty("silences", detected)
            current = draft.write(
                "silences", _with_existing_alert_ids(detected, previous)
            )
        draft.append(
            "alerts",
            _diff_silences(previous, current).withColumn("run_no", lit(draft.number)),
        )

    buckets = aggregate_time_buckets(events, "event_name", "event_ts", max_gap, {})
    return start_stream(buckets, output, update_silences, "complete", interval)


def _detect_silences(buckets: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find gaps over `max_gap` between time buckets or after the last. None fits in one bucket."""
    next_event_ts = lead("started_at").over(
        Window.partitionBy("event_name").orderBy("slot")
    )
    duration = col("silent_until") - col("silent_from")
    return (
        buckets.select("event_name", "ended_at", next_event_ts)
        .toDF("event_name", "silent_from", "resumed_at")
        .withColumn(
            "silent_until",
            coalesce("resumed_at", scalar_aggregate(buckets, F.max("ended_at"))),
        )
        .filter(duration > lit(max_gap))
        .withColumn(
            "silent_hours", duration.cast("decimal(20, 6)").cast("double") / 3600
        )
    )


def _with_existing_alert_ids(detected: DataFrame, previous: DataFrame) -> DataFrame:
    """Reuse each previous silence's `alert_id` for the first detected one that starts within it."""
    window_spec = Window.partitionBy("event_name").orderBy("silent_from", "is_found")
    preceding = lag(when(~col("is_found"), struct("silent_until", "alert_id"))).over(
        window_spec
    )
    existing_id = when(
        col("silent_from") < preceding["silent_until"], preceding["alert_id"]
    )
    return (
        detected.withColumn("is_found", lit(True))
        .unionByName(previous.withColumn("is_found", lit(False)))
        .withColumn("alert_id", coalesce(existing_id, "alert_id"))
        .filter("is_found")
        .drop("is_found")
    )


def _diff_silences(previous: DataFrame, current: DataFrame) -> DataFrame:
    before, after = col("was"), col("now")
    change_type = (
        when(before.isNull(), "raised")
        .when(after.isNull(), "withdrawn")
        .when(before["resumed_at"].isNull() & after["resumed_at"].isNotNull(), "closed")
        .when(
            before.dropFields("silent_hours") != after.dropFields("silent_hours"),
            "corrected",
        )
    )
    return (
        previous.select("alert_id", struct(*SILENCE_COLUMNS).alias("was"))
        .join(
            current.select("alert_id", struct(*SILENCE_COLUMNS).alias("now")),
            "alert_id",
            "full",
        )
        .select(
            "alert_id",
            change_type.alias("change"),
            coalesce(after, before).alias("silence"),
        )
        .filter(col("change").isNotNull())
        .select("alert_id", "change", "silence.*")
    )
