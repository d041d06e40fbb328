"""Streaming aggregations and joins over recommendation impressions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from cadencia.functions.columns import alias_columns
from cadencia.functions.dates import to_calendar_date, time_window_start
from cadencia.functions.missing import or_unknown
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.sequences import explode_time_buckets
from cadencia.plans.dashboard.recommendations import CTR_TARGET
from cadencia.plans.recommender.evaluation import ATTRIBUTION_WINDOW
from cadencia.sources.output import Draft, partitions_of
from cadencia.streaming.copies import append_deduplicated, add_stored_counts
from cadencia.streaming.sink import start_stream

JOIN_KEYS = ("user_id", "video_name")


def start_sliding_ctr(
    recommendations: DataFrame,
    output: str,
    interval: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    target: float = CTR_TARGET,
) -> StreamingQuery:
    """Maintain `sliding_ctr`: click-through rate per model version over sliding windows."""
    impressions = recommendations.filter(col("shown_at").isNotNull()).select(
        "impression_id",
        "shown_at",
        or_unknown("model_version").alias("model_version"),
        "clicked",
        to_calendar_date("shown_at").alias("day"),
    )
    group_keys = ["span_start", "model_version"]

    def update_ctr(batch: DataFrame, draft: Draft) -> None:
        counts = (
            append_deduplicated(draft, "seen_impressions", batch, "day")
            .withColumn(
                "span_start",
                F.window("shown_at", window_duration, slide_duration)["start"],
            )
            .groupBy(*group_keys)
            .agg(count("*").alias("impressions"), count_if("clicked").alias("clicks"))
        )
        ctr = col("clicks") / col("impressions")
        totals = add_stored_counts(draft, "sliding_ctr", counts, group_keys)
        draft.write(
            "sliding_ctr",
            totals.withColumns({"ctr": ctr, "below_target": ctr < target}),
        )

    return start_stream(impressions, output, update_ctr, "append", interval)


def start_click_to_play(
    recommendations: DataFrame,
    plays: DataFrame,
    output: str,
    interval: str | None = None,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> StreamingQuery:
    """Join clicks to plays of the same viewer and title within `window`; append to `click_plays`.

    A stream-stream join would keep all rows in state and send each hot key to a single task.
    Instead, clicks and plays are appended to `moments`, which is partitioned by day. Each batch
    is joined to nearby partitions with a batch join, where Spark can split skewed keys. The join
    key includes a time bucket, which limits the candidate pairs for highly active viewers.
    """
    clicks = _select_join_events(
        recommendations.filter("clicked"), "click", "impression_id", "shown_at"
    )
    play_events = _select_join_events(plays, "play", "event_id", "event_ts")

    def append_matches(batch: DataFrame, draft: Draft) -> None:
        # Write clicks and plays to separate files so each side of the join can skip the other's.
        new_events = append_deduplicated(draft, "moments", batch, "day", apart=["side"])
        if "click_plays" in draft.tables():
            stored_events = draft.read(
                "moments", _get_dates_in_window(window, new_events)
            )
            matches = (
                _join_clicks_to_plays(new_events, stored_events, window)
                .union(_join_clicks_to_plays(stored_events, new_events, window))
                .distinct()
            )
        else:
            matches = _join_clicks_to_plays(new_events, new_events, window)
        draft.append("click_plays", matches, "day")

    return start_stream(
        clicks.union(play_events), output, append_matches, "append", interval
    )


def _select_join_events(
    rows: DataFrame, side: str, id_col: str, time_col: str
) -> DataFrame:
    columns = {
        "side": lit(side),
        "id": id_col,
        "at": time_col,
        "day": to_calendar_date(time_col),
    }
    return (
        rows.filter(is_known_viewer())
        .select(*alias_columns(columns), *JOIN_KEYS)
        .dropna()
    )


def _get_dates_in_window(window: timedelta, moments: DataFrame) -> list[str]:
    """Return the dates within `window` of any event. The list size is bounded by the date range."""
    bounds = [
        unix_date(to_calendar_date(col("at") + lit(offset)))
        for offset in (-window, window)
    ]
    epoch_days = moments.select(explode(sequence(*bounds)).alias("number"))
    return partitions_of(
        epoch_days.select(date_from_unix_date("number").alias("day")), "day"
    )


def _join_clicks_to_plays(
    click_source: DataFrame, play_source: DataFrame, window: timedelta
) -> DataFrame:
    clicks = click_source.filter("side = 'click'").selectExpr(
        "id AS impression_id", "at AS shown_at", "day", *JOIN_KEYS
    )
    plays = play_source.filter("side = 'play'").selectExpr(
        "id AS event_id", "at AS event_ts", *JOIN_KEYS
    )
    return (
        explode_time_buckets(clicks, "shown_at", window)
        .join(
            plays.withColumn("slot", time_window_start("event_ts", window)),
            [*JOIN_KEYS, "slot"],
        )
        .filter(col("event_ts").between(col("shown_at"), col("shown_at") + lit(window)))
        .select("impression_id", "event_id", "event_ts", "shown_at", *JOIN_KEYS, "day")
    )
