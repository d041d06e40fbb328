"""Sessionization, adjacent-event lookups and as-of joins.

A window over all events of a key would send a hot key to a single task. Each operator here
first splits the timeline into fixed-width buckets. A window then covers either one bucket of a
key, or one or two rows per bucket of a key, and the bucket count is bounded by the time range.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cadencia.functions.dates import time_window_start
from cadencia.functions.numbers import sum_or_zero
from cadencia.operators.joins import lookup_join
from cadencia.operators.partitioning import repartition_for_workload
from cadencia.operators.reshape import explode_rows
from cadencia.session import truncate_lineage


def aggregate_time_buckets(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the start time, end time and summed measures per key and bucket (batch or streaming).

    The bucket width equals the session gap, so a bucket never contains two sessions.
    """
    return (
        events.withColumn("slot", time_window_start(time_col, gap))
        .groupBy(key, "slot")
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *[sum_or_zero(measure).alias(name) for name, measure in measures.items()],
        )
    )


def merge_buckets_into_sessions(
    buckets: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Merge `aggregate_time_buckets` rows at most `gap` apart into sessions, numbered per key from 1.

    The input may include existing sessions, and these may overlap the buckets.
    """
    measure_cols = buckets.drop(key, "slot", "started_at", "ended_at").columns
    window = Window.partitionBy(key).orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = col("started_at") <= prev_end + lit(gap)
    return (
        buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in measure_cols],
        )
    )


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and session, where inactivity longer than `gap` ends a session."""
    return merge_buckets_into_sessions(
        aggregate_time_buckets(events, key, time_col, gap, measures), key, gap
    )


def with_previous_event(
    events: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str],
    lookback: timedelta,
    reaches_per_slot: int = 8,
) -> DataFrame:
    """Add `previous`: the time and tie-breakers of the key's preceding event, if within `lookback`.

    Events must be unique by those columns. Events near the end of a bucket are replicated into
    the next one, so a single window finds every predecessor.
    """
    order_cols = [time_col, *tie_breakers]
    bucket_width = lookback * reaches_per_slot
    event_bucket = col("_own_slot")
    next_bucket = col("_own_slot") + lit(bucket_width)
    overlap_bucket = when(col(time_col) + lit(lookback) >= next_bucket, next_bucket)
    bucket_window = Window.partitionBy(key, "_slot").orderBy(*order_cols)
    within_lookback = col(time_col) <= col("previous")[time_col] + lit(lookback)
    return (
        events.withColumn("_own_slot", time_window_start(time_col, bucket_width))
        .withColumn("_slot", explode(array(event_bucket, overlap_bucket)))
        .filter(col("_slot").isNotNull())
        .withColumn("previous", lag(struct(*order_cols)).over(bucket_window))
        .filter(col("_slot") == event_bucket)
        .withColumn("previous", when(within_lookback, col("previous")))
        .drop("_slot", "_own_slot")
    )


def with_nearest_values(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Add the key's last non-null value at or `before` each row's time, and its first `after` it.

    Rows must be unique by key and time. The search distance is unbounded: if a bucket has no value
    in one direction, it falls back to a second window over one row per bucket.
    """

    def build_fill_columns(
        window: WindowSpec, last_col: str, first_col: str, include_current: int
    ) -> dict[str, Column]:
        # Use expanding frames in both directions; a shrinking frame is recomputed for every row.
        preceding = window.orderBy(time_col).rowsBetween(
            Window.unboundedPreceding, include_current - 1
        )
        following = window.orderBy(desc(time_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            "before": last(last_col, ignorenulls=True).over(preceding),
            "after": last(first_col, ignorenulls=True).over(following),
        }

    bucketed = truncate_lineage(
        df.withColumn("_slot", time_window_start(time_col, bucket_width))
    )
    observed_at = when(col(value_col).isNotNull(), col(time_col))
    across_buckets = (
        bucketed.groupBy(key, "_slot")
        .agg(
            max_by(value_col, observed_at).alias("last"),
            min_by(value_col, observed_at).alias("first"),
        )
        .withColumnRenamed("_slot", time_col)
        .select(
            key,
            time_col,
            *build_fill_columns(
                Window.partitionBy(key), "last", "first", include_current=0
            ).values(),
        )
        .toDF(key, "_slot", "_before", "_after")
    )
    within_bucket = bucketed.withColumns(
        build_fill_columns(
            Window.partitionBy(key, "_slot"), value_col, value_col, include_current=1
        )
    )
    return lookup_join(within_bucket, across_buckets, [key, "_slot"]).select(
        *df.columns,
        *[coalesce(name, f"_{name}").alias(name) for name in ("before", "after")],
    )


def explode_time_buckets(
    df: DataFrame, time_col: str, lookahead: timedelta
) -> DataFrame:
    """Emit each row twice, with `slot` set to each bucket that its `lookahead` interval overlaps."""
    return df.withColumn("slot", time_window_start(time_col, lookahead)).withColumn(
        "slot", explode(array("slot", col("slot") + lit(lookahead)))
    )


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    tolerance: timedelta,
    tick_width: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Join each distinct probe to the earliest event at or after it, within `tolerance`.

    The event must have the same keys and is returned in the struct `match`, null if there is none.
    Both bounds are inclusive, and ties go to the event whose other columns sort first.

    Probes and events are sorted together, which avoids generating all pairs. A probe searches the
    timestamps in its own tick (a sub-bucket of `tick_width`) and the later ticks of the buckets in
    range. A window has one row per timestamp or tick, even when a key has a large burst of rows.
    """

    def explode_search_points(search_tick: Column) -> Column:
        return explode_rows(
            [
                {"_among": "instants", "_span": col("_tick"), "_at": col("_time")},
                {"_among": "ticks", "_span": col("slot"), "_at": search_tick},
            ]
        )

    def with_ticks(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumns(
            {"_time": col(time_col), "_tick": time_window_start(time_col, tick_width)}
        )

    bucket_keys = [*keys, "slot"]
    point_keys = [*keys, "_among", "_span", "_at"]
    # Each probe expands to two search points in each of two buckets, sorted in the same task.
    distinct_probes = repartition_for_workload(
        probes, probes.columns, 4 * probes.count()
    ).distinct()
    bucketed_probes = explode_time_buckets(distinct_probes, probe_time_col, tolerance)
    probe_points = with_ticks(bucketed_probes, probe_time_col).select(
        *probes.columns, explode_search_points(col("_tick") + lit(tick_width))
    )
    # Keep only the buckets that a probe searches, to avoid sorting the rest.
    bucketed_events = events.withColumn(
        "slot", time_window_start(event_time_col, tolerance)
    )
    candidate_events = lookup_join(
        bucketed_events,
        bucketed_probes.select(*bucket_keys).distinct(),
        bucket_keys,
        "semi",
    )
    event_struct = struct(event_time_col, *events.drop(*keys, event_time_col).columns)
    event_points = with_ticks(candidate_events, event_time_col).select(
        *keys, event_struct.alias("match"), explode_search_points(col("_tick"))
    )
    lookahead_window = Window.partitionBy(*keys, "_among", "_span").orderBy(desc("_at"))
    matches = (
        event_points.unionByName(
            probe_points.select(*point_keys), allowMissingColumns=True
        )
        .groupBy(*point_keys)
        .agg(F.min("match").alias("match"))
        .withColumn("match", F.min("match").over(lookahead_window))
        .filter(col("match").isNotNull())
    )
    within_tolerance = col("match")[event_time_col] <= col(probe_time_col) + lit(
        tolerance
    )
    return (
        lookup_join(probe_points, matches, point_keys, "left")
        .groupBy(*probes.columns)
        .agg(F.min(when(within_tolerance, col("match"))).alias("match"))
    )
