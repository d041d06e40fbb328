"""Point-in-time viewer and video features for each recommendation impression.

Plays and impressions are unioned into a timeline per viewer, video and viewer-video pair. Each
impression takes the running totals as of its timestamp, which avoids the row explosion of a join.
Regular keys are shuffled once and aggregated with windows; viewers and their pairs share a shuffle.
Hot viewers and videos are range-partitioned and aggregated across many tasks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    grouping,
    isnotnull,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from cadencia.functions.columns import alias_columns
from cadencia.functions.dates import epoch
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.cumulative import running_totals
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.partitioning import repartition_for_workload
from cadencia.operators.reshape import explode_rows
from cadencia.session import materialize_as_parquet, new_scratch_path

RECENT_WINDOW = timedelta(hours=168)
RECENT_WINDOW_MICROSECONDS = RECENT_WINDOW // timedelta(microseconds=1)

# A viewer or video with more plays and impressions than this is too large for a single task.
HOT_KEY_ROW_THRESHOLD = 250_000

# Writing a row costs several times as much as reading it, so only materialize small subsets.
MATERIALIZE_FRACTION = 0.25

METRIC_COLUMNS = ("plays", "recent_plays", "watched_sum", "watched_count")
METRICS_BY_SCOPE = {
    "viewer": METRIC_COLUMNS,
    "video": METRIC_COLUMNS,
    "pair": ("plays",),
}

# Maps each scope to its partition key columns.
Scopes = Mapping[str, Sequence[str]]
VIEWER_SCOPES = {"viewer": ["user_id"], "pair": ["user_id", "video_name"]}
TITLE_SCOPES = {"video": ["video_name"]}


def impression_history(
    recommendations: DataFrame,
    plays: DataFrame,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Compute viewer, video and pair play counts and mean completion per timestamped impression.

    Only plays received before the impression are counted, to prevent data leakage in model
    training. Features ending in `_7d` count plays received in the preceding 168 hours.
    `hot_key_threshold` only affects how the work is partitioned.
    """
    moments = _build_event_timeline(recommendations, plays)
    in_viewer_scope = is_known_viewer()
    # Impressions with no viewer or video go to the video scope, under a null key with no plays.
    in_video_scope = col("video_name").isNotNull() | (
        _is_impression() & ~in_viewer_scope.eqNullSafe(True)
    )
    hot_key_counts = _count_hot_key_rows(moments, hot_key_threshold)
    sizes = dict(hot_key_counts.groupBy("key").sum("length").collect())
    partial_totals = [
        *_compute_scope_totals(
            moments.filter(in_viewer_scope),
            "user_id",
            VIEWER_SCOPES,
            hot_key_counts,
            sizes,
        ),
        *_compute_scope_totals(
            moments.filter(in_video_scope),
            "video_name",
            TITLE_SCOPES,
            hot_key_counts,
            sizes,
        ),
    ]
    totals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_totals
    )

    def get_total(scope: str, metric: str) -> Column:
        return zeroifnull(F.max(f"{scope}_{metric}"))

    agg_exprs = {"clicked": bool_or(col("clicked").eqNullSafe(True))}
    for scope in ("viewer", "video"):
        mean_watched = try_divide(
            get_total(scope, "watched_sum"), get_total(scope, "watched_count")
        )
        agg_exprs[f"{scope}_plays"] = get_total(scope, "plays")
        agg_exprs[f"{scope}_plays_7d"] = get_total(scope, "recent_plays")
        agg_exprs[f"{scope}_mean_watched"] = mean_watched
    agg_exprs["pair_plays"] = get_total("pair", "plays")
    return totals.groupBy("impression_id").agg(*alias_columns(agg_exprs))


def _build_event_timeline(recommendations: DataFrame, plays: DataFrame) -> DataFrame:
    """Union impressions and plays (`plays` = 1). `at` is the time shown or received, in microseconds."""

    def to_epoch_micros(timestamp_column: str) -> Column:
        seconds = (col(timestamp_column) - epoch()).cast("decimal(19, 6)")
        return (seconds * 1_000_000).cast("long").alias("at")

    fraction = col("video_watched_percentage")
    valid_fraction = when(fraction.between(0, 1), fraction).alias("watched")
    impressions = recommendations.filter(col("shown_at").isNotNull()).select(
        "impression_id", "clicked", "user_id", "video_name", to_epoch_micros("shown_at")
    )
    play_events = plays.select(
        "user_id",
        "video_name",
        to_epoch_micros("received_at"),
        lit(1).alias("plays"),
        valid_fraction,
    )
    return impressions.unionByName(play_events, allowMissingColumns=True)


def _is_impression() -> Column:
    return col("plays").isNull()


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))


def _count_hot_key_rows(moments: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Count the rows (`length`) of each hot key in one pass. `key` holds the key column's name.

    An extra row, with `key` set to 'all', holds the total event count.
    """
    by_viewer = grouping("user_id") == 0
    by_video = grouping("video_name") == 0
    key = when(by_viewer, "user_id").when(by_video, "video_name").otherwise("all")
    grouped = moments.groupingSets(
        [["user_id"], ["video_name"], []], "user_id", "video_name"
    )
    row_counts = grouped.agg(key.alias("key"), count("*").alias("length"))
    is_eligible_key = is_known_viewer() | (col("key") == "video_name")
    is_hot_key = is_eligible_key & (col("length") > hot_key_threshold)
    return broadcast_if_small(row_counts.filter(is_hot_key | (col("key") == "all")))


def _compute_scope_totals(
    moments: DataFrame,
    key: str,
    scopes: Scopes,
    hot_key_counts: DataFrame,
    sizes: Mapping[str, int],
) -> list[DataFrame]:
    """Return DataFrames that together hold each impression's totals for the scopes sharing `key`."""
    hot_keys = hot_key_counts.filter(col("key") == key).select(key)
    total_rows = sizes.get("all", 0)
    regular_events = repartition_for_workload(
        lookup_join(moments, hot_keys, [key], "left_anti"), [key], total_rows
    )
    partial_totals = [_sum_over_windows(regular_events, scopes)]
    if key in sizes:
        hot_events = lookup_join(moments, hot_keys, [key], "left_semi")
        # Each scope scans these rows twice: to pick range boundaries, then to partition them.
        # For a single scope, materializing costs more than the scan it saves.
        if len(scopes) > 1 and sizes[key] <= MATERIALIZE_FRACTION * total_rows:
            hot_events = materialize_as_parquet(
                hot_events, new_scratch_path(hot_events.sparkSession, "busy-lines")
            )
        partial_totals += [
            _sum_over_range_partitions(hot_events, scope, keys)
            for scope, keys in scopes.items()
        ]
    return partial_totals


def _sum_over_windows(moments: DataFrame, scopes: Scopes) -> DataFrame:
    totals = {}
    for scope, keys in scopes.items():
        window = Window.partitionBy(*keys).orderBy("at")
        prior_window = window.rangeBetween(Window.unboundedPreceding, -1)
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -RECENT_WINDOW_MICROSECONDS - 1
        )
        plays = count("plays").over(prior_window)
        sums = {
            "plays": plays,
            "recent_plays": plays - count("plays").over(expired_window),
            "watched_sum": F.sum("watched").over(prior_window),
            "watched_count": count("watched").over(prior_window),
        }
        has_keys = _has_non_null_keys(keys)
        totals |= {
            f"{scope}_{metric}": when(has_keys, sums[metric])
            for metric in METRICS_BY_SCOPE[scope]
        }
    return _impressions(moments, totals)


def _sum_over_range_partitions(
    moments: DataFrame, scope: str, keys: Sequence[str]
) -> DataFrame:
    timestamp = col("at")
    plays = col("plays")
    watched = col("watched")
    metrics = METRICS_BY_SCOPE[scope]
    # A play increments the totals when received and decrements `recent_plays` when it expires.
    deltas = [(timestamp, plays, plays, watched, watched.isNotNull().cast("int"))]
    if "recent_plays" in metrics:
        deltas.append(
            (timestamp + RECENT_WINDOW_MICROSECONDS, 0, -zeroifnull(plays), 0, 0)
        )
    # Salt the sort key so plays with one timestamp can span partitions. No total is read between ties.
    tie_breaker = pmod(F.hash("user_id", "video_name", "watched"), 1024).alias(
        "tie_breaker"
    )
    delta_rows = explode_rows(
        dict(zip(("at", *METRIC_COLUMNS), delta)) for delta in deltas
    )
    passthrough_columns = [*keys, "impression_id", "clicked"]
    timeline = (
        moments.filter(_has_non_null_keys(keys) | _is_impression())
        .select(*passthrough_columns, tie_breaker, delta_rows)
        .filter(~col("recent_plays").eqNullSafe(0))
        .select(*passthrough_columns, "tie_breaker", "at", *metrics)
    )
    # Impressions sort first on ties, so their totals exclude deltas with the same timestamp.
    order_by = ["at", asc_nulls_last("impression_id"), "tie_breaker"]
    totals = {f"{scope}_{metric}": col(f"running_{metric}") for metric in metrics}
    return _impressions(running_totals(timeline, order_by, metrics, keys), totals)


def _impressions(moments: DataFrame, totals: dict[str, Column]) -> DataFrame:
    impressions = moments.withColumns(totals).filter(col("impression_id").isNotNull())
    return impressions.select("impression_id", "clicked", *totals)
