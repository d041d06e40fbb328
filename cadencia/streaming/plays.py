"""Streaming aggregations over play events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cadencia.functions.buckets import bin_index
from cadencia.functions.numbers import sum_or_zero
from cadencia.functions.plays import is_known_viewer, watched_fraction, watched_minutes
from cadencia.operators.reshape import explode_rows
from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.monitoring.drift import DRIFT_BIN_EDGES, compute_psi
from cadencia.session import persisted
from cadencia.sources.output import Draft, OutputFolder, partitions_of
from cadencia.streaming.sink import start_stream

# Minimum watched fraction for a play to count as completed.
COMPLETED_FRACTION = 0.9

# The partition count must not change for an existing table.
NUM_VIEWER_PARTITIONS = 32

MONITORED_COLUMN = "video_watched_percentage"


def start_viewer_totals(
    plays: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `viewer_totals`: each viewer's running totals and most recently played video.

    Recency is based on event time, so a late-arriving play cannot overwrite a newer one. Viewers
    are hash-partitioned into `part`, and each batch rewrites only the partitions with updates.
    """
    has_ts_and_video = col("event_ts").isNotNull() & col("video_name").isNotNull()
    latest_play = F.max(when(has_ts_and_video, struct("event_ts", "video_name")))
    totals = (
        plays.filter(is_known_viewer())
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            count_if(watched_fraction() >= COMPLETED_FRACTION).alias("completed_plays"),
            sum_or_zero(watched_minutes()).alias("watched_minutes"),
            latest_play["event_ts"].alias("last_played_at"),
            latest_play["video_name"].alias("last_video"),
        )
    )

    def upsert(batch: DataFrame, draft: Draft) -> None:
        partition_id = pmod(xxhash64("user_id"), NUM_VIEWER_PARTITIONS)
        with persisted(batch.withColumn("part", partition_id)) as updates:
            partitions = partitions_of(updates, "part")
            existing = draft.read_or_empty("viewer_totals", updates, partitions)
            unchanged = existing.join(updates, "user_id", "left_anti")
            draft.rewrite(
                "viewer_totals", unchanged.unionByName(updates), "part", partitions
            )

    return start_stream(totals, output, upsert, "update", interval)


def _bin_counts() -> Column:
    """Aggregate play counts per completion bin into an array, with the missing-value bin last."""
    edges = DRIFT_BIN_EDGES[MONITORED_COLUMN]
    bin_id = bin_index(MONITORED_COLUMN, edges)
    counts = [count_if(bin_id.eqNullSafe(i)) for i in (*range(len(edges) + 1), None)]
    return array(*counts).alias("bin_counts")


def store_drift_baseline(
    plays: DataFrame, output: str, periods: Comparison = LAUNCH_COMPARISON
) -> None:
    """Write the baseline completion histogram only if absent: past drift scores depend on it."""
    folder = OutputFolder(plays.sparkSession, output)
    if "baseline" not in folder.tables():
        with folder.replace("baseline") as draft:
            draft.write(
                "baseline", plays.filter(periods.baseline.covers()).agg(_bin_counts())
            )


def start_drift_monitor(
    plays: DataFrame,
    output: str,
    interval: str | None = None,
    periods: Comparison = LAUNCH_COMPARISON,
) -> StreamingQuery:
    """Maintain `daily_drift`: the PSI of each day's completion against the stored baseline.

    Covers every day from the start of the current period. Late plays update their event date's row.
    """
    baseline = (
        OutputFolder(plays.sparkSession, output).read("baseline").first().bin_counts
    )
    current_plays = plays.filter(col("event_date") >= periods.current.first)

    def write_daily_drift(counts: DataFrame, draft: Draft) -> None:
        bins = explode_rows(
            {"baseline": baseline_count, "current": col("bin_counts")[bin_id]}
            for bin_id, baseline_count in enumerate(baseline)
        )
        daily_psi = compute_psi(counts.select("event_date", bins), "event_date")
        draft.write("daily_drift", daily_psi.withColumnRenamed("current_rows", "plays"))

    daily_counts = current_plays.groupBy("event_date").agg(_bin_counts())
    return start_stream(daily_counts, output, write_daily_drift, "complete", interval)
