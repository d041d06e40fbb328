"""Concurrent stream metrics for capacity planning."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, struct, when

from cadencia.functions.plays import is_plottable, watched_minutes
from cadencia.operators.cumulative import running_totals
from cadencia.operators.reshape import explode_rows
from cadencia.periods import LAUNCH_COMPARISON, Period

# Times are integer microsecond offsets from the start of the period.
MICROS_PER_SECOND = 1_000_000
HOUR = 3600 * MICROS_PER_SECOND


def concurrent_plays(
    plays: DataFrame, period: Period = LAUNCH_COMPARISON.span
) -> DataFrame:
    """Return each hour's peak concurrency, the time it was first reached, and mean concurrency.

    A play covers the half-open interval [start, start + minutes watched). This sweep line emits +1
    at the start and -1 at the end, regardless of duration; the running total is the concurrency.
    """
    period_start = lit(period.first).cast("timestamp_ntz")
    hours = plays.sparkSession.range(24 * period.days, numPartitions=1)
    deltas = (
        _concurrency_deltas(plays, period_start, 24 * period.days * HOUR)
        .union(hours.select(col("id") * HOUR, lit(0)))
        .groupBy("at")
        .agg(F.sum("step").alias("plays"))
    )
    offset = col("at")
    concurrency = col("running_plays")
    # Weight each hour's initial concurrency by the full hour, and later deltas by the time remaining.
    play_micros = when(offset % HOUR == 0, concurrency).otherwise(col("plays")) * (
        HOUR - offset % HOUR
    )

    def offset_to_timestamp(micros: Column) -> Column:
        return period_start + lit(timedelta(microseconds=1)) * micros

    return (
        running_totals(deltas, ["at"], ["plays"])
        .groupBy(offset_to_timestamp(offset - offset % HOUR).alias("hour_start"))
        .agg(
            F.max(concurrency).alias("peak_plays"),
            offset_to_timestamp(
                F.min(when(concurrency > 0, struct(-concurrency, offset)))["at"]
            ).alias("peak_at"),
            (F.sum(play_micros.cast("decimal(28)")).cast("double") / HOUR).alias(
                "mean_plays"
            ),
        )
    )


def _concurrency_deltas(
    plays: DataFrame, period_start: Column, period_micros: int
) -> DataFrame:
    """Clip each play to [0, `period_micros`) and emit its start and end deltas as `(at, step)`."""
    start = (
        (col("event_ts") - period_start).cast("decimal(20, 6)") * MICROS_PER_SECOND
    ).cast("bigint")
    # Cap the duration before converting it to an integer, since extreme lengths could overflow.
    duration = least(
        watched_minutes() * (60 * MICROS_PER_SECOND), period_micros + HOUR - start
    )
    return (
        plays.filter(col("event_ts").isNotNull() & is_plottable())
        .filter("video_length_min > 0 AND video_watched_percentage > 0")
        .select(
            greatest(start, lit(0)).alias("since"),
            least(start + floor(duration + 0.5), lit(period_micros)).alias("until"),
        )
        .filter("since < until")
        .select(
            explode_rows(
                [{"at": col("since"), "step": 1}, {"at": col("until"), "step": -1}]
            )
        )
        .filter(col("at") < period_micros)
    )
