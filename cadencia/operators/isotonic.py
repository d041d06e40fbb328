"""Grouped isotonic regression: fit non-decreasing curves that map scores to success rates.

Adjacent scores are pooled until their rates strictly increase. The pooling order does not matter,
so each score range is pooled in its own task, and only the resulting pools are merged per group.
Their rates are distinct fractions, so a range of n trials produces at most O(n^(2/3)) pools.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cadencia.functions.missing import is_finite
from cadencia.operators.joins import broadcast_if_small
from cadencia.operators.reshape import explode_rows
from cadencia.session import register_pickle_by_value

# Number of bins between 0 and 1 used to range-join scores to curve segments.
NUM_SCORE_BINS = 1024


def fit_isotonic(
    counts: DataFrame, key: str, score_col: str, trials_col: str, successes_col: str
) -> DataFrame:
    """Fit a least-squares isotonic curve per key. `counts` must be unique by key and score.

    Each output row is one level of a curve: the score range from `low` to `high`, its `trials` and
    `successes`, and the `rate`. Scores must be finite.
    """
    register_pickle_by_value(__name__)
    points = (
        counts.filter(col(trials_col) > 0)
        .select(key, score_col, score_col, trials_col, successes_col)
        .toDF(key, "low", "high", "trials", "successes")
    )
    pools = points.repartitionByRange(key, "low").sortWithinPartitions(key, "low")
    pools = pools.mapInArrow(_pool_adjacent_violators, points.schema)
    pools = pools.repartition(key).sortWithinPartitions(key, "low")
    pools = pools.mapInArrow(_pool_adjacent_violators, points.schema)
    return pools.withColumn("rate", col("successes") / col("trials"))


def apply_isotonic(
    df: DataFrame, curves: DataFrame, key: str, score_col: str, output_col: str
) -> DataFrame:
    """Add each row's fitted rate, interpolated linearly between levels and clamped beyond them.

    The result is null if the key has no curve or the score is not finite. Scores outside 0 to 1
    are handled correctly, but each is compared with every segment in its boundary bin.
    """
    segments = broadcast_if_small(
        _build_linear_segments(curves, key).select(struct("*").alias("_piece"))
    )
    score, segment = col(score_col), col("_piece")
    start, end, start_rate, end_rate = (
        segment[name] for name in ("start", "end", "first", "last")
    )
    join_conditions = [
        col(key) == segment[key],
        _cell(score) == segment["cell"],
        score >= start,
        score < end,
    ]
    # Cap the value so that rounding error cannot push it above the next level.
    interpolated = least(
        start_rate + (end_rate - start_rate) * ((score - start) / (end - start)),
        end_rate,
    )
    value = when(start_rate == end_rate, start_rate).otherwise(interpolated)
    joined = df.join(segments, [*join_conditions, is_finite(score)], "left")
    return joined.withColumn(output_col, value).drop("_piece")


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pool one sorted partition. Rates are compared exactly, by integer cross-multiplication."""
    pools = []
    for batch in batches:
        for key, low, high, trials, successes in zip(*batch.to_pydict().values()):
            while pools and pools[-1][0] == key:
                _, prev_low, _, prev_trials, prev_successes = pools[-1]
                if prev_successes * trials < successes * prev_trials:
                    break
                pools.pop()
                low, trials = prev_low, trials + prev_trials
                successes += prev_successes
            pools.append((key, low, high, trials, successes))
    if pools:
        yield pa.record_batch(list(map(list, zip(*pools))), schema=batch.schema)


def _cell(score: Column) -> Column:
    return floor(least(greatest(score, lit(0.0)), lit(1.0)) * NUM_SCORE_BINS)


def _build_linear_segments(curves: DataFrame, key: str) -> DataFrame:
    """Split the curves into linear segments, with one row per segment and overlapping score bin."""
    window = Window.partitionBy(key).orderBy("low")
    is_first = lag("low").over(window).isNull()
    boundary_cols = {
        "from": when(is_first, -math.inf).otherwise(col("low")),
        "next_low": lead("low", default=math.inf).over(window),
        "next_rate": coalesce(lead("rate").over(window), "rate"),
    }
    flat_cols = ("from", "high", "rate", "rate")
    slope_cols = ("high", "next_low", "rate", "next_rate")
    segment_rows = explode_rows(
        dict(zip(("start", "end", "first", "last"), map(col, cols)))
        for cols in (flat_cols, slope_cols)
    )
    bins = explode(sequence(_cell(col("start")), _cell(col("end"))))
    segments = curves.withColumns(boundary_cols).select(key, segment_rows)
    return segments.filter(col("start") < col("end")).withColumn("cell", bins)
