"""Approximate distinct viewer counts for any period from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from cadencia.functions.dates import week_start
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.reshape import explode_rows
from cadencia.sources.output import publish_table

# 2^15 HyperLogLog registers: at most 32 KB per day, with a standard error of about 0.6%.
SKETCH_LG_K = 15


def daily_viewer_sketches(plays: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of viewers for each day."""
    # Hash user IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_LG_K)
    return (
        plays.filter(is_known_viewer() & col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(count("*").alias("plays"), sketch.alias("sketch"))
    )


def estimate_distinct_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and total distinct viewers without rescanning the plays."""
    grains = {"day": col("event_date"), "week": week_start("event_date"), "all": None}
    periods = explode_rows(
        {"grain": grain, "start": start} for grain, start in grains.items()
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("event_date")).alias("period_start"),
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers_estimate"),
        )
        .drop("start")
    )


def approx_active_viewers(plays: DataFrame, output: str) -> DataFrame:
    """Publish daily sketches to `viewer_sketches` and estimate distinct viewers from that table."""
    stored_sketches = publish_table(
        daily_viewer_sketches(plays), output, "viewer_sketches"
    )
    return estimate_distinct_viewers(stored_sketches)
