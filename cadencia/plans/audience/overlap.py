"""Estimate audience intersections and differences from stored Theta sketches.

A Theta sketch retains the smallest hashes of a set, so all sketches sample viewers consistently.
This allows intersection and difference, whereas HyperLogLog sketches only support union.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from cadencia.functions.buckets import completion_bucket
from cadencia.functions.dates import week_start
from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.functions.text import split_distinct
from cadencia.sources.output import OutputFolder, publish_table

# Sketches are exact up to 2^15 viewers. Larger audiences take at most 512 KB, and the standard
# error of any estimate is at most about 0.55% of the union of the two audiences.
SKETCH_LG_K = 15

# Approximate number of sketches along each side of a tile in the pairwise comparison matrix.
TILE_SIZE = 16

SKETCH_TABLE = "audience_sketches"


def audience_sketches(plays: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Build a Theta `sketch` of known viewers per `audience` (completion bucket, week or rhythm).

    Example labels: 'bucket:0 - 25%', 'week:2025-01-06' and 'rhythm:Salsa'.
    """
    bucket = concat(lit("bucket:"), completion_bucket(watched_fraction()))
    week = concat(lit("week:"), week_start("event_date").cast("string"))
    rhythms = transform(
        split_distinct("class_rhythms"), lambda x: concat(lit("rhythm:"), x)
    )
    labels = explode(concat(array(bucket, week), coalesce(rhythms, array())))
    return (
        plays.filter(is_known_viewer())
        # Hash user IDs first because the sketch ignores empty strings.
        .select(labels.alias("audience"), xxhash64("user_id").alias("viewer"))
        .filter(col("audience").isNotNull())
        .groupBy("audience")
        .agg(theta_sketch_agg("viewer", lg_k).alias("sketch"))
    )


def update_sketches(
    plays: DataFrame, output: str, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Merge plays into the stored sketches. Reprocessing the same plays is idempotent."""
    with OutputFolder(plays.sparkSession, output).update("more plays") as transaction:
        sketches = audience_sketches(plays, lg_k)
        if SKETCH_TABLE in transaction.tables():
            grouped = sketches.union(transaction.read(SKETCH_TABLE)).groupBy("audience")
            sketches = grouped.agg(theta_union_agg("sketch", lg_k).alias("sketch"))
        return transaction.write(SKETCH_TABLE, sketches)


def estimate_group_overlap(
    sketches: DataFrame,
    labels: Sequence[str],
    other_labels: Sequence[str],
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Return one row of overlap estimates for two unions of audiences.

    For example, compare January's weekly audiences with February's.
    """
    unions = [
        theta_union_agg(when(col("audience").isin(*group_labels), col("sketch")), lg_k)
        for group_labels in (labels, other_labels)
    ]
    selected = sketches.filter(col("audience").isin(*labels, *other_labels))
    return (
        selected.agg(*unions)
        .toDF("sketch", "other_sketch")
        .select(*_overlap_estimates())
    )


def overlap_matrix(sketches: DataFrame) -> DataFrame:
    """Estimate the overlap for every ordered pair of distinct audiences.

    Each sketch is shuffled once per tile in its row and column, rather than once per pair.
    """
    grid_size = sketches.count() // TILE_SIZE + 1
    tile_row = pmod(F.hash("audience"), grid_size)
    tile_col = explode(lit(list(range(grid_size))))
    left = sketches.select(
        "audience", "sketch", tile_row.alias("row"), tile_col.alias("column")
    )
    right = left.toDF("other_audience", "other_sketch", "column", "row")
    return (
        left.join(right, ["row", "column"])
        .filter(col("audience") != col("other_audience"))
        .select("audience", "other_audience", *_overlap_estimates())
    )


def audience_overlap(plays: DataFrame, output: str) -> DataFrame:
    """Publish the `audience_sketches` table and compute the overlap matrix from it."""
    return overlap_matrix(publish_table(audience_sketches(plays), output, SKETCH_TABLE))


def _overlap_estimates() -> list[Column]:
    """Return size estimates for audience A, its intersection with B, and the difference A - B."""
    sketch_exprs = {
        "viewers_estimate": col("sketch"),
        "shared_estimate": theta_intersection("sketch", "other_sketch"),
        "only_estimate": theta_difference("sketch", "other_sketch"),
    }
    return [
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_exprs.items()
    ]
