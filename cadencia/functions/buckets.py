"""Ordinal buckets for completion, engagement, age and activity."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, count_if, greatest, lit, nullif, when

from cadencia.functions.columns import ColumnOrName, as_column
from cadencia.functions.missing import nan_to_null

# Completion bucket edges, as fractions watched, and their report labels.
COMPLETION_EDGES = (0, 0.25, 0.5, 0.75, 1)
COMPLETION_LABELS = ("0 - 25%", "25 - 50%", "50 - 75%", "75 - 100%")

# Dashboard labels for abandoned, low, medium and complete plays.
ENGAGEMENT_LABELS = (
    "Abandono (0%)",
    "Bajo (1-50%)",
    "Medio (51-99%)",
    "Completo (100%)",
)

# Lower bound of each age band, in years, and its dashboard label.
AGE_EDGES = (18, 25, 35, 50)
AGE_LABELS = ("18-24 Años", "25-34 Años", "35-49 Años", "50+ Años")

# Minimum classes per week for low, medium and high activity.
ACTIVITY_EDGES = (0, 3, 6)
ACTIVITY_LABELS = ("Baja", "Media", "Alta")

# Class intensities, in ascending order.
INTENSITIES = ("Low", "Medium", "High")


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    close_last: bool = False,
) -> Column:
    """Return the label of the half-open interval `[edges[i], edges[i + 1])` containing the value.

    Out-of-range values map to null. The last edge is exclusive unless `close_last` is set.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("There must be exactly one more edge than labels.")
    value = as_column(value)
    is_above_range = value > edges[-1] if close_last else value >= edges[-1]
    bucket = when(is_above_range, None)
    for lower_bound, label in reversed(list(zip(edges, labels))):
        bucket = bucket.when(value >= lower_bound, label)
    return bucket


def bin_index(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the number of edges at or below the value, or null for null and NaN."""
    value = nan_to_null(value)
    return sum((value >= edge).cast("int") for edge in edges)


def completion_bucket(fraction: ColumnOrName, close_last: bool = False) -> Column:
    """Bucket the fraction watched into quarters. Set `close_last` to include completed plays."""
    return bucketize(fraction, COMPLETION_EDGES, COMPLETION_LABELS, close_last)


def engagement_bucket(fraction: ColumnOrName) -> Column:
    """Label the fraction watched as abandoned, low, medium or complete; null if it is negative."""
    abandoned, low, medium, complete = ENGAGEMENT_LABELS
    fraction = nan_to_null(fraction)
    return (
        when(fraction >= 1, complete)
        .when(fraction > 0.5, medium)
        .when(fraction > 0, low)
        .when(fraction == 0, abandoned)
    )


def age_band(age: ColumnOrName) -> Column:
    """Return the age band label, or null for minors."""
    return bucketize(age, (*AGE_EDGES, math.inf), AGE_LABELS)


def activity_level(classes_per_week: ColumnOrName) -> Column:
    return bucketize(classes_per_week, (*ACTIVITY_EDGES, math.inf), ACTIVITY_LABELS)


def dominant_level(counts: Mapping[str, ColumnOrName]) -> Column:
    """Return the level with the highest count, or null if all counts are 0.

    Tied levels are concatenated in the order of `counts`, as in 'Medium/High'.
    """
    max_count = greatest(*counts.values(), lit(1))
    top_levels = [
        when(as_column(count) == max_count, level) for level, count in counts.items()
    ]
    return nullif(concat_ws("/", *top_levels), lit(""))


def most_frequent_category(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Aggregate a group to its most frequent level, ignoring values not in `levels`."""
    return dominant_level(
        {level: count_if(as_column(value) == level) for level in levels}
    )
