"""Exact percentiles and ranks of continuous values.

Spark's `percentile` keeps every distinct value of a group in one task's memory. That suits
low-cardinality data such as counts and dates. These operators count equal values first and rank
them with `running_totals`, so neither a large group nor a very frequent value overloads one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from cadencia.operators.cumulative import running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with its cumulative count.

    `rows` is the frequency of the value, `running_rows` the number of values at or below it,
    `total_rows` the size of the group and `group_mean` its mean. `weight` names a column holding
    the number of observations that each input row represents.
    """
    counts = (
        df.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg((F.sum(weight) if weight else count("*")).alias("rows"))
        .withColumn("mass", col("value") * col("rows"))
    )
    return running_totals(counts, ["value"], ["rows", "mass"], keys).select(
        *keys,
        "value",
        "rows",
        "running_rows",
        "total_rows",
        (col("total_mass") / col("total_rows")).alias("group_mean"),
    )


def interpolated_percentile(fraction: float) -> Column:
    """Aggregate `compute_cumulative_counts` to the value at zero-based rank `fraction * (n - 1)`."""
    rank = (col("total_rows") - 1) * float(fraction)
    lower = F.min(when(col("running_rows") > floor(rank), col("value")))
    upper = F.min(when(col("running_rows") > ceil(rank), col("value")))
    upper_weight = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def describe_values(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count, mean, sample stddev, range and exact percentiles of `value` per group."""
    squared_deviations = F.sum(col("rows") * (col("value") - col("group_mean")) ** 2)
    return (
        compute_cumulative_counts(df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("value_count"),
            F.max("group_mean").alias("mean"),
            sqrt(try_divide(squared_deviations, F.sum("rows") - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *[
                interpolated_percentile(p).alias(name)
                for name, p in percentiles.items()
            ],
            F.max("value").alias("maximum"),
        )
    )
