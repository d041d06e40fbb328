"""Poisson bootstrap for estimating the sampling variability of totals.

Resampling n units with replacement requires knowing n and a shuffle per replicate. Giving each unit
a Poisson weight is equivalent for large n and requires neither (Chamandy et al., "Estimating
Uncertainty for Massive Data Streams", 2012).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    lit,
    regr_slope,
    sequence,
    size,
    sort_array,
    stddev,
    when,
    zeroifnull,
)

from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.sampling import hashed_uniform
from cadencia.session import truncate_lineage

# The replicate for the original sample, in which every unit has weight 1.
OBSERVED_REPLICATE = 0

# With this many replicates, the standard error has a Monte Carlo error of about 3.5%.
NUM_REPLICATES = 400

# A standard deviation across replicates below this is treated as floating-point noise.
MIN_STDDEV = 1e-9

# The Poisson(1) CDF at 0, 1, 2, ..., truncated once the tail probability is below 1e-10.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def poisson_weight(uniform: Column) -> Column:
    return sum((uniform > threshold).cast("int") for threshold in POISSON_CDF)


def replicate_totals(
    units: DataFrame,
    key: str,
    replicates: int = NUM_REPLICATES,
    seed: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute weighted sums of the non-key columns per `replicate`. Rows must be unique by `key`.

    Weights are derived from a hash of the key, so they are independent of row order, partitioning
    and task retries, and consistent across tables. All replicates are summed in one pass, and each
    task emits one row per replicate. If `by` is given, sums are also grouped by those columns.
    """
    value_cols = units.drop(key, *by).columns
    return (
        units.withColumn(
            "replicate", explode(sequence(lit(OBSERVED_REPLICATE), lit(replicates)))
        )
        .withColumn("_uniform", hashed_uniform(lit(seed), key, "replicate"))
        .withColumn("_drawn", poisson_weight(col("_uniform")))
        .withColumn(
            "_weight",
            when(col("replicate") == OBSERVED_REPLICATE, 1).otherwise(col("_drawn")),
        )
        .groupBy(*by, "replicate")
        .agg(*[F.sum(col(name) * col("_weight")).alias(name) for name in value_cols])
    )


def observed_value(statistic: Column) -> Column:
    """Aggregate over replicates to get the statistic's value in the original sample."""
    return F.max(when(col("replicate") == OBSERVED_REPLICATE, statistic))


def standard_error(statistic: Column) -> Column:
    """Aggregate over resampled replicates to get the statistic's standard error, ignoring nulls."""
    return stddev(when(col("replicate") != OBSERVED_REPLICATE, statistic))


def apply_control_variate(
    statistic: Column, covariate: Column, keys: Sequence[str]
) -> Column:
    """Subtract the part of the statistic explained by a `covariate` whose true value is 0.

    This is a control variate adjustment (Deng et al., "Improving the Sensitivity of Online
    Controlled Experiments by Utilizing Pre-Experiment Data", 2013), with the slope estimated from
    each key's replicates. A null or constant covariate leaves the statistic unchanged.
    """
    key_window = Window.partitionBy(*keys)
    is_resampled = col("replicate") != OBSERVED_REPLICATE
    slope = regr_slope(when(is_resampled, statistic), covariate).over(key_window)
    has_variance = standard_error(covariate).over(key_window) > MIN_STDDEV
    return statistic - zeroifnull(when(has_variance, slope * covariate))


def simultaneous_intervals(
    replicate_stats: DataFrame,
    keys: Sequence[str],
    statistic: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each key's observed row with its `standard_error`, `low`, `high` and `p_value`.

    One in twenty pointwise 95% intervals is expected to miss. These intervals have simultaneous
    coverage, as their width is based on the maximum standardized deviation across keys in each
    replicate (Westfall and Young, "Resampling-Based Multiple Testing", 1993). `p_value` is the
    probability that any key deviates by at least as many standard errors as this one is from 0.
    A null or constant statistic gets no interval or p-value and does not widen the other
    intervals. Rows must be unique by `keys` and `replicate`.
    """
    key_window = Window.partitionBy(*keys)
    value = col(statistic)
    std_error = col("standard_error")
    scale = when(std_error > MIN_STDDEV, std_error)
    is_observed = col("replicate") == OBSERVED_REPLICATE
    with_errors = replicate_stats.withColumn(
        "standard_error", standard_error(value).over(key_window)
    )
    with_errors = truncate_lineage(
        with_errors.withColumn(
            "_stray", F.abs(value - observed_value(value).over(key_window)) / scale
        )
    )
    max_deviations = (
        with_errors.filter(~is_observed)
        .groupBy("replicate")
        .agg(F.max("_stray").alias("stray"))
    )
    sorted_deviations = col("_strays")
    num_draws = size("_strays") + 1
    margin = scale * get(
        sorted_deviations, ceil(confidence * num_draws).cast("int") - 1
    )
    num_extreme = size(
        F.filter(sorted_deviations, lambda deviation: deviation >= F.abs(value) / scale)
    )
    return (
        with_errors.filter(is_observed)
        .withColumn(
            "_strays",
            scalar_aggregate(max_deviations, sort_array(collect_list("stray"))),
        )
        .withColumns({"low": value - margin, "high": value + margin})
        .withColumn(
            "p_value", when(col("_stray").isNotNull(), (num_extreme + 1) / num_draws)
        )
        .drop("replicate", "_stray", "_strays")
    )
