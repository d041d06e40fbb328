"""Data drift metrics that compare column distributions against a baseline period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from cadencia.functions.buckets import AGE_EDGES, bin_index
from cadencia.operators.cumulative import running_totals
from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.reshape import explode_rows, reindex_labels, unpivot_numeric
from cadencia.periods import LAUNCH_COMPARISON, Comparison

DRIFT_BIN_EDGES = {
    "video_watched_percentage": (0.25, 0.5, 0.75, 1),
    "video_rating": (0.25, 0.5, 0.75, 1),
    "video_length_min": (10, 20, 30, 45),
    "event_hour": (6, 12, 18),
    "user_age": AGE_EDGES,
}

CONTINUOUS_COLUMNS = ("video_watched_percentage", "video_length_min", "video_rating")

TEXT_COLUMNS = ("user_country", "user_gender_identity", "video_name", "class_intensity")

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-6


def alert_level(psi: Column) -> Column:
    """Map a PSI value to no, moderate or high drift using the standard thresholds."""
    return (
        when(psi < 0.1, "Ninguna")
        .when(psi < 0.25, "Moderada")
        .when(psi >= 0.25, "Alta")
    )


def _psi_contribution(baseline_share: Column, current_share: Column) -> Column:
    """Return one bin's contribution to the PSI, or null if either share is null."""
    baseline, current = (
        when(share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(share)
        for share in (baseline_share, current_share)
    )
    return (current - baseline) * log(current / baseline)


def compute_psi(bin_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the population stability index `psi` and its `alert` level for each key.

    `bin_counts` has a few rows per key, each with a bin's `baseline` and `current` counts. The result
    also includes `current_rows`. `psi` and `alert` are null if either period has no rows.
    """
    key_window = Window.partitionBy(*keys)
    shares = [
        try_divide(phase, F.sum(phase).over(key_window))
        for phase in ("baseline", "current")
    ]
    return (
        bin_counts.withColumn("drift", _psi_contribution(*shares))
        .groupBy(*keys)
        .agg(F.sum("current").alias("current_rows"), F.sum("drift").alias("psi"))
        .withColumn("alert", alert_level(col("psi")))
    )


def count_per_period(df: DataFrame, periods: Comparison, *keys: str) -> DataFrame:
    """Count rows per key in the `baseline` and `current` periods."""
    counts = [
        count_if(period.covers()).alias(phase)
        for phase, period in periods.phases.items()
    ]
    return df.groupBy(*keys).agg(*counts)


def binned_columns(
    plays: DataFrame, edges: Mapping[str, Sequence[float]] = DRIFT_BIN_EDGES
) -> DataFrame:
    """Return one `(event_date, column_name, bin)` row per play and column in `edges`."""
    bins = explode_rows(
        {"column_name": name, "bin": bin_index(name, edges[name])} for name in edges
    )
    return plays.select("event_date", bins)


def drift_alert(
    plays: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    edges: Mapping[str, Sequence[float]] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute the PSI and alert level for each column, binned by `edges`.

    Missing values get a separate bin, so a column that stops being populated also triggers an alert.
    """
    binned = binned_columns(plays.filter(periods.covers()), edges)
    bin_counts = count_per_period(binned, periods, "column_name", "bin")
    psi_by_column = compute_psi(bin_counts, "column_name").drop("current_rows")
    return reindex_labels(psi_by_column, "column_name", list(edges))


def categorical_drift(
    plays: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    columns: Sequence[str] = TEXT_COLUMNS,
    min_expected: int = 20,
) -> DataFrame:
    """Compute the bias-corrected PSI and top contributing value for each categorical column.

    That value, which may be null, points to the likely cause, e.g. a renamed country or a hit title.
    A value gets its own bin if its expected count in the smaller period is at least `min_expected`.
    Rarer values are pooled into one bin to avoid false alerts on small tables.
    """
    period_plays = plays.filter(periods.covers())
    unpivoted = period_plays.unpivot(
        "event_date", list(columns), "column_name", "value"
    )
    phase_counts = array(
        *[count_if(period.covers()) for period in periods.phases.values()]
    )
    sample_sizes = [col("sizes")[i].cast("double") for i in (0, 1)]
    value_count = col("baseline") + col("current")
    baseline, current = (
        F.sum(phase) / size for phase, size in zip(periods.phases, sample_sizes)
    )
    bins = (
        count_per_period(unpivoted, periods, "column_name", "value")
        .withColumn("sizes", scalar_aggregate(period_plays, phase_counts))
        .filter(least(*sample_sizes) > 0)
        .withColumn(
            "common",
            value_count * least(*sample_sizes) >= min_expected * sum(sample_sizes),
        )
        .groupBy(
            "column_name", "sizes", "common", expr("if(common, value, NULL) AS value")
        )
        .agg(
            _psi_contribution(baseline, current).alias("drift"),
            ((current - baseline) * 100).alias("change_points"),
        )
    )
    # With no drift, the PSI follows a scaled chi-square distribution with this mean.
    sampling_bias = (count("*") - 1) * F.max(sum(1 / size for size in sample_sizes))
    psi = greatest(F.sum("drift") - sampling_bias, lit(0.0))
    has_drifted = col("common") & (col("drift") > 0)
    top_contributor = F.max(
        when(has_drifted, struct("drift", "value", "change_points"))
    )
    psi_by_column = bins.groupBy("column_name").agg(
        psi.alias("psi"),
        alert_level(psi).alias("alert"),
        top_contributor["value"].alias("top_mover"),
        top_contributor["change_points"].alias("change_points"),
    )
    return reindex_labels(psi_by_column, "column_name", columns)


def drift_ks_distance(
    plays: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    columns: Sequence[str] = CONTINUOUS_COLUMNS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the periods, without binning.

    This is the maximum absolute difference between their empirical CDFs.
    """
    unpivoted = unpivot_numeric(
        plays.filter(periods.covers()), columns, keep=["event_date"]
    )
    counts = count_per_period(unpivoted, periods, "column_name", "value")
    baseline_cdf, current_cdf = (
        try_divide(f"running_{phase}", f"total_{phase}") for phase in periods.phases
    )
    distances = (
        running_totals(counts, ["value"], list(periods.phases), keys=["column_name"])
        .groupBy("column_name")
        .agg(
            F.sum("baseline").alias("baseline_values"),
            F.sum("current").alias("current_values"),
            F.max(F.abs(current_cdf - baseline_cdf)).alias("distance"),
        )
    )
    return reindex_labels(distances, "column_name", columns).fillna(
        0, ["baseline_values", "current_values"]
    )
