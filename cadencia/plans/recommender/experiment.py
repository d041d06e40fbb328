"""Intent-to-treat analysis of the launch experiment, by assigned rather than served version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, sqrt, struct, when

from cadencia.functions.columns import alias_columns
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.joins import scalar_aggregate
from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.session import truncate_lineage

# The pre-launch recommender version.
CONTROL = "popular_v0"


def get_first_assignments(assignments: DataFrame) -> DataFrame:
    """Return each known account's first assigned version and whether it was later `reassigned`."""
    first_assignment = F.min(struct("assigned_at", "assignment_id", "model_version"))
    return (
        assignments.filter(is_known_viewer() & col("model_version").isNotNull())
        .groupBy("user_id")
        .agg(
            first_assignment["model_version"].alias("model_version"),
            (F.min("model_version") != F.max("model_version")).alias("reassigned"),
        )
    )


def experiment_churn(
    plays: DataFrame,
    assignments: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    control: str = CONTROL,
) -> DataFrame:
    """Compute churn per assigned version: the percent of baseline viewers with no current plays.

    `effect_points` is the difference from the `control` version, and `effect_error` is its
    standard error. Assignment was randomized, so no adjustment for self-selection is needed.
    Accounts are grouped by their first logged version and count as `reassigned` if it changed.
    """
    baseline_viewers = (
        plays.filter(is_known_viewer() & periods.covers())
        .groupBy("user_id")
        .agg(
            *alias_columns(
                {
                    phase: bool_or(period.covers())
                    for phase, period in periods.phases.items()
                }
            )
        )
        .filter("baseline")
    )
    churn_by_version = truncate_lineage(
        baseline_viewers.join(get_first_assignments(assignments), "user_id")
        .groupBy("model_version")
        .agg(
            count("*").alias("viewers"),
            count_if("reassigned").alias("reassigned"),
            (100 * count_if(~col("current")) / count("*")).alias("churn_pct"),
        )
    )
    churn = col("churn_pct")
    is_control = col("model_version") == control
    variance = churn * (100 - churn) / col("viewers")

    def get_control_value(metric: Column) -> Column:
        return when(
            ~is_control,
            scalar_aggregate(churn_by_version.filter(is_control), F.max(metric)),
        )

    return churn_by_version.withColumns(
        {
            "effect_points": churn - get_control_value(churn),
            "effect_error": sqrt(variance + get_control_value(variance)),
        }
    )
