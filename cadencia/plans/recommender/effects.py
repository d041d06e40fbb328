"""Effect of each model version on watch completion, churn and CTR in the launch experiment.

A pre/post comparison confounds the launch with seasonality, so each version is compared with the
control over the same period. Two sources of random error remain: chance imbalance between the
groups, and false positives from multiple comparisons. A single account-level bootstrap corrects
for both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    when,
    zeroifnull,
)

from cadencia.functions.columns import alias_columns
from cadencia.functions.missing import is_finite
from cadencia.functions.numbers import percent_of
from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.operators.bootstrap import (
    NUM_REPLICATES,
    apply_control_variate,
    observed_value,
    replicate_totals,
    simultaneous_intervals,
)
from cadencia.operators.reshape import explode_rows
from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.recommender.experiment import CONTROL, get_first_assignments
from cadencia.session import truncate_lineage

CARDS = ("watched", "churn", "ctr")
COMPARISON_KEYS = ("model_version", "card")

# Minimum group size for a reliable bootstrap variance estimate.
MIN_ACCOUNTS = 30


def experiment_effects(
    plays: DataFrame,
    recommendations: DataFrame,
    assignments: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    control: str = CONTROL,
    confidence: float = 0.95,
    min_accounts: int = MIN_ACCOUNTS,
    replicates: int = NUM_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Estimate the treatment effect per metric (`card`) and assigned non-control version.

    `value` and `control_value` are current-period percentages: the mean finite watched fraction,
    the share of baseline viewers with no plays, and clicks per impression. Duplicate rows are
    counted; anonymous and unassigned rows are excluded. `accounts` is the sample size of `value`.

    `effect` is the difference in percentage points, adjusted for the groups' baseline difference
    in a covariate: the same metric or, for churn, days since the last play. The baseline must
    therefore end before randomization. `low` and `high` bound simultaneous intervals at the given
    `confidence`, and `verdict` is 'up' or 'down' if the interval excludes 0. If either group has
    fewer than `min_accounts` accounts, the effect is null and the verdict is 'unclear'.
    """
    account_metrics = (
        get_first_assignments(assignments)
        .select("user_id", "model_version")
        .join(_aggregate_play_metrics(plays, periods), "user_id", "left")
        .join(_aggregate_click_metrics(recommendations, periods), "user_id", "left")
    )
    totals = replicate_totals(
        account_metrics, "user_id", replicates, seed, by=["model_version"]
    )
    smaller_group_size = observed_value(
        least("accounts", zeroifnull("control_accounts"))
    )
    has_min_accounts = (
        smaller_group_size.over(Window.partitionBy(*COMPARISON_KEYS)) >= min_accounts
    )
    raw_effect, imbalance = (
        col(name) - col(f"control_{name}") for name in ("value", "before")
    )
    effects = _join_control_metrics(truncate_lineage(totals), control).withColumn(
        "effect",
        when(
            has_min_accounts,
            apply_control_variate(raw_effect, imbalance, COMPARISON_KEYS),
        ),
    )
    direction = when(col("low") > 0, "up").when(col("high") < 0, "down")
    return (
        simultaneous_intervals(effects, COMPARISON_KEYS, "effect", confidence)
        .withColumn("verdict", direction.otherwise("unclear"))
        .drop("before", "control_before")
    )


def _ratio_components(
    metric: str, phase: str, numerator: Column, denominator: Column
) -> list[Column]:
    """Return the per-account columns of a ratio metric, sum(numerator) / sum(denominator)."""
    components = {
        f"{metric}_{phase}_part": numerator,
        f"{metric}_{phase}_whole": denominator,
    }
    if phase == "current":
        components[f"{metric}_accounts"] = (denominator > 0).cast("int")
    return alias_columns(components)


def _aggregate_play_metrics(plays: DataFrame, periods: Comparison) -> DataFrame:
    agg_exprs = []
    for phase, period in periods.phases.items():
        fraction = when(
            period.covers() & is_finite(watched_fraction()), watched_fraction()
        )
        agg_exprs += _ratio_components(
            "watched", phase, F.sum(fraction), count(fraction)
        )
    last_play_date = F.max(when(periods.baseline.covers(), col("event_date")))
    baseline_active = last_play_date.isNotNull().cast("int")
    churned = when(bool_or(periods.current.covers()), 0).otherwise(baseline_active)
    inactive_days = datediff(lit(periods.baseline.last), last_play_date)
    agg_exprs += _ratio_components("churn", "baseline", inactive_days, baseline_active)
    agg_exprs += _ratio_components("churn", "current", churned, baseline_active)
    return (
        plays.filter(is_known_viewer() & periods.covers())
        .groupBy("user_id")
        .agg(*agg_exprs)
    )


def _aggregate_click_metrics(
    recommendations: DataFrame, periods: Comparison
) -> DataFrame:
    agg_exprs = []
    for phase, period in periods.phases.items():
        in_period = period.covers()
        agg_exprs += _ratio_components(
            "ctr", phase, count_if(in_period & col("clicked")), count_if(in_period)
        )
    impressions = recommendations.filter(is_known_viewer() & periods.covers())
    return impressions.groupBy("user_id").agg(*agg_exprs)


def _join_control_metrics(totals: DataFrame, control: str) -> DataFrame:
    """Compute each version's metrics and join the control's on `replicate` and `card`."""
    metric_rows = explode_rows(
        {
            "card": metric,
            "accounts": zeroifnull(f"{metric}_accounts"),
            "value": percent_of(f"{metric}_current_part", f"{metric}_current_whole"),
            "before": percent_of(f"{metric}_baseline_part", f"{metric}_baseline_whole"),
        }
        for metric in CARDS
    )
    metrics = totals.select("replicate", "model_version", metric_rows)
    is_control = col("model_version") == control
    renames = {name: f"control_{name}" for name in ("accounts", "value", "before")}
    control_metrics = (
        metrics.filter(is_control).drop("model_version").withColumnsRenamed(renames)
    )
    joined = metrics.filter(~is_control).join(
        control_metrics, ["replicate", "card"], "left"
    )
    return joined.select(*metrics.columns, *renames.values())
