"""Estimate the churn reduction attributable to following recommendations, by segment.

Followers (the treatment group) clicked a recommendation in a period and churn less than
non-followers (the control group). Activity is a confounder: followers are more active and would
have churned less anyway. The job estimates their counterfactual churn from similar controls. It
combines a propensity model with an outcome model fitted on the controls, and is doubly robust:
only one of the two needs to be correctly specified (augmented inverse propensity weighting;
Robins, Rotnitzky and Zhao, 1994).

The analysis is observational, so any confounder missing from the features biases the estimate.
Because it controls for activity in the same period, it also excludes any effect that
recommendations have by increasing that activity.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    hypot,
    log1p,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from cadencia.functions.buckets import activity_level, age_band
from cadencia.functions.missing import or_unknown
from cadencia.functions.plays import is_known_viewer
from cadencia.operators.reshape import explode_rows
from cadencia.periods import FIRST_CHURN_PERIOD, Period
from cadencia.plans.models.churn import (
    behaviour_features,
    viewer_behaviour,
    with_churn_label,
)
from cadencia.plans.models.linear import LinearModel
from cadencia.session import truncate_lineage, run_concurrently


def recommender_churn_effect(
    plays: DataFrame,
    recommendations: DataFrame,
    baseline_period: Period = FIRST_CHURN_PERIOD,
) -> DataFrame:
    """Estimate the churn effect in percentage points: overall, by activity level and by age band.

    Baseline churn covers viewers active in `baseline_period`, and current churn covers those
    active in the next period. `effect_points` is the average treatment effect on current
    followers, negative if churn fell. `explained_points` is the part of `fall_points` attributable
    to following: churn prevented in the current period minus churn prevented in the baseline.
    `explained_share` is `explained_points` divided by `fall_points`. All three estimates have an
    approximate standard error.

    Weights are not clipped. `largest_weight` is the most current followers that a single control
    represents, and `effective_others` is the effective sample size of the control group. A large
    weight or a small effective sample size means the estimate depends on only a few viewers.
    """
    periods = {"baseline": baseline_period, "current": baseline_period.following()}
    estimates = run_concurrently(
        plays.sparkSession,
        [
            partial(_segment_estimates, plays, recommendations, period)
            for period in periods.values()
        ],
    )
    baseline, current = (df.alias(name) for df, name in zip(estimates, periods))
    churn_reduction = col("baseline.churn") - col("current.churn")
    explained = col("current.prevented") - col("baseline.prevented")
    explained_std_error = hypot("current.prevented_error", "baseline.prevented_error")
    return baseline.join(current, ["dimension", "segment"], "full").select(
        "dimension",
        "segment",
        *[zeroifnull(f"{p}.viewers").alias(f"{p}_viewers") for p in periods],
        *[zeroifnull(f"{p}.followers").alias(f"{p}_followers") for p in periods],
        *[col(f"{p}.churn").alias(f"{p}_churn_pct") for p in periods],
        churn_reduction.alias("fall_points"),
        col("current.raw_gap").alias("unadjusted_points"),
        col("current.effect").alias("effect_points"),
        col("current.effect_error").alias("effect_error"),
        explained.alias("explained_points"),
        explained_std_error.alias("explained_error"),
        when(churn_reduction > 0, explained / churn_reduction).alias("explained_share"),
        when(churn_reduction > 0, explained_std_error / churn_reduction).alias(
            "explained_share_error"
        ),
        "current.largest_weight",
        "current.effective_others",
    )


def _viewers(plays: DataFrame, recommendations: DataFrame, period: Period) -> DataFrame:
    exposure = (
        recommendations.filter(is_known_viewer() & period.covers())
        .groupBy("user_id")
        .agg(
            count_distinct("request_id").alias("lists"),
            bool_or("clicked").alias("followed"),
        )
    )
    viewers = with_churn_label(viewer_behaviour(plays, period), plays, period)
    return viewers.join(exposure, "user_id", "left").fillna(
        {"lists": 0, "followed": False}
    )


def _with_prevented_churn(viewers: DataFrame) -> DataFrame:
    """Add each viewer's contribution to `prevented` churn and a propensity `weight` for controls."""
    features = {
        **behaviour_features(),
        "log_lists": log1p("lists"),
        "saw_lists": col("lists") > 0,
    }
    treated = col("followed")
    churned = col("churned")
    propensity_model = LinearModel.fit(viewers, features, treated, "binomial")
    outcome_model = LinearModel.fit(
        viewers.filter(~treated), features, churned, "binomial"
    )
    residual = outcome_model.probability(features) - churned.cast("int")
    odds = exp(propensity_model.value(features))
    # Subtract the controls' weighted residuals (predicted - actual) to correct outcome model bias.
    prevented = when(treated, residual).otherwise(-odds * residual) * 100
    return viewers.withColumns({"prevented": prevented, "weight": when(~treated, odds)})


def _segment_estimates(
    plays: DataFrame, recommendations: DataFrame, period: Period
) -> DataFrame:
    viewers = truncate_lineage(_viewers(plays, recommendations, period))
    segments = {
        "all": "all",
        "activity": activity_level(col("plays") * 7 / period.days),
        "age": or_unknown(age_band("user_age")),
    }
    treated = col("followed")
    churn_pct = col("churned").cast("int") * 100
    viewer_count = count("*")
    treated_count = count_if(treated)
    # The estimate is null for segments with no control group.
    prevented = when(treated_count < viewer_count, F.sum("prevented"))
    std_error = when(
        treated_count < viewer_count, stddev_samp("prevented") * sqrt(viewer_count)
    )
    return (
        _with_prevented_churn(viewers)
        .select(
            "*",
            explode_rows(
                {"dimension": name, "segment": x} for name, x in segments.items()
            ),
        )
        .groupBy("dimension", "segment")
        .agg(
            viewer_count.alias("viewers"),
            treated_count.alias("followers"),
            avg(churn_pct).alias("churn"),
            (avg(when(treated, churn_pct)) - avg(when(~treated, churn_pct))).alias(
                "raw_gap"
            ),
            try_divide(-prevented, treated_count).alias("effect"),
            try_divide(std_error, treated_count).alias("effect_error"),
            (prevented / viewer_count).alias("prevented"),
            (std_error / viewer_count).alias("prevented_error"),
            F.max("weight").alias("largest_weight"),
            expr(
                "try_divide(pow(sum(weight), 2), sum(pow(weight, 2))) AS effective_others"
            ),
        )
    )
