"""Bootstrap confidence intervals for the dashboard cards, to separate real changes from noise.

A viewer's plays are correlated, so treating rows as independent would make every interval too
narrow. A cluster bootstrap resamples viewers instead, each with all their rows from both periods.
This also preserves the precision gained from paired before-and-after observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from cadencia.functions.columns import alias_columns
from cadencia.functions.missing import nan_to_null, or_unknown
from cadencia.functions.numbers import percent_of
from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.operators.bootstrap import (
    NUM_REPLICATES,
    observed_value,
    replicate_totals,
    standard_error,
)
from cadencia.operators.reshape import explode_rows
from cadencia.periods import FIRST_CHURN_PERIOD, LAUNCH_COMPARISON, Comparison, Period

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

MEASURES = ("baseline", "current", "delta")


def card_intervals(
    plays: DataFrame,
    recommendations: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    first_churn_period: Period = FIRST_CHURN_PERIOD,
    num_replicates: int = NUM_REPLICATES,
    z: float = Z_95,
    seed: int = 0,
) -> DataFrame:
    """Return baseline, current and delta confidence intervals for the watched, churn and CTR cards.

    Each row has the observed `value`, its `standard_error` and the bounds `low` and `high`. The
    `verdict` for a delta is 'up' or 'down' if its interval excludes 0, and 'unclear' otherwise.
    Anonymous rows are resampled together as a single viewer, which is excluded from churn.
    """
    viewer_totals_by_cards = {
        ("watched", "churn"): _aggregate_viewer_plays(
            plays, periods, first_churn_period
        ),
        ("ctr",): _aggregate_viewer_clicks(recommendations, periods),
    }
    play_estimates, click_estimates = (
        _compute_card_estimates(
            replicate_totals(totals, "user_id", num_replicates, seed), cards
        )
        for cards, totals in viewer_totals_by_cards.items()
    )
    value = col("value")
    margin = z * col("standard_error")
    direction = when(nan_to_null("low") > 0, "up").when(col("high") < 0, "down")
    is_delta = (col("measure") == "delta") & value.isNotNull()
    return (
        play_estimates.union(click_estimates)
        .withColumns({"low": value - margin, "high": value + margin})
        .withColumn("verdict", when(is_delta, direction.otherwise("unclear")))
    )


def _ratio_components(
    card: str, phase: str, numerator: Column, denominator: Column
) -> list[Column]:
    """Alias a card's per-viewer numerator and denominator; its value is the ratio of their sums."""
    return alias_columns(
        {f"{card}_{phase}_part": numerator, f"{card}_{phase}_whole": denominator}
    )


def _aggregate_viewer_plays(
    plays: DataFrame, periods: Comparison, first_period: Period
) -> DataFrame:
    agg_exprs = []
    for (phase, period), churn_period in zip(
        periods.phases.items(), (first_period, first_period.following())
    ):
        fraction = when(period.covers(), watched_fraction())
        agg_exprs += _ratio_components(
            "watched", phase, F.sum(fraction), count(fraction)
        )
        was_active = count_if(is_known_viewer() & churn_period.covers()) > 0
        churned = was_active & ~bool_or(churn_period.following().covers())
        agg_exprs += _ratio_components(
            "churn", phase, churned.cast("int"), was_active.cast("int")
        )
    date_filter = (
        periods.covers()
        | Period.starting(first_period.first, 3 * first_period.days).covers()
    )
    return (
        plays.filter(date_filter)
        .groupBy(or_unknown("user_id").alias("user_id"))
        .agg(*agg_exprs)
    )


def _aggregate_viewer_clicks(
    recommendations: DataFrame, periods: Comparison
) -> DataFrame:
    agg_exprs = []
    for phase, period in periods.phases.items():
        in_period = period.covers()
        agg_exprs += _ratio_components(
            "ctr", phase, count_if(in_period & col("clicked")), count_if(in_period)
        )
    impressions = recommendations.filter(periods.covers())
    return impressions.groupBy(or_unknown("user_id").alias("user_id")).agg(*agg_exprs)


def _compute_card_estimates(totals: DataFrame, cards: Sequence[str]) -> DataFrame:
    """Return the value and standard error per card and measure, even if there are no viewers."""
    rows = []
    for card in cards:
        baseline, current = (
            percent_of(f"{card}_{x}_part", f"{card}_{x}_whole") for x in MEASURES[:2]
        )
        for measure, statistic in zip(
            MEASURES, (baseline, current, current - baseline)
        ):
            estimate = {
                "value": observed_value(statistic),
                "standard_error": standard_error(statistic),
            }
            rows.append({"card": card, "measure": measure, **estimate})
    return totals.agg(explode_rows(rows))
