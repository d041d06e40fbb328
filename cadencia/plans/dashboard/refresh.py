"""Publish all dashboard tables as one consistent snapshot."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from cadencia.functions.columns import ColumnOrName, alias_columns
from cadencia.periods import FIRST_CHURN_PERIOD, LAUNCH_COMPARISON, Comparison, Period
from cadencia.plans.audience.activity import age_segment_activity
from cadencia.plans.content.rhythms import top_rhythms
from cadencia.plans.dashboard import business
from cadencia.plans.dashboard.recommendations import CTR_TARGET, catalog_coverage
from cadencia.plans.dashboard.status import status_history, write_verdicts
from cadencia.plans.monitoring.drift import drift_alert
from cadencia.plans.monitoring.feeds import daily_event_consistency
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS, VIDEO_CATALOG


def refresh_dashboard(
    plays: DataFrame,
    app_events: DataFrame,
    recommendations: DataFrame,
    catalog: DataFrame,
    output: str,
    periods: Comparison = LAUNCH_COMPARISON,
    first_churn_period: Period = FIRST_CHURN_PERIOD,
    target: float = CTR_TARGET,
) -> DataFrame:
    """Overwrite every panel's table in `output` and return the headline cards.

    Source schemas are validated before any work starts. The tables are committed together,
    so the dashboard never mixes two runs and keeps the last complete one if this run fails.
    """
    sources = (plays, app_events, recommendations, catalog)
    for table, source in zip(
        (PLAYS, APP_EVENTS, RECOMMENDATIONS, VIDEO_CATALOG), sources
    ):
        table.check(source)
    folder = OutputFolder(plays.sparkSession, output)
    with folder.replace() as draft:
        draft.write_all(
            {
                "cards": lambda: headline_cards(*sources, periods, first_churn_period),
                "drift_status": lambda: drift_alert(plays, periods),
                "event_counts": lambda: daily_event_consistency(app_events),
                "engagement": lambda: business.engagement_distribution(plays, periods),
                "top_rhythms": lambda: top_rhythms(plays),
                "age_segments": lambda: age_segment_activity(plays),
                "status_history": lambda: status_history(
                    plays, recommendations, periods, target
                ),
            }
        )
        write_verdicts(draft)
    return folder.read("cards")


def headline_cards(
    plays: DataFrame,
    app_events: DataFrame,
    recommendations: DataFrame,
    catalog: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    first_churn_period: Period = FIRST_CHURN_PERIOD,
) -> DataFrame:
    """Return the baseline value, current value and delta for each card.

    Event volume is a count, and its delta is a percentage of the baseline. The other cards are
    percentages, and their deltas are in percentage points.
    """
    impressions = recommendations.filter(periods.covers())
    clicked = col("clicked").eqNullSafe(True).cast("int")
    pct_metrics = {
        "watched": business.watch_rate_vs_baseline(plays, periods),
        "churn": business.churn_vs_baseline(plays, first_churn_period),
        "ctr": _mean_percent(impressions, clicked, periods),
        "coverage": _mean_percent(
            catalog_coverage(impressions, catalog), col("coverage"), periods
        ),
    }
    delta = col("current_pct") - col("baseline_pct")
    cards = [
        _build_card(name, df, "baseline_pct", "current_pct", delta)
        for name, df in pct_metrics.items()
    ]
    volume = business.event_volume_vs_baseline(app_events, periods)
    cards.append(
        _build_card("events", volume, "baseline_events", "current_events", "change_pct")
    )
    return reduce(DataFrame.unionByName, cards)


def _mean_percent(
    df: DataFrame, fraction: ColumnOrName, periods: Comparison
) -> DataFrame:
    means = {
        f"{phase}_pct": avg(when(period.covers(), fraction)) * 100
        for phase, period in periods.phases.items()
    }
    return df.agg(*alias_columns(means))


def _build_card(
    name: str, df: DataFrame, baseline_col: str, current_col: str, delta: ColumnOrName
) -> DataFrame:
    columns = {
        "card": lit(name),
        "baseline_value": col(baseline_col).cast("double"),
        "current_value": col(current_col).cast("double"),
        "delta": delta,
    }
    return df.select(*alias_columns(columns))
