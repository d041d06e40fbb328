"""Check analyses against hand-computed results on small tables."""

import math
from datetime import date, datetime, timedelta

from cadencia.periods import LAUNCH_COMPARISON
from cadencia.plans.audience.journeys import event_funnel
from cadencia.plans.audience.retention import cohort_retention, viewer_survival
from cadencia.plans.exploration.completion import length_completion_fit
from cadencia.plans.exploration.kpis import plays_per_user_stats, share_of_users
from cadencia.plans.monitoring.feeds import arrival_delays
from cadencia.plans.recommender.evaluation import (
    exposure_concentration,
    video_click_appeal,
)
from cadencia.plans.recommender.experiment import experiment_churn
from cadencia.plans.recommender.history import impression_history
from cadencia.sources.tables import (
    APP_EVENTS,
    MODEL_ASSIGNMENTS,
    PLAYS,
    RECOMMENDATIONS,
    VIDEO_CATALOG,
)
from tests.support import assert_same_rows, create_df, collect_rows

MONDAY = date(2025, 1, 6)


def create_plays_on_days(spark, **days_by_viewer):
    plays = [
        {"user_id": viewer, "event_date": MONDAY + timedelta(days=day)}
        for viewer, days in days_by_viewer.items()
        for day in days
    ]
    return create_df(spark, PLAYS, plays)


def test_survival_censors_viewers_at_end_of_observation(spark):
    # Churn is observable up to day 10: c is observed for 10 days, d for 2, and e not at all.
    plays = create_plays_on_days(spark, a=[0], b=[0, 4], c=[0, 40], d=[8, 30], e=[20])
    curve = viewer_survival(plays).drop("age_band")
    expected = [(0, 4, 1, 3 / 4), (2, 3, 0, 3 / 4), (4, 2, 1, 3 / 8), (10, 1, 0, 3 / 8)]
    assert_same_rows(collect_rows(curve), expected)


def test_cohorts_are_assigned_by_week_of_first_play(spark):
    cohorts = cohort_retention(
        create_plays_on_days(spark, a=[0, 1, 14], b=[6, 7, 15], c=[7])
    )
    expected = [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5), (MONDAY, 2, 2, 2, 1.0)]
    assert_same_rows(
        collect_rows(cohorts), [*expected, (date(2025, 1, 13), 0, 1, 1, 1.0)]
    )


def test_plays_per_user_stats_exclude_anonymous_plays(spark):
    plays = create_plays_on_days(
        spark, a=[0], b=[0] * 2, c=[0] * 12, Desconocido=[0] * 50
    )
    assert_same_rows(
        collect_rows(plays_per_user_stats(plays)), [(3, 5.0, 2.0, 10.0, 11.8, 12)]
    )


def test_share_of_users_counts_distinct_viewers_per_value(spark):
    rows = [
        ("a", "Low"),
        ("a", "Low"),
        ("a", "High"),
        ("b", "Low"),
        (None, "High"),
        (None, None),
    ]
    plays = create_df(
        spark,
        PLAYS,
        [
            {"user_id": viewer, "class_intensity": intensity}
            for viewer, intensity in rows
        ],
    )
    shares = collect_rows(share_of_users(plays, "class_intensity"))
    assert_same_rows(
        shares, [("Low", 2, 100.0), ("High", 1, 50.0), ("Desconocido", 0, 0.0)]
    )


def test_arrival_delay_cumulative_share_starts_at_smallest_delay(spark):
    rows = [
        {"event_date": MONDAY, "received_at": datetime(2025, 1, day, 23)}
        for day in (5, 6, 6, 9)
    ]
    delays = arrival_delays({"plays": create_df(spark, PLAYS, [*rows, {}])}).drop(
        "feed"
    )
    assert_same_rows(collect_rows(delays), [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)])


def test_click_appeal_corrects_for_position_bias(spark):
    # The click-through rate is 3/4 for slot 1 and 1/4 for slot 2.
    impressions = [("A", 1, clicked) for clicked in (True, True, False)] + [
        ("B", 1, True),
        ("A", 2, None),
    ]
    impressions += [("B", 2, clicked) for clicked in (True, False, False)]
    rows = [dict(zip(("video_name", "slot", "clicked"), row)) for row in impressions]
    appeal = video_click_appeal(create_df(spark, RECOMMENDATIONS, rows), prior_clicks=1)
    assert_same_rows(
        collect_rows(appeal), [("A", 4, 2, 2.5, 3 / 3.5), ("B", 4, 2, 1.5, 3 / 2.5)]
    )


def test_exposure_concentration_includes_titles_without_impressions(spark):
    # For counts 3, 1, 0 and 0, the six pairwise differences sum to 10, so Gini = 10 / (4 * 4).
    impressions = [{"model_version": "v1", "video_name": title} for title in "AAABX"]
    catalog = create_df(
        spark, VIDEO_CATALOG, [{"video_name": title} for title in "ABCDD"]
    )
    result = exposure_concentration(
        create_df(spark, RECOMMENDATIONS, impressions), catalog, top=1
    )
    assert_same_rows(collect_rows(result), [("v1", 4, 2, 0.75, 10 / 16)])


def test_funnel_requires_steps_in_order(spark):
    event_names = {"o": "APP_OPEN", "c": "CLICK", "w": "VIDEO_WATCHED"}
    events = [
        {
            "user_id": journey,
            "event_name": event_names[step],
            "event_ts": datetime(2025, 1, 6, hour),
        }
        for journey in ("ocw", "cocw", "owc", "cow", "cw")
        for hour, step in enumerate(journey)
    ]
    assert collect_rows(event_funnel(create_df(spark, APP_EVENTS, events))) == [
        (MONDAY, 4, 3, 2)
    ]


def test_linear_regression_of_completion_on_length(spark):
    # After mean-centering, the lengths are -10, 0, 10 and the completion rates 0.4, -0.3, -0.1.
    points = [(10.0, 0.9), (20.0, 0.2), (30.0, 0.4), (math.nan, 1.0)]
    rows = [{"video_length_min": x, "video_watched_percentage": y} for x, y in points]
    expected = ("Desconocido", 3, -5 / math.sqrt(200 * 0.26), -0.5, -5 / 200, 1.0)
    assert_same_rows(
        collect_rows(length_completion_fit(create_df(spark, PLAYS, rows))), [expected]
    )


def test_experiment_churn_uses_first_assigned_model_version(spark):
    launch_day = (LAUNCH_COMPARISON.current.first - MONDAY).days
    plays = create_plays_on_days(
        spark,
        a=[0],
        b=[0, launch_day],
        c=[0, launch_day],
        d=[0, launch_day],
        newcomer=[launch_day],
    )
    assignments = [*zip("abcda", ["popular_v0"] * 2 + ["v1"] * 3), ("newcomer", "v1")]
    rows = [
        {"user_id": viewer, "model_version": version} for viewer, version in assignments
    ]
    assert_same_rows(
        collect_rows(
            experiment_churn(plays, create_df(spark, MODEL_ASSIGNMENTS, rows))
        ),
        [
            ("popular_v0", 2, 1, 50.0, None, None),
            ("v1", 2, 0, 0.0, -50.0, math.sqrt(1250)),
        ],
    )


def test_impression_history_uses_only_previously_received_plays(spark):
    shown_at = datetime(2025, 1, 20)
    epsilon = timedelta(microseconds=1)
    week = timedelta(days=7)
    play_rows = [
        ("ana", "Salsa", shown_at, 1.0),
        ("ana", "Salsa", shown_at - epsilon, 0.2),
        ("ana", "Pop", shown_at - week, 0.6),
        ("ana", "Pop", shown_at - week - epsilon, 1.5),
        (None, "Salsa", shown_at - week - epsilon, 0.8),
    ]
    columns = ("user_id", "video_name", "received_at", "video_watched_percentage")
    plays = create_df(spark, PLAYS, [dict(zip(columns, play)) for play in play_rows])
    impressions = [
        {"user_id": viewer, "video_name": "Salsa", "shown_at": shown_at}
        for viewer in ("ana", None)
    ]
    assert_same_rows(
        collect_rows(
            impression_history(create_df(spark, RECOMMENDATIONS, impressions), plays)
        ),
        [(0, False, 3, 2, 0.4, 2, 1, 0.5, 1), (1, False, 0, 0, None, 2, 1, 0.5, 0)],
    )
