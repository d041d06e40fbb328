"""Test dashboard metrics at period and bucket boundaries against hand-computed values."""

import math
from datetime import date

import pytest

from cadencia.operators.reshape import pivot_matrix
from cadencia.plans.audience.activity import weekly_activity_level
from cadencia.plans.dashboard.business import churn_vs_baseline, engagement_distribution
from cadencia.plans.dashboard.recommendations import (
    catalog_coverage,
    recommendation_ctr,
)
from cadencia.sources.tables import PLAYS, RECOMMENDATIONS, VIDEO_CATALOG
from tests.support import assert_same_rows, create_df, collect_rows


def day(text):
    return text and date.fromisoformat(text if len(text) > 5 else f"2025-{text}")


def create_plays_on_days(spark, days_by_viewer):
    rows = [
        {"user_id": viewer, "event_date": day(text)}
        for viewer, days in days_by_viewer.items()
        for text in days
    ]
    return create_df(spark, PLAYS, rows)


def test_churn_tracks_known_viewers_across_three_30_day_periods(spark):
    days_by_viewer = {
        "stays": ["01-30", "01-31", "03-31"],
        "leaves at once": ["01-01", "01-01", None],
        "skips the second": ["01-30", "03-02"],
        "leaves later": ["01-01", "03-01", "04-01"],
        "joins in the second": ["2024-12-31", "01-31"],
        "": ["03-01", "03-02"],
        "Stays": ["02-10"],
        None: ["01-05"],
        "Desconocido": ["02-05"],
    }
    churn = churn_vs_baseline(create_plays_on_days(spark, days_by_viewer))
    assert_same_rows(collect_rows(churn), [(4, 2, 5, 3, 50.0, 60.0, 10.0)])


@pytest.mark.parametrize(
    ("ignored", "ctr", "meets"), [(16, 3 / 20, True), (17, 3 / 21, False)]
)
def test_ctr_counts_duplicates_and_target_is_inclusive(spark, ignored, ctr, meets):
    rows = (
        [{"impression_id": 1, "clicked": True}] * 3
        + [{}]
        + [{"clicked": False}] * ignored
    )
    rate = recommendation_ctr(create_df(spark, RECOMMENDATIONS, rows))
    assert collect_rows(rate) == [(ignored + 4, 3, ctr, meets)]


def test_coverage_counts_distinct_catalog_titles_per_day(spark):
    catalog = [{"video_name": title} for title in ("a", "a", "b", "c", "", None)]
    titles = {"01-06": ["a", "a", "", "A", None], "01-07": ["unlisted"], None: ["b"]}
    impressions = [
        {"event_date": day(x), "video_name": title}
        for x in titles
        for title in titles[x]
    ]
    impressions = create_df(spark, RECOMMENDATIONS, impressions)
    assert_same_rows(
        collect_rows(
            catalog_coverage(impressions, create_df(spark, VIDEO_CATALOG, catalog))
        ),
        [(day("01-06"), 2, 4, 0.5), (day("01-07"), 0, 4, 0.0)],
    )
    assert catalog_coverage(impressions, create_df(spark, VIDEO_CATALOG, [{}])).first()[
        1:
    ] == (0, 0, None)


def test_engagement_distribution_at_bucket_and_period_boundaries(spark):
    watched_fractions = {
        ("01-01", "ana"): [0.0, -0.0, 1e-9, 0.5, 0.5],
        ("02-14", "luz"): [0.5, 0.500001, 0.999, -0.1, math.nan, None],
        ("02-15", "ana"): [1.0],
        ("03-31", None): [1.2, 0.0],
        **dict.fromkeys(
            [("2024-12-31", "ana"), ("04-01", "ana"), (None, "ana")], [1.0]
        ),
    }
    plays = [
        {
            "event_date": day(text),
            "user_id": viewer,
            "video_watched_percentage": fraction,
        }
        for (text, viewer), fractions in watched_fractions.items()
        for fraction in fractions
    ]
    distribution = engagement_distribution(create_df(spark, PLAYS, plays))
    counts = distribution.selectExpr(
        "engagement_bucket", "phase", "array(plays, viewers) AS counts"
    )
    matrix = pivot_matrix(counts, "engagement_bucket", "phase", "counts")
    assert matrix.columns == ["engagement_bucket", "baseline", "current"]
    assert_same_rows(
        collect_rows(matrix),
        [
            ("Abandono (0%)", [2, 1], [1, 0]),
            ("Bajo (1-50%)", [4, 2], [0, 0]),
            ("Medio (51-99%)", [2, 1], [0, 0]),
            ("Completo (100%)", [0, 0], [2, 1]),
        ],
    )


def test_activity_averages_plays_over_active_weeks_starting_monday(spark):
    sunday = "01-05"
    monday = "01-06"
    next_sunday = "01-12"
    days_by_viewer = {
        "two weeks": [sunday] * 4 + [monday],
        "one week": [monday, monday, next_sunday, None],
        "almost six": ["2024-12-30"] * 5 + [sunday] * 5 + ["03-31"],
        "six": [monday] * 6,
        "undated": [None],
        None: [monday],
        "Desconocido": [monday],
    }
    assert_same_rows(
        collect_rows(
            weekly_activity_level(create_plays_on_days(spark, days_by_viewer))
        ),
        [
            ("two weeks", 5, 2, 2.5, "Baja"),
            ("one week", 3, 1, 3.0, "Media"),
            ("almost six", 11, 2, 5.5, "Media"),
            ("six", 6, 1, 6.0, "Alta"),
        ],
    )
