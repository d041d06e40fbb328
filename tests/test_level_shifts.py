import json
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadencia.operators.change_points import find_change_points, estimate_bic_penalty
from cadencia.periods import LAUNCH_COMPARISON, Period
from cadencia.plans.monitoring import queries
from cadencia.plans.monitoring.level_shifts import (
    SOURCE_PROPERTIES,
    event_level_shifts,
    level_shift_sources,
)
from cadencia.registry import get_reference_sql
from cadencia.sources.tables import APP_EVENTS
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

FIRST = LAUNCH_COMPARISON.span.first
LAST = LAUNCH_COMPARISON.span.last


def events(spark, daily_counts_by_name):
    rows = [
        {"event_name": name, "event_date": FIRST + timedelta(days=day)}
        for name, counts in daily_counts_by_name.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    return create_df(spark, APP_EVENTS, rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=3, max_size=10),
    st.integers(0, 8),
    st.integers(1, 3),
)
def test_change_points_match_exhaustive_search(values, doubled_penalty, min_length):
    def compute_sse(segment):
        return sum(x * x for x in segment) - Fraction(sum(segment) ** 2, len(segment))

    candidates = []
    for count in range(len(values)):
        for change_points in combinations(range(1, len(values)), count):
            segments = [
                values[start:end]
                for start, end in pairwise([0, *change_points, len(values)])
            ]
            if min(map(len, segments)) >= min_length:
                cost = (
                    sum(map(compute_sse, segments))
                    + Fraction(doubled_penalty, 2) * count
                )
                candidates.append((cost, count, list(change_points)))
    offset_values = np.array(values) + 1e12
    assert (
        find_change_points(offset_values, doubled_penalty / 2, min_length)
        == min(candidates)[2]
    )


def test_bic_penalty_is_log_length_times_mean_squared_first_difference():
    assert estimate_bic_penalty(np.array([0.0, 3, 3, 0])) == pytest.approx(
        np.log(4) * 6
    )


def test_detects_level_shifts_and_ignores_spikes_seasonality_and_noise(spark):
    days = np.arange(90)
    baseline = 50 + 30 * (days % 7 > 4) + np.random.default_rng(1).integers(-4, 5, 90)
    series = {
        "step": baseline + 25 * (days >= 45),
        "dip": baseline - 30 * ((days >= 31) & (days < 45)),
        "spike": baseline + 600 * (days == 20),
        "noise": baseline,
        None: [3] * 90,
        "later": [0] * 95 + [4],
    }
    shifts = (
        event_level_shifts(events(spark, series))
        .orderBy("event_name", "start_date")
        .collect()
    )
    assert [row[:3] for row in shifts] == [
        ("Desconocido", FIRST, LAST),
        ("dip", FIRST, date(2025, 1, 31)),
        ("dip", date(2025, 2, 1), date(2025, 2, 14)),
        ("dip", date(2025, 2, 15), LAST),
        *[(name, FIRST, LAST) for name in ("later", "noise", "spike")],
        ("step", FIRST, date(2025, 2, 14)),
        ("step", date(2025, 2, 15), LAST),
    ]
    assert [row.shift for row in shifts if row.shift] == pytest.approx(
        [-30, 30, 25], abs=2
    )


def test_detects_drop_to_zero_when_events_stop(spark):
    shifts = event_level_shifts(
        events(spark, {"a": [2] * 7}), Period.starting(FIRST, 14)
    )
    assert_same_rows(
        collect_rows(shifts),
        [
            ("a", FIRST, date(2025, 1, 7), 2.0, None),
            ("a", date(2025, 1, 8), date(2025, 1, 14), 0.0, -2.0),
        ],
    )


def test_segments_cover_all_days_and_events_per_event_name(spark, sample_dir):
    days_expr = "(datediff(end_date, start_date) + 1)"
    shifts = queries.event_level_shifts(spark, sample_dir)
    totals = shifts.selectExpr("event_name", days_expr, f"{days_expr} * daily_mean")
    sql = f"""
        SELECT coalesce(event_name, 'Desconocido'), 90,
               count(*) FILTER (event_date BETWEEN '{FIRST}' AND '{LAST}')::DOUBLE
        FROM app_events GROUP BY 1"""
    assert_same_rows(
        collect_rows(totals.groupBy("event_name").sum()), run_sql(sample_dir, sql)[1]
    )


def create_app_events(spark, daily_counts_by_source):
    rows = [
        {
            "event_name": name,
            "event_date": FIRST + timedelta(days=day),
            "event_props": props,
        }
        for (name, props), counts in daily_counts_by_source.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    return create_df(spark, APP_EVENTS, rows)


def make_event_props(platform, version):
    return json.dumps({"platform": platform, "app": {"version": version}})


def test_distinguishes_duplicate_logging_from_version_rollout(spark):
    v1_props = make_event_props("ios", "1")
    v2_props = make_event_props("ios", "2")
    series = {
        ("other", v1_props): [400] * 14 + [200] * 14,
        ("other", v2_props): [0] * 14 + [200] * 14,
        ("doubled", v1_props): [4] * 14 + [2] * 14,
        ("doubled", v2_props): [0] * 14 + [4] * 14,
        ("liked", v1_props): [4] * 14 + [3] * 14,
        ("liked", v2_props): [0] * 14 + [3] * 14,
    }
    sources = level_shift_sources(
        create_app_events(spark, series), Period.starting(FIRST, 28)
    )
    assert_same_rows(
        collect_rows(
            sources.filter("source = '2'").select(
                "event_name", "surplus", "relative_rate"
            )
        ),
        [("doubled", 4.0, 2.0), ("liked", 3.0, 202 / 204)],
    )


@pytest.mark.usefixtures("cluster_like")
def test_distinguishes_single_source_increase_from_global_increase(spark):
    series = {
        ("doubled", make_event_props("ios", "1")): [10] * 14,
        ("doubled", make_event_props("ios", "2")): [0] * 14 + [20] * 14,
        ("doubled", make_event_props("web", "1")): [30] * 28,
        (None, make_event_props("ios", "1")): [10] * 14 + [20] * 14,
        (None, '{"platform": "cut o'): [30] * 14 + [60] * 14,
        ("new", None): [0] * 14 + [5] * 20,
        ("steady", make_event_props("ios", "1")): [5] * 28,
    }
    sources = level_shift_sources(
        create_app_events(spark, series), Period.starting(FIRST, 28)
    )
    actual = collect_rows(sources.drop("relative_rate"))
    assert {row[1] for row in actual} == {date(2025, 1, 15)}
    assert_same_rows(
        [(name, *values) for name, _, *values in actual],
        [
            ("doubled", 10.0, "platform", "ios", 0.25, 0.4, 10.0, 7.5),
            ("doubled", 10.0, "platform", "web", 0.75, 0.6, 0.0, -7.5),
            ("doubled", 10.0, "app.version", "1", 1.0, 0.6, -10.0, -20.0),
            ("doubled", 10.0, "app.version", "2", 0.0, 0.4, 20.0, 20.0),
            ("Desconocido", 40.0, "platform", "ios", 0.25, 0.25, 10.0, 0.0),
            ("Desconocido", 40.0, "platform", "Desconocido", 0.75, 0.75, 30.0, 0.0),
            ("Desconocido", 40.0, "app.version", "1", 0.25, 0.25, 10.0, 0.0),
            ("Desconocido", 40.0, "app.version", "Desconocido", 0.75, 0.75, 30.0, 0.0),
            ("new", 5.0, "platform", "Desconocido", None, 1.0, 5.0, None),
            ("new", 5.0, "app.version", "Desconocido", None, 1.0, 5.0, None),
        ],
    )


def test_contributions_sum_to_reference_sql_shifts(spark, sample_dir):
    _, segments = run_sql(sample_dir, get_reference_sql(queries.event_level_shifts))
    expected = [
        (name, start, path, shift)
        for name, start, _, _, shift in segments
        if shift is not None
        for path in SOURCE_PROPERTIES
    ]
    sources = queries.level_shift_sources(spark, sample_dir)
    totals = sources.groupBy("event_name", "start_date", "property").sum("contribution")
    assert expected
    assert_same_rows(collect_rows(totals), expected)
