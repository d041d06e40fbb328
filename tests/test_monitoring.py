import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit, pmod, when, xxhash64
from pytest import approx

from cadencia.periods import LAUNCH_COMPARISON, Period
from cadencia.plans.monitoring.capacity import concurrent_plays
from cadencia.plans.monitoring.drift import (
    categorical_drift,
    drift_alert,
    drift_ks_distance,
)
from cadencia.plans.monitoring.feeds import (
    daily_event_consistency,
    event_volume_anomalies,
    platform_event_health,
)
from cadencia.sources.tables import APP_EVENTS, PLAYS
from tests.support import assert_same_rows, create_df, collect_rows


def test_detects_drift_only_in_shifted_column(spark):
    baseline = [(0.1, 10.0), (0.1, 20.0), (0.1, 30.0), (0.9, 60.0)]
    current = [(0.1, 10.0), (0.9, 20.0), (0.9, 30.0), (0.9, 60.0)]
    plays = create_df(
        spark,
        PLAYS,
        [
            {
                "event_date": period.last,
                "video_watched_percentage": fraction,
                "video_length_min": length,
            }
            for period, samples in (
                (LAUNCH_COMPARISON.baseline, baseline),
                (LAUNCH_COMPARISON.current, current),
            )
            for fraction, length in samples
        ],
    )
    alerts = {
        row.column_name: (row.psi, row.alert) for row in drift_alert(plays).collect()
    }
    assert alerts.pop("video_watched_percentage") == (approx(math.log(3)), "Alta")
    assert set(alerts.values()) == {(0, "Ninguna")}
    assert_same_rows(
        collect_rows(drift_ks_distance(plays).select("column_name", "distance")),
        [
            ("video_watched_percentage", 0.5),
            ("video_length_min", 0.0),
            ("video_rating", None),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_categorical_drift_alerts_on_injected_shift_but_not_random_dates(
    spark, sample_dir, scale
):
    random_date = date_add(
        lit(LAUNCH_COMPARISON.baseline.first), pmod(F.hash("event_id"), lit(90))
    )
    plays = PLAYS.read(spark, str(Path(sample_dir).with_name(scale))).withColumn(
        "event_date", random_date
    )
    assert {row.alert for row in categorical_drift(plays).collect()} == {"Ninguna"}
    should_shift = LAUNCH_COMPARISON.current.covers() & (
        pmod(xxhash64("event_id"), lit(8)) == 0
    )
    shifted = plays.withColumn(
        "video_name", when(should_shift, "New hit").otherwise(plays.video_name)
    )
    alerts = categorical_drift(shifted).filter("alert != 'Ninguna'")
    assert collect_rows(alerts.select("column_name", "top_mover")) == [
        ("video_name", "New hit")
    ]


def test_concurrent_plays_counts_only_overlapping_intervals(spark):
    def make_play(hour, minute, length, day=6):
        start = datetime(2025, 1, day, hour, minute)
        return {
            "event_ts": start,
            "video_length_min": length,
            "video_watched_percentage": 0.5,
        }

    plays = [
        make_play(23, 30, 120.0, day=5),
        make_play(0, 30, 30.0),
        make_play(0, 40, 60.0),
        make_play(22, 0, 1e300),
    ]
    hourly = concurrent_plays(
        create_df(spark, PLAYS, plays), Period.starting(date(2025, 1, 6), 1)
    )
    hourly = hourly.selectExpr(
        "hour(hour_start)", "peak_plays", "minute(peak_at)", "mean_plays"
    )
    assert_same_rows(
        collect_rows(hourly),
        [
            (0, 2, 40, 65 / 60),
            (1, 1, 0, 10 / 60),
            *[(hour, 0, None, 0.0) for hour in range(2, 22)],
            *[(hour, 1, 0, 1.0) for hour in (22, 23)],
        ],
    )


def feed(spark, daily_counts):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(len(daily_counts))]
    events = [
        {"event_date": day}
        for day, count in zip(days, daily_counts)
        for _ in range(count)
    ]
    return create_df(spark, APP_EVENTS, events)


def test_day_without_events_has_zero_count(spark):
    result = daily_event_consistency(
        feed(spark, [5, 2, 0, 1, 9]), as_of=date(2025, 1, 4), days=3
    )
    assert_same_rows(
        collect_rows(result.select("day_offset", "events")), [(-2, 2), (-1, 0), (0, 1)]
    )


def test_volume_spike_does_not_mask_next_spike(spark):
    period = Period.starting(date(2025, 1, 6), days=5)
    result = event_volume_anomalies(
        feed(spark, [4] * 5 + [90, 9, 8, 4, 0]), period, history_days=5
    )
    statuses = [row.status for row in result.orderBy("event_date").collect()]
    assert statuses == ["spike", "spike", "ok", "ok", "drop"]


def test_invalid_json_property_does_not_discard_valid_property(spark):
    # Synthetic event properties, most of them intentionally malformed.
    properties = [
        '{"platform": "ios", "app": {"version": "1"}}',
        '{"platform": "tv", "app": 7}',
        '{"platform": "web", "app": {"version": {"k": 1, "k": 2}}}',
        '{"platform": {"k": 1, "k": 2}, "app": {"version": "2"}}',
        '{"platform": 7, "app": {"version": "3"}}',
        '{"platform": "ios", "app": {"version": "1"}',
        '{"platform": "ios", "app": {"version": "1"}}, {}',
        '{}], "parts": [{}, {"platform": "ios"}',
        "",
        None,
    ]
    events = [{"event_props": payload, "event_id": 1} for payload in properties]
    error_events = [
        {**event, "event_name": "PLAYBACK_ERROR", "device_id": "tv"} for event in events
    ]
    unknown = "Desconocido"
    platform_versions = [
        ("ios", "1"),
        ("tv", unknown),
        ("web", unknown),
        (unknown, "2"),
        (unknown, "3"),
    ]
    assert_same_rows(
        collect_rows(
            platform_event_health(create_df(spark, APP_EVENTS, events + error_events))
        ),
        [
            *[(*key, 2, 1, 1, 0.5) for key in platform_versions],
            (unknown, unknown, 10, 1, 5, 0.5),
        ],
    )
