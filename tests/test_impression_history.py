"""Compare impression history with a brute-force reference on synthetic data with timestamp ties."""

import random
from datetime import datetime, timedelta
from statistics import fmean
from unittest.mock import patch

import pytest

from cadencia.plans.recommender import history
from cadencia.sources.tables import PLAYS, RECOMMENDATIONS
from tests.support import (
    assert_same_rows,
    with_read_counter,
    get_final_plan,
    create_df,
    collect_rows,
)


def generate_random_rows(count, timestamp_col, **choices):
    rng = random.Random(count)
    # These hours span a daylight saving time transition in the session time zone.
    timestamps = [
        datetime(2025, 3, 2) + timedelta(days=day, hours=hour, microseconds=microsecond)
        for day in (0, 7, 14)
        for hour in (2, 3)
        for microsecond in (0, 1)
    ]
    choices |= {
        "user_id": ["ana"] * 6 + ["luz", "eva", "", "Desconocido", None],
        "video_name": ["Salsa"] * 4 + ["Pop", "pop", None],
        timestamp_col: timestamps,
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


FRACTIONS = [0.0, 0.3, 1.0, 1.5, float("nan"), None]
PLAY_ROWS = generate_random_rows(200, "received_at", video_watched_percentage=FRACTIONS)
IMPRESSION_ROWS = generate_random_rows(120, "shown_at", clicked=[True, False, None])


def counted(impression_id, impression):
    shown_at = impression["shown_at"]
    user = impression["user_id"]
    title = impression["video_name"]
    prior_plays = [play for play in PLAY_ROWS if play["received_at"] < shown_at]
    user_plays = [
        play
        for play in prior_plays
        if play["user_id"] == user not in (None, "Desconocido")
    ]
    title_plays = [
        play for play in prior_plays if title and play["video_name"] == title
    ]
    row = [impression_id, bool(impression["clicked"])]
    for plays in (user_plays, title_plays):
        fractions = [play["video_watched_percentage"] for play in plays]
        valid_fractions = [x for x in fractions if x is not None and 0 <= x <= 1]
        recent_count = sum(
            shown_at - play["received_at"] <= timedelta(days=7) for play in plays
        )
        row += [
            len(plays),
            recent_count,
            fmean(valid_fractions) if valid_fractions else None,
        ]
    return (*row, sum(play in title_plays for play in user_plays))


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("busy_rows", [0, 100, 1000])
def test_features_are_independent_of_skew_threshold(spark, busy_rows):
    impressions = create_df(spark, RECOMMENDATIONS, IMPRESSION_ROWS)
    result = history.impression_history(
        impressions.union(impressions), create_df(spark, PLAYS, PLAY_ROWS), busy_rows
    )
    assert_same_rows(
        collect_rows(result), [counted(*item) for item in enumerate(IMPRESSION_ROWS)]
    )


def test_unskewed_user_and_user_title_windows_share_one_shuffle(spark):
    impressions = create_df(spark, RECOMMENDATIONS, IMPRESSION_ROWS)
    plays = create_df(spark, PLAYS, PLAY_ROWS)
    with patch.object(
        history, "running_totals", wraps=history.running_totals
    ) as totals_spy:
        plan = get_final_plan(history.impression_history(impressions, plays))
    assert not totals_spy.called
    assert (
        plan.partition("Initial Plan")[0].count("Exchange hashpartitioning(user_id")
        == 1
    )


@pytest.mark.parametrize(("busy_rows", "passes"), [(1000, 3), (20, 6)])
def test_key_counts_and_skewed_user_rows_take_one_scan_each(spark, busy_rows, passes):
    # One user and one title account for 20% of the rows; every other key has a single play.
    keys = [{"user_id": "ana", "video_name": "Salsa"}] * 20
    keys += [{"user_id": f"viewer {n}", "video_name": f"title {n}"} for n in range(80)]
    impression_rows = [{**key, "shown_at": datetime(2025, 1, 2)} for key in keys]
    impressions, impression_reads = with_read_counter(
        create_df(spark, RECOMMENDATIONS, impression_rows).coalesce(1)
    )
    plays, play_reads = with_read_counter(create_df(spark, PLAYS, keys).coalesce(1))
    user_features = [(n, False, *[20 if n < 20 else 1] * 2, None) for n in range(100)]
    rows = collect_rows(history.impression_history(impressions, plays, busy_rows))
    assert_same_rows(rows, [(*row, *row[2:], row[2]) for row in user_features])
    assert (impression_reads.value, play_reads.value) == (100 * passes, 100 * passes)


@pytest.mark.parametrize("busy_rows", [0, 1000])
def test_handles_null_fields_and_duplicate_impression_ids(spark, busy_rows):
    timestamp = {"shown_at": datetime(2025, 1, 2)}
    known_user = {"user_id": "ana"}
    impression_rows = [
        {**timestamp, "impression_id": 1, "clicked": True},
        {**timestamp, "impression_id": 2, "user_id": "Desconocido"},
        {**timestamp, **known_user, "impression_id": 3},
        {**timestamp, "impression_id": 4, "video_name": "Salsa"},
        {**timestamp, **known_user, "impression_id": 4, "clicked": True},
        {**timestamp, "impression_id": None},
        {**known_user, "impression_id": 5},
    ]
    play_rows = [
        {},
        {"user_id": "Desconocido"},
        known_user,
        {**known_user, "video_name": "Salsa"},
    ]
    impressions = create_df(spark, RECOMMENDATIONS, impression_rows)
    plays = create_df(spark, PLAYS, play_rows)
    assert_same_rows(
        collect_rows(history.impression_history(impressions, plays, busy_rows)),
        [
            (1, True, 0, 0, None, 0, 0, None, 0),
            (2, False, 0, 0, None, 0, 0, None, 0),
            (3, False, 2, 2, None, 0, 0, None, 0),
            (4, True, 2, 2, None, 1, 1, None, 0),
        ],
    )
