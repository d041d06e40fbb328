"""Test sketch-based audience overlaps and date range percentiles against exact counts and ranks."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import permutations
from pathlib import Path

import pytest

from cadencia.functions.buckets import COMPLETION_LABELS
from cadencia.periods import Period
from cadencia.plans.audience.overlap import (
    update_sketches,
    overlap_matrix,
    estimate_group_overlap,
)
from cadencia.plans.audience.queries import audience_overlap
from cadencia.plans.exploration.date_ranges import (
    percentiles_for_period,
    write_daily_summaries,
)
from cadencia.plans.exploration.profiling import NUMERIC_COLUMNS
from cadencia.plans.exploration.queries import date_range_percentiles
from cadencia.sources.tables import PLAYS
from tests.support import assert_same_rows, create_df, collect_rows

MONDAY = date(2025, 1, 6)
WEEK = Period.starting(MONDAY, 7)


def assert_rank_error_within(values, percentiles, error):
    for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), percentiles):
        assert (values == estimate).any()
        assert (values < estimate).mean() <= quantile + error
        assert (values <= estimate).mean() >= quantile - error


@pytest.mark.usefixtures("cluster_like")
def test_overlap_is_exact_for_small_audiences(spark, awkward_rows, awkward_dir):
    audiences = defaultdict(set)
    for play in awkward_rows["plays"]:
        day = play["event_date"]
        fraction = play["video_watched_percentage"]
        rhythms = [
            entry.strip(" ") for entry in (play["class_rhythms"] or "").split(",")
        ]
        labels = [f"rhythm:{rhythm}" for rhythm in rhythms if rhythm]
        if day:
            labels.append(f"week:{day - timedelta(days=day.weekday())}")
        if fraction is not None and 0 <= fraction < 1:
            labels.append(f"bucket:{COMPLETION_LABELS[int(4 * fraction)]}")
        for label in labels if play["user_id"] not in (None, "Desconocido") else ():
            audiences[label].add(play["user_id"])
    expected = [
        (left_label, right_label, len(left), len(left & right), len(left - right))
        for (left_label, left), (right_label, right) in permutations(
            audiences.items(), 2
        )
    ]
    overlaps = audience_overlap(spark, awkward_dir)
    assert_same_rows(collect_rows(overlaps), expected)
    assert not any("plays.parquet" in path for path in overlaps.inputFiles())


def test_large_audience_estimates_stay_within_error_bound_after_updates(spark, output):
    def make_week(week_offset, start_id, end_id):
        date_expr = f"date_add(DATE '{MONDAY}', {7 * week_offset}) AS event_date"
        other_exprs = (
            "double(NULL) AS video_watched_percentage",
            "if(id = 5, 'Ska', '') AS class_rhythms",
        )
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS user_id", date_expr, *other_exprs
        )

    update_sketches(
        make_week(0, 0, 400_000).union(make_week(2, 900_000, 10**6)), output
    )
    sketches = update_sketches(
        make_week(0, 200_000, 600_000).union(make_week(1, 500_000, 900_000)), output
    )
    assert max(len(row.sketch) for row in sketches.collect()) <= 2**19
    week1, week2, week3 = (f"week:{MONDAY + timedelta(weeks=n)}" for n in range(3))
    overlaps = {row[:2]: row[2:] for row in collect_rows(overlap_matrix(sketches))}
    assert overlaps[week1, week2] == pytest.approx(
        (600_000, 100_000, 500_000), abs=0.015 * 900_000
    )
    assert overlaps[week3, week1] == pytest.approx(
        (100_000, 0, 100_000), abs=0.015 * 700_000
    )
    assert overlaps["rhythm:Ska", week1][0] == 1
    group_overlap = estimate_group_overlap(sketches, [week2, week3], [week1]).first()
    assert group_overlap == pytest.approx(
        (500_000, 100_000, 400_000), abs=0.015 * 10**6
    )
    assert tuple(
        estimate_group_overlap(sketches, ["rhythm:Ska"], ["absent"]).first()
    ) == (1, 0, 1)


def test_date_ranges_have_exact_count_min_max_and_bounded_rank_error(spark, sample_dir):
    plays = (
        PLAYS.read(spark, sample_dir)
        .dropna(subset=["event_date"])
        .orderBy("event_date")
    )
    plays = plays.toArrow().to_pandas()
    columns = {
        name: plays[["event_date", name]].dropna().to_numpy().T
        for name in NUMERIC_COLUMNS
    }
    columns = {
        name: (days, values.astype(float)) for name, (days, values) in columns.items()
    }
    ranges = date_range_percentiles(spark, sample_dir)
    assert not any("plays.parquet" in path for path in ranges.inputFiles())
    rows = collect_rows(ranges)
    assert len(rows) == len({row[:3] for row in rows}) == 20_475
    for name, start_date, end_date, count, min_value, *percentiles, max_value in rows:
        days, values = columns[name]
        values = values[
            days.searchsorted(start_date) : days.searchsorted(end_date, side="right")
        ]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_rank_error_within(values, percentiles, error=0.004)


def test_high_volume_daily_sketches_have_bounded_size_and_rank_error(spark, output):
    plays = spark.range(10**6).selectExpr(
        f"date_add(DATE '{MONDAY}', int(id % 5)) AS event_date",
        "exp(randn(1) + id % 5) AS minutes",
    )
    summaries = write_daily_summaries(plays, output, columns=["minutes"])
    assert max(len(row.sketch) for row in summaries.collect()) < 60_000
    (row,) = collect_rows(percentiles_for_period(summaries, WEEK, ["minutes"]))
    assert_rank_error_within(
        plays.toArrow()["minutes"].to_numpy(), row[3:7], error=0.004
    )


def test_reprocessing_a_day_overwrites_only_its_partition(spark, output):
    def write_and_summarize(ratings_by_day, period=None):
        rows = [
            {"event_date": MONDAY + timedelta(days=day), "video_rating": rating}
            for day, ratings in ratings_by_day.items()
            for rating in ratings
        ]
        summaries = write_daily_summaries(create_df(spark, PLAYS, rows), output, period)
        return collect_rows(
            percentiles_for_period(
                summaries, WEEK, ["video_rating", "event_hour"], [50]
            )
        )

    write_and_summarize({0: [0.1, 0.2, float("nan")], 1: [0.3, 0.4]})
    assert write_and_summarize({1: [0.9]}) == [
        ("video_rating", 3, 0.1, 0.2, 0.9),
        ("event_hour", 0, *[None] * 3),
    ]
    assert write_and_summarize({}, Period(WEEK.dates()[1], WEEK.last))[0] == (
        "video_rating",
        2,
        0.1,
        0.1,
        0.2,
    )
    assert len(list(Path(output).glob(f"daily_summaries/event_date={MONDAY}/*"))) == 1
