"""Test that approximate queries stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from cadencia.plans.audience import queries as audience
from cadencia.plans.audience.sketches import (
    daily_viewer_sketches,
    estimate_distinct_viewers,
)
from cadencia.plans.content import queries as content
from cadencia.plans.content.videos import approx_top_videos
from cadencia.plans.exploration import queries as exploration
from cadencia.plans.exploration.completion import scatter_sample
from cadencia.plans.recommender import queries as recommender
from cadencia.plans.recommender.paths import count_video_transitions
from cadencia.sources.tables import PLAYS
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    for column, percent, count, estimate in collect_rows(
        exploration.approx_describe(spark, data_dir)
    ):
        sql = f"SELECT {column} FROM plays WHERE NOT isnan({column}::DOUBLE) ORDER BY 1"
        values = [value for (value,) in query_exact_rows(data_dir, sql)]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percent + 0.5) / 100 * count
        assert bisect_right(values, estimate) >= (percent - 0.5) / 100 * count


def test_approx_active_viewers_are_within_five_percent(spark, data_dir):
    week_start = "date_trunc('week', event_date)"
    period_starts = {"day": "event_date", "week": week_start, "all": "min(event_date)"}
    expected = {
        (grain, start): (plays, pytest.approx(viewers, rel=0.05))
        for grain, expression in period_starts.items()
        for start, plays, viewers in query_exact_rows(
            data_dir,
            f"SELECT {expression}::DATE, count(*), count(DISTINCT user_id) FROM plays "
            "WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL GROUP BY ALL",
        )
    }
    estimates = collect_rows(audience.approx_active_viewers(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    plays = spark.range(900_000).select(
        date_add(lit(date(2025, 1, 6)), (col("id") % 3).cast("int")).alias(
            "event_date"
        ),
        (col("id") % 500_000).cast("string").alias("user_id"),
    )
    sketches = daily_viewer_sketches(plays)
    assert all(len(row.sketch) < 33_000 for row in sketches.collect())
    week = estimate_distinct_viewers(sketches).filter("grain = 'week'").first()
    assert week.viewers_estimate == pytest.approx(500_000, rel=0.03)


def assert_heavy_hitters(estimates, counts):
    total = sum(counts.values())
    assert {title for title, n in counts.items() if n >= 0.005 * total} <= {
        r[0] for r in estimates
    }
    for title, estimate, titled_events in estimates:
        assert counts[title] >= 0.004 * total and titled_events == total
        assert abs(estimate - counts[title]) <= 0.001 * total


def test_approx_top_videos_finds_heavy_hitters(spark, data_dir):
    sql = "SELECT video_name, count(*) FROM app_events WHERE video_name IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        collect_rows(content.approx_top_videos(spark, data_dir)),
        dict(query_exact_rows(data_dir, sql)),
    )


def test_approx_top_videos_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    title = (
        when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .when(bucket < 3400, "hot")
    )
    events = spark.range(400_000).select(
        coalesce(title, F.hex("id")).alias("video_name")
    )
    counts = dict(collect_rows(events.groupBy("video_name").count()))
    assert_heavy_hitters(collect_rows(approx_top_videos(events)), counts)


def test_scatter_sample_is_unbiased_and_independent_of_row_order(spark, data_dir):
    bins = defaultdict(list)
    sql = "SELECT event_id, video_length_min, video_watched_percentage FROM plays"
    for point in query_exact_rows(data_dir, sql):
        if None not in point and math.isfinite(point[1] + point[2]):
            bins[math.floor(point[1] / 5)].append(point)
    plays = PLAYS.read(spark, data_dir)
    sample = collect_rows(scatter_sample(plays, per_bin=50))
    assert {row[0] for row in sample} == set(bins)
    for length_bin, points in bins.items():
        bin_sample = sorted(row for row in sample if row[0] == length_bin)
        assert [row[1] for row in bin_sample] == list(
            range(1, min(len(points), 50) + 1)
        )
        assert {row[2] for row in bin_sample} == {len(points)}
        assert Counter(row[3:] for row in bin_sample) <= Counter(points)
        fractions = [point[2] for point in points]
        margin = 5 * np.std(fractions) / math.sqrt(len(bin_sample))
        assert (
            abs(np.mean([row[5] for row in bin_sample]) - np.mean(fractions)) <= margin
        )
    assert_same_rows(
        collect_rows(scatter_sample(plays.repartition(7), per_bin=50)), sample
    )


def test_similar_viewers_approximates_brute_force_jaccard(spark, data_dir):
    sql = (
        "SELECT user_id, list(DISTINCT video_name) FROM plays "
        "WHERE user_id <> 'Desconocido' AND video_name IS NOT NULL GROUP BY 1"
    )
    titles = {
        viewer: set(played)
        for viewer, played in query_exact_rows(data_dir, sql)
        if len(played) >= 5
    }
    expected = {
        (a, b): similarity
        for a, titles_a in titles.items()
        for b, titles_b in titles.items()
        if a != b
        and (similarity := len(titles_a & titles_b) / len(titles_a | titles_b)) >= 0.4
    }
    actual = collect_rows(recommender.similar_viewers(spark, data_dir))
    assert actual and all(expected[a, b] == similarity for a, b, similarity in actual)
    match_counts = Counter(a for a, *_ in actual)
    assert (
        len(match_counts) >= 0.98 * len({a for a, _ in expected})
        and max(match_counts.values()) <= 3
    )


def test_video_rank_matches_exact_pagerank_solution(spark, data_dir):
    titles, in_degrees, scores = zip(
        *collect_rows(recommender.video_rank(spark, data_dir))
    )
    title_index = {title: index for index, title in enumerate(titles)}
    adjacency = np.zeros((len(titles), len(titles)))
    for source, target, count in collect_rows(
        count_video_transitions(PLAYS.read(spark, data_dir))
    ):
        adjacency[title_index[source], title_index[target]] = count
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    ranks = np.linalg.solve(
        np.eye(len(titles)) - 0.85 * transition_matrix.T, np.ones(len(titles))
    )
    assert list(in_degrees) == adjacency.sum(axis=0).tolist()
    assert scores == pytest.approx(ranks / ranks.sum(), rel=0.001)
