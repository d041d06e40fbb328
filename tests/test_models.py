"""Tests for model holdout accuracy, data leakage and edge case handling."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, date_add, when

from cadencia.periods import FIRST_CHURN_PERIOD, HOLDOUT_START, Period
from cadencia.plans.models import queries
from cadencia.plans.models.backtest import (
    find_new_interactions,
    recommender_backtest,
    evaluate_recommendations,
)
from cadencia.plans.models.churn import churn_model
from cadencia.plans.models.churn_effect import recommender_churn_effect
from cadencia.plans.models.clicks import click_model
from cadencia.plans.models.completion import completion_model
from cadencia.plans.models.forecast import HISTORY_PERIOD, daily_plays_forecast
from cadencia.plans.models.segments import viewer_segments
from cadencia.plans.models.tastes import (
    PRIOR_WEIGHT,
    recommend,
    recommend_videos,
    train_preference_model,
)
from cadencia.plans.recommender.affinity import popular_unseen_videos
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import PLAYS, RECOMMENDATIONS
from tests.support import assert_same_rows, get_final_plan, create_df, collect_rows


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2
    return u_statistic / (n_pos * n_neg)


def read_valid_plays(spark, data_dir):
    plays = PLAYS.read(spark, data_dir).where("user_id <> 'Desconocido'")
    return plays.dropna(subset=["event_date", "video_name"])


def held_out():
    return F.col("event_date") >= HOLDOUT_START


def assert_same_probabilities(left, right):
    left, right = (sorted(collect_rows(scores)) for scores in (left, right))
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-6
    )
    assert all(0 <= row[-1] <= 1 for row in left)


def test_churn_model_meets_auc_threshold(spark, sample_dir):
    scores = queries.churn_model(spark, sample_dir).toPandas()
    assert auc(scores.churn_probability, scores.churned) >= 0.75


def test_churn_model_ignores_prediction_period(spark, awkward_dir, output):
    plays = PLAYS.read(spark, awkward_dir)
    historical_plays = plays.where(
        F.col("event_date") <= FIRST_CHURN_PERIOD.following().last
    )
    scores = [
        churn_model(df, output).drop("churned") for df in (plays, historical_plays)
    ]
    assert_same_probabilities(*scores)


@pytest.mark.parametrize(
    ("days", "probability"),
    [([date(2025, 2, 1)], 0.5), ([date(2025, 1, 1), date(2025, 2, 1)], 0.0)],
    ids=["nothing to learn from", "nobody ever churned"],
)
def test_churn_model_handles_empty_or_single_class_training_data(
    spark, output, days, probability
):
    plays = create_df(
        spark, PLAYS, [{"user_id": "ana", "event_date": day} for day in days]
    )
    assert collect_rows(churn_model(plays, output)) == [("ana", probability, True)]


def test_click_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scores = queries.click_model(spark, sample_dir).toPandas()
    assert auc(scores.click_probability, scores.clicked) >= 0.65
    assert scores.click_probability.mean() == pytest.approx(
        scores.clicked.mean(), abs=0.03
    )


def test_click_model_ignores_holdout_clicks(spark, awkward_dir, output):
    impressions = RECOMMENDATIONS.read(spark, awkward_dir)
    flipped = impressions.withColumn("clicked", F.col("clicked") != held_out())
    scores, flipped_scores = (
        click_model(df, output).drop("clicked") for df in (impressions, flipped)
    )
    assert_same_probabilities(scores, flipped_scores)
    assert scores.count() == impressions.where(held_out()).distinct().count()


def test_completion_model_beats_mean_baseline(spark, sample_dir):
    fraction = F.col("video_watched_percentage")
    plays = read_valid_plays(spark, sample_dir).where(fraction.between(0, 1))
    train_mean = plays.where(~held_out()).agg(avg(fraction)).first()[0]
    predictions = queries.completion_model(spark, sample_dir)
    holdout = plays.where(held_out()).join(predictions, ["user_id", "video_name"])
    mse_cols = [
        avg((fraction - pred) ** 2)
        for pred in (F.col("predicted_fraction"), train_mean)
    ]
    model_mse, baseline_mse = holdout.agg(*mse_cols).first()
    assert math.sqrt(model_mse / baseline_mse) <= 0.85


def test_completion_model_ignores_holdout_fractions(spark, awkward_dir, output):
    plays = PLAYS.read(spark, awkward_dir)
    fraction = F.col("video_watched_percentage")
    flipped = plays.withColumn(
        "video_watched_percentage", when(held_out(), 1 - fraction).otherwise(fraction)
    )
    predictions = [
        completion_model(df, output).drop("actual_fraction") for df in (plays, flipped)
    ]
    assert_same_probabilities(*predictions)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    plays = read_valid_plays(spark, sample_dir)

    def count_users_with_hits(recs):
        hits = recs.join(
            plays.where(held_out()), ["user_id", "video_name"], "left_semi"
        )
        return hits.select("user_id").distinct().count()

    baseline_hits = count_users_with_hits(
        popular_unseen_videos(plays.where(~held_out()), k=10)
    )
    model_hits = count_users_with_hits(queries.recommend_videos(spark, sample_dir))
    assert model_hits >= 1.4 * baseline_hits
    backtest = (
        queries.recommender_backtest(spark, sample_dir).orderBy("recommender").collect()
    )
    assert [row.hit_rate * row.viewers for row in backtest] == pytest.approx(
        [baseline_hits, model_hits]
    )


def test_candidate_ranking_scales_partitions_without_extra_shuffle(
    spark, output, monkeypatch
):
    # Each viewer has one title in two popularity rankings and one rhythm yielding two candidates.
    monkeypatch.setattr("cadencia.operators.partitioning.ROWS_PER_TASK", 4)
    num_viewers = spark.sparkContext.defaultParallelism + 9
    play_rows = [
        {"user_id": f"v{n}", "video_name": f"t{n % 3}"} for n in range(num_viewers)
    ]
    train_preference_model(create_df(spark, PLAYS, play_rows), output)
    recs = recommend(spark, output, k=2)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (.*?)\)", get_final_plan(recs)
    )
    assert set(shuffles) == {("user_id", str(num_viewers))}
    assert recs.count() == 2 * num_viewers


def test_backtest_scales_partitions_with_viewer_count(spark, output, monkeypatch):
    monkeypatch.setattr("cadencia.operators.partitioning.ROWS_PER_TASK", 4)
    num_viewers = spark.sparkContext.defaultParallelism + 9
    play_rows = [
        {"user_id": f"v{n}", "video_name": f"t{(n + offset) % 3}", "event_date": day}
        for n in range(num_viewers)
        for offset, day in enumerate([HOLDOUT_START - timedelta(days=1), HOLDOUT_START])
    ]
    plays = create_df(spark, PLAYS, play_rows)
    df_cls = type(plays)
    with patch.object(
        df_cls, "repartition", autospec=True, side_effect=df_cls.repartition
    ) as spy:
        scores = recommender_backtest(plays, output, k=2)
    assert (num_viewers, "user_id") in [call.args[1:] for call in spy.call_args_list]
    assert_same_rows(
        collect_rows(scores.select("recommender", "viewers", "hit_rate")),
        [("popularity", num_viewers, 1.0), ("tastes", num_viewers, 1.0)],
    )


def test_backtest_excludes_repeat_and_cold_start_interactions(spark):
    def make_plays(*pairs):
        return create_df(
            spark, PLAYS, [{"user_id": u, "video_name": v} for u, v in pairs]
        )

    train = make_plays(("ana", "a"), ("luz", "b"), ("luz", "c"), (None, "d"))
    ineligible_pairs = [("ana", "a"), ("ana", "d"), ("sol", "a"), ("ana", None)]
    holdout = make_plays(
        ("ana", "b"), ("ana", "b"), ("ana", "c"), ("luz", "a"), *ineligible_pairs
    )
    columns = ["user_id", "place", "video_name"]
    recs = spark.createDataFrame([("ana", 1, "d"), ("ana", 2, "c")], columns)
    scores = evaluate_recommendations(
        {"by hand": recs}, find_new_interactions(train, holdout)
    )
    assert collect_rows(scores) == [("by hand", 2, 0.5, 0.25, 0.25, 2)]


def test_recommendations_match_brute_force_scoring(spark, output):
    rng = random.Random(3)
    rhythms = rng.choices(["Salsa", "Salsa", "Pop", "Ska", None], k=70)
    rhythm_by_title = {f"Class {n}": rhythm for n, rhythm in enumerate(rhythms)}
    sizes = [70, 66, *[rng.randint(1, 25) for _ in range(60)]]
    titles_by_viewer = {
        f"u{n}": rng.sample(list(rhythm_by_title), size) for n, size in enumerate(sizes)
    }
    plays = [
        {
            "user_id": u,
            "video_name": v,
            "class_rhythms": rhythm_by_title[v],
            "event_date": HISTORY_PERIOD.first,
        }
        for u, titles in titles_by_viewer.items()
        for v in [*titles, titles[0]]
    ]
    holdout_play = {"user_id": "u9", "event_date": HOLDOUT_START}
    ignored = [
        plays[0] | override
        for override in ({"user_id": None}, {"video_name": None}, holdout_play)
    ]
    recs = recommend_videos(create_df(spark, PLAYS, plays + ignored), output)

    popularity = Counter(
        title for titles in titles_by_viewer.values() for title in titles
    )
    rhythm_popularity = Counter(
        rhythm_by_title[title] for title in popularity.elements()
    )
    actual = defaultdict(list)
    for viewer, _, title, score in sorted(collect_rows(recs)):
        actual[viewer].append((title, score))
    for viewer, titles in titles_by_viewer.items():
        preferences = Counter()
        for title in titles:
            preferences[rhythm_by_title[title]] += 1 - popularity[title] / len(
                titles_by_viewer
            )
        scores = {
            title: preferences[rhythm] * popularity[title] / rhythm_popularity[rhythm]
            + PRIOR_WEIGHT * popularity[title] / popularity.total()
            for title, rhythm in rhythm_by_title.items()
            if title not in titles
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in actual[viewer]] == pytest.approx(top_scores)
        assert [scores.pop(title) for title, _ in actual[viewer]] == pytest.approx(
            top_scores
        )


def test_segments_explain_most_of_the_variance(spark, sample_dir, output):
    viewers = queries.viewer_segments(spark, sample_dir, output).toPandas()
    activity = [np.log(viewers.plays), np.log1p(viewers.active_days)]
    features = [*activity, viewers.mean_watched, viewers.high_share]
    scaled = pd.concat(
        [(col - col.mean()) / col.std(ddof=0) for col in features], axis=1
    )
    centroids = scaled.groupby(viewers.segment).transform("mean")
    assert ((scaled - centroids) ** 2).to_numpy().sum() <= 0.4 * (
        scaled**2
    ).to_numpy().sum()
    stored = OutputFolder(spark, output).read("segments").orderBy("segment").collect()
    assert [row.viewers for row in stored] == [
        (viewers.segment == n).sum() for n in range(5)
    ]
    assert np.allclose(
        [row.centre for row in stored], scaled.groupby(viewers.segment).mean()
    )


def test_identical_viewers_share_a_segment(spark, output):
    fractions = {
        "ana": 0.1,
        "luz": 0.1,
        "sol": 0.1,
        "out of range": 1.5,
        "no number": math.nan,
    }
    plays = [
        {"user_id": u, "video_watched_percentage": f} for u, f in fractions.items()
    ]
    viewers = viewer_segments(create_df(spark, PLAYS, plays), output).select(
        "user_id", "segment"
    )
    assert_same_rows(collect_rows(viewers), [("ana", 0), ("luz", 0), ("sol", 0)])


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, output):
    plays = [{"user_id": f"u{n}", "video_watched_percentage": n % 2} for n in range(9)]
    viewers = viewer_segments(create_df(spark, PLAYS, plays), output)
    profiles = collect_rows(viewers.select("segment", "mean_watched").distinct())
    assert sorted(segment for segment, _ in profiles) == [0, 1]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    plays = PLAYS.read(spark, sample_dir)
    shifted_date = date_add("event_date", 7).alias("event_date")
    last_week = plays.groupBy("user_country", shifted_date).count()
    forecast = queries.daily_plays_forecast(spark, sample_dir)
    daily = (
        forecast.join(last_week, ["user_country", "event_date"], "left")
        .fillna(0)
        .toPandas()
    )
    naive_mae = (daily.actual_plays - daily["count"]).abs().mean()
    assert (daily.actual_plays - daily.forecast_plays).abs().mean() <= 0.85 * naive_mae


def test_forecast_extrapolates_weekly_seasonality(spark):
    days = [
        HISTORY_PERIOD.first + timedelta(days=n) for n in range(HISTORY_PERIOD.days)
    ]
    plays = [
        {"user_country": "Perú", "event_date": d}
        for d in days
        for _ in range(d.weekday())
    ]
    holdout = [
        {"user_country": c, "event_date": date(2025, 3, 25)}
        for c in ("Perú", "new", None)
    ]
    forecast = sorted(
        daily_plays_forecast(create_df(spark, PLAYS, plays + holdout * 9)).collect()
    )
    assert [row.actual_plays for row in forecast] == [9, 0, 0, 0, 0, 0, 0]
    assert [row.forecast_plays for row in forecast] == pytest.approx(
        [1, 2, 3, 4, 5, 6, 0]
    )


def test_forecast_requires_one_week_of_history(spark):
    with pytest.raises(ValueError, match="every weekday"):
        daily_plays_forecast(
            create_df(spark, PLAYS, []), Period.starting(HISTORY_PERIOD.first, days=6)
        )


def test_churn_effect_adjusts_for_engagement_confounding(spark):
    # Simulate confounding: engaged viewers click more recommendations and churn less. Clicking
    # has no effect in the first period and reduces churn by 10 percentage points in the second.
    rng = random.Random(5)
    plays, impressions = [], []
    for period, effect in (
        (FIRST_CHURN_PERIOD, 0.0),
        (FIRST_CHURN_PERIOD.following(), 0.1),
    ):
        retained = {
            play["user_id"] for play in plays if play["event_date"] == period.first
        }
        for viewer in sorted(retained) + [f"{period.first} {n}" for n in range(6000)]:
            is_engaged = int(viewer[-1]) < 5
            clicked = rng.random() < (0.7 if is_engaged else 0.2)
            plays += [{"user_id": viewer, "event_date": period.first}] * (
                6 if is_engaged else 1
            )
            impressions.append(
                {"user_id": viewer, "event_date": period.first, "clicked": clicked}
            )
            if rng.random() >= (0.15 if is_engaged else 0.55) - effect * clicked:
                plays.append(
                    {"user_id": viewer, "event_date": period.following().first}
                )
    estimates = recommender_churn_effect(
        create_df(spark, PLAYS, plays), create_df(spark, RECOMMENDATIONS, impressions)
    )
    overall = estimates.where("dimension = 'all'").first()
    assert overall.unadjusted_points < -25
    assert overall.effect_error < 1.5
    assert overall.effect_points == pytest.approx(-10, abs=3 * overall.effect_error)
    expected_explained = 10 * overall.current_followers / overall.current_viewers
    assert (
        abs(overall.explained_points - expected_explained)
        <= 3 * overall.explained_error
    )


def test_churn_effect_is_detected_only_in_affected_age_band(spark):
    # Simulate clicks reducing churn by 20 percentage points for young viewers only.
    rng = random.Random(6)
    period = FIRST_CHURN_PERIOD.following()
    plays, impressions = [], []
    for n in range(6000):
        viewer = {"user_id": str(n), "user_age": [20, 60][n % 2]}
        clicked = rng.random() < 0.5
        plays.append({**viewer, "event_date": period.first})
        impressions.append({**viewer, "event_date": period.first, "clicked": clicked})
        if rng.random() >= 0.4 - 0.2 * (clicked and viewer["user_age"] == 20):
            plays.append({**viewer, "event_date": period.following().first})
    estimates = recommender_churn_effect(
        create_df(spark, PLAYS, plays), create_df(spark, RECOMMENDATIONS, impressions)
    )
    young, old = sorted(estimates.where("dimension = 'age'").collect())
    for band, effect in ((young, -20), (old, 0)):
        assert band.effect_points == pytest.approx(effect, abs=3 * band.effect_error)
        assert band.effect_error < 2 and band.largest_weight == pytest.approx(
            1, abs=0.15
        )
        num_controls = band.current_viewers - band.current_followers
        assert band.effective_others == pytest.approx(num_controls, rel=0.01)
