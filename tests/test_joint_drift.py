from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from cadencia.periods import LAUNCH_COMPARISON
from cadencia.plans.monitoring import queries
from cadencia.plans.monitoring.drift import DRIFT_BIN_EDGES, drift_alert
from cadencia.plans.monitoring.two_sample import joint_drift
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import PLAYS
from tests.support import assert_same_rows, create_df, collect_rows


def reference_auc(scores, is_current):
    n_pos = is_current.sum()
    n_neg = (~is_current).sum()
    return (pd.Series(scores).rank()[is_current].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def generate_synthetic_plays(spark, watched_expr, rating="rand(4)"):
    return (
        spark.range(20_000, numPartitions=4)
        .selectExpr("id", "id % 3 = 0 AS is_current", "rand(1) < 0.5 AS is_long")
        .selectExpr(
            "id AS event_id",
            "if(is_current, DATE '2025-03-01', DATE '2025-01-10') AS event_date",
            "if(is_long, 50D, 5D) AS video_length_min",
            f"double({watched_expr}) AS video_watched_percentage",
            f"double({rating}) AS video_rating",
            "int(rand(20) * 24) AS event_hour",
            "int(rand(30) * 70) AS user_age",
        )
    )


def test_alerts_on_joint_drift_without_marginal_drift(spark, output):
    plays = generate_synthetic_plays(
        spark, "if((is_long = is_current) = (rand(50) < 0.8), 0.9, 0.1)"
    )
    assert {row.alert for row in drift_alert(plays).collect()} == {"Ninguna"}
    joint_drift(plays, output, folds=2)
    ((auc, alert),) = collect_rows(OutputFolder(spark, output).read("verdict"))
    assert (auc, alert) == (pytest.approx(0.8, abs=0.015), "Alta")
    *other_pairs, top_pair = collect_rows(
        OutputFolder(spark, output).read("relations").sort("relation_change")
    )
    assert top_pair[:2] == ("video_watched_percentage", "video_length_min")
    assert (
        top_pair[2:] == pytest.approx((0.6, 0.6), abs=0.02)
        and other_pairs[-1][3] < 0.05
    )


def test_identical_distributions_do_not_alert_despite_duplicate_rows(spark, output):
    plays = generate_synthetic_plays(spark, "rand(60)", rating="rand(70)").where(
        "event_id < 5000"
    )
    row = joint_drift(plays.union(plays).union(plays), output, folds=2).first()
    assert (row.auc, row.alert) == (pytest.approx(0.5, abs=0.025), "Ninguna")


def test_detects_missing_value_drift_and_scores_events_out_of_fold(spark, output):
    plays = generate_synthetic_plays(
        spark, "0.5", rating="if(is_current AND rand(80) < 0.2, 'NaN', '2')"
    )
    is_target = col("event_id") == 7
    new_date = lit(LAUNCH_COMPARISON.current.last)
    duplicates = plays.where(is_target).withColumn(
        "event_date", explode(array_repeat(new_date, 3000))
    )
    original, with_duplicates = (
        joint_drift(df, output, folds=2).where(is_target).first()
        for df in (plays, plays.union(duplicates))
    )
    assert original.alert == "Moderada"
    assert with_duplicates.current_probability == pytest.approx(
        original.current_probability
    )


def test_auc_and_alert_are_null_when_one_period_is_empty(spark, output):
    days = [LAUNCH_COMPARISON.baseline.first, LAUNCH_COMPARISON.baseline.last, None]
    scored = joint_drift(
        create_df(spark, PLAYS, [{"event_date": day} for day in days]), output
    )
    assert_same_rows(
        collect_rows(scored), [(n, False, 0.5, None, None) for n in (0, 1)]
    )


def test_auc_matches_reference_and_is_competitive_with_best_feature_pair(
    spark, sample_dir
):
    scored = queries.joint_drift(spark, sample_dir).toArrow().to_pandas()
    plays = (
        PLAYS.read(spark, sample_dir)
        .where(LAUNCH_COMPARISON.covers())
        .toArrow()
        .to_pandas()
    )
    is_current = plays.event_date >= LAUNCH_COMPARISON.current.first
    assert_same_rows(
        zip(scored.event_id, scored.is_current), zip(plays.event_id, is_current)
    )
    (auc,) = set(scored.auc)
    assert auc == pytest.approx(
        reference_auc(scored.current_probability, scored.is_current)
    )
    bins = [
        np.where(
            plays[name].isna(), -1, np.searchsorted(edges, plays[name], side="right")
        )
        for name, edges in DRIFT_BIN_EDGES.items()
    ]
    pair_scores = [
        is_current.groupby(list(pair)).transform("mean")
        for pair in combinations(bins, 2)
    ]
    assert (
        auc >= max(reference_auc(scores, is_current) for scores in pair_scores) - 0.02
    )
