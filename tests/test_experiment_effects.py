"""Test baseline-adjusted recommender effects and their simultaneous confidence intervals."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit, rand, sequence, transform

from cadencia.operators.bootstrap import POISSON_CDF, NUM_REPLICATES
from cadencia.operators.sampling import hashed_uniform
from cadencia.plans.recommender import queries
from cadencia.plans.recommender.effects import CARDS, experiment_effects
from cadencia.plans.recommender.experiment import CONTROL
from cadencia.sources.tables import MODEL_ASSIGNMENTS, PLAYS, RECOMMENDATIONS
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

BEFORE = date(2025, 1, 10)
AFTER = date(2025, 2, 20)
TABLES = (PLAYS, RECOMMENDATIONS, MODEL_ASSIGNMENTS)

# Per account and card: numerator and denominator for the current period, then for the baseline.
PER_ACCOUNT_SQL = """
    CREATE MACRO dated(name) AS TABLE
    SELECT *, event_date >= '2025-02-15' AS now
    FROM query_table(name) WHERE event_date BETWEEN '2025-01-01' AND '2025-03-31';
    FROM (
        SELECT user_id, first(model_version ORDER BY assigned_at, assignment_id)
        FROM model_assignments WHERE user_id <> 'Desconocido' AND model_version NOTNULL GROUP BY 1
    ) LEFT JOIN (
        SELECT user_id, sum(x) FILTER (now), count(x) FILTER (now),
               sum(x) FILTER (NOT now), count(x) FILTER (NOT now),
               NOT bool_or(now), NOT bool_and(now),
               DATE '2025-02-14' - max(event_date) FILTER (NOT now), bool_or(NOT now)
        FROM (SELECT *, if(isfinite(video_watched_percentage), video_watched_percentage, NULL) AS x
              FROM dated('plays'))
        GROUP BY 1
    ) USING (user_id) LEFT JOIN (
        SELECT user_id, count_if(clicked AND now), count_if(now),
               count_if(clicked AND NOT now), count_if(NOT now)
        FROM dated('recommendations') GROUP BY 1
    ) USING (user_id)
"""


def collect_by_key(effects):
    return {(row.model_version, row.card): row for row in effects.collect()}


def compute_effects(spark, *rows_per_table, **options):
    tables = [
        create_df(spark, table, rows) for table, rows in zip(TABLES, rows_per_table)
    ]
    return collect_by_key(experiment_effects(*tables, **options))


def play(viewer, day, fraction):
    return {"user_id": viewer, "event_date": day, "video_watched_percentage": fraction}


def make_assignment(viewer, version, day=15):
    return {
        "user_id": viewer,
        "model_version": version,
        "assigned_at": datetime(2025, 2, day),
    }


def poisson_weights(spark, users):
    replicates = sequence(lit(0), lit(NUM_REPLICATES))
    draws = transform(
        replicates, lambda replicate: hashed_uniform(lit(0), "user_id", replicate)
    )
    accounts = create_df(
        spark, MODEL_ASSIGNMENTS, [{"user_id": user} for user in users]
    )
    uniforms = dict(collect_rows(accounts.select("user_id", draws)))
    weights = np.searchsorted(POISSON_CDF, [uniforms[user] for user in users]).T
    weights[0] = 1
    return weights


def test_effects_match_numpy_reference_with_same_bootstrap_weights(spark, sample_dir):
    users, versions, *metrics = zip(*run_sql(sample_dir, PER_ACCOUNT_SQL)[1])
    weights = poisson_weights(spark, users)
    metrics = np.nan_to_num(np.array(metrics, float).T)
    ratios = {}
    for version in set(versions):
        totals = (weights * (np.array(versions) == version)) @ metrics
        ratios[version] = (100 * totals[:, 0::2] / totals[:, 1::2]).T.reshape(
            len(CARDS), 2, -1
        )
    effects = {
        (version, card): current_diff
        - np.polyfit(baseline_diff[1:], current_diff[1:], 1)[0] * baseline_diff
        for version in set(versions) - {CONTROL}
        for card, (current_diff, baseline_diff) in zip(
            CARDS, ratios[version] - ratios[CONTROL]
        )
    }
    std_errors = {key: estimates[1:].std(ddof=1) for key, estimates in effects.items()}
    max_t = np.max(
        [
            abs(estimates[1:] - estimates[0]) / std_errors[key]
            for key, estimates in effects.items()
        ],
        axis=0,
    )
    critical_t = np.sort(max_t)[math.ceil(0.95 * (NUM_REPLICATES + 1)) - 1]
    assert critical_t > 2.2

    actual = collect_by_key(queries.experiment_effects(spark, sample_dir))
    assert actual.keys() == effects.keys()
    for key, row in actual.items():
        effect = effects[key][0]
        std_error = std_errors[key]
        p_value = (1 + (max_t >= abs(effect) / std_error).sum()) / (NUM_REPLICATES + 1)
        assert (
            row.effect,
            row.standard_error,
            row.low,
            row.high,
            row.p_value,
        ) == pytest.approx(
            (
                effect,
                std_error,
                effect - critical_t * std_error,
                effect + critical_t * std_error,
                p_value,
            )
        )


def test_detects_small_effects_among_many_versions_with_no_effect(spark):
    rng = np.random.default_rng(0)
    plays = []
    assignments = []
    lifts = {
        CONTROL: 0,
        "better": 0.02,
        "worse": -0.02,
        **{f"same {n}": 0 for n in range(20)},
    }
    for version, lift in lifts.items():
        for index, baseline_rate in enumerate(rng.uniform(0.1, 0.9, 150)):
            viewer = f"{version}/{index}"
            current_rate = baseline_rate + lift + rng.normal(0, 0.02)
            assignments.append(make_assignment(viewer, version))
            plays += [
                play(viewer, BEFORE, baseline_rate),
                play(viewer, AFTER, current_rate),
            ]
    effects = compute_effects(spark, plays, [], assignments)
    significant = {
        key: row.verdict for key, row in effects.items() if row.verdict != "unclear"
    }
    assert significant == {("better", "watched"): "up", ("worse", "watched"): "down"}
    assert {
        key for key, row in effects.items() if (row.p_value or 1) <= 0.05
    } == significant.keys()
    # Without baseline adjustment, between-viewer variance would make the standard error 2.7 points.
    assert effects["better", "watched"].standard_error < 0.3
    assert effects["better", "watched"].low < 2 < effects["better", "watched"].high


def test_small_groups_report_metrics_without_effect_estimates(spark):
    assignments = [
        make_assignment("a", "new"),
        make_assignment("a", CONTROL, 16),
        make_assignment("b", "new"),
    ]
    assignments += [
        make_assignment("c", CONTROL),
        make_assignment("Desconocido", "new"),
    ]
    plays = [play("a", AFTER, x) for x in (0.25, 0.25, 1.0, math.nan, math.inf, None)]
    plays += [play(viewer, BEFORE, 0.1) for viewer in "abc"]
    plays += [
        play(viewer, AFTER, 0.2) for viewer in ("c", "unassigned", "Desconocido", None)
    ]
    impressions = [
        {"user_id": "b", "event_date": AFTER, "clicked": x} for x in (True, None)
    ]
    assert_same_rows(
        map(tuple, compute_effects(spark, plays, impressions, assignments).values()),
        [
            ("new", "watched", 1, 50.0, 1, 20.0, *[None] * 5, "unclear"),
            ("new", "churn", 2, 50.0, 1, 0.0, *[None] * 5, "unclear"),
            ("new", "ctr", 1, 50.0, 0, None, *[None] * 5, "unclear"),
        ],
    )
    without_control = compute_effects(
        spark, plays, impressions, assignments, control="none", min_accounts=1
    )
    assert [row.effect for row in without_control.values()] == [None] * 6


@pytest.mark.usefixtures("cluster_like")
def test_effects_are_independent_of_row_order_on_edge_case_data(spark, awkward_dir):
    tables = [table.read(spark, awkward_dir) for table in TABLES]
    shuffled = [df.orderBy(rand(1)) for df in tables]
    original_effects, shuffled_effects = (
        experiment_effects(*dfs, min_accounts=3) for dfs in (tables, shuffled)
    )
    assert not original_effects.filter("low < high").isEmpty()
    assert_same_rows(collect_rows(original_effects), collect_rows(shuffled_effects))
