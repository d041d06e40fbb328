"""Tests for the Poisson bootstrap and the confidence intervals on dashboard cards."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, rand

from cadencia.operators.bootstrap import POISSON_CDF, replicate_totals
from cadencia.operators.sampling import hashed_uniform
from cadencia.plans.dashboard import queries
from cadencia.plans.dashboard.intervals import card_intervals
from cadencia.registry import get_reference_sql
from cadencia.sources.tables import PLAYS, RECOMMENDATIONS
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

BEFORE = date(2025, 1, 10)
AFTER = date(2025, 2, 20)

# Per-viewer numerator and denominator for the baseline period, then for the current period.
PER_VIEWER_SQL = {
    "watched": """
        SELECT sum(if(is_current, 0, video_watched_percentage)), count_if(NOT is_current),
               sum(if(is_current, video_watched_percentage, 0)), count_if(is_current)
        FROM dated('plays') WHERE NOT isnan(video_watched_percentage)""",
    "churn": """
        SELECT bool_or(month = 0) AND NOT bool_or(month = 1), bool_or(month = 0),
               bool_or(month = 1) AND NOT bool_or(month = 2), bool_or(month = 1)
        FROM dated('plays') WHERE user_id <> 'Desconocido'""",
    "ctr": """
        SELECT count_if(clicked AND NOT is_current), count_if(NOT is_current),
               count_if(clicked AND is_current), count_if(is_current)
        FROM dated('recommendations')""",
}
DATED_MACRO_SQL = """
    CREATE MACRO dated(name) AS TABLE
    SELECT *, event_date >= '2025-02-15' AS is_current, (dayofyear(event_date) - 1) // 30 AS month
    FROM query_table(name) WHERE event_date BETWEEN '2025-01-01' AND '2025-03-31';
"""


def collect_by_key(intervals):
    return {(row.card, row.measure): row for row in intervals.collect()}


def test_replicate_totals_match_numpy_reference(spark):
    units = spark.range(300).selectExpr(
        "string(id) AS unit", "1 AS one", "id * id AS square"
    )
    draws = array(*[hashed_uniform(lit(7), "unit", lit(n)) for n in range(1, 51)])
    uniforms, squares = map(np.array, zip(*collect_rows(units.select(draws, "square"))))
    weights = np.searchsorted(POISSON_CDF, uniforms)
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.04)
    expected = zip(
        range(1, 51), weights.sum(axis=0).tolist(), (squares @ weights).tolist()
    )
    totals = replicate_totals(units.repartition(5), "unit", replicates=50, seed=7)
    assert sorted(collect_rows(totals)) == [(0, 300, squares.sum()), *expected]


def test_standard_errors_match_resampling_viewers_with_replacement(spark, sample_dir):
    actual = collect_by_key(queries.dashboard_card_intervals(spark, sample_dir))
    rng = np.random.default_rng(0)
    for card, sql in PER_VIEWER_SQL.items():
        _, rows = run_sql(
            sample_dir,
            f"{DATED_MACRO_SQL} {sql} GROUP BY coalesce(user_id, 'Desconocido')",
        )
        viewer_totals = np.nan_to_num(np.array(rows, float))
        totals = (
            rng.multinomial(len(rows), [1 / len(rows)] * len(rows), 2000)
            @ viewer_totals
        )
        baseline, current = (100 * totals[:, 0::2] / totals[:, 1::2]).T
        for measure, values in {
            "baseline": baseline,
            "current": current,
            "delta": current - baseline,
        }.items():
            assert actual[card, measure].standard_error == pytest.approx(
                values.std(), rel=0.12
            )


@pytest.mark.usefixtures("cluster_like")
def test_estimates_match_dashboard_and_are_independent_of_row_order(spark, awkward_dir):
    intervals = queries.dashboard_card_intervals(spark, awkward_dir)
    actual = collect_by_key(intervals)
    for card, *expected in run_sql(
        awkward_dir, get_reference_sql(queries.dashboard_refresh)
    )[1]:
        if card in PER_VIEWER_SQL:
            values = [
                actual[card, measure].value
                for measure in ("baseline", "current", "delta")
            ]
            assert values == pytest.approx(expected)
    shuffled = [
        t.read(spark, awkward_dir).orderBy(rand(1)) for t in (PLAYS, RECOMMENDATIONS)
    ]
    assert_same_rows(
        collect_rows(card_intervals(*shuffled)), map(tuple, actual.values())
    )


def test_change_is_significant_across_many_viewers_but_not_from_one_outlier(spark):
    def make_play(user_id, day, fraction):
        return {
            "user_id": user_id,
            "event_date": day,
            "video_watched_percentage": fraction,
        }

    stable_plays = [
        make_play(f"u{n}", day, n / 100) for n in range(50) for day in (BEFORE, AFTER)
    ]
    plays = create_df(
        spark,
        PLAYS,
        stable_plays + [make_play(x, AFTER, 1.0) for x in (None, "Desconocido")] * 20,
    )
    impressions = [
        {**row, "clicked": row["event_date"] == BEFORE or None} for row in stable_plays
    ]
    actual = collect_by_key(
        card_intervals(plays, create_df(spark, RECOMMENDATIONS, impressions))
    )
    verdicts = {key: row.verdict for key, row in actual.items() if row.verdict}
    assert verdicts == {
        ("watched", "delta"): "unclear",
        ("churn", "delta"): "up",
        ("ctr", "delta"): "down",
    }
    value, std_error, lower, upper = actual["watched", "delta"][2:6]
    assert (lower, upper) == pytest.approx(
        (value - 1.96 * std_error, value + 1.96 * std_error)
    )


def test_empty_period_has_no_interval(spark):
    impressions = create_df(
        spark, RECOMMENDATIONS, [{"event_date": BEFORE, "clicked": True}]
    )
    actual = collect_by_key(card_intervals(create_df(spark, PLAYS, []), impressions))
    assert actual.pop(("ctr", "baseline"))[2:] == (100, 0, 100, 100, None)
    assert [row[2:] for row in actual.values()] == [(None,) * 5] * 8
