import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from cadencia.operators.isotonic import fit_isotonic
from cadencia.periods import HOLDOUT_START
from cadencia.plans.recommender import queries
from cadencia.plans.recommender.calibration import calibrate, score_calibration
from cadencia.sources.tables import RECOMMENDATIONS
from tests.support import assert_same_rows, create_df, collect_rows


def pool_adjacent_violators(groups):
    """Return the isotonic fit for each outcome group by merging adjacent pools with decreasing means."""
    pools = [[sum(outcomes), len(outcomes), 1] for outcomes in groups]
    i = 0
    while i < len(pools) - 1:
        (a, m, _), (b, n, _) = pair = pools[i : i + 2]
        if a / m > b / n:
            pools[i : i + 2] = [list(map(sum, zip(*pair)))]
        i = max(i - 1, 0) if a / m > b / n else i + 1
    return [
        total / size for total, size, num_groups in pools for _ in range(num_groups)
    ]


def reference_calibration(impressions):
    outcomes_by_version = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for row in {row["impression_id"]: row for row in impressions}.values():
        version, score, day = (
            row["model_version"],
            row["model_score"],
            row["event_date"],
        )
        if None not in (version, score, day) and math.isfinite(score):
            outcomes_by_version[version][score][day >= HOLDOUT_START].append(
                bool(row["clicked"])
            )
    for version, outcomes in outcomes_by_version.items():
        train_scores = sorted(score for score in outcomes if outcomes[score][0])
        fitted = pool_adjacent_violators(outcomes[score][0] for score in train_scores)
        curve = dict(
            zip(outcomes, np.interp(list(outcomes), train_scores, fitted).tolist())
        )
        test_rows = np.array(
            [(x, curve[x], y) for x, (_, test) in outcomes.items() for y in test]
        )
        brier_scores = (
            np.square(test_rows[:, :2] - test_rows[:, 2:]).mean(axis=0).tolist()
        )
        for score, (train, test) in outcomes.items():
            yield version, score, len(train), len(test), curve[score], *brier_scores


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.usefixtures("cluster_like")
def test_query_matches_reference_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    impressions = RECOMMENDATIONS.read(spark, data_dir).toArrow().to_pylist()
    actual = collect_rows(queries.score_calibration(spark, data_dir))
    assert_same_rows(actual, reference_calibration(impressions))


@pytest.mark.usefixtures("cluster_like")
def test_heavily_weighted_score_pools_across_all_preceding_ranges(spark):
    increasing = spark.range(1000).selectExpr("'v'", "id / 1000", "1000L", "id")
    counts = increasing.union(spark.sql("SELECT 'v', 1D, 1000000000000, 0L")).toDF(
        "v", "x", "n", "k"
    )
    levels = fit_isotonic(counts, "v", "x", "n", "k").select("low", "high", "successes")
    assert sorted(collect_rows(levels)) == [(0, 0, 0), (0.001, 1, 499_500)]


def test_stored_curve_interpolates_linearly_and_clips_out_of_range_scores(
    spark, output
):
    def make_impression(score, clicked=None, day=date(2025, 3, 17), version="v"):
        return dict(
            model_version=version, model_score=score, clicked=clicked, event_date=day
        )

    train_rows = [
        make_impression(0.2, True),
        make_impression(0.4),
        make_impression(0.8, True),
        make_impression(math.inf),
    ]
    test_rows = [
        make_impression(0.6, True, HOLDOUT_START),
        make_impression(0.5, True, HOLDOUT_START, "new"),
    ]
    result = score_calibration(
        create_df(spark, RECOMMENDATIONS, train_rows + test_rows), output
    )
    assert_same_rows(
        collect_rows(result.filter(col("test_impressions") > 0)),
        [("v", 0.6, 0, 1, 0.75, 0.16, 0.0625), ("new", 0.5, 0, 1, None, 0.25, None)],
    )
    expected_by_score = {
        -3.0: 0.5,
        0.3: 0.5,
        0.7: 0.875,
        0.8: 1,
        9.0: 1,
        math.nan: None,
        -math.inf: None,
    }
    calibrated = calibrate(
        create_df(spark, RECOMMENDATIONS, map(make_impression, expected_by_score)),
        output,
    )
    actual = [row.calibrated for row in calibrated.orderBy("impression_id").collect()]
    assert actual == pytest.approx(list(expected_by_score.values()))
