"""Isotonic calibration of each recommender version's scores into click probabilities.

Raw scores are not comparable across versions. Calibrated scores can be compared across versions
and against the click-through target, and they are monotonic in each version's raw score.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from cadencia.functions.missing import is_finite
from cadencia.operators.isotonic import apply_isotonic, fit_isotonic
from cadencia.operators.joins import with_group_totals
from cadencia.periods import HOLDOUT_START
from cadencia.session import truncate_lineage
from cadencia.sources.output import OutputFolder, publish_table

SCORE_KEYS = ("model_version", "model_score")


def score_calibration(
    recommendations: DataFrame, output: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit a curve per version, publish the `curves` table, and calibrate every logged score.

    Curves are fitted on data before `holdout_start`. `raw_error` and `calibrated_error` are
    each version's Brier scores on the holdout set. Impressions are deduplicated.
    """
    counts = truncate_lineage(_counts_per_score(recommendations, holdout_start))
    curves = fit_isotonic(counts, *SCORE_KEYS, "train_impressions", "train_clicks")
    publish_table(curves, output, "curves")
    return with_group_totals(
        calibrate(counts, output),
        ["model_version"],
        raw_error=_holdout_brier_score(col("model_score")),
        calibrated_error=_holdout_brier_score(col("calibrated")),
    ).drop("train_clicks", "test_clicks")


def calibrate(impressions: DataFrame, output: str) -> DataFrame:
    """Add the `calibrated` click probability for each version and score, using the saved curves."""
    curves = OutputFolder(impressions.sparkSession, output).read("curves")
    return apply_isotonic(impressions, curves, *SCORE_KEYS, "calibrated")


def _counts_per_score(recommendations: DataFrame, holdout_start: date) -> DataFrame:
    agg_exprs = []
    for split, in_split in {"train": ~col("is_test"), "test": col("is_test")}.items():
        agg_exprs.append(count_if(in_split).alias(f"{split}_impressions"))
        agg_exprs.append(count_if(in_split & col("clicked")).alias(f"{split}_clicks"))
    is_test = (col("event_date") >= holdout_start).alias("is_test")
    return (
        recommendations.dropna(subset=["event_date", "model_version"])
        .filter(is_finite("model_score"))
        .select("impression_id", *SCORE_KEYS, "clicked", is_test)
        .distinct()
        .groupBy(*SCORE_KEYS)
        .agg(*agg_exprs)
    )


def _holdout_brier_score(probability: Column) -> Column:
    clicks = col("test_clicks")
    impressions = col("test_impressions")
    squared_error = (
        clicks * (1 - probability) ** 2 + (impressions - clicks) * probability**2
    )
    return try_divide(F.sum(when(impressions > 0, squared_error)), F.sum(impressions))
