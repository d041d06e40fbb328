"""Offline evaluation of recommenders on held-out plays."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    zeroifnull,
)

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.joins import lookup_join, scalar_aggregate
from cadencia.periods import HOLDOUT_START
from cadencia.plans.models.tastes import recommend_videos
from cadencia.plans.recommender.affinity import popular_unseen_videos
from cadencia.session import truncate_lineage

USER_ITEM_KEYS = ["user_id", "video_name"]


def find_new_interactions(train_plays: DataFrame, test_plays: DataFrame) -> DataFrame:
    """Return viewer-title pairs that appear in `test_plays` but not in `train_plays`.

    Cold-start viewers and titles, which are absent from `train_plays`, are excluded.
    """
    train_pairs, test_pairs = (
        plays.filter(is_known_viewer()).select(*USER_ITEM_KEYS).dropna().distinct()
        for plays in (train_plays, test_plays)
    )
    train_pairs = truncate_lineage(train_pairs)
    new_pairs = test_pairs.join(train_pairs, USER_ITEM_KEYS, "left_anti")
    for key in USER_ITEM_KEYS:
        new_pairs = lookup_join(
            new_pairs, train_pairs.select(key).distinct(), [key], "left_semi"
        )
    return new_pairs


def evaluate_recommendations(
    recs_by_model: Mapping[str, DataFrame], ground_truth: DataFrame
) -> DataFrame:
    """Compute ranking metrics for each recommender's `user_id`, `place` and `video_name` rows.

    `ground_truth` holds the relevant titles per viewer, as returned by `find_new_interactions`.
    Across those viewers, `hit_rate` is the share with at least one relevant recommendation,
    `recall` is the mean share of relevant titles recommended, and `reciprocal_rank` is the mean
    reciprocal rank (MRR). `titles_listed` measures catalog coverage as the number of distinct
    titles recommended.
    """

    def compute_metrics(name: str, recs: DataFrame) -> DataFrame:
        viewer_metrics = (
            ground_truth.join(recs, USER_ITEM_KEYS, "left")
            .groupBy("user_id")
            .agg(
                (count("place") / count("*")).alias("recall"),
                F.min("place").alias("best"),
            )
        )
        metrics = viewer_metrics.agg(
            lit(name).alias("recommender"),
            count("*").alias("viewers"),
            try_divide(count("best"), count("*")).alias("hit_rate"),
            avg("recall").alias("recall"),
            avg(zeroifnull(1 / col("best"))).alias("reciprocal_rank"),
        )
        return metrics.withColumn(
            "titles_listed", scalar_aggregate(recs, count_distinct("video_name"))
        )

    return reduce(
        DataFrame.unionByName,
        [compute_metrics(name, recs) for name, recs in recs_by_model.items()],
    )


def recommender_backtest(
    plays: DataFrame, output: str, holdout_start: date = HOLDOUT_START, k: int = 10
) -> DataFrame:
    """Compare the taste model with a popularity baseline, both trained on pre-holdout plays."""
    train_plays = plays.filter(col("event_date") < holdout_start)
    test_plays = plays.filter(col("event_date") >= holdout_start)
    recs_by_model = {
        "popularity": truncate_lineage(popular_unseen_videos(train_plays, k)),
        "tastes": recommend_videos(plays, output, holdout_start, k),
    }
    return evaluate_recommendations(
        recs_by_model, truncate_lineage(find_new_interactions(train_plays, test_plays))
    )
