"""Viewer segmentation using k-means on activity, completion and share of high-intensity plays."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cadencia.functions.plays import is_known_viewer
from cadencia.session import truncate_lineage, persisted, run_concurrently
from cadencia.sources.output import OutputFolder

FEATURE_COLUMNS = ("plays", "active_days", "mean_watched", "high_share")


def viewer_segments(
    plays: DataFrame, output: str, k: int = 5, num_runs: int = 3
) -> DataFrame:
    """Publish and return the `viewers` table with each viewer's features and `segment`.

    Also writes a `segments` table with each segment's size, its centroid (`centre`) in the
    standardized feature space, and its unscaled feature means.
    """
    fraction = col("video_watched_percentage")
    viewers = truncate_lineage(
        plays.filter(is_known_viewer())
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            count_distinct("event_date").alias("active_days"),
            avg(when(fraction.between(0, 1), fraction)).alias("mean_watched"),
            (count_if(col("class_intensity") == "High") / count("*")).alias(
                "high_share"
            ),
        )
        .filter(col("mean_watched").isNotNull())
    )
    clustered = _assign_clusters(
        viewers.withColumn("point", _standardize_features(viewers)), k, num_runs
    )
    centroid = array(*[avg(col("point")[i]) for i in range(len(FEATURE_COLUMNS))])
    segments = clustered.groupBy("segment").agg(
        count("*").alias("viewers"),
        centroid.alias("centre"),
        *[avg(feature).alias(feature) for feature in FEATURE_COLUMNS],
    )
    with OutputFolder(plays.sparkSession, output).replace() as draft:
        draft.write("segments", segments)
        return draft.write(
            "viewers", clustered.select("user_id", *FEATURE_COLUMNS, "segment")
        )


def _standardize_features(viewers: DataFrame) -> Column:
    """Scale features to zero mean and unit variance.

    Counts are log-transformed first so that outliers do not dominate.
    """
    features = [
        log("plays"),
        log1p("active_days"),
        col("mean_watched"),
        col("high_share"),
    ]
    stats = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    scaled = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, viewers.agg(*stats).first()
        )
    ]
    return array(*scaled)


def _assign_clusters(points: DataFrame, k: int, num_runs: int) -> DataFrame:
    """Add `segment` from the lowest-cost k-means run, as one run can end in a poor local optimum."""
    # MLlib fails unless there are at least two distinct points.
    if points.agg(F.min("point").eqNullSafe(F.max("point"))).first()[0]:
        return points.withColumn("segment", lit(0))
    with persisted(points.withColumn("features", array_to_vector("point"))) as vectors:
        estimators = [
            KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            points.sparkSession,
            [partial(estimator.fit, vectors) for estimator in estimators],
        )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
