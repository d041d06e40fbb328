"""Per-viewer behaviour profiles used for segmentation and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, explode

from cadencia.functions.buckets import INTENSITIES, most_frequent_category
from cadencia.functions.plays import is_known_viewer, watched_fraction
from cadencia.functions.text import split_distinct
from cadencia.operators.ranking import most_frequent, top_k_per_group


def viewer_profiles(plays: DataFrame) -> DataFrame:
    """Build one profile per viewer with activity metrics, preferences and latest country.

    Each feature is aggregated to one row per viewer using only the columns it needs. The results
    are all partitioned by viewer, so joining them requires no additional shuffle.
    """
    viewer_plays = plays.filter(is_known_viewer())
    viewer_key = ["user_id"]
    profiles = viewer_plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_distinct("event_date").alias("active_days"),
        F.max("event_date").alias("last_date"),
        avg(watched_fraction()).alias("mean_watched"),
        most_frequent_category("class_intensity", INTENSITIES).alias(
            "dominant_intensity"
        ),
    )
    hours = viewer_plays.filter(col("event_hour").between(0, 23))
    rhythms = viewer_plays.select(
        "user_id", explode(split_distinct("class_rhythms")).alias("rhythm")
    )
    countries = (
        viewer_plays.filter(col("user_country").isNotNull())
        .groupBy("user_id", "user_country")
        .agg(F.max("received_at").alias("last_seen"))
    )
    feature_dfs = (
        viewer_plays.groupBy("user_id").agg(
            count_distinct("video_name").alias("videos")
        ),
        most_frequent(hours, viewer_key, "event_hour"),
        most_frequent(rhythms, viewer_key, "rhythm"),
        top_k_per_group(countries, viewer_key, [desc("last_seen"), "user_country"], 1),
    )
    for feature_df in feature_dfs:
        profiles = profiles.join(feature_df, viewer_key, "left")
    return profiles.select(
        "user_id",
        "plays",
        "active_days",
        "videos",
        "last_date",
        "mean_watched",
        col("event_hour").alias("usual_hour"),
        col("rhythm").alias("favourite_rhythm"),
        "dominant_intensity",
        col("user_country").alias("latest_country"),
    )
