"""Recommender metrics for the dashboard: click-through rate (CTR) and catalog coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from cadencia.operators.joins import scalar_aggregate
from cadencia.plans.content.catalog import catalog_titles

# Minimum acceptable click-through rate.
CTR_TARGET = 0.15


def recommendation_ctr(
    recommendations: DataFrame, target: float = CTR_TARGET
) -> DataFrame:
    """Return the CTR across all logged impressions and whether it meets the target."""
    return (
        recommendations.agg(
            count("*").alias("impressions"), count_if("clicked").alias("clicks")
        )
        .withColumn("ctr", try_divide("clicks", "impressions"))
        .withColumn("meets_target", col("ctr") >= target)
    )


def catalog_coverage(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the daily share of catalog titles that were recommended at least once.

    Impressions are deduplicated by day and title before the join to avoid skew on popular titles.
    """
    titles = catalog_titles(catalog)
    return (
        recommendations.filter(col("event_date").isNotNull())
        .select("event_date", "video_name")
        .distinct()
        .join(titles.withColumn("listed", lit(True)), "video_name", "left")
        .groupBy("event_date")
        .agg(count("listed").alias("recommended_videos"))
        .withColumn("catalog_videos", scalar_aggregate(titles, count("*")))
        .withColumn("coverage", try_divide("recommended_videos", "catalog_videos"))
    )
