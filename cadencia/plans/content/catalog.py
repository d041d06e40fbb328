"""Reconcile the catalog with plays and recommendations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    lit,
    regexp_replace,
    trim,
    when,
)


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """Return distinct published titles, deduplicating re-uploads and dropping untitled drafts."""
    return catalog.select("video_name").filter(col("video_name").isNotNull()).distinct()


def catalog_gaps(
    catalog: DataFrame, plays: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """List titles from all sources, flagging unlisted, never recommended or never played ones."""
    sources = {"uploads": catalog, "plays": plays, "impressions": recommendations}
    title_occurrences = reduce(
        DataFrame.unionByName,
        [
            df.select("video_name", lit(name).alias("source"))
            for name, df in sources.items()
        ],
    )
    status = (
        when(col("uploads") == 0, "not_in_catalog")
        .when(col("impressions") == 0, "never_recommended")
        .when(col("plays") == 0, "never_played")
        .otherwise("ok")
    )
    return (
        title_occurrences.filter(col("video_name").isNotNull())
        .groupBy("video_name")
        .agg(*[count_if(col("source") == name).alias(name) for name in sources])
        .withColumn("status", status)
    )


def title_variants(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Map played titles that are missing from the catalog to their likely catalog titles.

    Variants split a video's play count and lower its ranking. Matching ignores case, accents,
    Unicode normalization form and extra whitespace. If several catalog titles match, the first
    in sort order is used. `catalog_title` is null when there is no match.
    """
    normalized_title = trim(regexp_replace("video_name", r"(?U)\s+", " "))
    join_key = collate(normalized_title, "UNICODE_CI_AI").alias("spelling")
    titles = catalog_titles(catalog)
    canonical_titles = titles.groupBy(join_key).agg(
        F.min("video_name").alias("catalog_title")
    )
    return (
        plays.filter(col("video_name").isNotNull())
        .groupBy("video_name")
        .agg(count("*").alias("plays"))
        .join(titles, "video_name", "left_anti")
        .withColumn("spelling", join_key)
        .join(canonical_titles, "spelling", "left")
        .select("video_name", "catalog_title", "plays")
    )
