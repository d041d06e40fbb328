"""Rhythm popularity and affinity by age. A play counts once for each rhythm its class lists.

Plays are pre-aggregated by rhythm list to avoid splitting the same list for every play.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode

from cadencia.functions.buckets import AGE_EDGES, INTENSITIES, age_band, dominant_level
from cadencia.functions.numbers import percent_of
from cadencia.functions.text import split_distinct
from cadencia.operators.joins import lookup_join, scalar_aggregate
from cadencia.operators.ranking import top_k


def top_rhythms(plays: DataFrame, k: int = 5, separator: str = ",") -> DataFrame:
    """Return the `k` most played rhythms, with share of all plays and most frequent intensity."""
    list_counts = plays.groupBy("class_rhythms").agg(
        count("*").alias("plays"),
        *[
            count_if(col("class_intensity") == level).alias(level)
            for level in INTENSITIES
        ],
    )
    rhythm_counts = (
        list_counts.withColumn(
            "rhythm", explode(split_distinct("class_rhythms", separator))
        )
        .groupBy("rhythm")
        .agg(
            F.sum("plays").alias("plays"),
            dominant_level({x: F.sum(x) for x in INTENSITIES}).alias(
                "dominant_intensity"
            ),
        )
    )
    share = percent_of("plays", scalar_aggregate(plays, count("*")))
    return top_k(rhythm_counts, [desc("plays"), "rhythm"], k).select(
        "rhythm", "place", "plays", share.alias("share_pct"), "dominant_intensity"
    )


def rhythm_affinity_by_age(plays: DataFrame) -> DataFrame:
    """Compute each rhythm's share of plays and lift per age band.

    A `lift` above 1 means the share is higher in that band than among all adults.
    """
    list_counts = (
        plays.filter(col("user_age") >= AGE_EDGES[0])
        .groupBy(age_band("user_age").alias("age_band"), "class_rhythms")
        .agg(count("*").alias("plays"))
    )
    band_totals = list_counts.groupBy("age_band").agg(
        F.sum("plays").alias("band_plays")
    )
    band_rhythm_counts = (
        list_counts.withColumn("rhythm", explode(split_distinct("class_rhythms")))
        .groupBy("age_band", "rhythm")
        .agg(F.sum("plays").alias("plays"))
        .withColumn("rhythm_plays", F.sum("plays").over(Window.partitionBy("rhythm")))
    )
    band_share = col("plays") / col("band_plays")
    adult_share = col("rhythm_plays") / scalar_aggregate(list_counts, F.sum("plays"))
    return lookup_join(band_rhythm_counts, band_totals, ["age_band"]).select(
        "age_band",
        "rhythm",
        "plays",
        band_share.alias("band_share"),
        (band_share / adult_share).alias("lift"),
    )
