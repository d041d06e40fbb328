"""Video completion and its relationship to video length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor

from cadencia.functions.buckets import COMPLETION_LABELS, completion_bucket
from cadencia.functions.missing import or_unknown
from cadencia.functions.numbers import percent_of, round_half_even
from cadencia.functions.plays import is_plottable, watched_fraction
from cadencia.operators.categories import bucket_categories, aggregate_by_category
from cadencia.operators.correlation import correlate
from cadencia.operators.sampling import stratified_sample

XY_COLUMNS = ("video_length_min", "video_watched_percentage")


def completion_summary(plays: DataFrame, close_last: bool = False) -> DataFrame:
    """Return plays, viewers and share of all viewers for each 25% completion bucket.

    A viewer can be in several buckets or none, so shares need not sum to 100. Fully watched
    plays are excluded from the buckets unless `close_last` is set.
    """
    bucket = completion_bucket(watched_fraction(), close_last)
    categories = bucket_categories("completion_bucket", bucket, COMPLETION_LABELS)
    return aggregate_by_category(plays, categories, or_unknown("user_id")).select(
        "completion_bucket",
        "bucket_no",
        col("plays").alias("total_eventos"),
        col("viewers").alias("usuarios_unicos"),
        round_half_even(percent_of("viewers", "audience")).alias(
            "porc_participacion_usuarios"
        ),
    )


def length_vs_completion(plays: DataFrame) -> DataFrame:
    """Select each play's video length and fraction watched, dropping rows missing either."""
    return plays.select(*XY_COLUMNS).dropna()


def _length_bin(bin_minutes: float) -> Column:
    return floor(col("video_length_min") / bin_minutes).alias("length_bin")


def length_completion_density(
    plays: DataFrame, bin_minutes: float = 5, completion_bins: int = 10
) -> DataFrame:
    """Build a 2D histogram of length and completion, which stays plottable at any data volume."""
    completion_bin = floor(col("video_watched_percentage") * completion_bins).alias(
        "completion_bin"
    )
    return (
        plays.filter(is_plottable())
        .groupBy(_length_bin(bin_minutes), completion_bin)
        .agg(count("*").alias("plays"))
    )


def scatter_sample(
    plays: DataFrame, per_bin: int = 200, bin_minutes: float = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by length bin, so rare lengths are represented.

    `bin_plays` is the total number of plays in the bin, which a plot can use to weight the points.
    """
    points = plays.filter(is_plottable()).select(
        _length_bin(bin_minutes), "event_id", *XY_COLUMNS
    )
    return stratified_sample(points, ["length_bin"], per_bin, seed).select(
        "length_bin",
        "draw_no",
        col("stratum_rows").alias("bin_plays"),
        "event_id",
        *XY_COLUMNS
    )


def length_completion_fit(plays: DataFrame) -> DataFrame:
    """Compute correlations and a least-squares fit of completion on length per class intensity."""
    points = plays.filter(is_plottable()).select(
        or_unknown("class_intensity").alias("class_intensity"), *XY_COLUMNS
    )
    return correlate(points, ["class_intensity"], *XY_COLUMNS).withColumnRenamed(
        "rows", "plays"
    )
