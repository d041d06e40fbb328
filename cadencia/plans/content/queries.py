"""Entry points for running video, rhythm and catalog queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.plans.content import catalog, rhythms, spelling, videos
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS, VIDEO_CATALOG


def top_videos_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by play count."""
    return videos.top_videos_by_plays(PLAYS.read(spark, data_dir))


def top_videos_by_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by minutes watched."""
    return videos.top_videos_by_minutes(PLAYS.read(spark, data_dir))


def video_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience, rating, completion and watch time metrics per title."""
    return videos.video_scorecard(PLAYS.read(spark, data_dir))


def completion_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize viewer drop-off per title in 25% completion buckets."""
    return videos.completion_by_video(PLAYS.read(spark, data_dir))


def watch_percentiles_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of minutes watched per play for each title."""
    return videos.watch_percentiles_by_video(PLAYS.read(spark, data_dir))


def weekly_top_videos_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 titles per country and week, with the previous week's play counts."""
    return videos.weekly_top_videos_by_country(PLAYS.read(spark, data_dir))


def approx_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with at least 0.5% of titled events, using a fixed-size sketch."""
    return videos.approx_top_videos(APP_EVENTS.read(spark, data_dir))


def top_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 rhythms by play count, with their most frequent intensity."""
    return rhythms.top_rhythms(PLAYS.read(spark, data_dir))


def rhythm_affinity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rhythm's lift per age band, relative to all adults."""
    return rhythms.rhythm_affinity_by_age(PLAYS.read(spark, data_dir))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag titles that are missing from the catalog, never recommended or never played."""
    return catalog.catalog_gaps(
        VIDEO_CATALOG.read(spark, data_dir),
        PLAYS.read(spark, data_dir),
        RECOMMENDATIONS.read(spark, data_dir),
    )


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map played titles that are missing from the catalog to their likely catalog titles."""
    return catalog.title_variants(
        VIDEO_CATALOG.read(spark, data_dir), PLAYS.read(spark, data_dir)
    )


def spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog titles and more frequent countries within two edits of values in plays."""
    return spelling.spelling_matches(
        PLAYS.read(spark, data_dir), VIDEO_CATALOG.read(spark, data_dir)
    )
