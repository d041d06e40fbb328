"""Entry points that run the exploratory analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.exploration import completion, date_ranges, habits, kpis, profiling
from cadencia.session import new_scratch_path
from cadencia.sources.tables import PLAYS


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten plays received, in raw and cleaned form."""
    return profiling.preview_rows(PLAYS.read(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each column in the plays table."""
    return profiling.schema_report(PLAYS.read(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the plays table by missing value count."""
    return profiling.null_profile(PLAYS.read(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per combination of missing fields."""
    return profiling.missing_value_patterns(PLAYS.read(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the numeric columns."""
    return profiling.describe_numeric(PLAYS.read(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast approximate percentiles of the numeric columns."""
    return profiling.approx_describe(PLAYS.read(spark, data_dir))


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and exact quartiles of the play dates."""
    return profiling.describe_dates(PLAYS.read(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewers, plays per viewer, completion, rating and reach in one row."""
    return kpis.kpi_summary(PLAYS.read(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs formatted for display."""
    return kpis.kpi_labels(PLAYS.read(spark, data_dir))


def plays_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, upper percentiles and maximum of plays per identified viewer."""
    return kpis.plays_per_user_stats(PLAYS.read(spark, data_dir))


def share_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of identified viewers who have tried each class intensity."""
    return kpis.share_of_users(PLAYS.read(spark, data_dir), "class_intensity")


def reach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of viewers who ever reach 0%, 5%, ... 100% of a video."""
    return kpis.reach_curve(PLAYS.read(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, plays and completion by day."""
    return kpis.daily_stats(PLAYS.read(spark, data_dir))


def country_kpis_last_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per country over the latest 90 days."""
    return kpis.country_kpis(kpis.filter_last_days(PLAYS.read(spark, data_dir), 90))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by country, age band and intensity, with all subtotals."""
    return kpis.engagement_cube(PLAYS.read(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays from Colombia by weekday and hour."""
    return habits.weekday_hour_heatmap(PLAYS.read(spark, data_dir))


def local_time_viewer_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers from every country by local weekday and hour."""
    return habits.local_time_viewer_heatmap(PLAYS.read(spark, data_dir))


def completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and viewers in each 25% completion bucket."""
    return completion.completion_summary(PLAYS.read(spark, data_dir))


def length_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video length and fraction watched for each play."""
    return completion.length_vs_completion(PLAYS.read(spark, data_dir))


def length_completion_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of plays by video length and fraction watched."""
    return completion.length_completion_density(PLAYS.read(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 plays per five-minute video length bucket."""
    return completion.scatter_sample(PLAYS.read(spark, data_dir))


def length_completion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit completion against video length for each class intensity."""
    return completion.length_completion_fit(PLAYS.read(spark, data_dir))


def date_range_percentiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Comparison = LAUNCH_COMPARISON,
) -> DataFrame:
    """Write a sketch per day and numeric column, and return percentiles for every date range."""
    output = output or new_scratch_path(spark, "daily-summaries")
    summaries = date_ranges.write_daily_summaries(
        PLAYS.read(spark, data_dir), output, periods.span
    )
    return date_ranges.percentiles_for_all_ranges(summaries, periods.span)
