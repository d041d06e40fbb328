"""End-to-end exploratory analysis, from a raw CSV export to a folder of report tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    when,
)

from cadencia.functions.buckets import completion_bucket
from cadencia.functions.dates import day_name
from cadencia.functions.numbers import sum_or_zero
from cadencia.functions.plays import watched_fraction, watched_minutes
from cadencia.functions.text import contains_pattern
from cadencia.operators.ranking import top_k, top_k_per_group
from cadencia.operators.reshape import explode_rows
from cadencia.periods import Period
from cadencia.plans.content import videos
from cadencia.plans.exploration import completion, habits, kpis, profiling
from cadencia.plans.ingest.cleaning import clean_plays
from cadencia.plans.ingest.export import load_export
from cadencia.sources.export import EXPORT_TYPES, OPTIONAL_TYPES
from cadencia.sources.output import OutputFolder

FILE_ORDER = ("file_id", "line_no")


def write_exploratory_report(
    spark: SparkSession,
    export_path: str,
    output: str,
    country: str = "Colombia",
    date_range: Period | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the report for an export, overwrite `output`, and return the `digest` table.

    The CSV is parsed once into the `plays` table, so downstream queries scan only the columns
    they need. Profiles use the raw data and analyses use the cleaned data.
    If `date_range` is given, both are filtered to that range.
    """
    folder = OutputFolder(spark, output)
    with folder.replace() as draft:
        plays = load_export(draft, export_path, date_format, by_day=False)
        plays = plays.filter(date_range.covers()) if date_range else plays
        raw = plays.drop(*FILE_ORDER)
        cleaned = clean_plays(plays)
        draft.write_all(
            {
                "numeric_profile": lambda: profiling.describe_numeric(raw),
                "digest": lambda: build_report_summary(cleaned, country),
                "date_profile": lambda: profiling.describe_dates(raw),
                "column_types": lambda: _select_export_columns(raw),
                "raw_preview": lambda: top_k(plays, FILE_ORDER, 10),
                "clean_preview": lambda: top_k(cleaned, FILE_ORDER, 10),
                "kpi_summary": lambda: kpis.kpi_summary(cleaned),
                "daily_stats": lambda: kpis.daily_stats(cleaned),
                "weekday_hour_heatmap": lambda: habits.weekday_hour_heatmap(
                    cleaned, country
                ),
                "completion_summary": lambda: completion.completion_summary(cleaned),
                "length_vs_completion": lambda: completion.length_vs_completion(
                    cleaned
                ),
                "top_videos_by_plays": lambda: videos.top_videos_by_plays(cleaned),
                "top_videos_by_minutes": lambda: videos.top_videos_by_minutes(cleaned),
            }
        )
        draft.write(
            "null_counts", profiling.top_null_columns(draft.read("column_types"))
        )
    return folder.read("digest")


def _select_export_columns(records: DataFrame) -> DataFrame:
    """Profile the declared columns, followed by the export's extra columns, including optional ones."""
    declared = records.select(*EXPORT_TYPES)
    extra_profile = profiling.profile_map_keys(
        records, "other_columns", after=len(EXPORT_TYPES)
    )
    column_name = col("column_name")
    optional_type = coalesce(
        *[
            when(column_name == name.upper(), dtype)
            for name, dtype in OPTIONAL_TYPES.items()
        ]
    )
    overrides = {
        "column_name": when(optional_type.isNull(), column_name).otherwise(
            lower(column_name)
        ),
        "data_type": coalesce(optional_type, "data_type"),
    }
    return profiling.schema_report(declared).unionByName(
        extra_profile.withColumns(overrides)
    )


def build_report_summary(
    cleaned: DataFrame, country: str = "Colombia", top_n: int = 10
) -> DataFrame:
    """Summarize the report in one table, with the same four metrics per section and item.

    All sections are aggregated in one pass, and both title rankings reuse the same totals.
    """
    in_heatmap = col("event_hour").isNotNull() & contains_pattern(
        "user_country", country
    )
    dimensions = {
        "total": lit("all"),
        "day": col("event_date").cast("string"),
        f"{country.lower()}_weekday": when(in_heatmap, day_name("event_date")),
        "bucket": completion_bucket(watched_fraction()),
        "title": col("video_name"),
    }
    totals = (
        cleaned.select(
            explode_rows(
                {"section": section, "item": item}
                for section, item in dimensions.items()
            ),
            "user_id",
            watched_fraction().alias("fraction"),
            watched_minutes().alias("minutes"),
        )
        .filter(col("item").isNotNull())
        .groupBy("section", "item")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            avg("fraction").alias("mean_watched"),
            sum_or_zero("minutes").alias("watched_minutes"),
        )
    )
    ranking_scores = explode_rows(
        [
            {"section": "top_plays", "score": col("plays").cast("double")},
            {
                "section": "top_minutes",
                "score": F.round("watched_minutes", videos.MINUTES_DECIMALS),
            },
        ]
    )
    is_title = col("section") == "title"
    scored_titles = totals.filter(is_title).drop("section").select("*", ranking_scores)
    top_titles = top_k_per_group(
        scored_titles, ["section"], [desc("score"), "item"], top_n
    )
    summary = totals.filter(~is_title).unionByName(top_titles.select(*totals.columns))
    return summary.orderBy("section", "item")
