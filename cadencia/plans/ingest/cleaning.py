"""Row-level cleaning and enrichment of plays. No transformation here requires a shuffle."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnan, transform_values
from pyspark.sql.types import MapType

from cadencia.functions.buckets import age_band, completion_bucket
from cadencia.functions.columns import verbatim
from cadencia.functions.dates import to_calendar_date, day_name
from cadencia.functions.missing import (
    UNKNOWN,
    is_floating_point,
    nan_to_null,
    or_unknown,
)
from cadencia.functions.plays import watched_fraction, watched_minutes
from cadencia.functions.text import contains_pattern
from cadencia.sources.csv_files import write_csv
from cadencia.sources.output import publish_table
from cadencia.sources.tables import PLAYS

# Dates and measures, which keep their nulls so that aggregations ignore them.
MEASURES = (
    "event_date",
    "event_hour",
    "video_length_min",
    "video_watched_percentage",
    "video_rating",
    "user_class_per_week_goal",
)

# IDs and time fields added by the tracker and the loader. These also keep their types.
METADATA_COLUMNS = (
    "event_id",
    "event_ts",
    "utc_offset_min",
    "received_at",
    "file_id",
    "line_no",
)

CLEAN_TABLE_COLUMNS = (
    "event_id",
    "event_date",
    "event_hour",
    "user_id",
    "user_country",
    "user_age",
    "user_gender_identity",
    "video_name",
    "class_rhythms",
    "class_intensity",
    "video_length_min",
    "video_watched_percentage",
    "video_rating",
    "user_class_per_week_goal",
)


def fill_unknown(
    df: DataFrame, exclude: Collection[str], label: str = UNKNOWN
) -> DataFrame:
    """Cast every column not in `exclude` to string and fill missing values with `label`.

    Excluded columns keep their type, with NaN converted to null. Maps are filled value by value.
    """
    excluded_names = {name.lower() for name in exclude}
    fill = partial(or_unknown, label=label)
    columns = []
    for field in df.schema:
        value = (
            nan_to_null(verbatim(field.name))
            if is_floating_point(field)
            else verbatim(field.name)
        )
        if field.name.lower() not in excluded_names:
            is_map = isinstance(field.dataType, MapType)
            value = (
                transform_values(value, lambda _, v: fill(v)) if is_map else fill(value)
            )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def clean_plays(plays: DataFrame, fill_user_id: bool = True) -> DataFrame:
    """Fill missing dimension values with `UNKNOWN`, without dropping rows or validating ranges.

    Filling `user_id` groups all anonymous plays under one viewer; `fill_user_id=False` leaves it null.
    """
    return fill_unknown(
        plays, (*MEASURES, *METADATA_COLUMNS, *(() if fill_user_id else ("user_id",)))
    )


def publish_clean_plays(plays: DataFrame, output: str) -> DataFrame:
    """Validate the input schema, then overwrite and return the `clean_plays` table."""
    cleaned = clean_plays(PLAYS.check(plays).select(*CLEAN_TABLE_COLUMNS))
    return publish_table(cleaned, output, "clean_plays")


def enriched_plays(plays: DataFrame) -> DataFrame:
    """Compute the derived columns of each play. A missing date falls back to the event timestamp."""
    play_date = coalesce("event_date", to_calendar_date("event_ts"))
    return plays.select(
        "event_id",
        play_date.alias("play_date"),
        day_name(play_date).alias("day_of_week"),
        completion_bucket(watched_fraction()).alias("completion_bucket"),
        watched_minutes().alias("actual_watched_video_min"),
        age_band("user_age").alias("age_band"),
    )


def extract_completed_plays(
    plays: DataFrame,
    output: str,
    country_pattern: str = "colombia|perú|m[eé]xico",
    minimum_fraction: float = 0.8,
) -> DataFrame:
    """Filter plays by minimum fraction watched and country pattern, write them as CSV and return them."""
    fraction = col("video_watched_percentage")
    completed_plays = plays.filter(
        (fraction >= minimum_fraction)
        & ~isnan(fraction)
        & contains_pattern("user_country", country_pattern)
    ).select(
        "event_id", "event_date", "user_id", "user_country", "video_name", fraction
    )
    write_csv(completed_plays, output)
    return completed_plays
