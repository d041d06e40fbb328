"""Column profiles: types, missing values, ranges and percentiles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    make_dt_interval,
    percentile_approx,
    try_divide,
    unix_date,
)

from cadencia.functions.columns import verbatim
from cadencia.functions.dates import epoch
from cadencia.functions.missing import is_missing, nan_to_null, or_unknown
from cadencia.functions.numbers import percent_of
from cadencia.operators.cumulative import add_row_numbers
from cadencia.operators.joins import scalar_aggregate
from cadencia.operators.quantiles import QUARTILES, describe_values
from cadencia.operators.ranking import top_k
from cadencia.operators.reshape import explode_rows, reindex_labels, unpivot_numeric

NUMERIC_COLUMNS = (
    "event_hour",
    "video_watched_percentage",
    "video_length_min",
    "video_rating",
    "user_class_per_week_goal",
)

MISSING_FLAGS = {
    "no_date": "event_date",
    "no_hour": "event_hour",
    "no_user": "user_id",
    "no_country": "user_country",
    "no_video": "video_name",
    "no_length": "video_length_min",
    "no_fraction": "video_watched_percentage",
    "no_rating": "video_rating",
    "no_goal": "user_class_per_week_goal",
}

# Maximum number of columns listed in the null profile.
NULL_PROFILE_LIMIT = 29

SECONDS_PER_DAY = 86_400


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and count and percentage of null or NaN values."""
    null_counts = array(*[count_if(is_missing(field)) for field in df.schema])
    report_rows = explode_rows(
        {
            "position": index + 1,
            "column_name": name,
            "data_type": data_type,
            "null_count": col("missing")[index],
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return (
        df.agg(count("*").alias("rows"), null_counts.alias("missing"))
        .select(report_rows, "rows")
        .withColumn("null_pct", percent_of("null_count", "rows"))
        .drop("rows")
    )


def profile_map_keys(df: DataFrame, column: str, after: int = 0) -> DataFrame:
    """Return a `schema_report` for a map of strings, treating each key as a column.

    Keys are sorted by name and assigned positions starting at `after + 1`.
    """
    row_count = scalar_aggregate(df, count("*"))
    null_count = row_count - col("filled")
    key_counts = (
        df.select(explode(column).alias("column_name", "value"))
        .groupBy("column_name")
        .agg(count("value").alias("filled"))
    )
    return add_row_numbers(key_counts, ["column_name"], "place").select(
        (col("place") + after).cast("int").alias("position"),
        "column_name",
        lit("string").alias("data_type"),
        null_count.alias("null_count"),
        percent_of(null_count, row_count).alias("null_pct"),
    )


def null_profile(df: DataFrame, limit: int = NULL_PROFILE_LIMIT) -> DataFrame:
    """Return the `limit` columns with the most missing values. Run this before filling nulls."""
    return top_null_columns(schema_report(df), limit)


def top_null_columns(report: DataFrame, limit: int = NULL_PROFILE_LIMIT) -> DataFrame:
    """Derive the `null_profile` from an existing `schema_report`."""
    ranked = top_k(report, [desc("null_count"), "column_name"], limit)
    return ranked.select("column_name", "place", "null_count", "null_pct")


def missing_value_patterns(plays: DataFrame) -> DataFrame:
    """Count plays per combination of missing fields; co-occurring nulls suggest a common cause."""
    flags = [
        is_missing(plays.schema[name]).alias(flag)
        for flag, name in MISSING_FLAGS.items()
    ]
    patterns = plays.groupBy(*flags).agg(count("*").alias("plays"))
    return patterns.withColumn(
        "share_pct", percent_of("plays", scalar_aggregate(patterns, F.sum("plays")))
    )


def preview_rows(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` plays received, each in raw and cleaned form."""
    string_columns = ("user_id", "user_country", "video_name")
    sort_keys = [
        asc_nulls_last(name)
        for name in ("received_at", "event_id", "event_date", *string_columns)
    ]
    stages = explode_rows(
        {"stage": stage, **{name: transform(name) for name in string_columns}}
        for stage, transform in (("raw", col), ("clean", or_unknown))
    )
    return (
        top_k(plays, sort_keys, limit)
        .select("place", "event_id", "event_date", stages)
        .select("stage", "place", "event_id", "event_date", *string_columns)
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, range and exact quartiles in one scan."""
    stats = describe_values(unpivot_numeric(df, columns), ["column_name"], QUARTILES)
    return reindex_labels(stats, "column_name", columns).fillna(0, ["value_count"])


def approx_describe(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate percentiles with fixed-size sketches, in one scan and without shuffling raw values."""
    numeric_exprs = [nan_to_null(verbatim(name).cast("double")) for name in columns]
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(expr, probabilities, round(1 / rank_error))
        for expr in numeric_exprs
    ]
    summary = df.agg(
        array(*map(count, numeric_exprs)).alias("counts"),
        array(*sketches).alias("estimates"),
    )
    return summary.select(
        explode_rows(
            {
                "column_name": name,
                "pct": percentile,
                "value_count": col("counts")[column_index],
                "estimate": col("estimates")[column_index][percentile_index],
            }
            for column_index, name in enumerate(columns)
            for percentile_index, percentile in enumerate(percentiles)
        )
    )


def describe_dates(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Compute the count, range, mean and exact quartiles of a date column, to the nearest second.

    `percentile` keeps one counter per distinct date, so its memory use is bounded by the date range.
    """

    def seconds_to_timestamp(seconds: Column) -> Column:
        return epoch() + make_dt_interval(secs=floor(seconds + 0.5))

    epoch_days = unix_date(column)
    decimal_seconds_per_day = lit(Decimal(SECONDS_PER_DAY))
    summary = df.agg(
        count(column).alias("value_count"),
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
        seconds_to_timestamp(
            try_divide(F.sum(epoch_days) * decimal_seconds_per_day, count(column))
        ).alias("mean"),
        F.percentile(epoch_days, list(QUARTILES.values())).alias("quartiles"),
    )
    quartiles = {
        name: seconds_to_timestamp(col("quartiles")[index] * SECONDS_PER_DAY)
        for index, name in enumerate(QUARTILES)
    }
    return summary.withColumns(quartiles).drop("quartiles")
