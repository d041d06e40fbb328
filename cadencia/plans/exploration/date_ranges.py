"""Percentiles of numeric columns for any date range, computed from stored daily summaries.

Percentiles are not mergeable, but KLL sketches are, with no loss of accuracy (Karnin, Lang and
Liberty, "Optimal Quantile Approximation in Streams", 2016). Count, minimum and maximum are exact,
and every percentile is an observed value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from cadencia.functions.columns import alias_columns
from cadencia.functions.missing import nan_to_null
from cadencia.operators.reshape import explode_rows, reindex_labels
from cadencia.periods import Period
from cadencia.plans.exploration.profiling import NUMERIC_COLUMNS
from cadencia.session import truncate_lineage
from cadencia.sources.output import OutputFolder, partitions_of

# A sketch retains about three times this many values, or 50 KB, for a rank error near 0.15%.
SKETCH_SIZE = 2048

PERCENTILES = (25, 50, 75, 90)
SUMMARY_TABLE = "daily_summaries"


def daily_summaries(
    plays: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, minimum, maximum and KLL sketch per day and column, ignoring null and NaN."""

    def summarize_column(name: str) -> dict:
        value = nan_to_null(col(name).cast("double"))
        return {
            "column_name": name,
            "value_count": count(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
            "sketch": kll_sketch_agg_double(value, SKETCH_SIZE),
        }

    dated_plays = plays.filter(col("event_date").isNotNull())
    return dated_plays.groupBy("event_date").agg(
        explode_rows(map(summarize_column, columns))
    )


def write_daily_summaries(
    plays: DataFrame,
    output: str,
    period: Period | None = None,
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Overwrite only the summary partitions for the dates in `plays` and return the full table.

    `plays` must contain every row for those dates. If `period` is given, exactly its dates are
    overwritten, including those that no longer have any plays.
    """
    new_summaries = truncate_lineage(
        daily_summaries(plays.filter(period.covers()) if period else plays, columns)
    )
    partitions = (
        list(map(str, period.dates()))
        if period
        else partitions_of(new_summaries, "event_date")
    )
    folder = OutputFolder(plays.sparkSession, output)
    with folder.update("summaries") as draft:
        draft.rewrite(SUMMARY_TABLE, new_summaries, "event_date", partitions)
    return folder.read(SUMMARY_TABLE)


def percentiles_for_period(
    summaries: DataFrame,
    period: Period | None = None,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percents: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return one row of summary statistics per column for `period`, or all stored dates."""
    period_summaries = summaries.filter(period.covers()) if period else summaries
    merged = period_summaries.groupBy("column_name").agg(
        *alias_columns(_merge_aggregates())
    )
    return reindex_labels(merged, "column_name", columns).select(
        "column_name", *_summary_columns(percents)
    )


def percentiles_for_all_ranges(
    summaries: DataFrame,
    period: Period,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percents: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return each column's statistics for every (`from_date`, `to_date`) range in the period.

    Each range extends the previous one by a day, so it needs only one sketch merge.
    """
    event_date = date_add(lit(period.first), col("id").cast("int")).alias("event_date")
    date_spine = summaries.sparkSession.range(period.days).select(
        event_date, explode(lit(list(columns))).alias("column_name")
    )
    partition_cols = ["column_name", "from_date"]
    running_window = Window.partitionBy(*partition_cols).orderBy("to_date")
    shuffle_partitions = int(
        summaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        date_spine.join(summaries.filter(period.covers()), date_spine.columns, "left")
        .withColumn("from_date", explode(_days_up_to(period)))
        .withColumnRenamed("event_date", "to_date")
        # The rows compress so well that Spark would otherwise run all merges in a few tasks.
        .repartition(
            min(shuffle_partitions, period.days * len(columns)), *partition_cols
        )
        .withColumns(
            {
                name: agg.over(running_window)
                for name, agg in _merge_aggregates().items()
            }
        )
        .select(*partition_cols, "to_date", *_summary_columns(percents))
    )


def _days_up_to(period: Period) -> Column:
    epoch_days = sequence(unix_date(lit(period.first)), unix_date("event_date"))
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def _merge_aggregates() -> dict[str, Column]:
    return {
        "value_count": F.sum("value_count"),
        "minimum": F.min("minimum"),
        "maximum": F.max("maximum"),
        "sketch": kll_merge_agg_double("sketch", SKETCH_SIZE),
    }


def _summary_columns(percents: Sequence[int]) -> list[Column | str]:
    ranks = lit([percent / 100 for percent in percents])
    quantiles = when(
        col("value_count") > 0, kll_sketch_get_quantile_double("sketch", ranks)
    )
    percentile_cols = [
        quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return [
        zeroifnull("value_count").alias("value_count"),
        "minimum",
        *percentile_cols,
        "maximum",
    ]
