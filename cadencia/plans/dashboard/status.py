"""Daily history of the dashboard's click-through rate (CTR) and drift statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.dashboard.recommendations import CTR_TARGET
from cadencia.plans.monitoring.drift import (
    binned_columns,
    count_per_period,
    compute_psi,
)
from cadencia.sources.output import Draft, OutputFolder

# Round PSI values before ranking so that equal values tie despite floating-point error.
PSI_DECIMALS = 9


def status_history(
    plays: DataFrame,
    recommendations: DataFrame,
    periods: Comparison = LAUNCH_COMPARISON,
    target: float = CTR_TARGET,
) -> DataFrame:
    """Return period-to-date CTR and drift statuses through each day of the current period.

    The drift status comes from the column with the highest PSI. Each source is scanned once and
    aggregated to daily counts, which are then exploded to every report date that includes them.
    """
    current = periods.current
    date_spine = plays.sparkSession.range(current.days, numPartitions=1).select(
        date_add(lit(current.first), col("id").cast("int")).alias("report_date")
    )
    cumulative_ctr = (
        recommendations.filter(current.covers())
        .groupBy("event_date")
        .agg(count("*").alias("shown"), count_if("clicked").alias("clicks"))
        .withColumn("report_date", _report_dates_for_day(periods))
        .groupBy("report_date")
        .agg(
            F.sum("shown").alias("impressions"),
            (F.sum("clicks") / F.sum("shown")).alias("ctr"),
        )
    )
    return (
        date_spine.join(cumulative_ctr, "report_date", "left")
        .join(_compute_max_drift(plays, periods), "report_date", "left")
        .select(
            "report_date",
            zeroifnull("impressions").alias("impressions"),
            "ctr",
            (col("ctr") >= target).alias("meets_target"),
            zeroifnull("plays").alias("plays"),
            col("worst.column_name").alias("drift_column"),
            col("worst.psi").alias("max_psi"),
            col("worst.alert").alias("drift_status"),
        )
    )


def publish_status(history: DataFrame, output: str) -> DataFrame:
    """Overwrite only the status tables in the dashboard folder and return the stored history.

    Every day is rewritten, so late-arriving data corrects earlier results.
    """
    with OutputFolder(history.sparkSession, output).update("status") as draft:
        stored_history = draft.write("status_history", history)
        write_verdicts(draft)
    return stored_history


def write_verdicts(draft: Draft) -> None:
    """Write the latest row of the draft's `status_history` to the `verdicts` table."""
    latest_first = draft.read("status_history").orderBy(desc("report_date"))
    draft.write("verdicts", latest_first.limit(1))


def _report_dates_for_day(periods: Comparison) -> Column:
    """Explode a baseline day to all report dates, and a current day to those on or after it."""
    current = periods.current
    start_date = when(current.covers(), col("event_date")).otherwise(current.first)
    return explode(sequence(start_date, lit(current.last)))


def _compute_max_drift(plays: DataFrame, periods: Comparison) -> DataFrame:
    binned = binned_columns(plays.filter(periods.covers()))
    bin_counts = (
        count_per_period(binned, periods, "event_date", "column_name", "bin")
        .withColumn("report_date", _report_dates_for_day(periods))
        .groupBy("report_date", "column_name", "bin")
        .agg(*[F.sum(phase).alias(phase) for phase in periods.phases])
    )
    sort_key = struct(-F.round("psi", PSI_DECIMALS), "column_name", "psi", "alert")
    return (
        compute_psi(bin_counts, "report_date", "column_name")
        .groupBy("report_date")
        .agg(
            F.max("current_rows").alias("plays"),
            F.min(when(col("psi").isNotNull(), sort_key)).alias("worst"),
        )
    )
