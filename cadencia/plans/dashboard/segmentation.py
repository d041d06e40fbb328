"""Load a raw CSV export into a plays table and build the rhythm and age panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cadencia.functions.numbers import percent_of
from cadencia.operators.joins import scalar_aggregate
from cadencia.periods import Period
from cadencia.plans.audience.activity import age_segment_activity
from cadencia.plans.content.rhythms import top_rhythms
from cadencia.plans.exploration.kpis import filter_last_days
from cadencia.plans.ingest.export import load_export
from cadencia.sources.output import OutputFolder

DEFAULT_DAYS = 90


def write_segmentation_report(
    spark: SparkSession,
    export_path: str,
    output: str,
    period: Period | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Overwrite `plays`, `quarantine`, `top_rhythms` and `age_segments`, and return both panels.

    All parseable records are stored. The panels cover `period`, by default the latest 90 days.
    """
    with OutputFolder(spark, output).replace() as draft:
        plays = load_export(draft, export_path, date_format)
        period_plays = (
            plays.filter(period.covers())
            if period
            else filter_last_days(plays, DEFAULT_DAYS)
        )
        draft.write_all(
            {
                "top_rhythms": lambda: top_rhythms(period_plays),
                "age_segments": lambda: age_segment_activity(period_plays),
            }
        )
    return _union_panels(draft.read("top_rhythms"), draft.read("age_segments"))


def _union_panels(rhythms: DataFrame, age_segments: DataFrame) -> DataFrame:
    adult_count = scalar_aggregate(
        age_segments.filter(col("gender").isNull()), F.sum("viewers")
    )
    return (
        rhythms.select(
            lit("rhythm"),
            "rhythm",
            lit(None),
            "plays",
            "share_pct",
            "dominant_intensity",
        )
        .union(
            age_segments.withColumn(
                "share_pct", percent_of("viewers", adult_count)
            ).select(
                lit("age"),
                "age_band",
                "gender",
                "viewers",
                "share_pct",
                "dominant_level",
            )
        )
        .toDF("panel", "item", "gender", "total", "share_pct", "dominant")
    )
