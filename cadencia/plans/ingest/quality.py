"""Data quality for plays: rule checks, deduplication and reconciliation with the tracker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from cadencia.functions.missing import nan_to_null
from cadencia.functions.numbers import percent_of
from cadencia.functions.plays import rating, watched_fraction
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.reshape import explode_rows
from cadencia.plans.content.catalog import catalog_titles
from cadencia.sources.output import OutputFolder


def _violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition. A null result, e.g. from a missing measure, passes."""
    return {
        "missing_date": col("event_date").isNull(),
        "missing_user": col("user_id").isNull(),
        "missing_video": col("video_name").isNull(),
        "bad_hour": ~col("event_hour").between(0, 23),
        "bad_fraction": ~watched_fraction().between(0, 1),
        "bad_rating": ~rating().between(0, 1),
        "bad_length": nan_to_null("video_length_min") <= 0,
        "unlisted_video": col("video_name").isNotNull() & col("listed").isNull(),
        "repeated_event": col("deliveries") > 1,
    }


def with_rule_violations(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a `broken_rules` column listing the rules that each play violates."""
    title_lookup = catalog_titles(catalog).withColumn("listed", lit(True))
    duplicate_counts = (
        plays.groupBy("event_id")
        .agg(count("*").alias("deliveries"))
        .filter("deliveries > 1")
    )
    enriched = lookup_join(plays, title_lookup, ["video_name"], "left")
    enriched = lookup_join(
        enriched, broadcast_if_small(duplicate_counts), ["event_id"], "left"
    )
    violations = array(
        *[
            when(condition, name).otherwise("")
            for name, condition in _violation_conditions().items()
        ]
    )
    return enriched.select(
        *plays.columns, array_remove(violations, "").alias("broken_rules")
    )


def check_play_quality(plays: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Write every play with its rule violations, and return failure counts per rule.

    The `checked_plays` table is partitioned into `outcome=passed` and `outcome=quarantine`.
    Both are written in a single pass, so each play appears in exactly one partition.
    """
    has_violations = size("broken_rules") > 0
    checked = with_rule_violations(plays, catalog).withColumn(
        "outcome", when(has_violations, "quarantine").otherwise("passed")
    )
    with OutputFolder(plays.sparkSession, output).replace() as draft:
        stored = draft.write("checked_plays", checked, partition_by=["outcome"])
    failure_conditions = {
        name: array_contains("broken_rules", name) for name in _violation_conditions()
    }
    failure_conditions["any_rule"] = has_violations
    return (
        stored.agg(
            count("*").alias("rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .select(
            "rows",
            explode_rows(
                {"rule_name": name, "failed_rows": col(name)}
                for name in failure_conditions
            ),
        )
        .select(
            "rule_name",
            "failed_rows",
            percent_of("failed_rows", "rows").alias("failed_pct"),
        )
    )


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """Return the latest record for each event, with its delivery count.

    Taking the max of a struct keeps all values from the same row, breaks ties deterministically,
    and lets partial aggregation reduce duplicates before the shuffle.
    """
    record = struct(
        "received_at",
        watched_fraction().alias("video_watched_percentage"),
        "event_date",
        "user_id",
        "video_name",
    )
    output_columns = (
        "received_at",
        "event_date",
        "user_id",
        "video_name",
        "video_watched_percentage",
    )
    return (
        plays.groupBy("event_id")
        .agg(F.max(record).alias("latest"), count("*").alias("deliveries"))
        .select(
            "event_id", *[f"latest.{name}" for name in output_columns], "deliveries"
        )
    )


def tracker_export_reconciliation(plays: DataFrame, app_events: DataFrame) -> DataFrame:
    """Return events that are missing from the export or the tracker, or have mismatched titles."""
    tracker_plays = app_events.filter(col("event_name") == "VIDEO_WATCHED")
    combined = plays.select(
        "event_id", "video_name", lit(True).alias("exported")
    ).unionByName(
        tracker_plays.select("event_id", "video_name", lit(False).alias("exported"))
    )
    is_export = col("exported")
    title = col("video_name")
    comparison = combined.groupBy("event_id").agg(
        count_if(is_export).alias("export_rows"),
        count_if(~is_export).alias("tracker_rows"),
        (F.min(when(is_export, title)) != F.min(when(~is_export, title))).alias(
            "title_differs"
        ),
    )
    mismatch_type = (
        when(col("export_rows") == 0, "missing_in_export")
        .when(col("tracker_rows") == 0, "missing_in_tracker")
        .when(col("title_differs"), "title_differs")
    )
    return comparison.select(
        "event_id", mismatch_type.alias("problem"), "export_rows", "tracker_rows"
    ).filter(col("problem").isNotNull())
