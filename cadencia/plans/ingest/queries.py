"""Ingestion, cleaning and validation jobs that read from a data directory.

Jobs that write data take an optional `output` directory, which defaults to a new path in the
shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from cadencia.plans.ingest import (
    cleaning,
    export,
    facts,
    identities,
    incremental,
    quality,
    revisions,
)
from cadencia.session import new_scratch_path
from cadencia.sources.export import attach_archive_headers
from cadencia.sources.tables import (
    APP_EVENTS,
    EXPORT_LINES,
    PLAY_REVISIONS,
    PLAYS,
    VIDEO_CATALOG,
)


def export_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records from the archived export with their rejection reasons."""
    lines = attach_archive_headers(EXPORT_LINES.read(spark, data_dir))
    return export.quarantine_malformed_records(
        lines, output or new_scratch_path(spark, "rejects")
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each archived export file."""
    return export.infer_export_schema(
        attach_archive_headers(EXPORT_LINES.read(spark, data_dir))
    )


def clean_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish plays with missing strings marked as unknown and NaN replaced with null."""
    plays = PLAYS.read(spark, data_dir)
    return cleaning.publish_clean_plays(
        plays, output or new_scratch_path(spark, "clean-plays")
    )


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day, weekday, completion bucket, minutes watched and age band for each play."""
    return cleaning.enriched_plays(PLAYS.read(spark, data_dir))


def completed_plays_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV extract of high-completion plays from Colombia, Peru and Mexico."""
    plays = PLAYS.read(spark, data_dir)
    return cleaning.extract_completed_plays(
        plays, output or new_scratch_path(spark, "extract")
    )


def play_quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split plays into valid and invalid rows, and count failures per data quality rule."""
    plays = PLAYS.read(spark, data_dir)
    catalog = VIDEO_CATALOG.read(spark, data_dir)
    return quality.check_play_quality(
        plays, catalog, output or new_scratch_path(spark, "quality")
    )


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays, keeping the most recently received row for each event."""
    return quality.dedupe_plays(PLAYS.read(spark, data_dir))


def tracker_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export against the app tracker and return the mismatched events."""
    return quality.tracker_export_reconciliation(
        PLAYS.read(spark, data_dir), APP_EVENTS.read(spark, data_dir)
    )


def merge_play_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load plays into the output table and merge revisions into it."""
    output = output or new_scratch_path(spark, "revised-plays")
    revisions.store_plays(PLAYS.read(spark, data_dir), output)
    merged = revisions.merge_revisions(PLAY_REVISIONS.read(spark, data_dir), output)
    return merged.select(*revisions.REVISION_COLUMNS, "revised")


def play_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a fact table with one row per play, built from the export, tracker and revisions."""
    tables = (PLAYS, APP_EVENTS, PLAY_REVISIONS, VIDEO_CATALOG)
    sources = [table.read(spark, data_dir) for table in tables]
    return facts.publish_play_facts(
        *sources, output or new_scratch_path(spark, "play-facts")
    )


def incremental_daily_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored daily statistics, with one batch per arrival month."""
    plays = PLAYS.read(spark, data_dir)
    return incremental.load_monthly_deliveries(
        plays, output or new_scratch_path(spark, "daily-stats")
    )


def recover_anonymous_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish plays after attributing anonymous ones to the viewer linked to their device."""
    plays = PLAYS.read(spark, data_dir)
    events = APP_EVENTS.read(spark, data_dir)
    output = output or new_scratch_path(spark, "recovered-plays")
    recovered = identities.publish_recovered_plays(plays, events, output)
    return recovered.select("event_id", "user_id", "status")
