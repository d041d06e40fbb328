"""The canonical play fact table, merged from the export, the app's tracker and later revisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, lead, lit, struct

from cadencia.functions.plays import watched_fraction, watched_minutes
from cadencia.operators.joins import broadcast_if_small
from cadencia.operators.reshape import explode_rows
from cadencia.plans.ingest.revisions import has_valid_change_type
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import APP_EVENTS, PLAY_REVISIONS, PLAYS, VIDEO_CATALOG

# Ordered from lowest to highest priority.
SOURCES = ("tracker", "export", "revision")

FACT_COLUMNS = ("event_date", "user_id", "video_name", "video_watched_percentage")


def publish_play_facts(
    plays: DataFrame,
    app_events: DataFrame,
    revisions: DataFrame,
    catalog: DataFrame,
    output: str,
) -> DataFrame:
    """Replace the `play_facts` and `audit` tables together, and return the stored `play_facts`.

    The audit counts event IDs taken from each source, deleted IDs, and IDs with no matching upload.
    """
    sources = (plays, app_events, revisions, catalog)
    for table, source in zip(
        (PLAYS, APP_EVENTS, PLAY_REVISIONS, VIDEO_CATALOG), sources
    ):
        table.check(source)
    with OutputFolder(plays.sparkSession, output).replace() as draft:
        facts = draft.write("play_facts", play_facts(*sources))
        draft.write("audit", _build_audit_counts(facts, revisions))
    return facts


def play_facts(
    plays: DataFrame, app_events: DataFrame, revisions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each event's latest record from its highest-priority `source`, excluding deleted events.

    A point-in-time join sets `video_id` to the title's upload that was current on the event date.
    `watched_minutes` is computed from that upload's length.
    """
    tracker_plays = app_events.filter(col("event_name") == "VIDEO_WATCHED").withColumn(
        "video_watched_percentage", lit(None).cast("double")
    )
    candidates = [
        _build_candidates(tracker_plays, "tracker"),
        _build_candidates(plays, "export"),
        _build_revision_candidates(revisions),
    ]
    events = _resolve_conflicts(reduce(DataFrame.union, candidates)).filter(
        ~col("deleted")
    )
    event_date = col("event_date")
    is_effective = (event_date >= col("published_on")) & coalesce(
        event_date < col("until"), lit(True)
    )
    return events.join(
        _build_catalog_versions(catalog),
        (col("video_name") == col("title")) & is_effective,
        "left",
    ).select(
        "event_id",
        "source",
        *FACT_COLUMNS,
        "video_id",
        watched_minutes().alias("watched_minutes"),
    )


def _build_candidates(
    df: DataFrame,
    source: str,
    revision_id: Column | int = 0,
    is_deleted: Column | bool = False,
) -> DataFrame:
    """Pack each row into a candidate struct, with fields ordered so the maximum takes precedence."""
    candidate = struct(
        lit(SOURCES.index(source)).alias("trust"),
        "received_at",
        lit(revision_id).cast("bigint").alias("number"),
        watched_fraction().alias("video_watched_percentage"),
        "event_date",
        "user_id",
        "video_name",
        lit(is_deleted).alias("deleted"),
    )
    return df.select("event_id", candidate.alias("claim"))


def _build_revision_candidates(revisions: DataFrame) -> DataFrame:
    valid_revisions = revisions.filter(has_valid_change_type()).withColumn(
        "received_at", col("revised_at")
    )
    return _build_candidates(
        valid_revisions, "revision", col("revision_id"), col("change_type") == "delete"
    )


def _resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Select the top candidate per event. Partial aggregation reduces duplicates before the shuffle."""
    resolved = candidates.groupBy("event_id").agg(F.max("claim").alias("claim"))
    source = get(lit(list(SOURCES)), "claim.trust")
    return resolved.select("event_id", source.alias("source"), "claim.*")


def _build_catalog_versions(catalog: DataFrame) -> DataFrame:
    """Return each title's uploads with their effective date range, [`published_on`, `until`)."""
    title_window = Window.partitionBy("title").orderBy("published_on")
    return broadcast_if_small(
        catalog.dropna(subset=["video_name", "published_on"])
        .groupBy(col("video_name").alias("title"), "published_on")
        .agg(F.max(struct("video_id", "video_length_min")).alias("upload"))
        .withColumn("until", lead("published_on").over(title_window))
        .select("title", "published_on", "until", "upload.*")
    )


def _build_audit_counts(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    deleted_count = _resolve_conflicts(_build_revision_candidates(revisions)).agg(
        count_if("deleted")
    )
    counts = facts.agg(
        *[count_if(col("source") == source).alias(source) for source in SOURCES],
        count_if(col("video_id").isNull()).alias("no_upload"),
    ).withColumn("deleted", deleted_count.scalar())
    return counts.select(
        explode_rows({"outcome": name, "ids": col(name)} for name in counts.columns)
    )
