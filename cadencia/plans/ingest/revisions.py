"""Merge revisions into stored plays as updates, inserts and deletes.

The output folder contains `plays`, partitioned by week; `applied`, the log of applied revisions;
`set_aside`, quarantined revisions with an invalid change type; and `loaded`, a checksum of each
week's source rows. Logging applied revisions, including deletes, makes loads and merges idempotent
and independent of arrival order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from cadencia.functions.dates import week_start
from cadencia.functions.missing import nan_to_null, or_unknown
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.plans.ingest.checksums import detect_changed_partitions, upsert_checksums
from cadencia.session import truncate_lineage
from cadencia.sources.output import Draft, OutputFolder, Snapshot, partitions_of
from cadencia.sources.tables import PLAY_REVISIONS, PLAYS

CHANGE_TYPES = ("upsert", "delete")

# Columns set by a revision, and columns carried over from the play's most recently received row.
REVISION_COLUMNS = tuple(
    name for name in PLAYS.columns if name in PLAY_REVISIONS.columns
)
DETAIL_COLUMNS = (
    "received_at",
    *(c for c in PLAYS.columns if c not in (*REVISION_COLUMNS, "received_at")),
)


def has_valid_change_type() -> Column:
    """Return whether `change_type` is supported. The result is never null."""
    return coalesce(col("change_type").isin(*CHANGE_TYPES), lit(False))


def store_plays(plays: DataFrame, output: str) -> None:
    """Insert new plays and apply any previously merged revisions to them.

    Accepts either the full source or an incremental batch. Duplicate rows within a single call
    are preserved. Weeks whose source rows are unchanged since the last load are skipped.
    """
    folder = OutputFolder(plays.sparkSession, output)
    snapshot = folder.snapshot()
    staged = _to_storage_schema(PLAYS.check(plays), revised=False)
    changed_partitions = detect_changed_partitions(staged, "week", snapshot, "loaded")
    weeks = partitions_of(changed_partitions, "week")
    if "plays" in snapshot.tables():
        if not weeks:
            return
        existing_plays = snapshot.read("plays", weeks)
        new_plays = truncate_lineage(
            staged.filter(col("week").isin(weeks)).exceptAll(existing_plays)
        )
        staged = existing_plays.unionByName(new_plays)
    with folder.update("load") as draft:
        upsert_checksums(changed_partitions, "week", draft, "loaded")
        if "applied" in snapshot.tables():
            _apply_revisions(
                _get_latest_revisions(
                    _read_applied_revisions(new_plays, snapshot)
                ).drop("in_force"),
                draft,
                new_plays,
            )
        else:
            draft.rewrite("plays", staged, "week", weeks)


def merge_revisions(revisions: DataFrame, output: str) -> DataFrame:
    """Merge revisions into the stored plays and return the updated table with all play columns.

    The latest revision for each event takes precedence. It deletes all rows for that event and,
    if it is an upsert, inserts one replacement row. Only affected week partitions are rewritten,
    and readers see the previous version until the merge commits.
    """
    revisions = PLAY_REVISIONS.check(revisions).select(*PLAY_REVISIONS.columns)
    folder = OutputFolder(revisions.sparkSession, output)
    with folder.update("merge") as draft:
        invalid = revisions.filter(~has_valid_change_type()).distinct()
        draft.append(
            "set_aside", invalid.subtract(draft.read_or_empty("set_aside", invalid))
        )
        _apply_revisions(
            _get_pending_revisions(revisions.filter(has_valid_change_type()), draft),
            draft,
        )
    return folder.read("plays").drop("week")


def _to_storage_schema(df: DataFrame, revised: bool) -> DataFrame:
    return df.select(
        *[
            nan_to_null(c).alias(c) if dtype == "double" else c
            for c, dtype in PLAYS.columns.items()
        ],
        lit(revised).alias("revised"),
        or_unknown(week_start("event_date"), "undated").alias("week"),
    )


def _read_applied_revisions(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read applied revisions for the given events only, to avoid shuffling the full history."""
    event_ids = broadcast_if_small(events.select("event_id").distinct())
    applied = snapshot.read("applied").join(event_ids, "event_id", "left_semi")
    return applied.withColumn("in_force", lit(True))


def _get_latest_revisions(candidates: DataFrame) -> DataFrame:
    """Return each event's latest revision, its `in_force` flag and the latest known `details`."""
    revision = struct(*PLAY_REVISIONS.columns).alias("revision")
    sort_key = struct("revised_at", "revision_id", "in_force", revision)
    return (
        candidates.groupBy("event_id")
        .agg(F.max(sort_key).alias("winner"), F.max("details").alias("details"))
        .select("winner.revision.*", "details", "winner.in_force")
    )


def _get_pending_revisions(revisions: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each event's latest revision, unless it has already been applied or superseded."""
    fields = ", ".join(f"{name} {PLAYS.columns[name]}" for name in DETAIL_COLUMNS)
    candidates = revisions.withColumns(
        {"details": lit(None).cast(f"struct<{fields}>"), "in_force": lit(False)}
    )
    if "applied" in snapshot.tables():
        candidates = candidates.unionByName(
            _read_applied_revisions(revisions, snapshot)
        )
    return _get_latest_revisions(candidates).filter("NOT in_force").drop("in_force")


def _apply_revisions(
    revisions: DataFrame, draft: Draft, new_plays: DataFrame | None = None
) -> None:
    """Apply revisions to the matching rows in the stored table and in `new_plays`.

    Revisions are logged in `applied` with the `details` of the event's most recently received row,
    so those values survive a delete. The table is scanned once, and only the affected week
    partitions are read again.
    """
    existing_plays = draft.read("plays")
    revisions = truncate_lineage(revisions)
    new_plays = existing_plays.limit(0) if new_plays is None else new_plays
    revised_ids = broadcast_if_small(revisions.select("event_id"))
    deleted = truncate_lineage(
        lookup_join(
            existing_plays.unionByName(new_plays),
            revised_ids,
            ["event_id"],
            "left_semi",
        )
        .groupBy("event_id", "week")
        .agg(F.max(struct(*DETAIL_COLUMNS)).alias("delivered"))
    )
    latest_details = deleted.groupBy("event_id").agg(
        F.max("delivered").alias("delivered")
    )
    revisions = (
        revisions.join(latest_details, "event_id", "left")
        .withColumn("details", greatest("details", "delivered"))
        .drop("delivered")
    )
    revisions = draft.append("applied", revisions)
    upserts = revisions.filter(col("change_type") == "upsert").select("*", "details.*")
    inserted = _to_storage_schema(upserts, revised=True)
    week_dfs = [df.select("week") for df in (deleted, inserted, new_plays)]
    if weeks := partitions_of(reduce(DataFrame.union, week_dfs), "week"):
        partition_rows = draft.read("plays", weeks).unionByName(new_plays)
        unchanged = lookup_join(partition_rows, revised_ids, ["event_id"], "left_anti")
        draft.rewrite("plays", unchanged.unionByName(inserted), "week", weeks)
