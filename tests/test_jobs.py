"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import array_contains, col, dayofmonth, lit

from cadencia.periods import Comparison, Period
from cadencia.plans.dashboard.queries import dashboard_refresh, dashboard_status_history
from cadencia.plans.dashboard.refresh import refresh_dashboard
from cadencia.plans.ingest import queries
from cadencia.plans.ingest.cleaning import clean_plays, publish_clean_plays
from cadencia.plans.ingest.facts import publish_play_facts
from cadencia.plans.ingest.incremental import (
    load_delivery,
    load_monthly_deliveries,
    read_daily_stats,
)
from cadencia.plans.ingest.revisions import (
    REVISION_COLUMNS,
    merge_revisions,
    store_plays,
)
from cadencia.registry import get_reference_sql
from cadencia.sources.output import OutputFolder, publish_table
from cadencia.sources.tables import (
    APP_EVENTS,
    PLAY_REVISIONS,
    PLAYS,
    RECOMMENDATIONS,
    VIDEO_CATALOG,
    SchemaMismatch,
)
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    stopping_after,
)

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = clean_plays(PLAYS.read(spark, awkward_dir))
    assert_same_rows(collect_rows(clean_plays(cleaned)), collect_rows(cleaned))


def test_cleaning_reports_all_schema_mismatches(spark, awkward_dir, output):
    plays = (
        PLAYS.read(spark, awkward_dir)
        .drop("video_name")
        .withColumn("user_age", lit("34"))
    )
    with pytest.raises(
        SchemaMismatch, match="user_age should be int but is string; video_name"
    ):
        publish_clean_plays(plays, output)


def test_every_play_either_passes_or_is_quarantined(spark, awkward_dir, output):
    queries.play_quality_checks(spark, awkward_dir, output)
    checked = OutputFolder(spark, output).read("checked_plays")
    passed, quarantined = (
        checked.filter(col("outcome") == x) for x in ("passed", "quarantine")
    )
    plays = PLAYS.read(spark, awkward_dir)
    stored = passed.union(quarantined).select(*plays.columns)
    assert plays.exceptAll(stored).isEmpty() and stored.exceptAll(plays).isEmpty()
    assert collect_rows(passed.select("broken_rules").distinct()) == [([],)]
    missing_date_flag = array_contains("broken_rules", "missing_date")
    assert quarantined.filter(missing_date_flag != col("event_date").isNull()).isEmpty()


def test_merge_handles_out_of_order_and_duplicate_revisions(spark, awkward_dir, output):
    revisions = PLAY_REVISIONS.read(spark, awkward_dir)
    is_newer = dayofmonth("revised_at") == 2
    store_plays(PLAYS.read(spark, awkward_dir), output)
    for batch_filter in (is_newer, ~is_newer, ~is_newer):
        merged = merge_revisions(revisions.filter(batch_filter), output)
    actual = merged.select(*REVISION_COLUMNS, "revised")
    assert_matches_sql(
        actual, get_reference_sql(queries.merge_play_revisions), awkward_dir
    )
    rejected = OutputFolder(spark, output).read("set_aside")
    invalid_revisions = revisions.filter(
        "change_type IS NULL OR change_type = 'UPSERT'"
    ).distinct()
    assert rejected.count() == invalid_revisions.count() > 0


def test_unchanged_plays_are_not_rewritten(spark, tmp_path):
    plays = create_df(spark, PLAYS, [{"event_date": MONDAY}, {"event_date": None}])
    for job in (store_plays, load_monthly_deliveries):
        job(plays, folder := str(tmp_path / job.__name__))
        files = set(Path(folder).rglob("*"))
        job(plays.repartition(2), folder)
        assert set(Path(folder).rglob("*")) == files


def test_revised_play_keeps_unrevised_columns_from_latest_delivery(spark, output):
    def ingest_play(day, country):
        play = {
            "event_id": 1,
            "user_country": country,
            "received_at": datetime(2025, 1, day),
        }
        store_plays(create_df(spark, PLAYS, [play]), output)

    def apply_revision(day, operation):
        revision = {
            "event_id": 1,
            "change_type": operation,
            "revised_at": datetime(2025, 2, day),
        }
        revisions = create_df(spark, PLAY_REVISIONS, [{**revision, "user_id": "ana"}])
        return merge_revisions(revisions, output)

    ingest_play(1, "Chile")
    assert apply_revision(1, "delete").isEmpty()
    ingest_play(2, "Perú")
    assert OutputFolder(spark, output).read("plays").isEmpty()
    merged = apply_revision(2, "upsert")
    assert merged.columns == [*PLAYS.columns, "revised"]
    assert collect_rows(merged.select("user_id", "user_country", "revised")) == [
        ("ana", "Perú", True)
    ]


def test_fact_table_source_precedence_is_revision_then_export_then_tracker(
    spark, output
):
    play = {
        "event_date": TUESDAY,
        "video_name": "Salsa",
        "video_watched_percentage": 0.5,
    }
    revision = {**play, "event_date": MONDAY, "revised_at": datetime(2025, 2, 1)}
    revisions = [
        {**revision, "change_type": operation} for operation in ("delete", "upsert")
    ]
    upload = {"video_name": "Salsa", "video_length_min": 30.0, "published_on": TUESDAY}
    facts = publish_play_facts(
        create_df(spark, PLAYS, [play] * 3),
        create_df(
            spark, APP_EVENTS, [{**play, "event_name": "VIDEO_WATCHED"}] * 4 + [play]
        ),
        create_df(spark, PLAY_REVISIONS, revisions),
        create_df(spark, VIDEO_CATALOG, [upload, upload]),
        output,
    )
    assert sorted(
        collect_rows(facts.select("event_id", "source", "video_id", "watched_minutes"))
    ) == [
        (1, "revision", None, None),
        (2, "export", 1, 15.0),
        (3, "tracker", 1, None),
    ]
    audit = dict(collect_rows(OutputFolder(spark, output).read("audit")))
    assert audit == dict.fromkeys(
        ["revision", "export", "tracker", "deleted", "no_upload"], 1
    )


def test_interrupted_merge_leaves_table_unchanged(spark, output):
    store_plays(
        create_df(spark, PLAYS, [{"event_id": 1}, {"event_id": 1}, {"event_id": 2}]),
        output,
    )
    delete = {
        "event_id": 1,
        "change_type": "delete",
        "revised_at": datetime(2025, 2, 1),
    }
    with stopping_after("plays"), pytest.raises(Stopped):
        merge_revisions(create_df(spark, PLAY_REVISIONS, [delete]), output)
    assert OutputFolder(spark, output).read("plays").count() == 3
    merged = merge_revisions(create_df(spark, PLAY_REVISIONS, [delete]), output)
    assert collect_rows(merged.select("event_id")) == [(2,)]


def test_merge_rewrites_only_affected_week_partitions(spark, output):
    dates = {1: MONDAY, 2: date(2025, 1, 13), 3: date(2025, 1, 20), 4: None}
    plays = [
        {"event_id": event_id, "event_date": day} for event_id, day in dates.items()
    ]
    store_plays(create_df(spark, PLAYS, plays), output)
    updates = [
        {"event_id": 1, "event_date": dates[2]},
        {"event_id": 4, "event_date": dates[2]},
    ]
    for update in (*updates, *updates):
        revision = {
            **update,
            "change_type": "upsert",
            "revised_at": datetime(2025, 2, 1),
        }
        merged = merge_revisions(create_df(spark, PLAY_REVISIONS, [revision]), output)
    expected = [(1, dates[2]), (2, dates[2]), (3, dates[3]), (4, dates[2])]
    assert_same_rows(collect_rows(merged.select("event_id", "event_date")), expected)
    write_counts = Counter(
        path.parent.name for path in Path(output).glob("plays/week=*/run_id=*")
    )
    assert (write_counts["week=2025-01-13"], write_counts["week=2025-01-20"]) == (3, 1)


def test_load_delivery_is_idempotent_and_updates_only_affected_dates(spark, output):
    def make_delivery(*plays):
        columns = ("event_date", "user_id", "video_watched_percentage")
        return create_df(spark, PLAYS, [dict(zip(columns, play)) for play in plays])

    assert load_delivery(
        make_delivery((MONDAY, "ana", 1.0), (TUESDAY, "ana", None)), "first", output
    )
    late_delivery = make_delivery(
        (MONDAY, "ana", 0.5), (MONDAY, None, 0.0), (None, "luz", 1.0)
    )
    with stopping_after("viewer_days"), pytest.raises(Stopped):
        load_delivery(late_delivery, "late", output)
    assert load_delivery(late_delivery, "late", output)
    assert not load_delivery(late_delivery, "late", output)
    assert load_delivery(make_delivery((None, "luz", 1.0)), "undated", output)
    assert_same_rows(
        collect_rows(read_daily_stats(spark, output)),
        [(MONDAY, 2, 3, 0.5, 2), (TUESDAY, 1, 1, None, 1)],
    )
    all_versions = spark.read.parquet(f"{output}/daily_stats")
    assert all_versions.filter(col("event_date") == TUESDAY).count() == 1


def test_modified_delivery_replaces_its_previous_rows(spark, output):
    for day in (MONDAY, TUESDAY):
        assert load_delivery(
            create_df(spark, PLAYS, [{"event_date": day}]), "resent", output
        )
    assert collect_rows(read_daily_stats(spark, output)) == [(TUESDAY, 1, 1, None, 1)]


def test_loads_delivery_received_on_max_date(spark, output):
    plays = create_df(
        spark, PLAYS, [{"event_date": MONDAY, "received_at": datetime(9999, 12, 31)}]
    )
    assert collect_rows(load_monthly_deliveries(plays, output)) == [
        (MONDAY, 1, 1, None, 1)
    ]


def test_dashboard_refresh_publishes_all_panels_atomically(
    spark, awkward_dir, empty_dir, output
):
    folder = OutputFolder(spark, output)

    def count_panel_rows():
        return {table: folder.read(table).count() for table in folder.tables()}

    dashboard_refresh(spark, awkward_dir, output)
    initial_counts = count_panel_rows()
    assert len(initial_counts) == 8 and all(initial_counts.values())
    with stopping_after("top_rhythms"), pytest.raises(Stopped):
        dashboard_refresh(spark, empty_dir, output)
    assert count_panel_rows() == initial_counts
    dashboard_refresh(spark, empty_dir, output)
    assert count_panel_rows() == {
        **initial_counts,
        "top_rhythms": 0,
        "age_segments": 0,
        "event_counts": 0,
    }


def test_late_data_updates_status_history_and_preserves_other_panels(
    spark, tmp_path, output
):
    def append_and_refresh(clicked):
        append_parquet_file(
            tmp_path, RECOMMENDATIONS, [{"event_date": MONDAY, "clicked": clicked}]
        )
        periods = Comparison(
            Period.starting(date(2025, 1, 1), 2), Period(MONDAY, TUESDAY)
        )
        dashboard_status_history(spark, str(tmp_path), output, periods, target=0.6)

    def read_rows(table):
        df = (
            OutputFolder(spark, output)
            .read(table)
            .select("report_date", "ctr", "meets_target")
        )
        return sorted(collect_rows(df))

    append_parquet_file(tmp_path, PLAYS, [])
    publish_table(spark.range(1), output, "cards")
    append_and_refresh(clicked=True)
    with stopping_after("status_history"), pytest.raises(Stopped):
        append_and_refresh(clicked=False)
    assert read_rows("status_history") == [(MONDAY, 1.0, True), (TUESDAY, 1.0, True)]
    append_and_refresh(clicked=None)
    assert read_rows("status_history") == [
        (MONDAY, 1 / 3, False),
        *read_rows("verdicts"),
    ]
    assert OutputFolder(spark, output).tables() == [
        "cards",
        "status_history",
        "verdicts",
    ]


def test_dashboard_validates_source_schemas_before_writing(spark, empty_dir, output):
    tables = (PLAYS, APP_EVENTS, RECOMMENDATIONS, VIDEO_CATALOG)
    sources = [table.read(spark, empty_dir).drop("clicked") for table in tables]
    with pytest.raises(SchemaMismatch, match="recommendations: clicked"):
        refresh_dashboard(*sources, output)
    assert OutputFolder(spark, output).tables() == []


def test_rejects_reversed_and_overlapping_periods():
    with pytest.raises(ValueError, match="cannot end"):
        Period(TUESDAY, MONDAY)
    with pytest.raises(ValueError, match="overlap"):
        Comparison(Period(MONDAY, TUESDAY), Period.starting(TUESDAY, days=7))
