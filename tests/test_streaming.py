"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cadencia.registry import get_reference_sql
from cadencia.sources.files import create_file
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import APP_EVENTS, PLAYS, RECOMMENDATIONS
from cadencia.streaming import copies, queries, recommendations, sink
from cadencia.streaming.export import read_load_log, start_export_ingest
from cadencia.streaming.outages import start_outage_alerts
from cadencia.streaming.plays import start_viewer_totals
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    backdate_file,
    collect_rows,
    stopping_after,
)

STREAMING_QUERIES_BY_TABLE = {
    "daily_event_counts": queries.stream_daily_event_counts,
    "app_sessions": queries.stream_app_sessions,
    "viewer_totals": queries.stream_viewer_totals,
    "daily_drift": queries.stream_drift_monitor,
    "sliding_ctr": queries.stream_sliding_ctr,
    "click_plays": queries.stream_click_to_play,
    "silences": queries.stream_silent_feeds,
}


@pytest.mark.parametrize("table", STREAMING_QUERIES_BY_TABLE)
def test_out_of_order_with_crash_matches_sql(
    spark, awkward_rows, awkward_dir, tmp_path, table
):
    query = STREAMING_QUERIES_BY_TABLE[table]
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    if table == "daily_drift":
        queries.store_drift_baseline(PLAYS.read(spark, awkward_dir), output)
    for batch in range(3):
        for source in (PLAYS, APP_EVENTS, RECOMMENDATIONS):
            # Moved files keep their old mtime, so date each a month before the previous one.
            backdate_file(
                append_parquet_file(
                    data_dir, source, awkward_rows[source.name][batch::3]
                ),
                30 * batch,
            )
        if batch == 1:
            with stopping_after(table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                query(spark, str(data_dir), output)
        else:
            result = query(spark, str(data_dir), output)
    assert not result.isEmpty()
    assert_matches_sql(result, get_reference_sql(query), awkward_dir)


def test_batch_committed_before_crash_is_not_double_counted(spark, tmp_path, output):
    play = {"user_id": "ana"}
    append_parquet_file(tmp_path, PLAYS, [play, play])

    def commit_then_crash(*args):
        create_file(*args)
        raise Stopped

    crash_patch = patch("cadencia.sources.output.create_file", commit_then_crash)
    with crash_patch, pytest.raises(StreamingQueryException, match="Stopped"):
        queries.stream_viewer_totals(spark, str(tmp_path), output)
    append_parquet_file(tmp_path, PLAYS, [play])
    assert queries.stream_viewer_totals(spark, str(tmp_path), output).first().plays == 3
    assert OutputFolder(spark, output).labels() == ["batch 0", "batch 1"]


def test_running_stream_rewrites_only_changed_partitions(spark, tmp_path, output):
    append_parquet_file(tmp_path, PLAYS, [{"user_id": "ana"}, {"user_id": "luz"}])
    for _ in range(2):
        append_parquet_file(tmp_path, PLAYS, [{"user_id": "ana"}])
    plays = PLAYS.stream(spark, str(tmp_path), files_per_batch=1)
    query = start_viewer_totals(plays, output, interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    folder = OutputFolder(spark, output)
    assert folder.labels() == ["batch 0", "batch 1", "batch 2"]
    write_counts = (
        spark.read.parquet(f"{output}/viewer_totals").groupBy("user_id").count()
    )
    assert_same_rows(collect_rows(write_counts), [("ana", 3), ("luz", 1)])
    totals = folder.read("viewer_totals").select("user_id", "plays")
    assert_same_rows(collect_rows(totals), [("ana", 3), ("luz", 1)])
    assert all(spark.conf.get(key, None) is None for key in sink.STATE_SETTINGS)


def test_deduplicates_events_without_state_store(spark, tmp_path, output):
    for event_ids in ([0] * 20_000 + [1], [0, 2]):
        events = [
            {"event_id": event_id, "event_ts": datetime(2025, 1, 6)}
            for event_id in event_ids
        ]
        append_parquet_file(tmp_path, APP_EVENTS, events)
        counts = queries.stream_daily_event_counts(spark, str(tmp_path), output)
    assert collect_rows(counts) == [(date(2025, 1, 6), "Desconocido", 3)]
    assert OutputFolder(spark, output).read("seen_events").count() == 3
    assert not Path(output, "_checkpoint", "state").exists()


def test_silent_feed_alert_is_raised_once_then_closed_split_and_withdrawn(
    spark, tmp_path, output
):
    start = datetime(2025, 3, 8)
    hour = timedelta(hours=1)
    alert_indexes = {}

    def run_batch(**hours):
        events = [
            {"event_name": feed, "event_ts": start + n * hour}
            for feed in hours
            for n in hours[feed]
        ]
        append_parquet_file(tmp_path, APP_EVENTS, events)
        queries.stream_silent_feeds(spark, str(tmp_path), output)
        snapshot = OutputFolder(spark, output).snapshot()
        alerts = (
            snapshot.read("alerts")
            .filter(f"run_no = {snapshot.number}")
            .orderBy("silent_from")
        )
        return [
            (
                alert_indexes.setdefault(row.alert_id, len(alert_indexes)),
                row.change,
                row.silent_hours,
            )
            for row in alerts.collect()
        ]

    assert run_batch(CLICK=[0], APP_OPEN=[0, 24]) == []
    with stopping_after("alerts"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_batch(APP_OPEN=[25])
    assert run_batch(APP_OPEN=[48]) == []
    assert run_batch(CLICK=[60]) == [(0, "closed", 60)]
    assert run_batch(CLICK=[2, 30]) == [(0, "corrected", 28), (1, "raised", 30)]
    assert run_batch(CLICK=[40]) == [(1, "withdrawn", 30)]
    raised = (
        OutputFolder(spark, output)
        .read("alerts")
        .filter("change = 'raised'")
        .orderBy("run_no")
    )
    assert collect_rows(raised.selectExpr("resumed_at IS NULL", "silent_hours")) == [
        (1, 25),
        (0, 30),
    ]


def test_outage_of_all_feeds_alerts_once_across_restart(spark, tmp_path, output):
    folder = OutputFolder(spark, output)
    events = APP_EVENTS.stream(spark, str(tmp_path))

    def run_until_alerts(min_alerts):
        query = start_outage_alerts(
            events, output, "200 milliseconds", timedelta(seconds=1)
        )
        deadline = datetime.now() + timedelta(minutes=2)
        alerts = []
        while len(alerts) < min_alerts and datetime.now() < deadline:
            query.awaitTermination(0.3)
            alerts = (
                folder.tables()
                and folder.read("outages").orderBy("noticed_at").collect()
            )
        query.stop()
        return alerts

    append_parquet_file(tmp_path, APP_EVENTS, [{"event_name": "CLICK"}] * 1000 + [{}])
    assert [row.change for row in run_until_alerts(2)] == ["down", "down"]
    append_parquet_file(tmp_path, APP_EVENTS, [{"event_name": "CLICK"}])
    _, _, up, down = run_until_alerts(4)
    assert (up[:2], down[:2]) == (("CLICK", "up"), ("CLICK", "down"))
    assert up.noticed_at == down.last_arrival <= down.noticed_at - timedelta(seconds=1)


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    def run_batch(*minutes):
        timestamps = [datetime(2025, 1, 6, 9, minute) for minute in minutes]
        append_parquet_file(
            tmp_path,
            APP_EVENTS,
            [{"device_id": "tv", "event_ts": ts} for ts in timestamps],
        )
        sessions = queries.stream_app_sessions(spark, str(tmp_path), output).collect()
        return sorted(
            (row.started_at.minute, row.ended_at.minute, row.events) for row in sessions
        )

    assert run_batch(0, 50) == [(0, 0, 1), (50, 50, 1)]
    assert run_batch(20) == [(0, 50, 3)]


def test_session_extends_across_midnight_in_both_directions(spark, tmp_path, output):
    midnight = datetime(2025, 1, 7)
    for offsets in ([-10], [15, 15], [-40], [0, 46], []):
        timestamps = [midnight + timedelta(minutes=offset) for offset in offsets]
        append_parquet_file(
            tmp_path,
            APP_EVENTS,
            [{"device_id": "tv", "event_ts": ts} for ts in timestamps],
        )
        sessions = queries.stream_app_sessions(spark, str(tmp_path), output)
    assert sorted(row.events for row in sessions.collect()) == [1, 5]
    assert sessions.orderBy("started_at").first().ended_at == datetime(
        2025, 1, 7, 0, 15
    )


@pytest.mark.parametrize("table", ["app_sessions", "click_plays"])
def test_batch_does_not_read_files_from_earlier_days(spark, tmp_path, output, table):
    def run_batch(days):
        for source in (PLAYS, APP_EVENTS, RECOMMENDATIONS):
            base_row = {
                "user_id": "ana",
                "device_id": "tv",
                "video_name": "Salsa",
                "clicked": True,
            }
            timestamps = [datetime(2025, 1, day, 12) for day in days]
            append_parquet_file(
                tmp_path,
                source,
                [{**base_row, "event_ts": ts, "shown_at": ts} for ts in timestamps],
            )
        return STREAMING_QUERIES_BY_TABLE[table](spark, str(tmp_path), output)

    run_batch(range(1, 11))
    original_files = {
        path: path.read_bytes() for path in Path(output).rglob("*.parquet")
    }
    for path, content in original_files.items():
        path.write_bytes(b"deliberately corrupted".ljust(len(content)))
    result = run_batch([11])
    for path, content in original_files.items():
        path.write_bytes(content)
    assert result.count() == 11


def run_click_to_play(spark, data_dir, output, impressions, plays):
    append_parquet_file(data_dir, RECOMMENDATIONS, impressions)
    append_parquet_file(data_dir, PLAYS, plays)
    return queries.stream_click_to_play(spark, str(data_dir), output)


def make_event(day, **overrides):
    ts = datetime(2025, 1, day, 12)
    base_row = {
        "user_id": "ana",
        "video_name": "Salsa",
        "impression_id": day,
        "event_id": day,
    }
    return {**base_row, "clicked": True, "shown_at": ts, "event_ts": ts, **overrides}


def test_only_later_batches_scan_for_affected_partitions(spark, tmp_path, output):
    partitions_spy = Mock(wraps=copies.partitions_of)
    with (
        patch.object(copies, "partitions_of", partitions_spy),
        patch.object(recommendations, "partitions_of", partitions_spy),
    ):
        first = run_click_to_play(
            spark, tmp_path, output, [make_event(1), make_event(2)], [make_event(1)]
        )
        assert (first.count(), partitions_spy.call_count) == (1, 0)
        second = run_click_to_play(
            spark, tmp_path, output, [make_event(1)], [make_event(2)]
        )
        assert (second.count(), partitions_spy.call_count) == (2, 2)


@pytest.mark.usefixtures("cluster_like")
def test_same_day_clicks_and_plays_are_mostly_in_separate_files(
    spark, tmp_path, output
):
    events = [make_event(day) for day in range(1, 31)]
    assert run_click_to_play(spark, tmp_path, output, events, events).count() == 30
    files = Path(output, "moments").rglob("*.parquet")
    sides_per_file = [pq.ParquetFile(path).read()["side"].unique() for path in files]
    assert sum(len(sides) > 1 for sides in sides_per_file) < 10


@pytest.mark.parametrize("starts_empty", [False, True])
def test_nulls_never_match_and_duplicates_match_once(
    spark, tmp_path, output, starts_empty
):
    invalid_keys = [{"user_id": None}, {"user_id": "Desconocido"}, {"video_name": None}]
    null_fields = [
        {"impression_id": None, "event_id": None},
        {"shown_at": None, "event_ts": None},
    ]
    rows = [
        make_event(1),
        make_event(1),
        *[make_event(2, **overrides) for overrides in invalid_keys + null_fields],
    ]
    impressions = [*rows, make_event(1, impression_id=7, clicked=None)]
    timestamps = [datetime(2025, 1, 1, 12, minute) for minute in (0, 30, 31)]
    plays = [*rows, *[make_event(1, event_ts=ts) for ts in timestamps]]
    if starts_empty:
        assert run_click_to_play(spark, tmp_path, output, [], []).isEmpty()
    for _ in range(2):
        matches = run_click_to_play(spark, tmp_path, output, impressions, plays)
        expected = [(1, 1, ts, timestamps[0], "ana", "Salsa") for ts in timestamps[:2]]
        assert_same_rows(collect_rows(matches), expected)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, output):
    def write_landing_file(name, text, age_in_days=0):
        path = Path(tmp_path, "landing", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        backdate_file(path, age_in_days)

    def run_ingest():
        start_export_ingest(spark, str(tmp_path / "landing"), output).awaitTermination()

    # Synthetic exports with two deliberately malformed records.
    write_landing_file(
        "file_id=1.csv", "EVENT_DATE,USER_ID\n2025-01-06,ana\n2025-01-32,ana\n"
    )
    write_landing_file("file_id=2.csv", "USER_ID\n")
    run_ingest()
    write_landing_file(
        "file_id=1/line_offset=2.csv",
        'USER_ID,EVENT_DATE\nluz,2025-01-02\n"luz,2024-01-01\n',
        30,
    )
    with stopping_after("plays"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_ingest()
    run_ingest()
    assert_same_rows(
        collect_rows(read_load_log(spark, output)),
        [(1, 2, 2, date(2025, 1, 2), date(2025, 1, 6)), (2, 0, 0, None, None)],
    )
    folder = OutputFolder(spark, output)
    plays = folder.read("plays").select("line_no", "user_id")
    assert_same_rows(collect_rows(plays), [(2, "ana"), (4, "luz")])
    assert_same_rows(
        collect_rows(folder.read("quarantine").select("line_no")), [(3,), (5,)]
    )
