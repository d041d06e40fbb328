"""Test the exploratory report against hand-calculated metrics for ten plays."""

from datetime import date, datetime

import pytest
from pytest import approx

from cadencia.plans.exploration.completion import completion_summary
from cadencia.plans.exploration.habits import weekday_hour_heatmap
from cadencia.plans.exploration.kpis import daily_stats, kpi_labels, kpi_summary
from cadencia.plans.exploration.report import write_exploratory_report
from cadencia.plans.ingest.cleaning import clean_plays
from cadencia.sources.output import OutputFolder
from tests.support import assert_same_rows, collect_rows

# Synthetic data; the last record has an intentionally invalid date. 2024-01-01 is a Monday.
EXPORT = '''\
EVENT_DATE,EVENT_HOUR,USER_ID,USER_COUNTRY,VIDEO_NAME,VIDEO_LENGTH_MIN,VIDEO_WATCHED_PERCENTAGE,\
VIDEO_RATING,USER_CLASS_PER_WEEK_GOAL,USER_AGE
2024-01-01,8,u1,Colombia,Salsa,20,0,,3,31
2024-01-01,8,u1,Colombia,Salsa,20,0.25,1,3
2024-01-01,19,u1,Colombia,"Pop, ""Live""",40,0.5,0,3
2024-01-02,8,u2,COLOMBIA,Salsa,20,1,1,5
2024-01-02,23,u3,Republic of colombia,Bachata,10,0.9,NA,
2024-01-02,0,u4,British Columbia,Bachata,10,0.8,0.5,2
2024-01-03,7,,Colombia,Salsa,20,0.1,,
2024-01-03,7,,,,30,0.2,,
2024-01-07,,u1,Colombia,Cumbia,15,,,3
2024-01-07,12,u5,Peru,"Pop, ""Live""",40,1.2,,1
2024-13-01,12,u6,Peru,Salsa,20,1,,1
'''


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Write a report for the first record, then overwrite it with one for the full export."""
    folder = tmp_path_factory.mktemp("report")
    (folder / "earlier.csv").write_text("\n".join(EXPORT.splitlines()[:2]))
    (folder / "export.csv").write_text(EXPORT)
    for filename in ("earlier.csv", "export.csv"):
        write_exploratory_report(spark, str(folder / filename), str(folder / "report"))
    return OutputFolder(spark, str(folder / "report"))


def collect_non_null_cells(heatmap):
    return {
        (row.day_of_week, hour): row[hour]
        for row in heatmap.collect()
        for hour in heatmap.columns[2:]
        if row[hour] is not None
    }


def test_quarantines_invalid_record(report):
    assert report.read("plays").count() == 10
    assert collect_rows(report.read("quarantine").select("line_no", "reason")) == [
        (12, "bad_date")
    ]


def test_profiles_data_before_filling_nulls(report):
    types = dict(
        collect_rows(report.read("column_types").select("column_name", "data_type"))
    )
    assert types == types | {
        "event_date": "date",
        "event_hour": "int",
        "user_age": "int",
    }
    null_counts = collect_rows(
        report.read("null_counts").orderBy("place").select("column_name", "null_count")
    )
    assert null_counts[:5] == [
        ("user_age", 9),
        ("video_rating", 6),
        ("user_class_per_week_goal", 3),
        ("user_id", 2),
        ("event_hour", 1),
    ]


def test_descriptive_statistics(report):
    watch_stats = report.read("numeric_profile").filter(
        "column_name = 'video_watched_percentage'"
    )
    assert watch_stats.first()[1:] == approx((9, 0.55, 0.437321, 0, 0.2, 0.5, 0.9, 1.2))
    quartiles = datetime(2024, 1, 1, 6), datetime(2024, 1, 2), datetime(2024, 1, 3)
    assert collect_rows(report.read("date_profile")) == [
        (
            10,
            date(2024, 1, 1),
            date(2024, 1, 7),
            datetime(2024, 1, 2, 21, 36),
            *quartiles,
        )
    ]


def test_previews_show_rows_before_and_after_filling_nulls(report):
    def read_eighth_row(table):
        return (
            report.read(table)
            .filter("place = 8")
            .select("user_id", "user_age", "video_rating")
        )

    assert collect_rows(read_eighth_row("raw_preview")) == [(None, None, None)]
    assert collect_rows(read_eighth_row("clean_preview")) == [
        ("Desconocido", "Desconocido", None)
    ]


def test_anonymous_plays_count_as_one_viewer(report):
    metrics = report.read("kpi_summary").first()[2:]
    assert metrics == approx((6, 10, 10 / 6, 3.0, 0.55, 0.625, 3 / 6, 4 / 6, 5 / 6))


def test_anonymous_plays_can_be_excluded_from_viewer_metrics(report):
    plays = clean_plays(report.read("plays"), fill_user_id=False)
    metrics = kpi_summary(plays, fill_user_id=False).first()[2:]
    assert metrics == approx((5, 10, 1.6, 2.8, 0.55, 0.625, 3 / 5, 4 / 5, 1))
    daily_rows = daily_stats(plays, fill_user_id=False).collect()
    assert [row.total_usuarios for row in daily_rows] == [1, 3, 0, 2]


def test_kpi_labels(report):
    labels = [
        row.label
        for row in kpi_labels(report.read("plays")).orderBy("line_no").collect()
    ]
    assert labels[:5] == ["2024-01-01 / 2024-01-07", "6", "10", "1.67", "3"]
    assert labels[5:] == ["55.0%", "62.5%", "50.0%", "66.7%", "83.3%"]


def test_daily_stats_omits_days_without_plays(report):
    expected = {1: (1, 3, 0.25), 2: (3, 3, 0.9), 3: (1, 2, 0.15), 7: (2, 2, 1.2)}
    assert_same_rows(
        collect_rows(report.read("daily_stats")),
        [(date(2024, 1, day), *metrics) for day, metrics in expected.items()],
    )


def test_heatmap_counts_plays_or_viewers(report):
    cells = {
        ("Monday", "h08"): 2,
        ("Monday", "h19"): 1,
        ("Tuesday", "h08"): 1,
        ("Tuesday", "h23"): 1,
        ("Wednesday", "h07"): 1,
    }
    assert report.read("weekday_hour_heatmap").count() == 7
    assert collect_non_null_cells(report.read("weekday_hour_heatmap")) == cells
    by_viewers = weekday_hour_heatmap(report.read("plays"), measure="viewers")
    assert collect_non_null_cells(by_viewers) == dict.fromkeys(cells, 1)


def test_last_bucket_includes_fully_watched_plays_only_with_close_last(report):
    buckets = [
        row[2:]
        for row in report.read("completion_summary").orderBy("bucket_no").collect()
    ]
    assert buckets == [(3, 2, 33.3), (1, 1, 16.7), (1, 1, 16.7), (2, 2, 33.3)]
    last_bucket = completion_summary(report.read("plays"), close_last=True).filter(
        "bucket_no = 4"
    )
    assert last_bucket.first()[2:] == (3, 3, 50.0)


def test_charts(report):
    def read_chart(table):
        return collect_rows(
            report.read(table).orderBy("place").select("video_name", "bar_label")
        )

    pop = 'Pop, "Live"'
    by_plays = [
        ("Salsa", "4"),
        ("Bachata", "2"),
        (pop, "2"),
        ("Cumbia", "1"),
        ("Desconocido", "1"),
    ]
    by_minutes = [(pop, "68"), ("Salsa", "27"), ("Bachata", "17"), ("Desconocido", "6")]
    assert read_chart("top_videos_by_plays") == by_plays
    assert read_chart("top_videos_by_minutes") == [*by_minutes, ("Cumbia", "0")]
    assert report.read("length_vs_completion").count() == 9


def test_digest(report):
    digest = {row[:2]: row[2:] for row in collect_rows(report.read("digest"))}
    assert digest["total", "all"] == approx((10, 6, 0.55, 118))
    assert digest["colombia_weekday", "Tuesday"] == approx((2, 2, 0.95, 29))
    assert digest["top_minutes", "Cumbia"] == (1, 1, None, 0)
    assert ("colombia_weekday", "Sunday") not in digest
