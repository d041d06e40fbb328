from datetime import date, datetime

import pytest

from cadencia.cli import main
from cadencia.registry import discover_queries
from cadencia.sources.csv_files import read_csv
from cadencia.sources.tables import APP_EVENTS, PLAYS
from tests.support import append_parquet_file, assert_same_rows, collect_rows

# Synthetic export with dates in dd/MM/yyyy format.
EXPORT = """\
EVENT_DATE,USER_ID,USER_AGE,USER_GENDER_IDENTITY,CLASS_RHYTHMS,CLASS_INTENSITY
06/01/2025,ana,34.0,Woman,"Salsa, Pop",High
07/01/2025,ana,old,NA,Salsa,High
08/01/2025,luz,19,,Salsa,Low
09/01/2025,luz,19,,,Low
01/06/2024,eva,60,Woman,Tango,Low
"""


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())
    assert all(description.endswith(".") for _, description in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        "nonsense data",
        "daily_stats data --output x",
        "daily_stats data --current 2025-03-01 2025-03-02",
        "daily_stats data --dates 2025-03-02 2025-03-01",
        "stream_app_sessions data --dates 2025-03-01 2025-03-02",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments.split()])


def test_run_saves_result_as_csv(spark, awkward_dir, output):
    main(
        ["run", "top_videos_by_plays", awkward_dir, "--save", output, "--format", "csv"]
    )
    assert read_csv(spark, output).filter("place = 1").first().video_name == "Warm-up"


def test_profile_accepts_arbitrary_csv(spark, tmp_path, capsys):
    (tmp_path / "hours.csv").write_text("HOUR\n8\nNA\n")
    main(["profile", str(tmp_path / "hours.csv")])
    assert "|1|HOUR|double|1|50.0|" in capsys.readouterr().out.replace(" ", "")


def test_dashboard_accepts_period_options(spark, awkward_dir, output, capsys):
    periods = "--baseline 2020-01-01 2020-01-31 --current 2025-01-01 2025-01-31".split()
    main(["dashboard", awkward_dir, output, *periods, "--rows", "0"])
    main(["show", output, "cards"])
    assert "|events|0.0|" in capsys.readouterr().out.replace(" ", "")


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    return [
        str(tmp_path / "export.csv"),
        str(tmp_path / "tables"),
        "--date-format",
        "dd/MM/yyyy",
    ]


@pytest.fixture
def result(spark, tmp_path_factory):
    def run_cli(*arguments):
        main(
            [
                *arguments,
                "--save",
                save_path := str(tmp_path_factory.mktemp("result") / "rows"),
            ]
        )
        return collect_rows(spark.read.parquet(save_path))

    return run_cli


def test_queries_run_on_ingested_export(export, result):
    result("ingest", *export)
    assert result(
        "run", "top_rhythms", export[1], "--dates", "2025-01-07", "2025-01-08"
    ) == [("Salsa", 1, 2, 100.0, "Low/High")]
    bands = {
        row[:2] for row in result("run", "age_segment_activity", export[1]) if row[1]
    }
    assert bands == {
        ("18-24 Años", "Desconocido"),
        ("25-34 Años", "Woman"),
        ("50+ Años", "Woman"),
    }


def test_segments_use_latest_90_days_unless_dates_are_given(export, result):
    assert_same_rows(
        result("segments", *export),
        [
            ("rhythm", "Salsa", None, 3, 75.0, "High"),
            ("rhythm", "Pop", None, 1, 25.0, "High"),
            *[
                ("age", "25-34 Años", gender, 1, 50.0, "Baja")
                for gender in (None, "Woman")
            ],
            *[
                ("age", "18-24 Años", gender, 1, 50.0, "Baja")
                for gender in (None, "Desconocido")
            ],
        ],
    )
    earlier_segments = result(
        "segments", *export, "--dates", "2024-01-01", "2024-12-31"
    )
    assert {row[1] for row in earlier_segments} == {"Tango", "50+ Años"}


def test_single_panel_accepts_period_options(awkward_dir, result):
    periods = ["--baseline", "2020-01-01", "2020-01-31"]
    ((baseline, current, _),) = result(
        "run", "event_volume_vs_baseline", awkward_dir, *periods
    )
    assert baseline == 0 < current


def test_deliveries_command_infers_date_format(spark, tmp_path, output, capsys):
    (tmp_path / "export.csv").write_text(EXPORT + "13/01/2025\n")
    main(["deliveries", str(tmp_path / "export.csv"), output, "--rows", "0"])
    main(["show", output, "deliveries"])
    assert "|dd/MM/yyyy|false|6|0|" in capsys.readouterr().out.replace(" ", "")


def test_incremental_summaries_are_queryable_without_raw_plays(
    tmp_path, output, result
):
    days = [date(2025, 1, 6), date(2025, 1, 6), date(2025, 1, 13), date(2025, 1, 13)]
    plays = [
        {"event_date": day, "user_id": viewer, "video_length_min": length}
        for day, viewer, length in zip(days, "abbc", (10.0, 20.0, 30.0, 40.0))
    ]
    append_parquet_file(tmp_path, PLAYS, plays)
    result("summarise", str(tmp_path), output, "--dates", "2025-01-06", "2025-01-12")
    summaries = result(
        "summarise", str(tmp_path), output, "--dates", "2025-01-13", "2025-01-19"
    )
    assert {row[0] for row in summaries} == set(days)

    command = ["percentiles", output, "--percents", "60"]
    first_week = ["2025-01-06", "2025-01-12"]
    assert ("video_length_min", 4, 10.0, 30.0, 40.0) in result(*command)
    assert ("video_length_min", 2, 10.0, 20.0, 20.0) in result(
        *command, "--dates", *first_week
    )
    weeks = ["--audiences", "week:2025-01-06", "--others", "week:2025-01-13"]
    assert result("overlap", output, *weeks) == [(2, 1, 1)]


def test_stale_feed_alert_is_not_duplicated_across_runs(tmp_path, output, result):
    def process_batch(*events):
        rows = [
            {"event_name": name, "event_ts": datetime(2025, 1, 1, hour)}
            for name, hour in events
        ]
        append_parquet_file(tmp_path, APP_EVENTS, rows)
        return sorted(
            row[1:3] for row in result("alerts", str(tmp_path), output, "--hours", "2")
        )

    assert process_batch(("CLICK", 0), ("SEARCH", 3)) == [("raised", "CLICK")]
    assert process_batch(("CLICK", 4)) == [("closed", "CLICK"), ("raised", "CLICK")]
