"""Test CSV reading and writing. Exports are synthetic, with deliberately malformed lines."""

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from cadencia.plans.exploration.report import write_exploratory_report
from cadencia.plans.ingest.cleaning import extract_completed_plays
from cadencia.plans.ingest.export import (
    MalformedRecordError,
    infer_export_schema,
    ingest_export,
)
from cadencia.sources.csv_files import read_csv
from cadencia.sources.export import read_export
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import PLAYS
from tests.support import assert_same_rows, create_df, collect_rows, settings

VALID_CSV = (
    'EVENT_DATE,USER_ID,PROMO_CODE\n2025-01-06,ana,"A,1"\n\n2025-01-07T10:00:00,NA\n'
)
MALFORMED_CSV = 'USER_ID,EVENT_HOUR\nluz,8.0\n"open,1\nluz,1,2\nluz,8.5\n'


@pytest.fixture
def export(tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "sound.csv").write_text(VALID_CSV)
    return folder


def test_columns_are_matched_by_name_in_each_file(spark, export, output):
    (export / "faulty.csv").write_text(MALFORMED_CSV)
    plays = ingest_export(spark, str(export), output)
    assert_same_rows(
        collect_rows(
            plays.select(
                "line_no", "event_date", "event_hour", "user_id", "other_columns"
            )
        ),
        [
            (2, date(2025, 1, 6), None, "ana", [("PROMO_CODE", "A,1")]),
            (4, date(2025, 1, 7), None, None, [("PROMO_CODE", None)]),
            (2, None, 8, "luz", []),
        ],
    )
    assert list(Path(output).glob("plays/*/event_date=2025-01-06"))
    quarantine = (
        OutputFolder(spark, output).read("quarantine").orderBy("line_no").collect()
    )
    assert [row.reason for row in quarantine] == [
        "bad_quoting",
        "too_many_fields",
        "bad_number",
    ]
    assert [row.line_text for row in quarantine] == MALFORMED_CSV.splitlines()[2:]
    assert all(row.source_file.endswith("faulty.csv") for row in quarantine)


def test_preserves_columns_with_duplicate_conflicting_or_empty_names(
    spark, tmp_path, output
):
    header = "USER_ID,VERSION,PLACE,TAG,TAG,tag,TAG_5,USER_ID,"
    (export := tmp_path / "export.csv").write_text(
        f"{header}\nana,2,gym,a,b,c,NA,luz,x\n"
    )
    other_columns = {
        "VERSION": "2",
        "PLACE": "gym",
        "TAG": "a",
        "TAG__5": "b",
        "tag": "c",
        "TAG_5": None,
    }
    other_columns |= {"USER_ID_8": "luz", "": "x"}
    row = ingest_export(spark, str(export), output).first()
    assert (row.user_id, row.other_columns) == ("ana", other_columns)

    write_exploratory_report(spark, str(export), output)
    report = OutputFolder(spark, output)
    for table in ("column_types", "null_counts"):
        null_counts = dict(
            collect_rows(report.read(table).select("column_name", "null_count"))
        )
        assert {name: null_counts[name] for name in other_columns} == {
            n: v is None for n, v in other_columns.items()
        }
    assert report.read("clean_preview").first().other_columns["TAG_5"] == "Desconocido"


def test_strict_ingest_raises_on_malformed_record_and_rerun_adds_no_duplicates(
    spark, export, output
):
    assert ingest_export(spark, str(export), output, strict=True).count() == 2
    (export / "faulty.csv").write_text(MALFORMED_CSV)
    with pytest.raises(MalformedRecordError, match=r"faulty\.csv, line 3: bad_quoting"):
        ingest_export(spark, str(export), output, strict=True)
    assert OutputFolder(spark, output).read("plays").count() == 2
    ingest_export(spark, str(export), output)
    assert OutputFolder(spark, output).read("plays").count() == 3


def test_file_split_across_partitions_keeps_header_and_line_numbers(spark, tmp_path):
    lines = ["USER_ID", *[f"viewer ñ {number}" for number in range(2, 3001)]]
    (tmp_path / "long.csv").write_text("\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        export_df = read_export(spark, str(tmp_path))
    # With the config restored, Spark would use different file splits, as under dynamic allocation.
    actual = collect_rows(export_df.select("line_no", "line_text", "header"))
    assert_same_rows(
        actual, [(n, line, ["USER_ID"]) for n, line in enumerate(lines, start=1)]
    )


def test_reads_gzip_file_with_bom_and_crlf(spark, tmp_path):
    text = "﻿EVENT_HOUR,VIDEO_RATING,USER_ID\r\n8,1,ana\r\n9,,7\r\n"
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(text.encode()))
    columns = infer_export_schema(read_export(spark, str(tmp_path))).drop("file_id")
    assert sorted(collect_rows(columns)) == [
        (1, "EVENT_HOUR", "bigint", 2),
        (2, "VIDEO_RATING", "double", 1),
        (3, "USER_ID", "string", 2),
    ]


def test_titles_round_trip_through_csv_extract(spark, output):
    titles = ['Pop, "Live"', "Back\\", '\\"', " padded ", "#1 🎵", '"', "two\nlines"]
    play = {"user_country": "PERÚ", "video_watched_percentage": 0.8}
    plays = create_df(spark, PLAYS, [{**play, "video_name": title} for title in titles])
    extract_completed_plays(plays, output)
    written_titles = []
    for path in Path(output).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            written_titles += [record["video_name"] for record in csv.DictReader(file)]
    assert sorted(written_titles) == sorted(titles)
    df = read_csv(spark, output, multi_line=True)
    assert sorted(row.video_name for row in df.collect()) == sorted(titles)


def test_read_csv_infers_types_after_removing_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,gap,text,app.build\n1,NA,"a ""b""",\n-2,3,N/A,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert_same_rows(
        collect_rows(df), [(1, None, 'a "b"', None), (-2, 3.0, None, None)]
    )


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("USER_ID,EVENT_DATE\n7,2025-01-06\n8,yesterday\n")
    df = read_csv(spark, str(tmp_path), {"event_date": "date"})
    assert df.dtypes == [("USER_ID", "string"), ("EVENT_DATE", "date")]
    with pytest.raises(
        SparkRuntimeException, match="EVENT_DATE is not of type date: yesterday"
    ):
        df.collect()
