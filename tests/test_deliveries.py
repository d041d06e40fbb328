"""Test ingesting deliveries of unknown format. Files are synthetic, some deliberately malformed."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from cadencia.plans.content.queries import top_videos_by_plays
from cadencia.plans.ingest.export import ingest_deliveries
from cadencia.sources.deliveries import read_deliveries
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import Source
from tests.support import assert_same_rows, collect_rows

FILES = {
    "año 1+.csv": '\ufeff"EVENT_DATE",VIDEO_NAME\r\n2025/01/03 08:00," a,""b""\\"\r\nsoon,NA\r\n',
    "lima/1.csv": 'VIDEO_NAME,EVENT_DATE\n"Salsa:\n\nlive",01/02/2025\n',
    "lima/more/2.csv": "event_date,BUILD,EVENT_HOUR\n13/02/2025,7,8.0\n\n,,late,extra\n",
    "either.csv": "EVENT_DATE,VIDEO_NAME\n01/02/2025\n01/02/2025",
    "undated.csv": "VIDEO_NAME\nVIDEO_NAME\n",
    "header only.csv": "VIDEO_NAME\n",
    "empty.csv": "",
}


@pytest.fixture
def landing(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "in box")


def test_infers_format_per_delivery_and_preserves_all_records(spark, landing, output):
    plays = ingest_deliveries(spark, landing, output)
    columns = ("record_no", "event_date", "video_name", "event_hour", "unparsed.text")
    assert_same_rows(
        collect_rows(plays.select(*columns)),
        [
            (1, date(2025, 1, 3), ' a,"b"\\', None, []),
            (2, None, None, None, ["soon"]),
            (1, date(2025, 2, 1), "Salsa:\n\nlive", None, []),
            (1, date(2025, 2, 13), None, 8, ["7"]),
            (2, None, None, None, ["late", "extra"]),
            (1, date(2025, 1, 2), None, None, []),
            (2, date(2025, 1, 2), None, None, []),
            (1, None, "VIDEO_NAME", None, []),
        ],
    )
    assert_same_rows(
        collect_rows(OutputFolder(spark, output).read("deliveries")),
        [
            ("año 1+.csv", "yyyy/MM/dd", False, 2, 1),
            ("lima", "dd/MM/yyyy", False, 3, 0),
            ("either.csv", "MM/dd/yyyy", True, 2, 0),
            ("undated.csv", None, None, 1, 0),
        ],
    )
    assert top_videos_by_plays(spark, Source(output)).count() == 4


def test_ingests_single_file_delivery_with_custom_date_formats(spark, landing, output):
    plays = ingest_deliveries(
        spark, f"{landing}/either.csv", output, ["dd.MM.yyyy", "dd/MM/yyyy"]
    )
    actual = plays.select("delivery", "ambiguous", "event_date").distinct()
    assert collect_rows(actual) == [("either.csv", False, date(2025, 2, 1))]


def test_raises_when_file_exceeds_max_columns(spark, landing):
    with pytest.raises(SparkRuntimeException, match="Over 2 columns in .*2.csv"):
        read_deliveries(spark, landing, max_columns=2)


def test_records_are_not_padded_to_max_columns(spark, landing):
    records = read_deliveries(spark, f"{landing}/lima/more")
    header = ["EVENT_DATE", "BUILD", "EVENT_HOUR"]
    assert_same_rows(
        collect_rows(records.select("fields", "header")),
        [(["13/02/2025", "7", "8.0"], header), ([None, None, "late", "extra"], header)],
    )


@pytest.mark.parametrize("surplus", ['"x""\ny"', ',"x""\ny"', ',,,"x"",\ny"'])
def test_quoted_newlines_beyond_max_columns_do_not_split_records(
    spark, tmp_path, surplus
):
    path = tmp_path / "ragged.csv"
    path.write_text(f"EVENT_ID,VIDEO_NAME\n1,a,{surplus}\n2,b\n3,c,{surplus}")
    records = read_deliveries(spark, str(path), max_columns=2)
    actual = collect_rows(records.selectExpr("record_no", "fields[1]"))
    assert_same_rows(actual, [(1, "a"), (2, "b"), (3, "c")])
