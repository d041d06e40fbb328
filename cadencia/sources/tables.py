"""Input tables and their declared schemas.

A data folder holds each table as `<name>.parquet`, either one file or a folder of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadencia.periods import Period
from cadencia.sources.files import build_file_stream_reader
from cadencia.sources.output import OutputFolder


class Source(str):
    """An input path that batch queries accept in place of a plain data folder path.

    It may also point to a job's output folder, such as a loaded CSV export. If `dates` is set,
    tables that have an `event_date` are filtered to that period.
    """

    dates: Period | None

    def __new__(cls, path: str, dates: Period | None = None) -> "Source":
        source = super().__new__(cls, path)
        source.dates = dates
        return source

    def read(self, spark: SparkSession, table: "Table") -> DataFrame:
        snapshot = OutputFolder(spark, self).snapshot()
        in_snapshot = table.name in snapshot.tables()
        df = snapshot.read(table.name) if in_snapshot else table.read(spark, str(self))
        has_date_filter = self.dates and "event_date" in table.columns
        return df.filter(self.dates.covers()) if has_date_filter else df


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table: its name, and the Spark SQL type of each column."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if isinstance(data_dir, Source):
            return data_dir.read(spark, self)
        return spark.read.parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        reader = build_file_stream_reader(spark, files_per_batch).schema(self.ddl)
        # File streams treat a plain path as a folder. A glob pattern also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def check(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the declared schema and return it. Extra columns are allowed."""
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df


PLAYS = Table(
    "plays",
    {
        "event_id": "bigint",
        "event_date": "date",
        "event_hour": "int",
        "event_ts": "timestamp_ntz",
        "utc_offset_min": "int",
        "user_id": "string",
        "user_country": "string",
        "user_age": "int",
        "user_gender_identity": "string",
        "user_class_per_week_goal": "double",
        "video_name": "string",
        "video_length_min": "double",
        "video_watched_percentage": "double",
        "video_rating": "double",
        "class_rhythms": "string",
        "class_intensity": "string",
        "received_at": "timestamp_ntz",
    },
)

EXPORT_LINES = Table(
    "export_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)

PLAY_REVISIONS = Table(
    "play_revisions",
    {
        "revision_id": "bigint",
        "event_id": "bigint",
        "revised_at": "timestamp_ntz",
        "change_type": "string",
        "event_date": "date",
        "user_id": "string",
        "video_name": "string",
        "video_watched_percentage": "double",
        "video_rating": "double",
    },
)

APP_EVENTS = Table(
    "app_events",
    {
        "event_id": "bigint",
        "event_date": "date",
        "event_ts": "timestamp_ntz",
        "user_id": "string",
        "event_name": "string",
        "device_id": "string",
        "video_name": "string",
        "event_props": "string",
        "received_at": "timestamp_ntz",
    },
)

RECOMMENDATIONS = Table(
    "recommendations",
    {
        "impression_id": "bigint",
        "request_id": "bigint",
        "event_date": "date",
        "shown_at": "timestamp_ntz",
        "user_id": "string",
        "video_name": "string",
        "slot": "int",
        "model_version": "string",
        "model_score": "double",
        "clicked": "boolean",
        "received_at": "timestamp_ntz",
    },
)

VIDEO_CATALOG = Table(
    "video_catalog",
    {
        "video_id": "bigint",
        "video_name": "string",
        "video_length_min": "double",
        "class_rhythms": "string",
        "class_intensity": "string",
        "published_on": "date",
    },
)

MODEL_ASSIGNMENTS = Table(
    "model_assignments",
    {
        "assignment_id": "bigint",
        "user_id": "string",
        "model_version": "string",
        "assigned_at": "timestamp_ntz",
    },
)

ALL_TABLES = (
    PLAYS,
    EXPORT_LINES,
    PLAY_REVISIONS,
    APP_EVENTS,
    RECOMMENDATIONS,
    VIDEO_CATALOG,
    MODEL_ASSIGNMENTS,
)
