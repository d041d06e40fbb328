"""Streaming ingestion of CSV export files from a landing folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cadencia.session import persisted
from cadencia.sources.export import (
    get_accepted_records,
    read_file_lines,
    attach_file_headers,
    is_accepted,
    is_rejected,
    parse_lines,
    get_rejected_lines,
)
from cadencia.sources.files import build_file_stream_reader
from cadencia.sources.output import Draft, OutputFolder
from cadencia.streaming.sink import start_stream

LOAD_LOG_SCHEMA = (
    "file_id bigint, accepted bigint, rejected bigint, first_date date, last_date date"
)


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
    date_format: str | None = None,
) -> StreamingQuery:
    """Append each new file under `landing_dir` to the tables `plays`, `quarantine` and `loads`.

    A file is read once, so it must be complete when it appears: write it elsewhere and move it.
    """
    lines = read_file_lines(
        build_file_stream_reader(spark, files_per_batch), landing_dir
    )
    return start_stream(
        lines, output_dir, partial(_load_files, date_format), "append", interval
    )


def _load_files(date_format: str | None, lines: DataFrame, draft: Draft) -> None:
    accepted_event_date = when(is_accepted(), col("event_date"))
    with persisted(parse_lines(attach_file_headers(lines), date_format)) as parsed:
        load_stats = parsed.groupBy("file_id", "source_file").agg(
            count_if(is_accepted()).alias("accepted"),
            count_if(is_rejected()).alias("rejected"),
            F.min(accepted_event_date).alias("first_date"),
            F.max(accepted_event_date).alias("last_date"),
        )
        draft.append("plays", get_accepted_records(parsed))
        draft.append("quarantine", get_rejected_lines(parsed))
        draft.append("loads", load_stats)


def read_load_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return load statistics per export, combining parts that arrived in different batches."""
    folder = OutputFolder(spark, output_dir)
    if "loads" not in folder.tables():
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return (
        folder.read("loads")
        .groupBy("file_id")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
