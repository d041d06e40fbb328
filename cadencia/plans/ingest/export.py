"""Loading and inspecting the raw CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, posexplode

from cadencia.functions.csv_fields import infer_column_type, null_if_token
from cadencia.session import persisted
from cadencia.sources.deliveries import (
    DATE_FORMATS,
    detect_date_formats,
    read_deliveries,
    cast_records,
)
from cadencia.sources.export import (
    get_accepted_records,
    is_accepted,
    parse_lines,
    read_export,
    get_rejected_lines,
    with_fields,
)
from cadencia.sources.output import Draft, OutputFolder, publish_table


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed in strict mode."""


def ingest_export(
    spark: SparkSession,
    export_path: str,
    output: str,
    strict: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Load CSV files into the `plays` table, partitioned by day, and return that table.

    Malformed records go to the `quarantine` table. With `strict`, the first one fails the
    load instead and the existing tables are left unchanged. Both tables are replaced together,
    so a rerun neither loses nor duplicates records.
    """
    with OutputFolder(spark, output).replace() as draft:
        return load_export(draft, export_path, date_format, strict)


def load_export(
    draft: Draft,
    export_path: str,
    date_format: str | None = None,
    strict: bool = False,
    by_day: bool = True,
) -> DataFrame:
    """Parse CSV files once into the draft's `plays` and `quarantine` tables, and return `plays`."""
    with persisted(
        parse_lines(read_export(draft.spark, export_path), date_format)
    ) as parsed:
        quarantine = draft.write("quarantine", get_rejected_lines(parsed))
        if strict and (
            bad_record := quarantine.orderBy("source_file", "line_no").first()
        ):
            raise MalformedRecordError(
                f"{bad_record.source_file}, line {bad_record.line_no}: {bad_record.reason}"
            )
        plays = get_accepted_records(parsed)
        if not by_day:
            return draft.write("plays", plays)
        # Rebalance to avoid small files while still splitting skewed dates across tasks.
        return draft.write(
            "plays", plays.hint("rebalance", "event_date"), ["event_date"]
        )


def ingest_deliveries(
    spark: SparkSession,
    landing_path: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load CSV deliveries with unknown date formats into the `plays` table, and return it.

    Quoted fields may contain line breaks. The `deliveries` table records each delivery's detected
    date format and whether it was ambiguous. Both tables are replaced together.
    """
    records = read_deliveries(spark, landing_path)
    with OutputFolder(spark, output).replace() as draft:
        detected_formats = draft.write(
            "deliveries", detect_date_formats(records, date_formats)
        )
        plays = cast_records(records, detected_formats, date_formats)
        return draft.write(
            "plays", plays.hint("rebalance", "event_date"), ["event_date"]
        )


def quarantine_malformed_records(
    lines_with_header: DataFrame, output: str
) -> DataFrame:
    """Validate an export without loading it, then write and return its malformed records."""
    return publish_table(
        get_rejected_lines(parse_lines(lines_with_header)), output, "quarantine"
    )


def infer_export_schema(lines_with_header: DataFrame) -> DataFrame:
    """Infer each file's column types from its values, to help detect schema drift."""
    field_values = (
        with_fields(lines_with_header)
        .select(
            "file_id",
            "fields",
            is_accepted().alias("counted"),
            posexplode("header").alias("index", "column_name"),
        )
        .withColumn("value", null_if_token(get("fields", "index")))
    )
    return field_values.groupBy(
        "file_id", (col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        infer_column_type("value", col("counted")).alias("data_type"),
        count_if(col("counted") & col("value").isNotNull()).alias("non_null_values"),
    )
