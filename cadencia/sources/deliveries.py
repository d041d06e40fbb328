"""Read CSV deliveries with arbitrary column order, common date formats and multiline quoted fields.

A delivery is a file, or a subfolder of files, directly inside the landing folder. Multiline CSV
files are not splittable, so large deliveries should arrive as many files. For exports with one
record per line, `cadencia.sources.export` is faster.
"""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    raise_error,
    replace,
    size,
    split,
    transform,
    upper,
    url_decode,
    when,
)

from cadencia.functions.csv_fields import null_if_token, parse_field
from cadencia.functions.dates import parse_numeric_date
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.session import materialize_as_parquet, new_scratch_path
from cadencia.sources.csv_files import CSV_DIALECT
from cadencia.sources.files import qualify_uri
from cadencia.sources.tables import PLAYS

# Supported date formats. Detection breaks ties in favour of the format listed first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy")

PROVENANCE_COLUMNS = ("delivery", "source_file", "record_no")


def read_deliveries(
    spark: SparkSession, folder: str, max_columns: int = 64
) -> DataFrame:
    """Read records with their `delivery`, `source_file`, `record_no`, raw `fields` and `header`.

    Trailing empty entries are trimmed from both arrays. The read fails if a file's header has
    more than `max_columns` columns.
    """
    records = _read_raw_records(spark, folder, max_columns + 1)
    width_error = raise_error(
        concat(lit(f"Over {max_columns} columns in "), "source_file")
    )
    header = transform("fields", lambda name: upper(btrim(name, lit('\ufeff"'))))
    file_starts = records.groupBy("source_file").agg(
        F.min("position").alias("position")
    )
    headers = records.join(
        broadcast_if_small(file_starts.select("position")), "position", "left_semi"
    )
    file_metadata = headers.hint("rebalance").select(
        "source_file",
        _extract_delivery_name(spark, folder).alias("delivery"),
        col("position").alias("header_position"),
        when(size("fields") <= max_columns, header)
        .otherwise(width_error)
        .alias("header"),
    )
    return (
        lookup_join(records, broadcast_if_small(file_metadata), ["source_file"])
        .withColumn("record_no", col("position") - col("header_position"))
        .filter(col("record_no") > 0)
        .select(*PROVENANCE_COLUMNS, "fields", "header")
    )


def detect_date_formats(
    records: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Detect the `date_format` that parses the most dates per delivery, and count its failures.

    The result is `ambiguous` if another format parses as many, e.g. when no day of the month
    exceeds 12. Both columns are null for a delivery with no parseable date.
    """
    date_counts = records.groupBy(
        "delivery", _get_field("event_date").alias("text")
    ).count()

    def count_non_null(value: Column) -> Column:
        return F.sum(when(value.isNull(), 0).otherwise(col("count")))

    parsed_counts = array(
        *[count_non_null(parse_numeric_date("text", fmt)) for fmt in formats]
    )
    max_parsed = array_max("readable")
    best_format = get(
        lit(list(formats)), (array_position("readable", max_parsed) - 1).cast("int")
    )
    is_tied = size(array_remove("readable", max_parsed)) < len(formats) - 1
    return (
        date_counts.groupBy("delivery")
        .agg(F.sum("count"), count_non_null(col("text")), parsed_counts)
        .toDF("delivery", "records", "dates", "readable")
        .select(
            "delivery",
            when(max_parsed > 0, best_format).alias("date_format"),
            when(max_parsed > 0, is_tied).alias("ambiguous"),
            "records",
            (col("dates") - max_parsed).alias("unread_dates"),
        )
    )


def cast_records(
    records: DataFrame,
    detected_formats: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Cast records to the plays schema, filling missing columns with null.

    No record is rejected. Fields that fail to parse, or belong to no known column, are kept in
    `unparsed` with their header names.
    """
    # Parsing references each field many times, so resolve indexes and null tokens up front.
    indexes = {f"_place_{name}": _header_index(name) for name in PLAYS.columns}
    raw_values = {name: get("fields", f"_place_{name}") for name in PLAYS.columns}
    values = {
        name: parse_field(raw_values[name], dtype)
        for name, dtype in PLAYS.columns.items()
    }
    date_format = col("date_format")
    raw_date = raw_values["event_date"]
    values["event_date"] = coalesce(
        *[
            when(date_format == fmt, parse_numeric_date(raw_date, fmt))
            for fmt in formats
        ]
    )
    parsed_indexes = array(
        *[when(isnotnull(name), col(f"_place_{name}")) for name in values]
    )
    unparsed = F.filter(
        arrays_zip(col("header").alias("name"), col("fields").alias("text")),
        lambda field, i: field["text"].isNotNull()
        & (array_position(parsed_indexes, i) == 0),
    )
    format_lookup = broadcast_if_small(
        detected_formats.select("delivery", "date_format", "ambiguous")
    )
    is_all_parsed = col("_filled") == sum(
        isnotnull(name).cast("int") for name in values
    )
    return (
        lookup_join(records, format_lookup, ["delivery"])
        .withColumns({**indexes, "fields": transform("fields", null_if_token)})
        .withColumns({**values, "_filled": size(array_compact("fields"))})
        .withColumn("unparsed", when(is_all_parsed, array()).otherwise(unparsed))
        .select(*PROVENANCE_COLUMNS, "date_format", "ambiguous", *values, "unparsed")
    )


def _read_raw_records(spark: SparkSession, folder: str, max_fields: int) -> DataFrame:
    """Read each record's `source_file`, `position` and first `max_fields` fields, headers included."""
    names = [f"field_{index}" for index in range(max_fields)]
    padded = array(*names)
    non_null_positions = transform(padded, lambda field, i: nvl2(field, i + 1, lit(0)))
    fields = F.slice(padded, 1, array_max(non_null_positions))

    def read_and_materialize(
        columns: Sequence[str], **extra_options: object
    ) -> DataFrame:
        options = {
            **CSV_DIALECT,
            "header": False,
            "multiLine": True,
            "recursiveFileLookup": True,
        }
        schema = ", ".join(f"{name} string" for name in columns)
        raw = spark.read.options(**options, **extra_options).schema(schema).csv(folder)
        # One task reads each file, so its positions are consecutive. Materializing keeps them stable.
        records = raw.select(
            col("_metadata.file_path").alias("source_file"),
            monotonically_increasing_id().alias("position"),
            fields.alias("fields"),
        )
        return materialize_as_parquet(records, new_scratch_path(spark, "csv-records"))

    # Spark's reader is very slow on records shorter than its schema, unless it prunes a column.
    # It can misparse quotes in a pruned field, so `maxColumns` makes it fail on such a field
    # instead, and the read is retried without pruning.
    try:
        return read_and_materialize(
            [*names, "pruned"],
            columnPruning=True,
            maxColumns=max_fields,
            ignoreCorruptFiles=False,
        )
    except Py4JJavaError as error:
        if "TextParsingException" not in str(error):
            raise
        return read_and_materialize(names)


def _header_index(column: str) -> Column:
    return (array_position("header", column.upper()) - 1).cast("int")


def _get_field(column: str) -> Column:
    return null_if_token(get("fields", _header_index(column)))


def _extract_delivery_name(spark: SparkSession, folder: str) -> Column:
    """Return the first path segment of `source_file` relative to `folder`."""
    depth = len(
        [segment for segment in qualify_uri(spark, folder).split("/") if segment]
    )
    segments = array_remove(split("source_file", "/"), "")
    encoded = coalesce(get(segments, depth), element_at(segments, -1))
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
