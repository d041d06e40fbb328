"""Read the raw "video watched" export: CSV files with a header and one record per line.

Files differ in their columns and column order, and contain some malformed records. They are
read either from a folder or from the `export_lines` archive table. Both sources yield *lines with
headers*: `file_id`, `line_no`, `line_text`, the file's `header` names and column `layout`, and
`is_record`, which is false for the header itself and for empty lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    repeat,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from cadencia.functions.csv_fields import null_if_token, parse_field, split_record
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.reshape import with_columns_evaluated_once
from cadencia.session import truncate_lineage

# Typed columns. File headers have these names in upper case.
EXPORT_TYPES = {
    "event_date": "date",
    "event_hour": "int",
    "user_id": "string",
    "user_country": "string",
    "video_name": "string",
    "video_length_min": "double",
    "video_watched_percentage": "double",
    "video_rating": "double",
    "user_class_per_week_goal": "double",
}

# Also typed, but an invalid value becomes null instead of causing the record to be rejected.
# The raw values are also kept in `other_columns`.
OPTIONAL_TYPES = {
    "user_age": "int",
    "user_gender_identity": "string",
    "class_rhythms": "string",
    "class_intensity": "string",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with headers from one CSV file, or from all files under a folder."""
    return attach_file_headers(read_file_lines(spark.read, path))


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of UTF-8 files, each with its source file and input split offset."""
    text = reader.options(lineSep="\n", recursiveFileLookup=True).text(path)
    line = col("value")
    return text.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def attach_file_headers(lines: DataFrame) -> DataFrame:
    """Add line numbers and file headers to the output of `read_file_lines`.

    Large files stay split across tasks. A first pass counts the lines in each split; a line's
    number is its position in its split plus the line counts of the preceding splits.

    `file_id` comes from a `file_id=<n>` path segment, falling back to a hash of the path. A
    multi-file export can include `line_offset=<n>` in each file's path, which is added to that
    file's line numbers. The path itself is kept in `source_file`.
    """
    split_keys = ["source_file", "split_start"]
    # How files are split depends on the number of executors, so both passes must share one scan.
    indexed_lines = truncate_lineage(
        lines.withColumn("position", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    splits = (
        indexed_lines.groupBy(*split_keys)
        .agg(
            count("*").alias("lines"),
            F.min(struct("position", "line_text")).alias("first"),
        )
        .withColumn(
            "header_no", zeroifnull(_extract_partition_value("line_offset")) + 1
        )
        .select(
            *split_keys,
            "header_no",
            coalesce(
                _extract_partition_value("file_id"), xxhash64("source_file")
            ).alias("file_id"),
            (col("header_no") + lines_before - col("first.position")).alias("shift"),
            first("first.line_text").over(file_window).alias("header"),
        )
    )
    return (
        lookup_join(indexed_lines, _parse_headers(splits), split_keys)
        .withColumn("line_no", col("position") + col("shift"))
        .select(
            "source_file",
            "file_id",
            "line_no",
            "line_text",
            "header",
            "layout",
            _is_record(),
        )
    )


def attach_archive_headers(export_lines: DataFrame) -> DataFrame:
    """Attach headers to archived lines, using each file's lowest-numbered line as its header."""
    headers = (
        export_lines.groupBy("file_id")
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .select(
            "file_id",
            col("first.line_no").alias("header_no"),
            col("first.line_text").alias("header"),
        )
    )
    return lookup_join(export_lines, _parse_headers(headers), ["file_id"]).select(
        "file_id", "line_no", "line_text", "header", "layout", _is_record()
    )


def with_fields(lines_with_headers: DataFrame) -> DataFrame:
    """Split lines into `fields`, with a rejection `reason` for bad quoting or too many fields."""
    return with_columns_evaluated_once(
        lines_with_headers, {"fields": split_record("line_text")}
    ).withColumn(
        "reason",
        when(col("fields").isNull(), "bad_quoting").when(
            size("fields") > size("header"), "too_many_fields"
        ),
    )


def parse_lines(
    lines_with_headers: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Add the typed columns, the rest as strings in `other_columns`, and any rejection `reason`.

    Only lines with a reason keep their `line_text`. Dates are parsed as ISO dates, unless
    `date_format` specifies a Spark datetime pattern.
    """
    raw_values = {name: get("texts", index) for index, name in enumerate(EXPORT_TYPES)}

    def get_fields_at(indexes_column: str) -> Column:
        return transform(
            indexes_column, lambda index: null_if_token(get("fields", index))
        )

    def has_parse_error(*dtypes: str) -> Column:
        names = [name for name, dtype in EXPORT_TYPES.items() if dtype in dtypes]
        return reduce(
            or_, [raw_values[name].isNotNull() & col(name).isNull() for name in names]
        )

    lines = with_columns_evaluated_once(
        with_fields(lines_with_headers), {"texts": get_fields_at("layout.declared_at")}
    )
    typed_values = {
        name: parse_field(raw_values[name], EXPORT_TYPES[name], date_format)
        for name in raw_values
    }
    other_columns = map_from_arrays(
        "layout.other_names", get_fields_at("layout.others_at")
    )
    parse_error = when(has_parse_error("date"), "bad_date").when(
        has_parse_error("int", "double"), "bad_number"
    )
    return (
        with_columns_evaluated_once(lines, typed_values)
        .withColumns(
            {"other_columns": other_columns, "reason": coalesce("reason", parse_error)}
        )
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("header", "layout", "fields", "texts")
    )


def is_accepted() -> Column:
    return col("is_record") & col("reason").isNull()


def is_rejected() -> Column:
    return col("is_record") & col("reason").isNotNull()


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    optional_columns = [
        parse_field(col("other_columns")[name.upper()], dtype).alias(name)
        for name, dtype in OPTIONAL_TYPES.items()
    ]
    return parsed.filter(is_accepted()).select(
        "file_id", "line_no", *EXPORT_TYPES, *optional_columns, "other_columns"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed records with their raw text, source location and rejection reason."""
    source_columns = [name for name in parsed.columns if name == "source_file"]
    return parsed.filter(is_rejected()).select(
        "file_id", "line_no", "reason", "line_text", *source_columns
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Split each `header` line into column names and precompute their indexes in `layout`.

    For duplicate names, the first column keeps the name. The others are suffixed with their
    position, after enough underscores to be unique: the header `A,TAG,TAG` gives `TAG` and `TAG_3`.
    """
    header = col("header")
    indexes = sequence(lit(0), size(header) - 1)

    def find_first_index(name: Column) -> Column:
        return array_position(header, name).cast("int") - 1

    def make_unique_name(index: Column) -> Column:
        def add_suffix(extra_underscores: Column) -> Column:
            underscores = repeat(lit("_"), extra_underscores + 1)
            return concat(header[index], underscores, (index + 1).cast("string"))

        candidates = array_except(transform(indexes, add_suffix), header)
        return when(find_first_index(header[index]) == index, header[index]).otherwise(
            candidates[0]
        )

    declared_indexes = transform(
        lit([name.upper() for name in EXPORT_TYPES]), find_first_index
    )
    other_indexes = array_except(indexes, declared_indexes)
    layout = struct(
        declared_indexes.alias("declared_at"),
        transform(other_indexes, make_unique_name).alias("other_names"),
        other_indexes.alias("others_at"),
    )
    names = coalesce(split_record("header"), split("header", ","))
    return broadcast_if_small(
        files.withColumn("header", names).withColumn("layout", layout)
    )


def _is_record() -> Column:
    after_header = col("line_no") > col("header_no")
    return (after_header & (col("line_text") != "")).alias("is_record")


def _extract_partition_value(name: str) -> Column:
    return regexp_extract("source_file", rf"/{name}=(-?\d+)", 1).try_cast("bigint")
