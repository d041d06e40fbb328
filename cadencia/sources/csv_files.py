"""I/O for well-formed CSV files with a common header. For raw exports, see `cadencia.sources.export`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from cadencia.functions.columns import verbatim
from cadencia.functions.csv_fields import infer_column_type, null_if_token, parse_field

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, treating tokens such as 'NA' as null and casting columns by name.

    Columns missing from `types` remain strings. Without `types`, an extra pass infers the schema.
    A value that cannot be parsed as its type fails the read. `multi_line` allows line breaks in
    quoted fields, at the cost of reading each file in a single task.
    """
    raw_df = spark.read.options(**CSV_DIALECT, multiLine=multi_line).csv(path)
    string_df = raw_df.select(
        *[null_if_token(verbatim(name)).alias(name) for name in raw_df.columns]
    )
    if types is None:
        inference_exprs = [
            infer_column_type(verbatim(name), lit(True)) for name in string_df.columns
        ]
        types = dict(zip(string_df.columns, string_df.agg(*inference_exprs).first()))
    types_by_name = {name.lower(): data_type for name, data_type in types.items()}

    def cast_column(name: str):
        field = verbatim(name)
        data_type = types_by_name.get(name.lower(), "string")
        parse_error = raise_error(
            concat(lit(f"{name} is not of type {data_type}: "), field)
        )
        return when(
            field.isNotNull(), coalesce(parse_field(field, data_type), parse_error)
        ).alias(name)

    return string_df.select(*map(cast_column, string_df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    df.write.options(**CSV_DIALECT).csv(path)
