"""Strict CSV line parsing and field type conversion.

Spark's CSV reader silently repairs malformed quoting, supports only one null token and applies one
column order to all files. These expressions let a job identify exactly which records are malformed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rint,
    split,
    transform,
    when,
)

from cadencia.functions.columns import ColumnOrName, as_column
from cadencia.functions.dates import parse_event_date

# Values treated as null: the empty string and the default pandas null tokens.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180. Possessive quantifiers prevent backtracking on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_record(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_token(field: ColumnOrName) -> Column:
    field = as_column(field)
    return when(~field.isin(*NULL_TOKENS), field)


def parse_field(
    field: ColumnOrName, data_type: str, date_format: str | None = None
) -> Column:
    """Parse a string field as the Spark SQL type `data_type`, returning null on failure.

    Whitespace is not trimmed. Integers may have a zero fractional part, as in '8.0'.
    """
    field = as_column(field)
    number = when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    if data_type == "double":
        return number
    if data_type in ("int", "bigint"):
        return when(field.rlike(INTEGER_PATTERN), field.try_cast(data_type)).when(
            number == rint(number), number.try_cast(data_type)
        )
    if data_type == "date":
        return parse_event_date(field, date_format)
    return field.try_cast(data_type)


def infer_column_type(field: ColumnOrName, row_filter: Column) -> Column:
    """Return an aggregate that infers a string column's type from rows matching `row_filter`.

    As in pandas, integer columns with nulls and columns with no values are inferred as double.
    """
    field = as_column(field)
    all_integers = bool_and(
        when(row_filter, field.isNotNull() & field.rlike(INTEGER_PATTERN))
    )
    any_non_numeric = bool_or(row_filter & ~field.rlike(DECIMAL_PATTERN))
    return (
        when(all_integers, "bigint").when(any_non_numeric, "string").otherwise("double")
    )
