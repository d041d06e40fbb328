"""Ratios, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, rint, try_divide

from cadencia.functions.columns import ColumnOrName, as_column


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is zero."""
    return try_divide(part, total) * 100


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum `amount`, returning 0 instead of null for a group with no values."""
    return coalesce(F.sum(amount), lit(0))


def round_half_even(number: ColumnOrName, digits: int = 1) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back.

    This matches NumPy's rounding. `bround` uses the decimal representation instead, and gives
    different results for values such as 17 / 2000 * 100.
    """
    scale = 10**digits
    return rint(as_column(number) * scale) / scale


def format_label(
    number: ColumnOrName, digits: int = 0, suffix: str = "", truncate: bool = False
) -> Column:
    """Format a number with thousands separators and an optional suffix, as in '12,345' or '63.0%'.

    With `truncate`, the fractional part is dropped instead of rounded.
    """
    display_value = as_column(number).try_cast("bigint") if truncate else number
    return concat(format_number(display_value, digits), lit(suffix))
