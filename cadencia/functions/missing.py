"""Missing-value handling for null, NaN and the `UNKNOWN` placeholder."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, nullif
from pyspark.sql.types import DoubleType, FloatType, StructField

from cadencia.functions.columns import ColumnOrName, as_column, verbatim

# Placeholder for missing strings, Spanish for "unknown". As a user ID it marks an anonymous play.
UNKNOWN = "Desconocido"


def is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN passes every `>=` check and propagates through sums."""
    return nanvl(number, lit(None))


def is_finite(number: ColumnOrName) -> Column:
    """Check for a finite number. Spark sorts NaN above infinity, so one bound excludes both."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN. The result is never null."""
    column = verbatim(field.name)
    return (
        column.isNull() | isnan(column) if is_floating_point(field) else column.isNull()
    )


def or_unknown(value: ColumnOrName, label: str = UNKNOWN) -> Column:
    """Cast the value to string and fill nulls with `label`."""
    return coalesce(as_column(value).cast("string"), lit(label))


def is_known(text: ColumnOrName) -> Column:
    """Return a predicate that excludes both null and the `UNKNOWN` placeholder."""
    return as_column(text) != UNKNOWN


def unknown_to_null(text: ColumnOrName) -> Column:
    """Replace the `UNKNOWN` placeholder with null so that distinct counts ignore it."""
    return nullif(text, lit(UNKNOWN))
