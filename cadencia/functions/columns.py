"""Helpers for referencing, naming and reusing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase `name` until it no longer collides with a `df` column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]
